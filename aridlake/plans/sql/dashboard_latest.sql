SELECT date_complete, nom_station, temperature_max, score_risque, categorie_risque
FROM dash ORDER BY date_complete DESC, nom_station LIMIT 10
