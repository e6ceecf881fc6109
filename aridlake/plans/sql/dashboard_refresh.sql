SELECT date_complete, nom_station, zone_geo, temperature_max, idhc_30j, score_risque, categorie_risque FROM dash
