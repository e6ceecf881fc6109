SELECT station_id, obs_date,
  CASE WHEN idhc_30j < 50 THEN 'Normal' WHEN idhc_30j BETWEEN 50 AND 100 THEN 'Modéré' ELSE 'Critique' END AS categorie_idhc,
  CASE WHEN temperature_max > 45 THEN 'Extrême' WHEN temperature_max > 40 THEN 'Alerte' ELSE 'Normal' END AS statut_temperature,
  CASE WHEN jours_sans_pluie > 20 THEN 'Sécheresse sévère' WHEN jours_sans_pluie > 10 THEN 'Sécheresse modérée' ELSE 'Normal' END AS statut_secheresse,
  CASE WHEN score_risque < 25 THEN 'Faible' WHEN score_risque < 50 THEN 'Modéré'
       WHEN score_risque < 75 THEN 'Élevé' ELSE 'Critique' END AS categorie_risque
FROM facts
