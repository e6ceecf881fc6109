SELECT zone_geo, date_complete, max(score_risque) AS max_score,
  count(*) FILTER (WHERE score_risque < 25) AS n_faible,
  count(*) FILTER (WHERE score_risque >= 25 AND score_risque < 50) AS n_modere,
  count(*) FILTER (WHERE score_risque >= 50 AND score_risque < 75) AS n_eleve,
  count(*) FILTER (WHERE score_risque >= 75 OR score_risque IS NULL) AS n_critique,
  count(*) FILTER (WHERE priorite = 'URGENT') AS n_urgent,
  count(*) AS n_stations
FROM prio GROUP BY zone_geo, date_complete
