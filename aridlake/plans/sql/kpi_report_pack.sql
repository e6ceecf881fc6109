SELECT 'idhc_by_zone' AS report,
  (SELECT count(DISTINCT zone_geo) FROM fs WHERE obs_date >= (SELECT d1 FROM span) - INTERVAL 30 DAY) AS row_count,
  (SELECT d1 FROM span) AS as_of
UNION ALL SELECT 'extreme_heat',
  (SELECT count(*) FROM (SELECT nom_station FROM fs GROUP BY nom_station, ville, zone_geo HAVING max(temperature_max) > 40)),
  (SELECT d1 FROM span)
UNION ALL SELECT 'drought_by_zone', (SELECT count(DISTINCT zone_geo) FROM fs), (SELECT d1 FROM span)
UNION ALL SELECT 'dashboard_recent',
  (SELECT count(*) FROM dash WHERE date_complete >= (SELECT d1 FROM span) - INTERVAL 7 DAY), (SELECT d1 FROM span)
UNION ALL SELECT 'urgent_alerts', (SELECT count(*) FROM prio WHERE priorite = 'URGENT'), (SELECT d1 FROM span)
