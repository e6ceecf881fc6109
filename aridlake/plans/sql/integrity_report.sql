SELECT count(*) AS total,
  sum(CASE WHEN id_temps NOT BETWEEN 1 AND (SELECT d1 - d0 + 1 FROM span) THEN 1 ELSE 0 END)::BIGINT AS erreurs_temps,
  sum(CASE WHEN station_id NOT IN (SELECT id_station FROM sdim) THEN 1 ELSE 0 END)::BIGINT AS erreurs_station,
  sum(CASE WHEN id_region NOT IN (SELECT id_region FROM zone_regions) THEN 1 ELSE 0 END)::BIGINT AS erreurs_region
FROM facts
