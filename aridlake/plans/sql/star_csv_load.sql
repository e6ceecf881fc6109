WITH loaded_stations AS (
  SELECT * FROM sdim QUALIFY row_number() OVER (PARTITION BY code_station ORDER BY id_station) = 1),
loaded_facts AS (
  SELECT * FROM facts
  WHERE station_id IN (SELECT id_station FROM loaded_stations) AND id_region IN (SELECT id_region FROM zone_regions)
    AND coalesce(idhc_30j BETWEEN 0 AND 500, true) AND coalesce(temperature_max BETWEEN -50 AND 60, true)
    AND coalesce(score_risque BETWEEN 0 AND 100, true)),
counts AS (
  SELECT 'dim_temps' AS table_name, d1 - d0 + 1 AS n_read, d1 - d0 + 1 AS n_loaded FROM span
  UNION ALL SELECT 'dim_region', count(*), count(*) FROM zone_regions
  UNION ALL SELECT 'dim_station', (SELECT count(*) FROM sdim), (SELECT count(*) FROM loaded_stations)
  UNION ALL SELECT 'fait_releves_climatiques', (SELECT count(*) FROM facts), (SELECT count(*) FROM loaded_facts))
SELECT table_name, n_read::BIGINT AS n_read, n_loaded::BIGINT AS n_loaded, (n_read - n_loaded)::BIGINT AS n_rejected
FROM counts
