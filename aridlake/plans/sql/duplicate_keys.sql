SELECT * FROM (
  SELECT 'daily_observations' AS table_name, station_id AS id, strftime(obs_date, '%Y-%m-%d') AS ts_or_date,
    count(*) AS n_rows, count(DISTINCT daily_observations) AS n_distinct
  FROM daily_observations GROUP BY station_id, obs_date
  UNION ALL
  SELECT 'hourly_readings', st_id,
    CASE WHEN microsecond(reading_ts) % 1000000 = 0 THEN strftime(reading_ts, '%Y-%m-%d %H:%M:%S')
         ELSE rtrim(strftime(reading_ts, '%Y-%m-%d %H:%M:%S.%f'), '0') END,
    count(*), count(DISTINCT hourly_readings)
  FROM hourly_readings GROUP BY st_id, reading_ts
  UNION ALL
  SELECT 'rain_notifications', station_code, strftime(notif_date, '%Y-%m-%d'), count(*),
    count(DISTINCT rain_notifications)
  FROM rain_notifications GROUP BY station_code, notif_date
  UNION ALL
  SELECT 'station_registry', station_id, NULL, count(*), count(DISTINCT station_registry)
  FROM station_registry GROUP BY station_id)
WHERE n_rows > 1
