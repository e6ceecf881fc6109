SELECT 'daily_observations' AS table_name, station_id, count(*) AS n_rows FROM daily_observations
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM known) GROUP BY station_id
UNION ALL
SELECT 'hourly_readings', st_id, count(*) FROM hourly_readings
WHERE st_id IS NOT NULL AND st_id NOT IN (SELECT station_id FROM known) GROUP BY st_id
UNION ALL
SELECT 'rain_notifications', station_code, count(*) FROM rain_notifications
WHERE station_code IS NOT NULL AND station_code NOT IN (SELECT station_id FROM known) GROUP BY station_code
