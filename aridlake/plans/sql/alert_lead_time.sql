SELECT e.kind, e.station_id, e.start_date, e.end_date, min(a.alert_at) AS first_alert_at,
  arg_min(a.alert_type, (a.alert_at, a.alert_type)) AS alert_type, (e.start_date - min(a.alert_at)::DATE)::INTEGER AS lead_days
FROM (
  SELECT kind, station_id, min(obs_date) AS start_date, max(obs_date) AS end_date
  FROM (SELECT kind, station_id, obs_date,
          (obs_date - DATE '1970-01-01') - row_number() OVER (PARTITION BY kind, station_id ORDER BY obs_date) AS isl
        FROM (SELECT 'heat' AS kind, station_id, obs_date FROM obs WHERE temperature_max > 40
              UNION ALL SELECT 'drought', station_id, obs_date FROM obs WHERE precipitations_jour = 0))
  GROUP BY kind, station_id, isl HAVING count(*) >= CASE kind WHEN 'heat' THEN 3 ELSE 11 END) e
LEFT JOIN (
  SELECT station_code AS station_id, 'rain' AS alert_type, issued_at AS alert_at FROM notif_norm
  WHERE severity_index IN ('Jaune', 'Orange', 'Rouge')
  UNION ALL
  SELECT st_id, 'heat', received_at FROM hourly_readings
  WHERE reading_ts IS NOT NULL AND NOT isnan(temp_c) AND temp_c > 40 AND temp_c <= 60) a
ON a.station_id = e.station_id AND a.alert_at::DATE BETWEEN e.start_date - 7 AND e.end_date
GROUP BY e.kind, e.station_id, e.start_date, e.end_date
