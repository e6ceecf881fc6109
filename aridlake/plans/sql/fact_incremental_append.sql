WITH stored AS (
  SELECT DISTINCT station_id, obs_date FROM daily_observations
  WHERE station_id IN (SELECT station_id FROM known) AND obs_date IS NOT NULL
    AND submitted_at <= (SELECT max(submitted_at) FROM daily_observations) - INTERVAL 30 DAY)
SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY f.obs_date, f.station_id) AS id_releve,
  f.station_id, f.obs_date, f.idhc_30j, f.jours_sans_pluie, f.score_risque
FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.station_id = f.station_id AND s.obs_date = f.obs_date)
