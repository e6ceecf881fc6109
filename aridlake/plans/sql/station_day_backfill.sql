WITH rollup_days AS (
SELECT st_id, reading_ts::DATE AS reading_date, max(temp_c) AS temp_max, min(temp_c) AS temp_min,
  avg(temp_c) AS temp_mean, avg(hum_pct) AS hum_mean, max(wind_speed) AS wind_max,
  count(*) AS n_readings, count(temp_c) AS n_temp
FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY st_id, reading_ts ORDER BY received_at DESC,
      temp_c DESC NULLS LAST, hum_pct DESC NULLS LAST, wind_speed DESC NULLS LAST) AS rn
  FROM (SELECT st_id, reading_ts,
          CASE WHEN NOT isnan(temp_c) AND temp_c BETWEEN -50 AND 60 THEN temp_c END AS temp_c,
          CASE WHEN NOT isnan(hum_pct) AND hum_pct BETWEEN 0 AND 100 THEN hum_pct END AS hum_pct,
          CASE WHEN NOT isnan(wind_speed) AND wind_speed >= 0 THEN wind_speed END AS wind_speed,
          received_at
        FROM hourly_readings
        WHERE reading_ts IS NOT NULL AND st_id IN (SELECT station_id FROM known))) WHERE rn = 1)
GROUP BY st_id, reading_ts::DATE
),
filled AS (
  SELECT coalesce(o.station_id, r.st_id) AS station_id, coalesce(o.obs_date, r.reading_date) AS obs_date,
    o.station_id IS NOT NULL AS submitted,
    coalesce(o.temperature_max, o.temperature_min, o.temperature_moy) IS NULL AS none,
    CASE WHEN none THEN r.temp_max ELSE o.temperature_max END AS temperature_max,
    CASE WHEN none THEN r.temp_min ELSE o.temperature_min END AS temperature_min,
    CASE WHEN none THEN r.temp_mean ELSE o.temperature_moy END AS temperature_moy,
    coalesce(o.humidite_moyenne, r.hum_mean) AS humidite_moyenne,
    coalesce(o.precipitations_jour, n.precip_mm) AS precipitations_jour,
    coalesce(o.wind_speed_max, r.wind_max) AS wind_speed_max
  FROM obs o FULL JOIN rollup_days r ON o.station_id = r.st_id AND o.obs_date = r.reading_date
  LEFT JOIN notif n ON n.station_code = coalesce(o.station_id, r.st_id) AND n.notif_date = coalesce(o.obs_date, r.reading_date)),
dry_runs AS (
  SELECT station_id, obs_date,
    row_number() OVER (PARTITION BY station_id, run ORDER BY obs_date) AS n
  FROM (SELECT station_id, obs_date, obs_date - row_number() OVER (PARTITION BY station_id ORDER BY obs_date)::INTEGER AS run
        FROM filled WHERE precipitations_jour = 0))
SELECT station_id, obs_date, submitted, temperature_max, temperature_min, temperature_moy, humidite_moyenne,
  precipitations_jour, wind_speed_max,
  CASE WHEN precipitations_jour > 0 THEN 0 ELSE n END::INTEGER AS jours_sans_pluie
FROM filled LEFT JOIN dry_runs USING (station_id, obs_date)
