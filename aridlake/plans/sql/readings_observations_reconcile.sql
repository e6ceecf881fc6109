SELECT o.station_id, o.obs_date, r.temp_max AS temp_max_feed, o.temperature_max AS temp_max_obs,
  r.temp_max - o.temperature_max AS diff, abs(r.temp_max - o.temperature_max) > 3 AS mismatch
FROM obs o JOIN (
  SELECT st_id, reading_ts::DATE AS d, max(temp_c) AS temp_max FROM (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY st_id, reading_ts ORDER BY received_at DESC,
        temp_c DESC NULLS LAST, hum_pct DESC NULLS LAST, wind_speed DESC NULLS LAST) AS rn
      FROM (SELECT st_id, reading_ts, received_at,
              CASE WHEN NOT isnan(temp_c) AND temp_c BETWEEN -50 AND 60 THEN temp_c END AS temp_c,
              CASE WHEN NOT isnan(hum_pct) AND hum_pct BETWEEN 0 AND 100 THEN hum_pct END AS hum_pct,
              CASE WHEN NOT isnan(wind_speed) AND wind_speed >= 0 THEN wind_speed END AS wind_speed
            FROM hourly_readings WHERE reading_ts IS NOT NULL AND st_id IN (SELECT station_id FROM known)))
    WHERE rn = 1) GROUP BY ALL) r
ON r.st_id = o.station_id AND r.d = o.obs_date
