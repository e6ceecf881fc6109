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
