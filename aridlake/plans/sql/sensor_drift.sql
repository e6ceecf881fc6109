WITH readings AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY st_id, reading_ts ORDER BY received_at DESC,
        temp_c DESC NULLS LAST, hum_pct DESC NULLS LAST, wind_speed DESC NULLS LAST) AS rn
    FROM (SELECT st_id, reading_ts, received_at,
            CASE WHEN NOT isnan(temp_c) AND temp_c BETWEEN -50 AND 60 THEN temp_c END AS temp_c,
            CASE WHEN NOT isnan(hum_pct) AND hum_pct BETWEEN 0 AND 100 THEN hum_pct END AS hum_pct,
            CASE WHEN NOT isnan(wind_speed) AND wind_speed >= 0 THEN wind_speed END AS wind_speed
          FROM hourly_readings
          WHERE reading_ts IS NOT NULL AND st_id IN (SELECT station_id FROM known))) WHERE rn = 1),
hours AS (
  SELECT st_id, date_trunc('hour', reading_ts) AS hour, avg(temp_c) AS temp
  FROM readings WHERE temp_c IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT a.station_id, b.station_id AS other, row_number() OVER (PARTITION BY a.station_id ORDER BY
    2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))), b.station_id) AS r
  FROM cur a JOIN cur b ON a.station_id <> b.station_id AND a.latitude IS NOT NULL AND b.latitude IS NOT NULL),
apart AS (
  SELECT n.station_id, n.other, h.hour::DATE AS day, h.temp - o.temp AS d
  FROM ranked n JOIN hours h ON h.st_id = n.station_id JOIN hours o ON o.st_id = n.other AND o.hour = h.hour WHERE n.r <= 5),
offsets AS (
  SELECT station_id, day, median(x) AS x
  FROM (SELECT *, d - avg(d) OVER (PARTITION BY station_id, other) AS x FROM apart) GROUP BY ALL),
splits AS (
  SELECT b.station_id, b.day, count(*) AS n, count(*) FILTER (WHERE a.day < b.day) AS n1,
    avg(a.x) FILTER (WHERE a.day < b.day) AS m1, avg(a.x) FILTER (WHERE a.day >= b.day) AS m2,
    coalesce(var_pop(a.x) FILTER (WHERE a.day < b.day) * n1, 0) + var_pop(a.x) FILTER (WHERE a.day >= b.day) * (n - n1) AS cost
  FROM offsets a JOIN offsets b USING (station_id) GROUP BY b.station_id, b.day)
SELECT station_id, n::INTEGER AS n_days, day AS shift_date, m2 - m1 AS shift
FROM splits WHERE n1 >= 30 AND n - n1 >= 30
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(cost, 9), day) = 1
