WITH RECURSIVE readings AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY st_id, reading_ts ORDER BY received_at DESC,
        temp_c DESC NULLS LAST, hum_pct DESC NULLS LAST, wind_speed DESC NULLS LAST) AS rn
    FROM (SELECT st_id, reading_ts, received_at,
            CASE WHEN NOT isnan(temp_c) AND temp_c BETWEEN -50 AND 60 THEN temp_c END AS temp_c,
            CASE WHEN NOT isnan(hum_pct) AND hum_pct BETWEEN 0 AND 100 THEN hum_pct END AS hum_pct,
            CASE WHEN NOT isnan(wind_speed) AND wind_speed >= 0 THEN wind_speed END AS wind_speed
          FROM hourly_readings
          WHERE reading_ts IS NOT NULL AND st_id IN (SELECT station_id FROM known))) WHERE rn = 1),
hot AS (
  SELECT row_number() OVER (ORDER BY r.reading_ts::DATE, st_id) AS id, st_id, r.reading_ts::DATE AS day, max(temp_c) AS peak,
    any_value(c.latitude) AS latitude, any_value(c.longitude) AS longitude, any_value(c.zone_geo) AS zone_geo
  FROM readings r JOIN cur c ON c.station_id = r.st_id
  WHERE temp_c > 40 AND c.latitude IS NOT NULL GROUP BY st_id, r.reading_ts::DATE),
links AS (
  SELECT a.id, b.id AS other FROM hot a JOIN hot b ON abs(a.day - b.day) <= 1 AND 2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) <= 100),
reached AS (
  SELECT id, id AS first FROM hot
  UNION
  SELECT l.other, r.first FROM reached r JOIN links l ON l.id = r.id AND l.other > r.first),
events AS (SELECT id, min(first) AS event FROM reached GROUP BY id)
SELECT min(day) AS start_date, arg_min(st_id, id) AS first_station_id, max(day) AS end_date, count(DISTINCT st_id) AS n_stations,
  count(DISTINCT zone_geo) AS n_zones, count(*) AS n_station_days, max(peak) AS peak_temp
FROM hot JOIN events USING (id) GROUP BY event
