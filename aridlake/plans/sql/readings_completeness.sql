SELECT st_id, reading_date, count(DISTINCT hour(reading_ts))::INTEGER AS n_hours,
  (24 - count(DISTINCT hour(reading_ts)))::INTEGER AS missing_hours, count(*) AS n_readings
FROM (SELECT DISTINCT st_id, reading_ts, reading_ts::DATE AS reading_date FROM hourly_readings
      WHERE reading_ts IS NOT NULL AND st_id IN (SELECT station_id FROM known))
GROUP BY st_id, reading_date
