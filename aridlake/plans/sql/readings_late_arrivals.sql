SELECT * FROM (
  SELECT st_id, reading_ts::DATE AS reading_date,
    count(*) FILTER (WHERE epoch(received_at) - epoch(reading_ts) > 86400) AS n_late,
    count(*) AS n_rows,
    max(epoch(received_at) - epoch(reading_ts)) / 3600.0 AS max_delay_hours,
    count(*) FILTER (WHERE received_at < reading_ts) AS n_early
  FROM hourly_readings WHERE reading_ts IS NOT NULL GROUP BY ALL)
WHERE n_late > 0
