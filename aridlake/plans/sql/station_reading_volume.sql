SELECT h.st_id, h.n_rows, h.n_rows / (SELECT count(*) FROM hourly_readings) AS share, h.n_keys,
  h.n_rows - d.n_distinct AS n_resent, h.first_ts, h.last_ts
FROM (SELECT st_id, count(*) AS n_rows, count(DISTINCT reading_ts) AS n_keys,
        min(reading_ts) AS first_ts, max(reading_ts) AS last_ts FROM hourly_readings GROUP BY st_id) h
JOIN (SELECT st_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM hourly_readings) GROUP BY st_id) d
  USING (st_id)
