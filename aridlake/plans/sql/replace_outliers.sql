SELECT station_id, obs_date, temperature_max AS temperature_max_raw,
  CASE WHEN outlier THEN
    CASE WHEN n > 0 THEN (sign(s) * ((abs(s) * 2 + 10 * n) // (20 * n)) / 10.0)::DECIMAL(5,2) END
  ELSE temperature_max::DECIMAL(5,2) END AS temperature_max,
  outlier AS replaced
FROM (
  SELECT k.*, coalesce(NOT (temperature_max BETWEEN -50 AND 60), false) AS outlier,
    (SELECT sum(round(p.temperature_max * 100)::BIGINT) FROM obs_kept p WHERE p.station_id = k.station_id
       AND p.obs_date BETWEEN k.obs_date - 7 AND k.obs_date - 1 AND p.temperature_max BETWEEN -50 AND 60) AS s,
    (SELECT count(*) FROM obs_kept p WHERE p.station_id = k.station_id
       AND p.obs_date BETWEEN k.obs_date - 7 AND k.obs_date - 1 AND p.temperature_max BETWEEN -50 AND 60) AS n
  FROM obs_kept k)
