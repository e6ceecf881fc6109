SELECT station_id, obs_date,
  CASE WHEN temperature_max IS NOT NULL THEN least(greatest(temperature_max::DECIMAL(7,2), -5), 45)::DECIMAL(5,2) END AS temperature_max,
  CASE WHEN raw_h IS NOT NULL THEN (greatest(raw_h, 0) / 100.0)::DECIMAL(8,2) END AS idhc_30j,
  coalesce(temperature_max < -5 OR temperature_max > 45, false) OR coalesce(raw_h < 0, false) AS clamped
FROM (SELECT o.station_id, o.obs_date, o.temperature_max, CASE WHEN i.n_days > 0 THEN i.s_h END AS raw_h
      FROM obs o JOIN idhc i USING (station_id, obs_date))
