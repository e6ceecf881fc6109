SELECT station_id, obs_date, CASE WHEN n_days > 0 THEN (greatest(s_h, 0) / 100.0)::DECIMAL(8,2) END AS idhc_30j,
       n_days::INTEGER AS n_days
FROM idhc
