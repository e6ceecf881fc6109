SELECT g.station_id, c.zone_geo, g.gap_start, g.gap_end, g.n_missing_days
FROM (SELECT station_id, prev + 1 AS gap_start, obs_date - 1 AS gap_end,
        (obs_date - prev - 1)::INTEGER AS n_missing_days
      FROM (SELECT station_id, obs_date, lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) AS prev
            FROM obs)
      WHERE obs_date - prev > 1) g
LEFT JOIN cur c USING (station_id)
