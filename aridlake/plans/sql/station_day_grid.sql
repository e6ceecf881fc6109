SELECT g.d AS date_complete, c.station_id, (o.station_id IS NOT NULL) AS has_observation
FROM (SELECT unnest(generate_series((SELECT d0 FROM span), (SELECT d1 FROM span), INTERVAL 1 DAY))::DATE AS d) g
CROSS JOIN cur c
LEFT JOIN obs o ON o.station_id = c.station_id AND o.obs_date = g.d
