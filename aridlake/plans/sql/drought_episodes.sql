SELECT e.station_id, c.zone_geo, e.start_date, e.end_date, e.n_days, e.n_days > 20 AS severe, e.et0_total
FROM (SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INTEGER AS n_days,
        sum(et0_mm::DECIMAL(10,2))::DECIMAL(8,2) AS et0_total
      FROM (SELECT *, (obs_date - DATE '1970-01-01') - row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS isl
            FROM obs WHERE precipitations_jour = 0)
      GROUP BY station_id, isl HAVING count(*) > 10) e
LEFT JOIN cur c USING (station_id)
