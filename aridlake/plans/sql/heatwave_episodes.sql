SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INTEGER AS n_days,
  max(temperature_max)::DECIMAL(5,2) AS peak_temp, count(*) FILTER (WHERE temperature_max > 45)::INTEGER AS alert_days
FROM (SELECT *, (obs_date - DATE '1970-01-01') - row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS isl
      FROM obs WHERE temperature_max > 40)
GROUP BY station_id, isl HAVING count(*) >= 3
