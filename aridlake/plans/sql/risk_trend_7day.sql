SELECT station_id, obs_date, s7 AS score_7d, n7::INTEGER AS n_7d, s7 - p7 AS change_7d
FROM (
  SELECT station_id, obs_date,
    avg(score_risque::DOUBLE) OVER (PARTITION BY station_id ORDER BY dn RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
    count(score_risque) OVER (PARTITION BY station_id ORDER BY dn RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
    avg(score_risque::DOUBLE) OVER (PARTITION BY station_id ORDER BY dn RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING) AS p7
  FROM (SELECT *, obs_date - DATE '1970-01-01' AS dn FROM facts))
