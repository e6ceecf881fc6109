SELECT zone_geo,
  CASE WHEN count(idhc_30j) > 0 THEN
    (sign(sum(round(idhc_30j * 100)::BIGINT)) * ((abs(sum(round(idhc_30j * 100)::BIGINT)) * 2 + 10 * count(idhc_30j)) // (20 * count(idhc_30j))) / 10.0)::DECIMAL(8,1) END AS idhc_moyen,
  count(*) FILTER (WHERE idhc_30j < 50) AS normal,
  count(*) FILTER (WHERE idhc_30j BETWEEN 50 AND 100) AS modere,
  count(*) FILTER (WHERE idhc_30j > 100) AS critique,
  count(*) AS total_stations
FROM fs WHERE obs_date >= (SELECT d1 FROM span) - INTERVAL 30 DAY
GROUP BY zone_geo
