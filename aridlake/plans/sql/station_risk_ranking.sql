SELECT zone_geo, rnk::INTEGER AS rank, nom_station,
  ((sum_h * 2 + cnt) // (2 * cnt) / 100.0)::DECIMAL(7,2) AS mean_score, n_days
FROM (
  SELECT *, row_number() OVER (PARTITION BY zone_geo ORDER BY sum_h::DOUBLE / cnt DESC, nom_station) AS rnk
  FROM (SELECT zone_geo, nom_station, sum(round(score_risque * 100)::BIGINT) AS sum_h,
               count(score_risque) AS cnt, count(*) AS n_days
        FROM prio
        WHERE date_complete BETWEEN (SELECT d1 FROM span) - INTERVAL 29 DAY AND (SELECT d1 FROM span)
        GROUP BY zone_geo, nom_station HAVING count(score_risque) > 0))
WHERE rnk <= 10
