SELECT CASE WHEN grouping(zone_geo) = 1 THEN 'total' WHEN grouping(annee) = 1 THEN 'zone' ELSE 'month' END AS level,
  zone_geo, annee, mois, count(*) AS station_days, max(temperature_max) AS temp_max_record,
  CASE WHEN count(idhc_30j) > 0 THEN (sign(sum(round(idhc_30j * 100)::BIGINT)) * ((abs(sum(round(idhc_30j * 100)::BIGINT)) * 2 + 10 * count(idhc_30j)) // (20 * count(idhc_30j))) / 10.0)::DECIMAL(8,1) END AS idhc_mean,
  count(*) FILTER (WHERE jours_sans_pluie > 20) AS drought_days,
  count(*) FILTER (WHERE priorite = 'URGENT') AS urgent_days
FROM (SELECT *, year(date_complete)::INTEGER AS annee, month(date_complete)::INTEGER AS mois FROM prio)
GROUP BY GROUPING SETS ((zone_geo, annee, mois), (zone_geo), ())
