SELECT 'KPI 1 - IDHC' AS indicateur, count(*) AS stations,
  CASE WHEN count(idhc_30j) > 0 THEN (sign(sum(round(idhc_30j * 100)::BIGINT)) * ((abs(sum(round(idhc_30j * 100)::BIGINT)) * 2 + 10 * count(idhc_30j)) // (20 * count(idhc_30j))) / 10.0)::DECIMAL(8,1) END AS moyenne,
  count(*) FILTER (WHERE idhc_30j > 100) AS critiques FROM facts
UNION ALL
SELECT 'KPI 2 - Température', count(*),
  CASE WHEN count(temperature_max) > 0 THEN (sign(sum(round(temperature_max * 100)::BIGINT)) * ((abs(sum(round(temperature_max * 100)::BIGINT)) * 2 + 10 * count(temperature_max)) // (20 * count(temperature_max))) / 10.0)::DECIMAL(8,1) END,
  count(*) FILTER (WHERE temperature_max > 40) FROM facts
UNION ALL
SELECT 'KPI 5 - Score Risque', count(*),
  CASE WHEN count(score_risque) > 0 THEN (sign(sum(round(score_risque * 100)::BIGINT)) * ((abs(sum(round(score_risque * 100)::BIGINT)) * 2 + 10 * count(score_risque)) // (20 * count(score_risque))) / 10.0)::DECIMAL(8,1) END,
  count(*) FILTER (WHERE score_risque > 75) FROM facts
