SELECT 'dim_temps' AS metric, ((SELECT d1 - d0 + 1 FROM span))::DECIMAL(20,1) AS value
UNION ALL SELECT 'dim_station', (SELECT count(*) FROM sdim)::DECIMAL(20,1)
UNION ALL SELECT 'dim_region', (SELECT count(*) FROM zone_regions)::DECIMAL(20,1)
UNION ALL SELECT 'dim_alerte', 5::DECIMAL(20,1)
UNION ALL SELECT 'fait_releves_climatiques', (SELECT count(*) FROM facts)::DECIMAL(20,1)
UNION ALL SELECT 'mv_dashboard_kpis', (SELECT count(*) FROM dash)::DECIMAL(20,1)
UNION ALL SELECT 'score_moyen', (SELECT CASE WHEN count(score_risque) > 0 THEN
    (sign(sum(round(score_risque * 100)::BIGINT)) * ((abs(sum(round(score_risque * 100)::BIGINT)) * 2 + 10 * count(score_risque)) // (20 * count(score_risque))) / 10.0)::DECIMAL(20,1) END FROM facts)
UNION ALL SELECT 'alertes_temperature', (SELECT count(*) FILTER (WHERE flag_alerte_temperature) FROM facts)::DECIMAL(20,1)
