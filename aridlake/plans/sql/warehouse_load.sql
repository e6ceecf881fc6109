SELECT 'dim_temps' AS table_name, (SELECT d1 - d0 + 1 FROM span)::BIGINT AS row_count, 0::BIGINT AS quarantined
UNION ALL SELECT 'dim_station', (SELECT count(*) FROM sdim), (SELECT count(*) FROM cur WHERE zone_geo IS NULL)
UNION ALL SELECT 'dim_region', (SELECT count(*) FROM zone_regions), 0
UNION ALL SELECT 'dim_alerte', 5, 0
UNION ALL SELECT 'fait_releves_climatiques', (SELECT count(*) FROM facts),
  (SELECT count(*) FROM daily_observations) - (SELECT count(*) FROM facts)
UNION ALL SELECT 'mv_dashboard_kpis', (SELECT count(*) FROM dash),
  (SELECT count(*) FROM facts) - (SELECT count(*) FROM dash)
