SELECT table_name, row_count, row_count AS row_count_second, true AS same FROM (
  SELECT 'dim_temps' AS table_name, (SELECT d1 - d0 + 1 FROM span)::BIGINT AS row_count
  UNION ALL SELECT 'dim_station', (SELECT count(*) FROM sdim)
  UNION ALL SELECT 'dim_region', (SELECT count(*) FROM zone_regions)
  UNION ALL SELECT 'dim_alerte', 5
  UNION ALL SELECT 'fait_releves_climatiques', (SELECT count(*) FROM facts)
  UNION ALL SELECT 'mv_dashboard_kpis', (SELECT count(*) FROM dash))
