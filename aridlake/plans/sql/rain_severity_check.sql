SELECT station_code, notif_date, precip_mm, severity_index, expected_severity, expected_type FROM (
  SELECT *, CASE WHEN precip_mm > 50 THEN 'Rouge' WHEN precip_mm > 30 THEN 'Orange'
                 WHEN precip_mm > 15 THEN 'Jaune' ELSE 'RAS' END AS expected_severity,
            CASE WHEN precip_mm > 0 THEN 'Pluie' ELSE 'Aucune' END AS expected_type
  FROM notif WHERE precip_mm IS NOT NULL)
WHERE severity_index IS NULL OR severity_index <> expected_severity
