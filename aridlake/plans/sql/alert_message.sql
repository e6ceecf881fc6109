SELECT station_code, notif_date,
  'Alerte ' || CASE WHEN precip_mm > 50 THEN 'Rouge' WHEN precip_mm > 30 THEN 'Orange'
                    WHEN precip_mm > 15 THEN 'Jaune' ELSE 'RAS' END || ': ' ||
  CASE WHEN precip_mm = 0 THEN '0' ELSE round(precip_mm::DECIMAL(18,4), 1)::DECIMAL(18,1)::VARCHAR END
  || 'mm de pluie' AS alert_msg
FROM notif WHERE precip_mm IS NOT NULL
