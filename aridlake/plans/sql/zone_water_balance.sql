SELECT c.zone_geo, year(o.obs_date)::INTEGER AS annee, month(o.obs_date)::INTEGER AS mois,
  count(*) AS station_days,
  (sum(round(o.et0_mm * 100)::BIGINT) / 100.0)::DECIMAL(14,2) AS et0_total,
  (sum(round(o.precipitations_jour * 100)::BIGINT) / 100.0)::DECIMAL(14,2) AS rain_total,
  (sum(CASE WHEN o.et0_mm IS NOT NULL AND o.precipitations_jour IS NOT NULL
            THEN round(o.et0_mm * 100)::BIGINT - round(o.precipitations_jour * 100)::BIGINT END) / 100.0)::DECIMAL(14,2) AS balance,
  count(*) FILTER (WHERE o.et0_mm IS NOT NULL AND o.precipitations_jour IS NOT NULL) AS balance_days
FROM obs o LEFT JOIN cur c USING (station_id)
GROUP BY ALL
