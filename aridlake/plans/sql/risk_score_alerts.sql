SELECT k.station_id, k.obs_date,
  CASE WHEN k.temperature_max IS NOT NULL AND k.idhc_h IS NOT NULL THEN
  (((4 * least(greatest(2 * k.idhc_h, 0), 30000) + 9 * least(greatest(5 * (k.t_h - 2000), 0), 10000)
     + 30000 * coalesce(a.niveau_urgence::BIGINT, 0) + 150) // 300) / 10.0)::DECIMAL(5,2) END AS score_alertes
FROM kpi_k k LEFT JOIN sdalert a ON a.station_code = k.station_id AND a.notif_date = k.obs_date
