SELECT station_id, obs_date,
  CASE WHEN temperature_max IS NOT NULL AND idhc_h IS NOT NULL AND jours_sans_pluie IS NOT NULL THEN
  ((( 12 * least(greatest(5 * (t_h - 2000), 0), 10000) + 12 * least(idhc_h, 10000)
      + 600 * least(5 * jours_sans_pluie::BIGINT, 100) + 150) // 300) / 10.0)::DECIMAL(5,2) END AS score_linear
FROM kpi_k
