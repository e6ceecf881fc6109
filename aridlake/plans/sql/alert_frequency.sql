SELECT zone_geo, annee, mois, severity_index, n_days,
  n_days / sum(n_days) OVER (PARTITION BY zone_geo, annee, mois) AS share
FROM (SELECT c.zone_geo, year(f.obs_date)::INTEGER AS annee, month(f.obs_date)::INTEGER AS mois,
        a.severity_index, count(*) AS n_days
      FROM facts f LEFT JOIN cur c USING (station_id) LEFT JOIN alert_seed a USING (id_alerte)
      GROUP BY ALL)
