SELECT zone_geo, annee::INTEGER AS annee, saison, count(*) AS station_days,
  avg(temperature_max::DOUBLE) AS temp_max_mean, avg(idhc_30j::DOUBLE) AS idhc_mean,
  sum(precipitations_jour)::DECIMAL(14,2) AS rain_total,
  count(*) FILTER (WHERE precipitations_jour > 0) AS rainy_days,
  count(*) FILTER (WHERE categorie_risque = 'Critique') AS critical_days
FROM dash GROUP BY zone_geo, annee, saison
