SELECT o.station_id, o.obs_date,
  coalesce(o.temperature_max::DECIMAL(5,2), m.mt) AS temperature_max,
  coalesce(o.humidite_moyenne::DECIMAL(5,2), m.mh) AS humidite_moyenne,
  o.temperature_max IS NULL AND m.mt IS NOT NULL AS imputed_temp,
  o.humidite_moyenne IS NULL AND m.mh IS NOT NULL AS imputed_hum
FROM (SELECT obs.*, c.zone_geo,
        CASE WHEN month(obs_date) IN (12, 1, 2) THEN 'Hiver' WHEN month(obs_date) IN (3, 4, 5) THEN 'Printemps'
             WHEN month(obs_date) IN (6, 7, 8) THEN 'Eté' ELSE 'Automne' END AS saison
      FROM obs LEFT JOIN cur c USING (station_id)) o
LEFT JOIN (
  SELECT zone_geo, saison,
    CASE WHEN count(temperature_max) > 0 THEN (sign(sum(round(temperature_max * 100)::BIGINT)) * ((abs(sum(round(temperature_max * 100)::BIGINT)) * 2 + 10 * count(temperature_max)) // (20 * count(temperature_max))) / 10.0)::DECIMAL(5,2) END AS mt,
    CASE WHEN count(humidite_moyenne) > 0 THEN (sign(sum(round(humidite_moyenne * 100)::BIGINT)) * ((abs(sum(round(humidite_moyenne * 100)::BIGINT)) * 2 + 10 * count(humidite_moyenne)) // (20 * count(humidite_moyenne))) / 10.0)::DECIMAL(5,2) END AS mh
  FROM (SELECT obs.*, c.zone_geo,
          CASE WHEN month(obs_date) IN (12, 1, 2) THEN 'Hiver' WHEN month(obs_date) IN (3, 4, 5) THEN 'Printemps'
               WHEN month(obs_date) IN (6, 7, 8) THEN 'Eté' ELSE 'Automne' END AS saison
        FROM obs LEFT JOIN cur c USING (station_id))
  WHERE zone_geo IS NOT NULL GROUP BY zone_geo, saison) m
ON m.zone_geo = o.zone_geo AND m.saison = o.saison
