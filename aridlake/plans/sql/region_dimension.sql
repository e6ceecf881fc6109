SELECT id_region, zone_geo, region_admin, superficie_ha::DECIMAL(12,2) AS superficie_ha, population,
       principal_culture, risque_secheresse
FROM (SELECT *, count(*) OVER (PARTITION BY id_region) AS n1, count(*) OVER (PARTITION BY zone_geo) AS n2
      FROM zone_regions)
WHERE n1 = 1 AND n2 = 1 AND superficie_ha > 0 AND risque_secheresse IN ('Faible', 'Moyen', 'Élevé')
  AND id_region IS NOT NULL AND zone_geo IS NOT NULL
