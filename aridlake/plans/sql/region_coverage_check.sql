SELECT zone_geo, count(*) AS n_stations FROM cur
WHERE zone_geo IS NOT NULL AND zone_geo NOT IN (SELECT zone_geo FROM zone_regions)
GROUP BY zone_geo
