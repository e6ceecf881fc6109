SELECT o.station_id, o.obs_date, ((o.obs_date - (SELECT d0 FROM span)) + 1)::INTEGER AS id_temps,
  s.id_station, coalesce(zr.id_region, 1)::INTEGER AS id_region
FROM obs o LEFT JOIN cur c USING (station_id) LEFT JOIN zone_regions zr ON zr.zone_geo = c.zone_geo
LEFT JOIN sdim s ON s.id_station = o.station_id
