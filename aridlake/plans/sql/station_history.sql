WITH versions AS (
  SELECT DISTINCT ON (station_id, updated_at) r.station_id, r.updated_at,
    {code_station: replace(upper(trim(code_station)), '-', '_'), nom_station: trim(nom_station), ville: trim(ville),
     zone_geo: CASE WHEN r.zone_geo IS NOT NULL THEN
       coalesce(z.canon, regexp_replace(strip_accents(lower(trim(r.zone_geo))), '[\s\-]+', '-', 'g')) END,
     altitude: CASE WHEN altitude BETWEEN -100 AND 5000 THEN altitude END,
     capteur_type: CASE lower(trim(capteur_type)) WHEN 'digital' THEN 'Digital' WHEN 'analogique' THEN 'Analogique' END,
     latitude: CASE WHEN latitude BETWEEN 21 AND 36 AND longitude BETWEEN -17 AND -1 THEN latitude END,
     longitude: CASE WHEN latitude BETWEEN 21 AND 36 AND longitude BETWEEN -17 AND -1 THEN longitude END,
     date_installation: date_installation, actif: actif} AS a
  FROM station_registry r LEFT JOIN zone_canon z
    ON z.zkey = regexp_replace(strip_accents(lower(trim(r.zone_geo))), '[\s\-]+', '-', 'g')
  WHERE station_id IS NOT NULL),
opened AS (
  SELECT * FROM versions
  WINDOW w AS (PARTITION BY station_id ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1 OR a::VARCHAR IS DISTINCT FROM lag(a::VARCHAR) OVER w)
SELECT station_id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current,
  a.code_station, a.nom_station, a.ville, a.zone_geo, a.altitude, a.capteur_type, a.latitude, a.longitude,
  a.date_installation, a.actif
FROM opened WINDOW w AS (PARTITION BY station_id ORDER BY updated_at)
