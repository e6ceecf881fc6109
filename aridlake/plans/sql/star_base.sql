-- Shared definitions of the star schema over the raw feeds, in DuckDB SQL.
-- Each query file continues this WITH list and ends with its own SELECT.
zone_canon AS (
  SELECT zone_geo AS canon,
         regexp_replace(strip_accents(lower(trim(zone_geo))), '[\s\-]+', '-', 'g') AS zkey
  FROM zone_regions
),
reg_versions AS (
  SELECT station_id, count(DISTINCT updated_at)::INTEGER AS n_versions
  FROM station_registry WHERE station_id IS NOT NULL GROUP BY station_id
),
reg_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY station_id ORDER BY updated_at DESC) AS rn
    FROM station_registry r WHERE station_id IS NOT NULL) WHERE rn = 1
),
cur AS (
  SELECT l.station_id,
         replace(upper(trim(l.code_station)), '-', '_') AS code_station,
         trim(l.nom_station) AS nom_station,
         trim(l.ville) AS ville,
         CASE WHEN l.zone_geo IS NULL THEN NULL
              ELSE coalesce(z.canon, regexp_replace(strip_accents(lower(trim(l.zone_geo))), '[\s\-]+', '-', 'g')) END AS zone_geo,
         CASE WHEN l.altitude BETWEEN -100 AND 5000 THEN l.altitude END AS altitude,
         CASE lower(trim(l.capteur_type)) WHEN 'digital' THEN 'Digital' WHEN 'analogique' THEN 'Analogique' END AS capteur_type,
         CASE WHEN l.latitude BETWEEN 21 AND 36 AND l.longitude BETWEEN -17 AND -1 THEN l.latitude END AS latitude,
         CASE WHEN l.latitude BETWEEN 21 AND 36 AND l.longitude BETWEEN -17 AND -1 THEN l.longitude END AS longitude,
         l.date_installation, l.actif, l.updated_at, v.n_versions
  FROM reg_latest l
  JOIN reg_versions v USING (station_id)
  LEFT JOIN zone_canon z
    ON z.zkey = regexp_replace(strip_accents(lower(trim(l.zone_geo))), '[\s\-]+', '-', 'g')
),
known AS (SELECT DISTINCT station_id FROM station_registry WHERE station_id IS NOT NULL),
sdim AS (
  SELECT station_id AS id_station,
         'STN_' || upper(substr(strip_accents(zone_geo), 1, 3)) || '_' ||
           CASE WHEN n < 1000 THEN lpad(n::VARCHAR, 3, '0') ELSE n::VARCHAR END AS code_station,
         'Station ' || zone_geo || ' ' || n::VARCHAR AS nom_station,
         ville, zone_geo, altitude, capteur_type,
         round(latitude::DECIMAL(18,10), 4)::DECIMAL(9,6) AS latitude,
         round(longitude::DECIMAL(18,10), 4)::DECIMAL(9,6) AS longitude,
         date_installation, actif
  FROM (SELECT *, row_number() OVER (PARTITION BY zone_geo ORDER BY station_id) AS n
        FROM cur WHERE zone_geo IS NOT NULL)
),
obs_nan AS (
  SELECT station_id, obs_date,
    CASE WHEN isnan(temperature_max) THEN NULL ELSE temperature_max END AS temperature_max,
    CASE WHEN isnan(temperature_min) THEN NULL ELSE temperature_min END AS temperature_min,
    CASE WHEN isnan(temperature_moy) THEN NULL ELSE temperature_moy END AS temperature_moy,
    CASE WHEN isnan(humidite_moyenne) THEN NULL ELSE humidite_moyenne END AS humidite_moyenne,
    CASE WHEN isnan(precipitations_jour) THEN NULL ELSE precipitations_jour END AS precipitations_jour,
    CASE WHEN isnan(wind_speed_max) THEN NULL ELSE wind_speed_max END AS wind_speed_max,
    CASE WHEN isnan(radiation_solaire) THEN NULL ELSE radiation_solaire END AS radiation_solaire,
    CASE WHEN isnan(et0_mm) THEN NULL ELSE et0_mm END AS et0_mm,
    qualite_donnee, source_donnee, submitted_at
  FROM daily_observations
  WHERE station_id IN (SELECT station_id FROM known) AND obs_date IS NOT NULL
),
obs_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *,
      row_number() OVER (PARTITION BY station_id, obs_date ORDER BY submitted_at DESC,
        temperature_max DESC NULLS LAST, temperature_min DESC NULLS LAST, temperature_moy DESC NULLS LAST,
        humidite_moyenne DESC NULLS LAST, precipitations_jour DESC NULLS LAST, wind_speed_max DESC NULLS LAST,
        radiation_solaire DESC NULLS LAST, et0_mm DESC NULLS LAST, qualite_donnee DESC NULLS LAST,
        source_donnee DESC NULLS LAST) AS rn,
      count(*) OVER (PARTITION BY station_id, obs_date) AS n_submissions
    FROM obs_nan) WHERE rn = 1
),
obs_ranged AS (
  SELECT station_id, obs_date,
    CASE WHEN temperature_max BETWEEN -50 AND 60 THEN temperature_max END AS tmax,
    CASE WHEN temperature_min BETWEEN -50 AND 60 THEN temperature_min END AS tmin,
    CASE WHEN temperature_moy BETWEEN -50 AND 60 THEN temperature_moy END AS tmoy,
    CASE WHEN humidite_moyenne BETWEEN 0 AND 100 THEN humidite_moyenne END AS humidite_moyenne,
    CASE WHEN precipitations_jour >= 0 THEN precipitations_jour END AS precipitations_jour,
    CASE WHEN wind_speed_max >= 0 THEN wind_speed_max END AS wind_speed_max,
    CASE WHEN radiation_solaire >= 0 THEN radiation_solaire END AS radiation_solaire,
    CASE WHEN et0_mm >= 0 THEN et0_mm END AS et0_mm,
    CASE lower(trim(qualite_donnee)) WHEN 'excellente' THEN 'Excellente' WHEN 'bonne' THEN 'Bonne'
      WHEN 'moyenne' THEN 'Moyenne' WHEN 'faible' THEN 'Faible' END AS qualite_donnee,
    source_donnee, submitted_at, n_submissions
  FROM obs_kept
),
obs AS (
  SELECT station_id, obs_date,
    CASE WHEN broken THEN NULL ELSE tmax END AS temperature_max,
    CASE WHEN broken THEN NULL ELSE tmin END AS temperature_min,
    CASE WHEN broken THEN NULL ELSE tmoy END AS temperature_moy,
    humidite_moyenne, precipitations_jour, wind_speed_max, radiation_solaire, et0_mm,
    qualite_donnee, source_donnee, submitted_at, n_submissions
  FROM (SELECT *, coalesce(tmin > tmoy, false) OR coalesce(tmoy > tmax, false)
                  OR coalesce(tmin > tmax, false) AS broken FROM obs_ranged)
),
notif_norm AS (
  SELECT station_code, notif_date,
    CASE WHEN precip_mm >= 0 THEN precip_mm END AS precip_mm,
    CASE strip_accents(lower(trim(type_precip))) WHEN 'pluie' THEN 'Pluie' WHEN 'aucune' THEN 'Aucune'
      WHEN 'grele' THEN 'Grêle' WHEN 'neige' THEN 'Neige' END AS type_precip,
    CASE replace(strip_accents(lower(trim(severity_index))), '.', '') WHEN 'ras' THEN 'RAS'
      WHEN 'jaune' THEN 'Jaune' WHEN 'orange' THEN 'Orange' WHEN 'rouge' THEN 'Rouge' END AS severity_index,
    alert_msg, issued_at
  FROM rain_notifications
  WHERE notif_date IS NOT NULL AND station_code IN (SELECT station_id FROM known)
),
notif AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *,
      row_number() OVER (PARTITION BY station_code, notif_date ORDER BY issued_at DESC,
        precip_mm DESC NULLS LAST, severity_index DESC NULLS LAST, type_precip DESC NULLS LAST,
        alert_msg DESC NULLS LAST) AS rn,
      count(*) OVER (PARTITION BY station_code, notif_date) AS n_notifications
    FROM notif_norm) WHERE rn = 1
),
alert_seed AS (
  SELECT * FROM (VALUES (1, 'Aucune', 'RAS', 0, 'GREEN'), (2, 'Pluie', 'Jaune', 1, 'YELLOW'),
    (3, 'Grêle', 'Orange', 2, 'ORANGE'), (4, 'Pluie', 'Rouge', 3, 'RED'), (5, 'Neige', 'Orange', 2, 'ORANGE'))
    AS t(id_alerte, type_precip, severity_index, niveau_urgence, code_couleur)
),
sda AS (
  SELECT n.station_code, n.notif_date,
    coalesce(e.id_alerte, (SELECT min(a.id_alerte) FROM alert_seed a WHERE a.severity_index = n.severity_index)) AS id_alerte,
    n.severity_index
  FROM notif n
  LEFT JOIN alert_seed e ON e.type_precip = n.type_precip AND e.severity_index = n.severity_index
  WHERE n.severity_index IS NOT NULL
),
sdalert AS (
  SELECT s.station_code, s.notif_date, s.id_alerte, s.severity_index,
         a.niveau_urgence::SMALLINT AS niveau_urgence, a.code_couleur
  FROM sda s JOIN alert_seed a USING (id_alerte)
),
obs_w AS (
  SELECT *,
    (obs_date - DATE '1970-01-01') AS dn,
    CASE WHEN et0_mm IS NOT NULL AND precipitations_jour IS NOT NULL
         THEN round(et0_mm * 100)::BIGINT - round(precipitations_jour * 100)::BIGINT END AS def_h
  FROM obs
),
idhc AS (
  SELECT station_id, obs_date,
    sum(def_h) OVER w AS s_h, count(def_h) OVER w AS n_days
  FROM obs_w
  WINDOW w AS (PARTITION BY station_id ORDER BY dn RANGE BETWEEN 29 PRECEDING AND CURRENT ROW)
),
dry_isl AS (
  SELECT station_id, obs_date, dn,
    dn - row_number() OVER (PARTITION BY station_id ORDER BY dn) AS isl
  FROM obs_w WHERE precipitations_jour = 0
),
dry AS (
  SELECT station_id, obs_date, (dn - min(dn) OVER (PARTITION BY station_id, isl) + 1)::INTEGER AS streak
  FROM dry_isl
),
kpi AS (
  SELECT o.*,
    CASE WHEN i.n_days > 0 THEN greatest(i.s_h, 0) END AS idhc_h,
    i.n_days,
    CASE WHEN o.precipitations_jour IS NULL THEN NULL WHEN o.precipitations_jour > 0 THEN 0
         ELSE d.streak END AS jours_sans_pluie
  FROM obs_w o JOIN idhc i USING (station_id, obs_date)
  LEFT JOIN dry d USING (station_id, obs_date)
),
kpi_k AS (
  SELECT *,
    round(temperature_max * 100)::BIGINT AS t_h,
    CASE WHEN temperature_max IS NOT NULL AND idhc_h IS NOT NULL AND jours_sans_pluie IS NOT NULL THEN
      12 * least(greatest(5 * (round(temperature_max * 100)::BIGINT - 2000), 0), 10000)
      + 4 * least(greatest(2 * idhc_h, 0), 30000)
      + 200 * least(greatest(10 * jours_sans_pluie::BIGINT, 0), 300) END AS k
  FROM kpi
),
span AS (SELECT min(obs_date) AS d0, max(obs_date) AS d1 FROM daily_observations),
facts AS (
  SELECT
    row_number() OVER (ORDER BY k.obs_date, k.station_id)::BIGINT AS id_releve,
    ((k.obs_date - (SELECT d0 FROM span)) + 1)::INTEGER AS id_temps,
    k.station_id, a.id_alerte,
    coalesce(zr.id_region, 1)::INTEGER AS id_region,
    k.obs_date,
    k.temperature_max::DECIMAL(5,2) AS temperature_max,
    k.temperature_min::DECIMAL(5,2) AS temperature_min,
    k.temperature_moy::DECIMAL(5,2) AS temperature_moy,
    k.humidite_moyenne::DECIMAL(5,2) AS humidite_moyenne,
    k.precipitations_jour::DECIMAL(6,2) AS precipitations_jour,
    k.wind_speed_max::DECIMAL(6,2) AS wind_speed_max,
    k.radiation_solaire::DECIMAL(7,2) AS radiation_solaire,
    (k.idhc_h / 100.0)::DECIMAL(8,2) AS idhc_30j,
    k.temperature_max > 35 AS flag_alerte_temperature,
    k.jours_sans_pluie,
    (((k.k + 150) // 300) / 10.0)::DECIMAL(5,2) AS score_risque,
    CASE WHEN k.k > 225000 THEN 'Critique' WHEN k.k > 150000 THEN 'Élevé'
         WHEN k.k > 75000 THEN 'Modéré' WHEN k.k IS NOT NULL THEN 'Normal' END AS niveau_stress_hydrique,
    k.qualite_donnee, k.source_donnee
  FROM kpi_k k
  LEFT JOIN cur c ON c.station_id = k.station_id
  LEFT JOIN zone_regions zr ON zr.zone_geo = c.zone_geo
  LEFT JOIN sdalert a ON a.station_code = k.station_id AND a.notif_date = k.obs_date
),
fs AS (
  SELECT f.*, s.nom_station, s.ville, s.zone_geo
  FROM facts f JOIN sdim s ON s.id_station = f.station_id
),
prio AS (
  SELECT fs.nom_station, fs.ville, fs.zone_geo, fs.obs_date AS date_complete, fs.temperature_max,
    fs.idhc_30j, fs.jours_sans_pluie, fs.score_risque, a.severity_index, a.code_couleur,
    CASE WHEN coalesce(fs.temperature_max > 40, false) OR coalesce(fs.idhc_30j > 100, false)
              OR coalesce(fs.score_risque > 75, false) THEN 'URGENT' ELSE 'SURVEILLANCE' END AS priorite
  FROM fs LEFT JOIN alert_seed a USING (id_alerte)
),
dash AS (
  SELECT fs.obs_date AS date_complete, year(fs.obs_date)::SMALLINT AS annee,
    month(fs.obs_date)::SMALLINT AS mois,
    CASE WHEN month(fs.obs_date) IN (12, 1, 2) THEN 'Hiver' WHEN month(fs.obs_date) IN (3, 4, 5) THEN 'Printemps'
         WHEN month(fs.obs_date) IN (6, 7, 8) THEN 'Eté' ELSE 'Automne' END AS saison,
    fs.nom_station, fs.ville, fs.zone_geo, zr.region_admin, fs.temperature_max, fs.temperature_moy,
    fs.humidite_moyenne, fs.precipitations_jour, fs.idhc_30j,
    CASE WHEN fs.idhc_30j < 50 THEN 'Normal' WHEN fs.idhc_30j BETWEEN 50 AND 100 THEN 'Modéré' ELSE 'Critique' END AS categorie_idhc,
    CASE WHEN fs.temperature_max > 45 THEN 'Extrême' WHEN fs.temperature_max > 40 THEN 'Alerte' ELSE 'Normal' END AS statut_temperature,
    CASE WHEN fs.jours_sans_pluie > 20 THEN 'Sécheresse sévère' WHEN fs.jours_sans_pluie > 10 THEN 'Sécheresse modérée' ELSE 'Normal' END AS statut_secheresse,
    a.severity_index, a.code_couleur, fs.score_risque,
    CASE WHEN fs.score_risque < 25 THEN 'Faible' WHEN fs.score_risque < 50 THEN 'Modéré'
         WHEN fs.score_risque < 75 THEN 'Élevé' ELSE 'Critique' END AS categorie_risque,
    fs.niveau_stress_hydrique, fs.qualite_donnee
  FROM fs JOIN zone_regions zr ON zr.id_region = fs.id_region
  LEFT JOIN alert_seed a USING (id_alerte)
)
