-- The stored fact is the fact built from submissions up to the cutoff (the last
-- submission minus 30 days); the merge emits new and changed station-days.
WITH cut AS (SELECT max(submitted_at) - INTERVAL 30 DAY AS cutoff FROM daily_observations),
obs_nan_before AS (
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
  WHERE submitted_at <= (SELECT cutoff FROM cut)
    AND station_id IN (SELECT station_id FROM known) AND obs_date IS NOT NULL
),
obs_kept_before AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *,
      row_number() OVER (PARTITION BY station_id, obs_date ORDER BY submitted_at DESC,
        temperature_max DESC NULLS LAST, temperature_min DESC NULLS LAST, temperature_moy DESC NULLS LAST,
        humidite_moyenne DESC NULLS LAST, precipitations_jour DESC NULLS LAST, wind_speed_max DESC NULLS LAST,
        radiation_solaire DESC NULLS LAST, et0_mm DESC NULLS LAST, qualite_donnee DESC NULLS LAST,
        source_donnee DESC NULLS LAST) AS rn,
      count(*) OVER (PARTITION BY station_id, obs_date) AS n_submissions
    FROM obs_nan_before) WHERE rn = 1
),
obs_ranged_before AS (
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
  FROM obs_kept_before
),
obs_before AS (
  SELECT station_id, obs_date,
    CASE WHEN broken THEN NULL ELSE tmax END AS temperature_max,
    CASE WHEN broken THEN NULL ELSE tmin END AS temperature_min,
    CASE WHEN broken THEN NULL ELSE tmoy END AS temperature_moy,
    humidite_moyenne, precipitations_jour, wind_speed_max, radiation_solaire, et0_mm,
    qualite_donnee, source_donnee, submitted_at, n_submissions
  FROM (SELECT *, coalesce(tmin > tmoy, false) OR coalesce(tmoy > tmax, false)
                  OR coalesce(tmin > tmax, false) AS broken FROM obs_ranged_before)
),
obs_w_before AS (
  SELECT *,
    (obs_date - DATE '1970-01-01') AS dn,
    CASE WHEN et0_mm IS NOT NULL AND precipitations_jour IS NOT NULL
         THEN round(et0_mm * 100)::BIGINT - round(precipitations_jour * 100)::BIGINT END AS def_h
  FROM obs_before
),
idhc_before AS (
  SELECT station_id, obs_date,
    sum(def_h) OVER w AS s_h, count(def_h) OVER w AS n_days
  FROM obs_w_before
  WINDOW w AS (PARTITION BY station_id ORDER BY dn RANGE BETWEEN 29 PRECEDING AND CURRENT ROW)
),
dry_isl_before AS (
  SELECT station_id, obs_date, dn,
    dn - row_number() OVER (PARTITION BY station_id ORDER BY dn) AS isl
  FROM obs_w_before WHERE precipitations_jour = 0
),
dry_before AS (
  SELECT station_id, obs_date, (dn - min(dn) OVER (PARTITION BY station_id, isl) + 1)::INTEGER AS streak
  FROM dry_isl_before
),
kpi_before AS (
  SELECT o.*,
    CASE WHEN i.n_days > 0 THEN greatest(i.s_h, 0) END AS idhc_h,
    i.n_days,
    CASE WHEN o.precipitations_jour IS NULL THEN NULL WHEN o.precipitations_jour > 0 THEN 0
         ELSE d.streak END AS jours_sans_pluie
  FROM obs_w_before o JOIN idhc_before i USING (station_id, obs_date)
  LEFT JOIN dry_before d USING (station_id, obs_date)
),
kpi_k_before AS (
  SELECT *,
    round(temperature_max * 100)::BIGINT AS t_h,
    CASE WHEN temperature_max IS NOT NULL AND idhc_h IS NOT NULL AND jours_sans_pluie IS NOT NULL THEN
      12 * least(greatest(5 * (round(temperature_max * 100)::BIGINT - 2000), 0), 10000)
      + 4 * least(greatest(2 * idhc_h, 0), 30000)
      + 200 * least(greatest(10 * jours_sans_pluie::BIGINT, 0), 300) END AS k
  FROM kpi_before
),
facts_before AS (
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
  FROM kpi_k_before k
  LEFT JOIN cur c ON c.station_id = k.station_id
  LEFT JOIN zone_regions zr ON zr.zone_geo = c.zone_geo
  LEFT JOIN sdalert a ON a.station_code = k.station_id AND a.notif_date = k.obs_date
)
SELECT n.station_id, n.obs_date,
  CASE WHEN b.station_id IS NULL THEN 'insert' ELSE 'update' END AS op,
  n.temperature_max, n.precipitations_jour, n.idhc_30j, n.jours_sans_pluie, n.score_risque
FROM facts n LEFT JOIN facts_before b USING (station_id, obs_date)
WHERE b.station_id IS NULL OR NOT (
      n.id_alerte IS NOT DISTINCT FROM b.id_alerte
      AND n.id_region IS NOT DISTINCT FROM b.id_region
      AND n.temperature_max IS NOT DISTINCT FROM b.temperature_max
      AND n.temperature_min IS NOT DISTINCT FROM b.temperature_min
      AND n.temperature_moy IS NOT DISTINCT FROM b.temperature_moy
      AND n.humidite_moyenne IS NOT DISTINCT FROM b.humidite_moyenne
      AND n.precipitations_jour IS NOT DISTINCT FROM b.precipitations_jour
      AND n.wind_speed_max IS NOT DISTINCT FROM b.wind_speed_max
      AND n.radiation_solaire IS NOT DISTINCT FROM b.radiation_solaire
      AND n.idhc_30j IS NOT DISTINCT FROM b.idhc_30j
      AND n.flag_alerte_temperature IS NOT DISTINCT FROM b.flag_alerte_temperature
      AND n.jours_sans_pluie IS NOT DISTINCT FROM b.jours_sans_pluie
      AND n.score_risque IS NOT DISTINCT FROM b.score_risque
      AND n.niveau_stress_hydrique IS NOT DISTINCT FROM b.niveau_stress_hydrique
      AND n.qualite_donnee IS NOT DISTINCT FROM b.qualite_donnee
      AND n.source_donnee IS NOT DISTINCT FROM b.source_donnee)
