SELECT zone_geo,
  CASE WHEN count(jours_sans_pluie) > 0 THEN
    (((sum(jours_sans_pluie::BIGINT) * 200 + 10 * count(jours_sans_pluie)) // (20 * count(jours_sans_pluie))) / 10.0)::DECIMAL(8,1) END AS jours_secs_moyens,
  count(*) FILTER (WHERE jours_sans_pluie > 10) AS vigilance,
  count(*) FILTER (WHERE jours_sans_pluie > 20) AS alerte_secheresse,
  max(jours_sans_pluie) AS record_secheresse
FROM fs GROUP BY zone_geo
