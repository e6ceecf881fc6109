SELECT * FROM (
  SELECT nom_station, ville, zone_geo, max(temperature_max) AS record_chaleur,
    count(*) FILTER (WHERE temperature_max > 40) AS jours_alerte,
    count(*) FILTER (WHERE temperature_max > 45) AS jours_extreme,
    CASE WHEN count(temperature_max) > 0 THEN
      (sign(sum(round(temperature_max * 100)::BIGINT)) * ((abs(sum(round(temperature_max * 100)::BIGINT)) * 2 + 10 * count(temperature_max)) // (20 * count(temperature_max))) / 10.0)::DECIMAL(5,1) END AS moyenne
  FROM fs GROUP BY nom_station, ville, zone_geo)
WHERE record_chaleur > 40
