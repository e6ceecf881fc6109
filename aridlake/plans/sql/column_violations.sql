SELECT station_id, column_name, rule, length FROM (
  SELECT station_id, 'code_station' AS column_name, 'not_null' AS rule, NULL::INTEGER AS length FROM reg_latest WHERE code_station IS NULL
  UNION ALL SELECT station_id, 'code_station', 'max_length', length(code_station)::INTEGER FROM reg_latest WHERE length(code_station) > 20
  UNION ALL SELECT station_id, 'nom_station', 'not_null', NULL FROM reg_latest WHERE nom_station IS NULL
  UNION ALL SELECT station_id, 'nom_station', 'max_length', length(nom_station)::INTEGER FROM reg_latest WHERE length(nom_station) > 100
  UNION ALL SELECT station_id, 'ville', 'not_null', NULL FROM reg_latest WHERE ville IS NULL
  UNION ALL SELECT station_id, 'ville', 'max_length', length(ville)::INTEGER FROM reg_latest WHERE length(ville) > 50
  UNION ALL SELECT station_id, 'zone_geo', 'not_null', NULL FROM reg_latest WHERE zone_geo IS NULL
  UNION ALL SELECT station_id, 'zone_geo', 'max_length', length(zone_geo)::INTEGER FROM reg_latest WHERE length(zone_geo) > 50
  UNION ALL SELECT station_id, 'capteur_type', 'not_null', NULL FROM reg_latest WHERE capteur_type IS NULL
  UNION ALL SELECT station_id, 'capteur_type', 'max_length', length(capteur_type)::INTEGER FROM reg_latest WHERE length(capteur_type) > 20)
