SELECT station_id, code_station, nom_station, ville, zone_geo, altitude, capteur_type, latitude,
       longitude, date_installation, actif, updated_at, n_versions FROM cur
