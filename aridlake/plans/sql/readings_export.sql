SELECT strftime(obs_date, '%Y-%m-%d 00:00:00') AS timestamp, station_id AS st_id,
  temperature_max::DOUBLE AS temp_c, humidite_moyenne::DOUBLE AS hum_pct, wind_speed_max::DOUBLE AS wind_speed
FROM facts
