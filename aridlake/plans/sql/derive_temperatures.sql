SELECT station_id, obs_date,
  coalesce(temperature_moy::DECIMAL(7,2), temperature_max::DECIMAL(7,2) - 3)::DECIMAL(5,2) AS temperature_moy,
  coalesce(temperature_min::DECIMAL(7,2), temperature_max::DECIMAL(7,2) - 8)::DECIMAL(5,2) AS temperature_min,
  temperature_moy IS NULL AND temperature_max IS NOT NULL AS derived_moy,
  temperature_min IS NULL AND temperature_max IS NOT NULL AS derived_min
FROM obs
