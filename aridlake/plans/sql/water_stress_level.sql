SELECT station_id, obs_date, niveau_stress_hydrique FROM facts
