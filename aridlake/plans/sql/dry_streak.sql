SELECT station_id, obs_date, jours_sans_pluie FROM kpi
