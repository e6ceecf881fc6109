SELECT 'dim_temps' AS table_name,
  'id_temps,date_complete,annee,mois,jour,trimestre,semaine_annee,jour_semaine,est_weekend,saison' AS header,
  (SELECT d1 - d0 + 1 FROM span)::BIGINT AS row_count
UNION ALL SELECT 'dim_station',
  'id_station,code_station,nom_station,ville,zone_geo,altitude,capteur_type,latitude,longitude,date_installation,actif',
  (SELECT count(*) FROM sdim)
UNION ALL SELECT 'dim_region',
  'id_region,zone_geo,region_admin,superficie_ha,population,principal_culture,risque_secheresse',
  (SELECT count(*) FROM zone_regions)
UNION ALL SELECT 'fait_releves_climatiques',
  'id_releve,id_temps,station_id,id_alerte,id_region,obs_date,temperature_max,temperature_min,temperature_moy,humidite_moyenne,precipitations_jour,wind_speed_max,radiation_solaire,idhc_30j,flag_alerte_temperature,jours_sans_pluie,score_risque,niveau_stress_hydrique,qualite_donnee,source_donnee',
  (SELECT count(*) FROM facts)
