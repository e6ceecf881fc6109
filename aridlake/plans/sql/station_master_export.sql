SELECT id_station AS ID_Station, nom_station AS Nom_Station, ville AS Ville, altitude AS Altitude,
  zone_geo AS Zone_Geo, capteur_type AS Capteur_Type
FROM sdim
