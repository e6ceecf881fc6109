SELECT id_station, code_station, nom_station, zone_geo FROM sdim
