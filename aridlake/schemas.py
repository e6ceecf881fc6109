"""Explicit schemas of the raw feeds and of the warehouse tables.

Feeds are always read with these schemas, never inferred, so a file with a
drifted layout fails loudly instead of silently producing NULL columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_DATE, _TSN, _B = T.DateType(), T.TimestampNTZType(), T.BooleanType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw feeds, as the load jobs receive them.
STATION_REGISTRY = _struct(
    ("station_id", _L), ("code_station", _S), ("nom_station", _S), ("ville", _S),
    ("zone_geo", _S), ("altitude", _I), ("capteur_type", _S), ("latitude", _D),
    ("longitude", _D), ("date_installation", _DATE), ("actif", _B), ("updated_at", _TSN))

HOURLY_READINGS = _struct(
    ("st_id", _L), ("reading_ts", _TSN), ("temp_c", _D), ("hum_pct", _D),
    ("wind_speed", _D), ("received_at", _TSN), ("source_file", _S))

RAIN_NOTIFICATIONS = _struct(
    ("station_code", _L), ("notif_date", _DATE), ("precip_mm", _D), ("type_precip", _S),
    ("severity_index", _S), ("alert_msg", _S), ("issued_at", _TSN))

DAILY_OBSERVATIONS = _struct(
    ("station_id", _L), ("obs_date", _DATE), ("temperature_max", _D),
    ("temperature_min", _D), ("temperature_moy", _D), ("humidite_moyenne", _D),
    ("precipitations_jour", _D), ("wind_speed_max", _D), ("radiation_solaire", _D),
    ("et0_mm", _D), ("qualite_donnee", _S), ("source_donnee", _S), ("submitted_at", _TSN))

ZONE_REGIONS = _struct(
    ("id_region", _I), ("zone_geo", _S), ("region_admin", _S), ("superficie_ha", _D),
    ("population", _I), ("principal_culture", _S), ("risque_secheresse", _S))

FEEDS = {
    "station_registry": STATION_REGISTRY,
    "hourly_readings": HOURLY_READINGS,
    "rain_notifications": RAIN_NOTIFICATIONS,
    "daily_observations": DAILY_OBSERVATIONS,
    "zone_regions": ZONE_REGIONS,
}

# Measure columns of a station-day in table order; ties between submissions
# of the same station-day are broken on them in this order.
OBSERVATION_MEASURES = [
    "temperature_max", "temperature_min", "temperature_moy", "humidite_moyenne",
    "precipitations_jour", "wind_speed_max", "radiation_solaire", "et0_mm",
]

# Declared decimal types of the fact's measures.
FACT_DECIMALS = {
    "temperature_max": T.DecimalType(5, 2),
    "temperature_min": T.DecimalType(5, 2),
    "temperature_moy": T.DecimalType(5, 2),
    "humidite_moyenne": T.DecimalType(5, 2),
    "precipitations_jour": T.DecimalType(6, 2),
    "wind_speed_max": T.DecimalType(6, 2),
    "radiation_solaire": T.DecimalType(7, 2),
}

# Column order of the warehouse tables.
CALENDAR_COLUMNS = ["id_temps", "date_complete", "annee", "mois", "jour", "trimestre",
                    "semaine_annee", "jour_semaine", "est_weekend", "saison"]

STATION_COLUMNS = ["id_station", "code_station", "nom_station", "ville", "zone_geo",
                   "altitude", "capteur_type", "latitude", "longitude",
                   "date_installation", "actif"]

REGION_COLUMNS = ["id_region", "zone_geo", "region_admin", "superficie_ha", "population",
                  "principal_culture", "risque_secheresse"]

ALERT_COLUMNS = ["id_alerte", "type_precip", "severity_index", "niveau_urgence",
                 "code_couleur", "description"]

FACT_COLUMNS = ["id_releve", "id_temps", "station_id", "id_alerte", "id_region", "obs_date",
                "temperature_max", "temperature_min", "temperature_moy", "humidite_moyenne",
                "precipitations_jour", "wind_speed_max", "radiation_solaire", "idhc_30j",
                "flag_alerte_temperature", "jours_sans_pluie", "score_risque",
                "niveau_stress_hydrique", "qualite_donnee", "source_donnee"]

DASHBOARD_COLUMNS = ["date_complete", "annee", "mois", "saison", "nom_station", "ville",
                     "zone_geo", "region_admin", "temperature_max", "temperature_moy",
                     "humidite_moyenne", "precipitations_jour", "idhc_30j", "categorie_idhc",
                     "statut_temperature", "statut_secheresse", "severity_index",
                     "code_couleur", "score_risque", "categorie_risque",
                     "niveau_stress_hydrique", "qualite_donnee"]

PRIORITY_COLUMNS = ["nom_station", "ville", "zone_geo", "date_complete", "temperature_max",
                    "idhc_30j", "jours_sans_pluie", "score_risque", "severity_index",
                    "code_couleur", "priorite"]

# The warehouse tables that are exchanged as CSV files, dimensions first.
_SM = T.ShortType()
STAR_TABLES = {
    "dim_temps": _struct(
        ("id_temps", _I), ("date_complete", _DATE), ("annee", _SM), ("mois", _SM), ("jour", _SM), ("trimestre", _SM),
        ("semaine_annee", _SM), ("jour_semaine", _S), ("est_weekend", _B), ("saison", _S)),
    "dim_region": _struct(
        ("id_region", _I), ("zone_geo", _S), ("region_admin", _S), ("superficie_ha", T.DecimalType(12, 2)),
        ("population", _I), ("principal_culture", _S), ("risque_secheresse", _S)),
    "dim_station": _struct(
        ("id_station", _L), ("code_station", _S), ("nom_station", _S), ("ville", _S), ("zone_geo", _S), ("altitude", _I),
        ("capteur_type", _S), ("latitude", T.DecimalType(9, 6)), ("longitude", T.DecimalType(9, 6)),
        ("date_installation", _DATE), ("actif", _B)),
    "fait_releves_climatiques": _struct(
        ("id_releve", _L), ("id_temps", _I), ("station_id", _L), ("id_alerte", _I), ("id_region", _I), ("obs_date", _DATE),
        *FACT_DECIMALS.items(), ("idhc_30j", T.DecimalType(8, 2)), ("flag_alerte_temperature", _B),
        ("jours_sans_pluie", _I), ("score_risque", T.DecimalType(5, 2)), ("niveau_stress_hydrique", _S),
        ("qualite_donnee", _S), ("source_donnee", _S)),
}
