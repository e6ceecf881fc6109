"""Ingest of the raw feeds: validate, clean, quarantine and de-duplicate.

Every de-duplication is one hash-partitioned aggregation on the natural key
that keeps the winning row as the maximum of a struct whose leading field is
the version stamp; the remaining fields break ties in a fixed order, with
NULL lowest. Partial aggregation runs before the shuffle, so re-sends and
revisions are collapsed map-side. Keys always include the time stamp or date,
so a station that floods the feed is spread over many keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aridlake.functions import numeric as N
from aridlake.functions import text as X
from aridlake.operators.joins import lookup_join
from aridlake.schemas import OBSERVATION_MEASURES


@dataclass
class Ingested:
    """Clean rows and the rows set aside, with a ``reason`` column."""

    clean: DataFrame
    quarantine: DataFrame


def _known_stations(registry: DataFrame) -> DataFrame:
    return registry.select(F.col("station_id").alias("_sid")).where("_sid is not null").distinct()


def _flag_known(df: DataFrame, id_col: str, registry: DataFrame) -> DataFrame:
    """Add ``_known``: whether ``id_col`` names a registry station."""
    known = _known_stations(registry).withColumn("_known", F.lit(True))
    out = lookup_join(df, known, df[id_col] == known["_sid"], "left")
    return out.drop("_sid").withColumn("_known", F.coalesce("_known", F.lit(False)))


def _winner(order: list[Column], payload: list[str]) -> Column:
    """Struct whose max is the winning row: ``order`` fields first, then payload."""
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    return F.max(F.struct(*fields))


# --------------------------------------------------------------------------- stations

def current_station_versions(registry: DataFrame) -> DataFrame:
    """Latest version of every station, values as exported (untrimmed).

    Rows tied on (station_id, updated_at) are identical, so the maximum of
    the version struct picks one deterministically. ``n_versions`` counts
    distinct version stamps.
    """
    cols = [c for c in registry.columns if c not in ("station_id", "updated_at")]
    agg = (registry.where(F.col("station_id").isNotNull())
           .groupBy("station_id")
           .agg(_winner([F.col("updated_at")], cols).alias("_w"),
                F.countDistinct("updated_at").cast("int").alias("n_versions")))
    return agg.select("station_id", *[F.col(f"_w.{c}").alias(c) for c in cols],
                      F.col("_w._o0").alias("updated_at"), "n_versions")


def normalise_zone(df: DataFrame, zones: DataFrame, col: str = "zone_geo") -> DataFrame:
    """Replace ``col`` with the canonical zone name.

    Matching ignores case, accents and space versus hyphen. A match takes the
    zone list's spelling; anything else becomes its lower-case, accent-free,
    hyphenated key; NULL stays NULL.
    """
    canon = zones.select(X.zone_key(F.col("zone_geo")).alias("_zkey"),
                         F.col("zone_geo").alias("_zcanon")).dropDuplicates(["_zkey"])
    keyed = df.withColumn("_zkey", X.zone_key(F.col(col)))
    out = lookup_join(keyed, canon, "_zkey", "left")
    return (out.withColumn(col, F.when(F.col(col).isNull(), F.lit(None).cast("string"))
                           .otherwise(F.coalesce("_zcanon", "_zkey")))
            .drop("_zkey", "_zcanon"))


STATION_ATTRIBUTES = ["code_station", "nom_station", "ville", "zone_geo", "altitude", "capteur_type", "latitude",
                      "longitude", "date_installation", "actif"]


def station_registry_upsert(registry: DataFrame, zones: DataFrame) -> DataFrame:
    """Current station table: one cleaned row per station, latest version winning."""
    return clean_stations(current_station_versions(registry), zones)


def clean_stations(versions: DataFrame, zones: DataFrame) -> DataFrame:
    """Attributes of station versions trimmed, matched to their lists and held to their ranges."""
    lat, lon = F.col("latitude"), F.col("longitude")
    coords_ok = lat.between(21, 36) & lon.between(-17, -1)
    others = [c for c in versions.columns if c not in STATION_ATTRIBUTES]
    clean = versions.select(
        *others,
        F.regexp_replace(F.upper(F.trim("code_station")), "-", "_").alias("code_station"),
        F.trim("nom_station").alias("nom_station"),
        F.trim("ville").alias("ville"),
        F.trim("zone_geo").alias("zone_geo"),
        F.when(F.col("altitude").between(-100, 5000), F.col("altitude")).alias("altitude"),
        X.normalise_sensor(F.col("capteur_type")).alias("capteur_type"),
        F.when(coords_ok, lat).alias("latitude"),
        F.when(coords_ok, lon).alias("longitude"),
        "date_installation", "actif")
    return normalise_zone(clean, zones).select("station_id", *STATION_ATTRIBUTES, *others[1:])


# --------------------------------------------------------------------------- readings

def clean_readings(readings: DataFrame) -> DataFrame:
    """NaN to NULL; out-of-range temperature, humidity and negative wind to NULL."""
    return readings.select(
        "st_id", "reading_ts",
        N.in_range_or_null(N.nan_to_null(F.col("temp_c")), -50, 60).alias("temp_c"),
        N.in_range_or_null(N.nan_to_null(F.col("hum_pct")), 0, 100).alias("hum_pct"),
        N.in_range_or_null(N.nan_to_null(F.col("wind_speed")), 0, None).alias("wind_speed"),
        "received_at", "source_file")


def usable_readings(readings: DataFrame, registry: DataFrame) -> Ingested:
    """Every version of the readings that ``readings_ingest`` chooses from, and the rows set aside."""
    flagged = _flag_known(clean_readings(readings), "st_id", registry)
    reason = (F.when(F.col("reading_ts").isNull(), F.lit("null_reading_ts"))
              .when(~F.col("_known"), F.lit("unknown_station")))
    flagged = flagged.withColumn("reason", reason)
    quarantine = flagged.where(F.col("reason").isNotNull()).drop("_known")
    good = flagged.where(F.col("reading_ts").isNotNull() & F.col("_known"))
    return Ingested(good.drop("_known", "reason"), quarantine)


def readings_ingest(readings: DataFrame, registry: DataFrame,
                    with_source: bool = True) -> Ingested:
    """One reading per (st_id, reading_ts): latest ``received_at`` wins.

    Ties keep the row largest on (temp_c, hum_pct, wind_speed) after
    cleaning, NULL lowest, so the result does not depend on file order.
    Rows without a time stamp or with an unknown station are quarantined.
    ``with_source=False`` drops ``source_file`` (which rides inside the
    winner struct, out of reach of column pruning) for jobs that only need
    the measures, so the file name is neither scanned nor shuffled.
    """
    usable = usable_readings(readings, registry)
    return Ingested(latest_readings(usable.clean, with_source), usable.quarantine)


def latest_readings(usable: DataFrame, with_source: bool = True, together: tuple[str, ...] = ()) -> DataFrame:
    """The version of every usable reading that ``readings_ingest`` keeps.

    ``together`` names further columns, which follow from (st_id, reading_ts) and come
    along. Rows that already lie together by these are not shuffled again.
    """
    payload = ["source_file"] if with_source else []
    agg = (usable.groupBy(*together, "st_id", "reading_ts")
           .agg(_winner([F.col("received_at"), F.col("temp_c"), F.col("hum_pct"),
                         F.col("wind_speed")], payload).alias("_w")))
    cols = [F.col("_w._o1").alias("temp_c"), F.col("_w._o2").alias("hum_pct"),
            F.col("_w._o3").alias("wind_speed"), F.col("_w._o0").alias("received_at")]
    if with_source:
        cols.append(F.col("_w.source_file").alias("source_file"))
    return agg.select("st_id", "reading_ts", *cols, *together)


def reading_keys(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """The distinct (st_id, reading_ts) keys of usable readings: the ingested rows'
    keys, found with a hash aggregate and without carrying any values."""
    known = _flag_known(readings.select("st_id", "reading_ts"), "st_id", registry)
    return (known.where(F.col("reading_ts").isNotNull() & F.col("_known"))
            .select("st_id", "reading_ts").distinct())


# --------------------------------------------------------------------------- notifications

def normalise_notifications(notifications: DataFrame) -> DataFrame:
    """Canonical type and severity labels; negative rain becomes NULL."""
    return notifications.select(
        "station_code", "notif_date",
        F.when(F.col("precip_mm") >= 0, F.col("precip_mm")).alias("precip_mm"),
        X.normalise_precip_type(F.col("type_precip")).alias("type_precip"),
        X.normalise_severity(F.col("severity_index")).alias("severity_index"),
        "alert_msg", "issued_at")


def notifications_ingest(notifications: DataFrame, registry: DataFrame) -> Ingested:
    """One notification per (station_code, notif_date): latest ``issued_at`` wins.

    Ties keep the largest precip_mm, then severity, type and message by code
    point, NULL lowest. ``n_notifications`` counts every input row of the key.
    """
    flagged = _flag_known(normalise_notifications(notifications), "station_code", registry)
    reason = (F.when(F.col("notif_date").isNull(), F.lit("null_notif_date"))
              .when(~F.col("_known"), F.lit("unknown_station")))
    flagged = flagged.withColumn("reason", reason)
    quarantine = flagged.where(F.col("reason").isNotNull()).drop("_known")
    good = flagged.where(F.col("notif_date").isNotNull() & F.col("_known"))
    agg = (good.groupBy("station_code", "notif_date")
           .agg(_winner([F.col("issued_at"), F.col("precip_mm"), F.col("severity_index"),
                         F.col("type_precip"), F.col("alert_msg")], []).alias("_w"),
                F.count(F.lit(1)).alias("n_notifications")))
    clean = agg.select("station_code", "notif_date",
                       F.col("_w._o1").alias("precip_mm"), F.col("_w._o3").alias("type_precip"),
                       F.col("_w._o2").alias("severity_index"),
                       F.col("_w._o4").alias("alert_msg"),
                       F.col("_w._o0").alias("issued_at"), "n_notifications")
    return Ingested(clean, quarantine)


# --------------------------------------------------------------------------- observations

def observations_kept(observations: DataFrame, registry: DataFrame) -> Ingested:
    """The winning submission of every known station-day, before range cleaning.

    NaN is already read as NULL. Latest ``submitted_at`` wins; ties keep the
    row largest on the measures in table order, NULL lowest.
    """
    obs = observations.select(
        "station_id", "obs_date",
        *[N.nan_to_null(F.col(c)).alias(c) for c in OBSERVATION_MEASURES],
        "qualite_donnee", "source_donnee", "submitted_at")
    flagged = _flag_known(obs, "station_id", registry)
    reason = (F.when(F.col("station_id").isNull() | F.col("obs_date").isNull(),
                     F.lit("null_key"))
              .when(~F.col("_known"), F.lit("unknown_station")))
    flagged = flagged.withColumn("reason", reason)
    quarantine = flagged.where(F.col("reason").isNotNull()).drop("_known")
    good = flagged.where(F.col("station_id").isNotNull() & F.col("obs_date").isNotNull()
                         & F.col("_known"))
    order = [F.col("submitted_at")] + [F.col(c) for c in OBSERVATION_MEASURES]
    agg = (good.groupBy("station_id", "obs_date")
           .agg(_winner(order, ["qualite_donnee", "source_donnee"]).alias("_w"),
                F.count(F.lit(1)).alias("n_submissions")))
    kept = agg.select(
        "station_id", "obs_date",
        *[F.col(f"_w._o{i + 1}").alias(c) for i, c in enumerate(OBSERVATION_MEASURES)],
        F.col("_w.qualite_donnee").alias("qualite_donnee"),
        F.col("_w.source_donnee").alias("source_donnee"),
        F.col("_w._o0").alias("submitted_at"), "n_submissions")
    return Ingested(kept, quarantine)


def clean_observation_values(kept: DataFrame) -> DataFrame:
    """Range cleaning of a kept station-day.

    Temperatures outside [-50, 60], humidity outside [0, 100] and negative
    rain, wind, radiation or ET0 become NULL. When two non-NULL temperatures
    break min <= mean <= max, all three become NULL. The quality grade is
    matched to its canonical spelling.
    """
    tmax = N.in_range_or_null(F.col("temperature_max"), -50, 60)
    tmin = N.in_range_or_null(F.col("temperature_min"), -50, 60)
    tmoy = N.in_range_or_null(F.col("temperature_moy"), -50, 60)
    df = kept.withColumns({
        "temperature_max": tmax, "temperature_min": tmin, "temperature_moy": tmoy,
        "humidite_moyenne": N.in_range_or_null(F.col("humidite_moyenne"), 0, 100),
        "precipitations_jour": N.in_range_or_null(F.col("precipitations_jour"), 0, None),
        "wind_speed_max": N.in_range_or_null(F.col("wind_speed_max"), 0, None),
        "radiation_solaire": N.in_range_or_null(F.col("radiation_solaire"), 0, None),
        "et0_mm": N.in_range_or_null(F.col("et0_mm"), 0, None),
        "qualite_donnee": X.normalise_quality(F.col("qualite_donnee")),
    })
    mx, mn, mo = F.col("temperature_max"), F.col("temperature_min"), F.col("temperature_moy")
    broken = (F.coalesce(mn > mo, F.lit(False)) | F.coalesce(mo > mx, F.lit(False))
              | F.coalesce(mn > mx, F.lit(False)))
    return df.withColumns({
        "temperature_max": F.when(~broken, mx),
        "temperature_min": F.when(~broken, mn),
        "temperature_moy": F.when(~broken, mo),
    })


def observations_ingest(observations: DataFrame, registry: DataFrame) -> Ingested:
    """One clean station-day per (station_id, obs_date); orphans quarantined."""
    kept = observations_kept(observations, registry)
    return Ingested(clean_observation_values(kept.clean), kept.quarantine)
