"""Typing and cleaning raw report lines into vessel pings.

All rules are one fused projection and filter that runs before the first
shuffle; nothing here triggers a Spark action.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wakeline.config import DEFAULT, DetectionConfig
from wakeline.functions.geo import haversine_km, haversine_sql
from wakeline.functions.parsing import decimal_sql, parse_decimal, parse_utc_timestamp, strip, strip_sql, timestamp_sql
from wakeline.functions.text import (
    NON_VESSEL_TRANSPONDERS,
    NOT_UNDER_WAY_STATES,
    REPEATED_DIGIT_IDS,
    is_ship_id,
)

PING_COLUMNS = ["mmsi", "ts", "lat", "lon", "sog", "name", "ship_type"]
PARSED_COLUMNS = [
    "source_file", "mmsi", "ts", "lat", "lon", "sog",
    "type_of_mobile", "navigational_status", "name", "ship_type",
]
# Rejection categories in order of precedence; a line is charged to the first.
REJECT_REASONS = ["malformed", "bad_id", "bad_position", "not_under_way", "too_slow", "out_of_scope"]
FUNNEL_CATEGORIES = REJECT_REASONS + ["kept"]


def epoch_seconds(day: str) -> int:
    """Epoch seconds of midnight UTC of an ISO date."""
    d = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return int(d.timestamp())


def _parsed_columns() -> dict[str, Column]:
    return {
        "mmsi": strip(F.col("mmsi")),
        "ts": parse_utc_timestamp(F.col("timestamp")),
        "lat": parse_decimal(F.col("latitude")),
        "lon": parse_decimal(F.col("longitude")),
        "sog": F.coalesce(parse_decimal(F.col("sog")), F.lit(0.0)),
    }


def _parse_once(raw: DataFrame, keep: list[str], prefix: str = "") -> DataFrame:
    """Raw columns ``keep`` plus the parsed ``mmsi, ts, lat, lon, sog`` (named
    with ``prefix``), each parsed once per line.

    The row passes through a one-element ``inline``: filters on the parsed
    values cannot be pushed below it, so Catalyst does not copy each parsing
    expression into every rule that reads it (a several-fold saving on the
    scan). The whole stage stays in generated code.
    """
    fields = [F.col(f"`{c}`").alias(c) for c in keep]
    fields += [v.alias(prefix + k) for k, v in _parsed_columns().items()]
    return raw.select(F.inline(F.array(F.struct(*fields))))


def parse_reports(raw: DataFrame) -> DataFrame:
    """One typed row per raw line: trimmed id, numeric position and speed, UTC time.

    Bad values become NULL and a NULL speed becomes 0; no line is dropped.
    """
    keep = ["source_file", "type_of_mobile", "navigational_status", "name", "ship_type"]
    return _parse_once(raw, keep).select(*PARSED_COLUMNS)


def rejection_reason(cfg: DetectionConfig = DEFAULT, parsed: dict[str, Column] | None = None) -> Column:
    """The first cleaning rule a line fails, or NULL if it is kept.

    ``parsed`` maps ``mmsi, ts, lat, lon, sog`` to typed columns; by default the
    columns of those names, as :func:`parse_reports` gives them.
    """
    p = parsed or {k: F.col(k) for k in ("mmsi", "ts", "lat", "lon", "sog")}
    mmsi, ts, lat, lon, sog = p["mmsi"], p["ts"], p["lat"], p["lon"], p["sog"]
    sec = F.unix_seconds(ts)
    in_range = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    at_null_island = (F.abs(lat) < 0.001) & (F.abs(lon) < 0.001)
    not_vessel = F.lower(strip(F.col("type_of_mobile"))).isin(*NON_VESSEL_TRANSPONDERS)
    parked = F.lower(strip(F.col("navigational_status"))).isin(*NOT_UNDER_WAY_STATES)
    in_scope = (
        (sec >= epoch_seconds(cfg.period_start))
        & (sec < epoch_seconds(cfg.period_end))
        & (F.abs(lat - cfg.centre_lat) <= cfg.box_half_height_deg)
        & (F.abs(lon - cfg.centre_lon) <= cfg.box_half_width_deg)
        & (haversine_km(lat, lon, F.lit(cfg.centre_lat), F.lit(cfg.centre_lon)) <= cfg.radius_km)
    )
    return (
        F.when(mmsi.isNull() | lat.isNull() | lon.isNull() | ts.isNull(), F.lit("malformed"))
        .when(~is_ship_id(mmsi), F.lit("bad_id"))
        .when(~in_range | at_null_island, F.lit("bad_position"))
        .when(not_vessel | parked, F.lit("not_under_way"))
        .when(sog < cfg.min_sog_knots, F.lit("too_slow"))
        .when(~F.coalesce(in_scope, F.lit(False)), F.lit("out_of_scope"))
    )


def clean_pings(raw: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """Vessel pings: lines that pass every cleaning rule, repeats kept."""
    return parse_reports(raw).filter(rejection_reason(cfg).isNull()).select(*PING_COLUMNS)


def clean_pings_with_course(raw: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """:func:`clean_pings` with ``cog``, the course over ground in degrees; NULL where it is no number."""
    parsed = _parse_once(raw, ["type_of_mobile", "navigational_status", "name", "ship_type", "cog"])
    return parsed.filter(rejection_reason(cfg).isNull()).select(*PING_COLUMNS, parse_decimal(F.col("cog")).alias("cog"))


def clean_and_count(raw: DataFrame, cfg: DetectionConfig = DEFAULT) -> tuple[DataFrame, Observation]:
    """:func:`clean_pings` with the number of lines in each cleaning category.

    Counted as the pings are first written, so the lines are not read again for it.
    """
    counts = Observation("cleaning")
    reason = F.coalesce(F.col("reason"), F.lit("kept"))
    tagged = parse_reports(raw).withColumn("reason", rejection_reason(cfg))
    tagged = tagged.observe(counts, *[F.count_if(reason == c).alias(c) for c in FUNNEL_CATEGORIES])
    return tagged.filter(F.col("reason").isNull()).select(*PING_COLUMNS), counts


def tag_reports(raw: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """Raw lines, columns unchanged, plus ``reason`` (NULL when cleaning keeps the line)."""
    parsed = _parse_once(raw, raw.columns, prefix="__p_")
    names = ("mmsi", "ts", "lat", "lon", "sog")
    reason = rejection_reason(cfg, {k: F.col(f"__p_{k}") for k in names})
    return parsed.withColumn("reason", reason).select(*[F.col(f"`{c}`") for c in raw.columns], "reason")


def quarantine_reports(raw: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """Every raw line cleaning rejects, original columns unchanged, plus ``reason``."""
    return tag_reports(raw, cfg).filter(F.col("reason").isNotNull())


def cleaning_funnel(raw: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """Lines per cleaning category, each charged to its first failing rule.

    One aggregation pass with partial (map-side) counting; the seven rows are
    always present, in precedence order, with 0 for an empty category.
    """
    reason = F.coalesce(rejection_reason(cfg), F.lit("kept"))
    counts = parse_reports(raw).select(reason.alias("category")).groupBy("category").count()
    spark = raw.sparkSession
    order = spark.createDataFrame(
        [(i, c) for i, c in enumerate(FUNNEL_CATEGORIES)], "ord int, category string"
    )
    return (
        order.join(F.broadcast(counts), "category", "left")
        .select("category", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("rows"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


def ship_id_check(raw: DataFrame) -> DataFrame:
    """Each distinct trimmed id with its line count and why it is or is not a ship id."""
    m = strip(F.col("mmsi"))
    verdict = (
        F.when(m.isNull(), F.lit("null_id"))
        .when(F.length(m) != 9, F.lit("wrong_length"))
        .when(~m.rlike(r"^[0-9]{9}\z"), F.lit("not_digits"))
        .when(~m.rlike(r"^[2-7]"), F.lit("bad_prefix"))
        .when(m.isin(*REPEATED_DIGIT_IDS), F.lit("repeated_digit"))
        .otherwise(F.lit("ship"))
    )
    return (
        raw.select(m.alias("mmsi"))
        .groupBy("mmsi")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("verdict", verdict)
    )


# --- DuckDB statements that state the same results, for tests ------------------

def _in_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _parsed_cte(cfg: DetectionConfig = DEFAULT) -> str:
    return f"""parsed AS (
  SELECT *,
    {strip_sql("mmsi")} AS p_mmsi,
    {timestamp_sql('"timestamp"')} AS p_ts,
    {decimal_sql('latitude')} AS p_lat,
    {decimal_sql('longitude')} AS p_lon,
    coalesce({decimal_sql('sog')}, 0.0) AS p_sog
  FROM ais_reports
)"""


def _reason_sql(cfg: DetectionConfig = DEFAULT) -> str:
    hav = haversine_sql("p_lat", "p_lon", str(cfg.centre_lat), str(cfg.centre_lon))
    return f"""CASE
  WHEN p_mmsi IS NULL OR p_lat IS NULL OR p_lon IS NULL OR p_ts IS NULL THEN 'malformed'
  WHEN NOT (regexp_full_match(p_mmsi, '[2-7][0-9]{{8}}') AND p_mmsi NOT IN ({_in_list(REPEATED_DIGIT_IDS)})) THEN 'bad_id'
  WHEN NOT (p_lat BETWEEN -90 AND 90 AND p_lon BETWEEN -180 AND 180) OR (abs(p_lat) < 0.001 AND abs(p_lon) < 0.001) THEN 'bad_position'
  WHEN lower({strip_sql("type_of_mobile")}) IN ({_in_list(NON_VESSEL_TRANSPONDERS)})
    OR lower({strip_sql("navigational_status")}) IN ({_in_list(NOT_UNDER_WAY_STATES)}) THEN 'not_under_way'
  WHEN p_sog < {cfg.min_sog_knots} THEN 'too_slow'
  WHEN NOT coalesce(p_ts >= TIMESTAMP '{cfg.period_start}' AND p_ts < TIMESTAMP '{cfg.period_end}'
    AND abs(p_lat - {cfg.centre_lat}) <= {cfg.box_half_height_deg!r}
    AND abs(p_lon - {cfg.centre_lon}) <= {cfg.box_half_width_deg!r}
    AND {hav} <= {cfg.radius_km}, false) THEN 'out_of_scope'
END"""


def tagged_reports_cte(cfg: DetectionConfig = DEFAULT) -> str:
    """CTEs ``parsed`` and ``tagged`` (parsed lines with ``reason``)."""
    return f"""{_parsed_cte(cfg)},
tagged AS (SELECT *, {_reason_sql(cfg)} AS reason FROM parsed)"""


def clean_pings_cte(cfg: DetectionConfig = DEFAULT) -> str:
    """CTEs ending in ``clean_pings``."""
    return f"""{tagged_reports_cte(cfg)},
clean_pings AS (
  SELECT p_mmsi AS mmsi, p_ts AS ts, p_lat AS lat, p_lon AS lon, p_sog AS sog, name, ship_type
  FROM tagged WHERE reason IS NULL
)"""


def coursed_pings_cte(cfg: DetectionConfig = DEFAULT) -> str:
    """CTEs ending in ``coursed``: the clean pings with ``cog``."""
    return f"""{tagged_reports_cte(cfg)},
coursed AS (
  SELECT p_mmsi AS mmsi, p_ts AS ts, p_lat AS lat, p_lon AS lon, p_sog AS sog, name, ship_type, {decimal_sql('tagged.cog')} AS cog
  FROM tagged WHERE reason IS NULL
)"""


PARSE_REPORTS_SQL = f"""WITH {_parsed_cte()}
SELECT source_file, p_mmsi AS mmsi, p_ts AS ts, p_lat AS lat, p_lon AS lon, p_sog AS sog,
  type_of_mobile, navigational_status, name, ship_type
FROM parsed"""

CLEAN_PINGS_SQL = f"""WITH {clean_pings_cte()}
SELECT * FROM clean_pings"""

CLEANING_FUNNEL_SQL = f"""WITH {tagged_reports_cte()},
cats(ord, category) AS (VALUES {", ".join(f"({i}, '{c}')" for i, c in enumerate(FUNNEL_CATEGORIES))}),
counts AS (SELECT coalesce(reason, 'kept') AS category, count(*) AS n FROM tagged GROUP BY 1)
SELECT cats.category, CAST(coalesce(n, 0) AS BIGINT) AS rows
FROM cats LEFT JOIN counts USING (category) ORDER BY ord"""

RAW_REPORT_COLUMNS = [
    "source_file", "timestamp", "type_of_mobile", "mmsi", "latitude", "longitude",
    "navigational_status", "rot", "sog", "cog", "heading", "imo", "callsign", "name",
    "ship_type", "cargo_type", "width", "length", "type_of_position_fixing_device",
    "draught", "destination", "eta", "data_source_type",
]

QUARANTINE_REPORTS_SQL = f"""WITH {tagged_reports_cte()}
SELECT {", ".join('"' + c + '"' for c in RAW_REPORT_COLUMNS)}, reason
FROM tagged WHERE reason IS NOT NULL"""

SHIP_ID_CHECK_SQL = f"""SELECT {strip_sql("mmsi")} AS mmsi, count(*) AS lines,
  CASE WHEN {strip_sql("mmsi")} IS NULL THEN 'null_id'
       WHEN length({strip_sql("mmsi")}) <> 9 THEN 'wrong_length'
       WHEN NOT regexp_full_match({strip_sql("mmsi")}, '[0-9]{{9}}') THEN 'not_digits'
       WHEN NOT regexp_full_match({strip_sql("mmsi")}, '[2-7].*') THEN 'bad_prefix'
       WHEN {strip_sql("mmsi")} IN ({_in_list(REPEATED_DIGIT_IDS)}) THEN 'repeated_digit'
       ELSE 'ship' END AS verdict
FROM ais_reports GROUP BY 1"""
