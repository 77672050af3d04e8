"""Per-vessel track operators: neighbour legs, GPS spike removal, track summaries.

A track is the pings of one ``mmsi`` in time order. Neighbours are found with
``lag``/``lead`` over windows partitioned by vessel **and UTC day**, so no task
ever holds more than one vessel-day, however long the archive or busy the
vessel. The pings at the ends of each vessel-day are then put in order among
themselves, two for each day, so results equal one window over the whole track.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT, DetectionConfig
from wakeline.functions.geo import haversine_km, haversine_sql, knots
from wakeline.operators.cleaning import PING_COLUMNS

LEG_COLUMNS = [
    "mmsi", "ts", "lat", "lon", "sog",
    "prev_km", "prev_sec", "prev_knots",
    "next_km", "next_sec", "next_knots",
    "skip_km", "skip_sec", "skip_knots",
]
SECONDS_PER_DAY = 86400
# Track order: time, then position and speed; pings equal in all four are
# interchangeable for every result computed here.
ORDER_FIELDS = ("_sec", "lat", "lon", "sog")
# Marks pings of a vessel that sent another one in the same second.
SHARES_SECOND = "shares_second"


def _point(*fields: str) -> Column:
    return F.struct(*[F.col(f) for f in fields])


def utc_day(sec: Column) -> Column:
    """The day of an epoch second, counted from 1970."""
    return F.floor(sec / SECONDS_PER_DAY)


def with_neighbours(pings: DataFrame) -> DataFrame:
    """Pings plus ``_sec`` (epoch seconds) and ``_prev``/``_next`` neighbour structs
    ``(_sec, lat, lon)``, NULL at a track end. Pings that have their ``_day`` and are
    dealt out by vessel and day already are not shuffled again."""
    p = pings.withColumn("_sec", F.unix_seconds("ts"))
    if "_day" not in pings.columns:
        p = p.withColumn("_day", utc_day(F.col("_sec")))
    in_day = Window.partitionBy("mmsi", "_day").orderBy(*ORDER_FIELDS)
    point = _point("_sec", "lat", "lon")
    p = p.withColumns({"_lag": F.lag(point).over(in_day), "_lead": F.lead(point).over(in_day)})
    # The first and last ping of each vessel-day have no neighbour there. Put in order
    # among themselves, each is next to the end of the day before or after. Both
    # parts use all columns, so they share the shuffled pings and the file scan.
    at_edge = F.col("_lag").isNull() | F.col("_lead").isNull()
    edges = Window.partitionBy("mmsi").orderBy(*ORDER_FIELDS)
    beside = {
        "_prev": F.coalesce(F.col("_lag"), F.lag(point).over(edges)),
        "_next": F.coalesce(F.col("_lead"), F.lead(point).over(edges)),
    }
    inside = p.filter(~at_edge).withColumns({"_prev": F.col("_lag"), "_next": F.col("_lead")})
    return inside.unionByName(p.filter(at_edge).withColumns(beside)).drop("_lag", "_lead")


def _legs(p: DataFrame) -> DataFrame:
    prev, nxt = F.col("_prev"), F.col("_next")
    prev_km = F.coalesce(haversine_km(prev["lat"], prev["lon"], "lat", "lon"), F.lit(0.0))
    next_km = F.coalesce(haversine_km("lat", "lon", nxt["lat"], nxt["lon"]), F.lit(0.0))
    skip_km = F.coalesce(haversine_km(prev["lat"], prev["lon"], nxt["lat"], nxt["lon"]), F.lit(0.0))
    prev_sec = F.col("_sec") - prev["_sec"]
    next_sec = nxt["_sec"] - F.col("_sec")
    skip_sec = nxt["_sec"] - prev["_sec"]
    return (
        p.withColumns({"prev_km": prev_km, "next_km": next_km, "skip_km": skip_km})
        .withColumns({"prev_sec": prev_sec, "next_sec": next_sec, "skip_sec": skip_sec})
        .withColumns(
            {
                "prev_knots": knots(F.col("prev_km"), F.col("prev_sec")),
                "next_knots": knots(F.col("next_km"), F.col("next_sec")),
                "skip_knots": knots(F.col("skip_km"), F.col("skip_sec")),
            }
        )
    )


def track_legs(pings: DataFrame) -> DataFrame:
    """Per ping: km, seconds and implied knots to the previous and next ping of
    its vessel and from previous to next. A missing neighbour gives km 0,
    seconds NULL and knots 0."""
    return _legs(with_neighbours(pings)).select(*LEG_COLUMNS)


def _spike_flags(legs: DataFrame, cfg: DetectionConfig) -> DataFrame:
    def bad(leg: str) -> Column:
        return (F.col(f"{leg}_knots") > cfg.spike_speed_knots) & (F.col(f"{leg}_km") > cfg.spike_min_km)

    isolated = bad("prev") & bad("next") & ~bad("skip")
    terminal = (F.col("prev_sec").isNull() & bad("next")) | (F.col("next_sec").isNull() & bad("prev"))
    return legs.withColumn("isolated_spike", isolated).withColumn("terminal_spike", terminal)


def flag_spikes(pings: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """Each ping with ``isolated_spike`` (a jump out and straight back) and
    ``terminal_spike`` (a bad first or last ping of a track)."""
    legs = _legs(with_neighbours(pings))
    return _spike_flags(legs, cfg).select("mmsi", "ts", "lat", "lon", "sog", "isolated_spike", "terminal_spike")


def remove_spikes(pings: DataFrame, cfg: DetectionConfig = DEFAULT, mark_shared: bool = False) -> DataFrame:
    """Pings without the spikes :func:`flag_spikes` finds, decided in one pass.

    ``mark_shared`` adds :data:`SHARES_SECOND`, with which the pair join need not
    look for such pings itself; the other one may have been a spike."""
    flagged = _spike_flags(_legs(with_neighbours(pings)), cfg)
    kept = flagged.filter(~(F.col("isolated_spike") | F.col("terminal_spike")))
    shares = F.coalesce(F.col("prev_sec") == 0, F.lit(False)) | F.coalesce(F.col("next_sec") == 0, F.lit(False))
    return kept.select(*pings.columns, *([shares.alias(SHARES_SECOND)] if mark_shared else []))


def iterative_spike_removal(pings: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """Remove spikes round after round until a round removes nothing.

    Adds ``rounds``: how many removing rounds touched each vessel. Each round is
    one distributed pass; its result is checkpointed to the session's
    checkpoint folder so the lineage stays one round deep. Pings learn what
    befell their vessel by vessel and day, so a busy vessel is spread over tasks.
    """
    from wakeline.session import require_checkpoint_dir

    require_checkpoint_dir(pings.sparkSession)
    cur = pings.withColumn("rounds", F.lit(0))
    while True:  # ends, as every further round has fewer pings
        flagged = _spike_flags(_legs(with_neighbours(cur)), cfg).withColumn(
            "_spike", F.col("isolated_spike") | F.col("terminal_spike")
        )
        flagged = flagged.select(*pings.columns, "rounds", "_spike").checkpoint()
        if flagged.filter("_spike").isEmpty():
            return flagged.drop("_spike")
        # With their day, so that the next round need not deal them out again.
        cur = _count_round(flagged).select(*pings.columns, "rounds", "_day")


def _count_round(flagged: DataFrame) -> DataFrame:
    """The pings that are no ``_spike``, with ``rounds`` one higher where their vessel has one."""
    # No real day, so that pings without a time meet too.
    day = F.coalesce(utc_day(F.unix_seconds("ts")), F.lit(-(2**62)))
    flagged = flagged.withColumn("_day", day)
    days = flagged.groupBy("mmsi", "_day").agg(F.max(F.col("_spike").cast("int")).alias("_hit"))
    touched = days.select("mmsi", "_day", F.max("_hit").over(Window.partitionBy("mmsi")).alias("_hit"))
    kept = flagged.filter(~F.col("_spike")).join(touched, ["mmsi", "_day"], "left")
    return kept.withColumn("rounds", F.col("rounds") + F.coalesce(F.col("_hit"), F.lit(0)))


def vessel_activity(pings: DataFrame) -> DataFrame:
    """Per vessel: pings, first and last report, distance along the track, speeds."""
    legs = _legs(with_neighbours(pings))
    return legs.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("prev_km").alias("track_km"),
        F.max("sog").alias("max_sog"),
        F.avg("sog").alias("avg_sog"),
    )


def track_gaps(pings: DataFrame, min_gap_sec: int = 600) -> DataFrame:
    """Consecutive pings of a vessel more than ``min_gap_sec`` apart, with the
    distance between them and the speed that jump implies."""
    legs = _legs(with_neighbours(pings))
    return legs.filter(F.col("prev_sec") > min_gap_sec).select(
        "mmsi",
        F.timestamp_seconds(F.col("_sec") - F.col("prev_sec")).alias("gap_start"),
        F.col("ts").alias("gap_end"),
        F.col("prev_sec").alias("gap_sec"),
        F.col("prev_km").alias("jump_km"),
        (F.col("prev_km") / 1.852 / (F.col("prev_sec") / 3600.0)).alias("implied_knots"),
    )


def vessel_search(pings: DataFrame, pattern: str = "assist|slæb|slaeb", limit: int = 100) -> DataFrame:
    """Vessels whose lower-cased name matches ``pattern``, per (mmsi, name):
    ping count, first and last time, position bounds; the ``limit`` busiest."""
    hits = pings.filter(F.lower("name").rlike("(?iu)" + pattern))
    return (
        hits.groupBy("mmsi", "name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("lat").alias("min_lat"),
            F.max("lat").alias("max_lat"),
            F.min("lon").alias("min_lon"),
            F.max("lon").alias("max_lon"),
        )
        .orderBy(F.desc("n"), "mmsi", "name")
        .limit(limit)
    )


# --- DuckDB statements that state the same results, for tests ------------------

def legs_cte(source: str = "clean_pings", name: str = "legs") -> str:
    """CTE ``name`` over a ping relation, by one window over each whole track."""
    prev = haversine_sql("p_lat", "p_lon", "lat", "lon")
    nxt = haversine_sql("lat", "lon", "n_lat", "n_lon")
    skip = haversine_sql("p_lat", "p_lon", "n_lat", "n_lon")
    return f"""{name}_nb AS (
  SELECT *, epoch(ts)::BIGINT AS sec,
    lag(epoch(ts)::BIGINT) OVER w AS p_sec, lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon,
    lead(epoch(ts)::BIGINT) OVER w AS n_sec, lead(lat) OVER w AS n_lat, lead(lon) OVER w AS n_lon
  FROM {source}
  WINDOW w AS (PARTITION BY mmsi ORDER BY ts, lat, lon, sog)
),
{name}_0 AS (
  SELECT *, coalesce({prev}, 0.0) AS prev_km, sec - p_sec AS prev_sec,
    coalesce({nxt}, 0.0) AS next_km, n_sec - sec AS next_sec,
    coalesce({skip}, 0.0) AS skip_km, n_sec - p_sec AS skip_sec
  FROM {name}_nb
),
{name} AS (
  SELECT *,
    CASE WHEN prev_sec > 0 THEN prev_km / 1.852 / (prev_sec / 3600.0) ELSE 0.0 END AS prev_knots,
    CASE WHEN next_sec > 0 THEN next_km / 1.852 / (next_sec / 3600.0) ELSE 0.0 END AS next_knots,
    CASE WHEN skip_sec > 0 THEN skip_km / 1.852 / (skip_sec / 3600.0) ELSE 0.0 END AS skip_knots
  FROM {name}_0
)"""


def spikes_cte(cfg: DetectionConfig = DEFAULT, source: str = "clean_pings") -> str:
    """CTEs ending in ``flagged`` (legs plus both spike flags) over ``source``."""
    def bad(leg: str) -> str:
        return f"({leg}_knots > {cfg.spike_speed_knots} AND {leg}_km > {cfg.spike_min_km})"

    return f"""{legs_cte(source)},
flagged AS (
  SELECT *,
    {bad('prev')} AND {bad('next')} AND NOT {bad('skip')} AS isolated_spike,
    (prev_sec IS NULL AND {bad('next')}) OR (next_sec IS NULL AND {bad('prev')}) AS terminal_spike
  FROM legs
)"""


def despiked_cte(cfg: DetectionConfig = DEFAULT) -> str:
    """CTEs from the raw reports ending in ``despiked``."""
    from wakeline.operators.cleaning import clean_pings_cte

    return f"""{clean_pings_cte(cfg)},
{spikes_cte(cfg)},
despiked AS (
  SELECT {", ".join(PING_COLUMNS)} FROM flagged WHERE NOT (isolated_spike OR terminal_spike)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts)


def _clean() -> str:
    from wakeline.operators.cleaning import clean_pings_cte

    return clean_pings_cte()


TRACK_LEGS_SQL = _with(_clean(), legs_cte()) + f"\nSELECT {', '.join(LEG_COLUMNS)} FROM legs"
FLAG_SPIKES_SQL = (
    _with(_clean(), spikes_cte())
    + "\nSELECT mmsi, ts, lat, lon, sog, isolated_spike, terminal_spike FROM flagged"
)
REMOVE_SPIKES_SQL = _with(despiked_cte()) + "\nSELECT * FROM despiked"
VESSEL_ACTIVITY_SQL = (
    _with(despiked_cte(), legs_cte("despiked", "dlegs"))
    + """
SELECT mmsi, count(*) AS pings, min(ts) AS first_ts, max(ts) AS last_ts, sum(prev_km) AS track_km,
  max(sog) AS max_sog, avg(sog) AS avg_sog
FROM dlegs GROUP BY mmsi"""
)
TRACK_GAPS_SQL = (
    _with(despiked_cte(), legs_cte("despiked", "dlegs"))
    + """
SELECT mmsi, make_timestamp((sec - prev_sec) * 1000000) AS gap_start, ts AS gap_end, prev_sec AS gap_sec,
  prev_km AS jump_km, prev_km / 1.852 / (prev_sec / 3600.0) AS implied_knots
FROM dlegs WHERE prev_sec > 600"""
)
VESSEL_SEARCH_SQL = (
    _with(_clean())
    + """
SELECT mmsi, name, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
  min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM clean_pings WHERE regexp_matches(lower(name), 'assist|slæb|slaeb')
GROUP BY mmsi, name ORDER BY n DESC, mmsi, name LIMIT 100"""
)
