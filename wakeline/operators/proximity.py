"""Close ping pairs without an all-pairs join, and the per-pair closest moment.

The band condition (time gap and distance) is turned into an equi-join on
block keys ``(time block, latitude cell, longitude cell)``. Side A keeps its
one home block; side B is copied to every block its tolerance can reach, so
each close pair meets in exactly one block. What is joined are stretches of a few
minutes of a track, by their bounds; only where those are near enough are single
pings compared, so blocks can be large and few pings are copied. Several positions
of one vessel in one second are known before the join, so each pair is chosen among
them where it is found: close pairs, of which there can be far more than pings, are
not shuffled.
``grid`` mode then keeps only pairs whose pings lie in one grid
cell, which reproduces the original single-cell pairing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT, DetectionConfig
from wakeline.functions.geo import haversine_km, haversine_sql, reach_degrees
from wakeline.functions.text import PASSENGER_PATTERN, SERVICE_CRAFT_PATTERN, joined_lower
from wakeline.operators.tracks import SHARES_SECOND

PAIR_COLUMNS = [
    "mmsi_a", "mmsi_b", "ts_a", "ts_b", "lat_a", "lon_a", "lat_b", "lon_b",
    "sog_a", "sog_b", "name_a", "name_b", "ship_type_a", "ship_type_b",
    "time_diff_sec", "dist_km", "collision_ts", "collision_lat", "collision_lon",
]
CLOSEST_COLUMNS = [c for c in PAIR_COLUMNS if c not in ("sog_a", "sog_b")]
EVENT_COLUMNS = [
    "mmsi_a", "mmsi_b", "ts_a", "ts_b", "name_a", "name_b", "ship_type_a", "ship_type_b",
    "time_diff_sec", "dist_km", "collision_ts", "event_sec", "collision_lat", "collision_lon", "is_tug_like",
]
# Top-k results at most this many rows are broadcast to the joins that use them.
BROADCAST_MAX_ROWS = 200_000
# Of rows for one key the best has the least distance, then the least of these in turn.
_BEST_ORDER = (
    "lat_a", "lon_a", "lat_b", "lon_b", "sog_a", "sog_b", "name_a", "name_b", "ship_type_a", "ship_type_b",
)
_PING_VALUES = ("lat", "lon", "sog", "name", "ship_type")
# A block of the join is this many time blocks long and cells wide: few pings lie near its edges.
BLOCK_TIMES = 2
BLOCK_CELLS = 4
# Pings of one vessel in one block are compared by their bounds first, so many seconds at a time.
STRETCH_SEC = 240
_BLOCK = ("_tb", "_cy", "_cx")


def different_pings(pings: DataFrame) -> DataFrame:
    """Each different ping once, with ``same_second``: all that its vessel sent in that
    second where they are several, else NULL.

    With :data:`SHARES_SECOND`, which spike removal can add, only pings that share
    their second are grouped; all others stay where they are."""
    alone = None
    if SHARES_SECOND in pings.columns:
        pings, alone = pings.where(SHARES_SECOND), pings.where(~F.col(SHARES_SECOND))
    # Dealt out first: nearly every set has one ping, so partial sets would only add to the shuffle.
    dealt = pings.select("mmsi", "ts", *_PING_VALUES).repartition("mmsi", "ts")
    groups = dealt.groupBy("mmsi", "ts").agg(F.collect_set(F.struct(*_PING_VALUES)).alias("_all"))
    several = F.when(F.size("_all") > 1, F.col("_all"))
    grouped = groups.select("mmsi", "ts", several.alias("same_second"), F.inline("_all"))
    if alone is None:
        return grouped
    nothing = F.lit(None).cast(grouped.schema["same_second"].dataType)
    return alone.select("mmsi", "ts", nothing.alias("same_second"), *_PING_VALUES).unionByName(grouped)


def _is_best_of_second() -> Column:
    """Whether a joined row is the best of those that its two vessels have for these two seconds."""
    def pings(side: str) -> Column:
        this = F.struct(*[F.col(f"{c}_{side}").alias(c) for c in _PING_VALUES])
        return F.coalesce(F.col(f"same_second_{side}"), F.array(this))

    def pair(a: Column, b: Column) -> Column:
        values = [(a if c.endswith("_a") else b)[c[:-2]].alias(c) for c in _BEST_ORDER]
        return F.struct(haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]).alias("dist_km"), *values)

    best = F.array_min(F.flatten(F.transform(pings("a"), lambda a: F.transform(pings("b"), lambda b: pair(a, b)))))
    alone = F.col("same_second_a").isNull() & F.col("same_second_b").isNull()
    return alone | best.dropFields("dist_km").eqNullSafe(F.struct(*_BEST_ORDER))


def _cell(v: Column, width: float) -> Column:
    return F.floor(v / F.lit(width))


def _cells(lo: Column, hi: Column, width: float) -> Column:
    return F.explode(F.sequence(_cell(lo, width), _cell(hi, width)))


def _stretches(blocked: DataFrame, suffix: str) -> DataFrame:
    """The pings of each vessel in each block, a few minutes to a row, with their bounds.

    Grouped where the shuffle by block put them, so the join needs no other shuffle."""
    dealt = blocked.repartition(*_BLOCK)
    sec = F.unix_seconds("ts")
    who = ["mmsi", "name", "ship_type"]
    within = [c for c in ("ts", "lat", "lon", "sog", "same_second") if c in blocked.columns]
    bounds = {"sec": sec, "lat": F.col("lat"), "lon": F.col("lon")}
    rows = dealt.groupBy(*_BLOCK, *who, _cell(sec, STRETCH_SEC).alias("_stretch")).agg(
        F.collect_list(F.struct(*within)).alias("_pings"),
        *[f(v).alias(f"_{f.__name__}_{c}") for c, v in bounds.items() for f in (F.min, F.max)],
    )
    return rows.drop("_stretch").withColumnsRenamed({c: f"{c}_{suffix}" for c in rows.columns})


def _blocked_sides(pings: DataFrame, others: DataFrame, cfg: DetectionConfig) -> tuple[DataFrame, DataFrame]:
    def columns(side: DataFrame) -> DataFrame:
        return side.select(*[c for c in ("mmsi", "ts", *_PING_VALUES, "same_second") if c in side.columns])

    w, tol, g = BLOCK_TIMES * cfg.time_block_sec, cfg.time_tolerance_sec, BLOCK_CELLS * cfg.cell_deg
    sec = F.unix_seconds("ts")
    a = columns(pings).withColumns({"_tb": _cell(sec, w), "_cy": _cell(F.col("lat"), g), "_cx": _cell(F.col("lon"), g)})
    dlat, dlon = reach_degrees("lat", cfg.collision_km)
    b = columns(others).withColumn("_tb", _cells(sec - tol, sec + tol, w))
    b = b.withColumn("_cy", _cells(F.col("lat") - dlat, F.col("lat") + dlat, g))
    b = b.withColumn("_cx", _cells(F.col("lon") - dlon, F.col("lon") + dlon, g))
    return _stretches(a, "a"), _stretches(b, "b")


def _can_meet(cfg: DetectionConfig) -> Column:
    """Whether the bounds of two stretches are near enough for a close pair."""
    dlat, dlon = reach_degrees(F.greatest(F.abs("_min_lat_b"), F.abs("_max_lat_b")), cfg.collision_km)
    near = F.lit(True)
    for axis, reach in (("sec", F.lit(cfg.time_tolerance_sec)), ("lat", dlat), ("lon", dlon)):
        near = near & (F.col(f"_min_{axis}_a") <= F.col(f"_max_{axis}_b") + reach)
        near = near & (F.col(f"_max_{axis}_a") >= F.col(f"_min_{axis}_b") - reach)
    return near


def proximity_join(pings: DataFrame, cfg: DetectionConfig = DEFAULT, others: DataFrame | None = None) -> DataFrame:
    """Every (ping a, ping b) of two vessels with ``mmsi_a < mmsi_b``, at most
    ``time_tolerance_sec`` apart and within ``collision_km``; repeats kept.

    Ping b comes from ``others`` where given, else from ``pings`` too."""
    a, b = _blocked_sides(pings, pings if others is None else others, cfg)
    cond = (F.col("mmsi_a") < F.col("mmsi_b")) & _can_meet(cfg)
    for key in reversed(_BLOCK):
        cond = (F.col(f"{key}_a") == F.col(f"{key}_b")) & cond
    joined = a.join(b, cond, "inner")
    for s in ("a", "b"):
        fields = [f.name for f in joined.schema[f"_pings_{s}"].dataType.elementType.fields]
        rest = [c for c in joined.columns if not c.startswith("_") or (s == "a" and c == "_pings_b")]
        joined = joined.select(*rest, F.inline(f"_pings_{s}").alias(*[f"{c}_{s}" for c in fields]))
    sec_a, sec_b = F.unix_seconds("ts_a"), F.unix_seconds("ts_b")
    return (
        joined.filter(F.abs(sec_a - sec_b) <= cfg.time_tolerance_sec)
        .withColumns({"sec_a": sec_a, "sec_b": sec_b, "dist_km": haversine_km("lat_a", "lon_a", "lat_b", "lon_b")})
        .filter(F.col("dist_km") <= cfg.collision_km)
    )


def proximity_pairs(pings: DataFrame, cfg: DetectionConfig = DEFAULT, others: DataFrame | None = None) -> DataFrame:
    """Close ping pairs, one row per ``(mmsi_a, mmsi_b, ts_a, ts_b)``.

    Ping b comes from ``others`` where given, else from ``pings`` too.

    Where repeated pings give several rows for one key, the least distance wins
    (then the smallest positions, speeds and texts, so the choice is stable).
    """
    joined = proximity_join(different_pings(pings), cfg, None if others is None else different_pings(others))
    row = F.struct(*[c for c in joined.columns if not c.startswith("same_second")])
    # As an inline, the choice is made after the join and not for every ping pair it tries.
    best = joined.select(F.inline(F.when(_is_best_of_second(), F.array(row))))
    if cfg.blocking == "grid":
        best = best.where(in_one_cell(cfg))
    return encounter_midpoint(best).select(*PAIR_COLUMNS)


def in_one_cell(cfg: DetectionConfig = DEFAULT) -> Column:
    """Whether both pings of a pair lie in one grid cell."""
    same = [_cell(F.col(f"{c}_a"), cfg.grid_deg) == _cell(F.col(f"{c}_b"), cfg.grid_deg) for c in ("lat", "lon")]
    return same[0] & same[1]


def best_per_key(joined: DataFrame) -> DataFrame:
    """The best row of each ``(mmsi_a, mmsi_b, ts_a, ts_b)``; applying it again to parts put together is safe."""
    best = F.min(F.struct("dist_km", *_BEST_ORDER, "sec_a", "sec_b")).alias("_best")
    return joined.groupBy("mmsi_a", "mmsi_b", "ts_a", "ts_b").agg(best).select("mmsi_a", "mmsi_b", "ts_a", "ts_b", "_best.*")


def encounter_midpoint(pairs: DataFrame) -> DataFrame:
    """Adds the time gap, the event time (mean epoch, half up) and the mean position."""
    return pairs.withColumns(
        {
            "time_diff_sec": F.abs(F.col("sec_a") - F.col("sec_b")),
            "collision_ts": F.timestamp_seconds(F.expr("(sec_a + sec_b + 1) div 2")),
            "collision_lat": (F.col("lat_a") + F.col("lat_b")) / 2.0,
            "collision_lon": (F.col("lon_a") + F.col("lon_b")) / 2.0,
        }
    )


def is_passenger_pair() -> Column:
    """True when either vessel's name or type marks a passenger ship or ferry."""
    text = joined_lower(F.col("ship_type_a"), F.col("ship_type_b"), F.col("name_a"), F.col("name_b"))
    return text.rlike(PASSENGER_PATTERN)


def is_service_craft_pair() -> Column:
    """True when either vessel's name or type marks a tug, tow, pilot or rescue craft."""
    text = joined_lower(F.col("name_a"), F.col("ship_type_a"), F.col("name_b"), F.col("ship_type_b"))
    return text.rlike(SERVICE_CRAFT_PATTERN)


def closest_per_pair(pairs: DataFrame, cfg: DetectionConfig = DEFAULT, *by: str) -> DataFrame:
    """Each vessel pair's single closest moment, for each value of ``by`` where given,
    passenger ping pairs dropped first.

    Least distance, then time gap, then event time, then ping times. An
    aggregate, not a window: partial minima are combined before the shuffle.
    """
    if cfg.exclude_passenger_pairs:
        pairs = pairs.filter(~is_passenger_pair())
    rest = [c for c in CLOSEST_COLUMNS if c not in ("mmsi_a", "mmsi_b", "dist_km", "time_diff_sec", "collision_ts", "ts_a", "ts_b")]
    best = F.min(F.struct("dist_km", "time_diff_sec", "collision_ts", "ts_a", "ts_b", *rest)).alias("_best")
    closest = pairs.groupBy("mmsi_a", "mmsi_b", *by).agg(best)
    return closest.select("mmsi_a", "mmsi_b", *by, "_best.*").select(*CLOSEST_COLUMNS, *by)


def all_events(closest: DataFrame) -> DataFrame:
    """Closest moments as events: with ``event_sec`` and the ``is_tug_like`` flag (flagged, not removed)."""
    return (
        closest.withColumn("event_sec", F.unix_seconds("collision_ts"))
        .withColumn("is_tug_like", is_service_craft_pair())
        .select(*EVENT_COLUMNS)
    )


def top_events(closest: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """The ``candidate_limit`` closest pairs, which go on to validation."""
    return all_events(closest.orderBy("dist_km", "time_diff_sec", "mmsi_a", "mmsi_b").limit(cfg.candidate_limit))


def maybe_broadcast(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Broadcast ``df`` only when its row count is bounded by construction."""
    return F.broadcast(df) if max_rows is not None and max_rows <= BROADCAST_MAX_ROWS else df


def blocking_loss(pairs: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """Per vessel pair: close rows and least distance found by exact and by
    single-cell pairing, and whether the grid lost the pair entirely.

    Single-cell pairs are those of ``pairs``, the exact ones, whose pings lie in one
    cell, so both are counted in one pass over them."""
    in_grid = in_one_cell(cfg)
    counts = pairs.groupBy("mmsi_a", "mmsi_b").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.count_if(in_grid).alias("grid_rows"),
        F.min("dist_km").alias("exact_min_km"),
        F.min(F.when(in_grid, F.col("dist_km"))).alias("grid_min_km"),
    )
    return counts.withColumn("lost", F.col("grid_rows") == 0)


# --- DuckDB statements that state the same results, for tests ------------------
# The check join is a plain time-and-distance band join; it shares no blocking.

def pairs_cte(cfg: DetectionConfig = DEFAULT, source: str = "despiked", name: str = "pairs") -> str:
    """CTE ``name``: de-duplicated close ping pairs over ``source``."""
    dist = haversine_sql("a.lat", "a.lon", "b.lat", "b.lon")
    grid = ""
    if cfg.blocking == "grid":
        g = cfg.grid_deg
        grid = (
            f" AND floor(lat_a / {g}) = floor(lat_b / {g}) AND floor(lon_a / {g}) = floor(lon_b / {g})"
        )
    return f"""{name}_raw AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS ts_a, b.ts AS ts_b, a.lat AS lat_a, a.lon AS lon_a,
    b.lat AS lat_b, b.lon AS lon_b, a.sog AS sog_a, b.sog AS sog_b, a.name AS name_a, b.name AS name_b,
    a.ship_type AS ship_type_a, b.ship_type AS ship_type_b,
    epoch(a.ts)::BIGINT AS sec_a, epoch(b.ts)::BIGINT AS sec_b, {dist} AS dist_km
  FROM {source} a JOIN {source} b
    ON a.mmsi < b.mmsi AND abs(epoch(a.ts)::BIGINT - epoch(b.ts)::BIGINT) <= {cfg.time_tolerance_sec}
    AND abs(a.lat - b.lat) < 0.01
  WHERE {dist} <= {cfg.collision_km}
),
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b, ts_a, ts_b
    ORDER BY dist_km, lat_a, lon_a, lat_b, lon_b, sog_a, sog_b, name_a NULLS FIRST, name_b NULLS FIRST,
      ship_type_a NULLS FIRST, ship_type_b NULLS FIRST) AS rn
  FROM {name}_raw
),
{name} AS (
  SELECT mmsi_a, mmsi_b, ts_a, ts_b, lat_a, lon_a, lat_b, lon_b, sog_a, sog_b, name_a, name_b,
    ship_type_a, ship_type_b, abs(sec_a - sec_b) AS time_diff_sec, dist_km,
    make_timestamp(((sec_a + sec_b + 1) // 2) * 1000000) AS collision_ts,
    (lat_a + lat_b) / 2.0 AS collision_lat, (lon_a + lon_b) / 2.0 AS collision_lon
  FROM {name}_ranked WHERE rn = 1{grid}
)"""


def closest_cte(cfg: DetectionConfig = DEFAULT, source: str = "pairs", name: str = "closest") -> str:
    """CTE ``name``: closest moment per vessel pair over ``source``."""
    text = "lower(concat_ws(' ', ship_type_a, ship_type_b, name_a, name_b))"
    drop = (
        f"WHERE NOT (regexp_matches({text}, '(^|[^a-z0-9_])hsc([^a-z0-9_]|$)') "
        f"OR contains({text}, 'passenger') OR contains({text}, 'ferry'))"
        if cfg.exclude_passenger_pairs
        else ""
    )
    return f"""{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mmsi_a, mmsi_b
    ORDER BY dist_km, time_diff_sec, collision_ts, ts_a, ts_b) AS rn
  FROM {source} {drop}
),
{name} AS (
  SELECT {", ".join(CLOSEST_COLUMNS)} FROM {name}_ranked WHERE rn = 1
)"""


def events_cte(cfg: DetectionConfig = DEFAULT, source: str = "closest", name: str = "events") -> str:
    """CTE ``name``: the top-k events with ``event_sec`` and ``is_tug_like``."""
    text = "lower(concat_ws(' ', name_a, ship_type_a, name_b, ship_type_b))"
    return f"""{name} AS (
  SELECT mmsi_a, mmsi_b, ts_a, ts_b, name_a, name_b, ship_type_a, ship_type_b, time_diff_sec, dist_km,
    collision_ts, epoch(collision_ts)::BIGINT AS event_sec, collision_lat, collision_lon,
    regexp_matches({text}, '{SERVICE_CRAFT_PATTERN}') AS is_tug_like
  FROM {source} ORDER BY dist_km, time_diff_sec, mmsi_a, mmsi_b LIMIT {cfg.candidate_limit}
)"""
