"""Warnings: vessel pairs that would come close if both kept their speed and course."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT, DetectionConfig
from wakeline.functions.geo import KM_PER_NAUTICAL_MILE

MINUTE = 60
#: How far ahead paths are followed, and the longest pause within one warning.
AHEAD_SEC = 600
KM_PER_DEGREE = 111.0
#: Paths are compared piece by piece in cells somewhat longer than most pieces. Shorter
#: pieces or cells would copy each path to several times as many rows.
PIECE_SEC, CELL_KM = 600, 4.0


def minute_states(pings: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """``(mmsi, minute, x, y, vx, vy)``: where a vessel is expected at each whole minute, in km,
    and its speed in km/s, from its latest ping of the last 60 seconds. ``pings`` have ``cog``;
    those without a course do not count."""
    sec = F.unix_seconds("ts")
    latest = F.min(F.struct((-sec).alias("ago"), "lat", "lon", "sog", "cog")).alias("p")
    known = pings.where((F.col("cog") >= 0) & (F.col("cog") < 360))
    states = known.groupBy("mmsi", F.ceil(sec / MINUTE).alias("minute")).agg(latest)
    late = F.col("minute") * MINUTE + F.col("p.ago")
    speed, course = F.col("p.sog") * KM_PER_NAUTICAL_MILE / 3600, F.radians("p.cog")
    states = states.withColumns({"vx": speed * F.sin(course), "vy": speed * F.cos(course)})
    east = KM_PER_DEGREE * math.cos(math.radians(cfg.centre_lat))
    return states.select(
        "mmsi", "minute", (F.col("p.lon") * east + F.col("vx") * late).alias("x"), (F.col("p.lat") * KM_PER_DEGREE + F.col("vy") * late).alias("y"), "vx", "vy"
    )


def _in_cells(states: DataFrame, side: str, reach: float) -> DataFrame:
    """A row for each piece of the path ahead and each cell that it touches, widened by ``reach`` km."""
    pieces = states.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(AHEAD_SEC // PIECE_SEC - 1))))
    for cell, at, speed in (("cx", "x", "vx"), ("cy", "y", "vy")):
        start = F.col(at) + F.col(speed) * F.col("piece") * PIECE_SEC
        end = start + F.col(speed) * PIECE_SEC
        edge = lambda v: F.floor(v / CELL_KM)
        pieces = pieces.withColumn(cell, F.explode(F.sequence(edge(F.least(start, end) - reach), edge(F.greatest(start, end) + reach))))
    return pieces.select("minute", "piece", "cx", "cy", *[F.col(c).alias(f"{c}_{side}") for c in ("mmsi", "x", "y", "vx", "vy")])


def pairs_at_risk(states: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """``(mmsi_a, mmsi_b, minute, cpa_km)`` for each pair that would be within ``collision_km`` in the next ten minutes."""
    # A little more than the limit, so that rounding never separates a pair at the edge of two cells.
    a, b = _in_cells(states, "a", 0.0), _in_cells(states, "b", cfg.collision_km * 1.001)
    both = a.join(b, ["minute", "piece", "cx", "cy"]).where("mmsi_a < mmsi_b")
    dx, dy, dvx, dvy = (F.col(f"{c}_a") - F.col(f"{c}_b") for c in ("x", "y", "vx", "vy"))
    square = dvx * dvx + dvy * dvy
    when = F.when(square > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(AHEAD_SEC)), -(dx * dvx + dy * dvy) / square))).otherwise(F.lit(0.0))
    both = both.select("mmsi_a", "mmsi_b", "minute", dx.alias("dx"), dy.alias("dy"), dvx.alias("dvx"), dvy.alias("dvy"), when.alias("t"))
    km = F.sqrt(F.pow(F.col("dx") + F.col("dvx") * F.col("t"), 2) + F.pow(F.col("dy") + F.col("dvy") * F.col("t"), 2))
    near = both.select("mmsi_a", "mmsi_b", "minute", km.alias("km")).where(F.col("km") <= cfg.collision_km)
    # Pairs that meet in several pieces or cells have the same distance in each.
    return near.groupBy("mmsi_a", "mmsi_b", "minute").agg(F.min("km").alias("cpa_km"))


def collision_warnings(pings: DataFrame, pairs: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """Every warning with the close encounter it foresaw, and the encounters that none foresaw.

    ``pings`` have ``cog``; ``pairs`` are close ping pairs. Minutes at risk and close
    moments are put in one row per pair and minute before they are sorted, so a pair
    that sails together for weeks has a row for each minute at most.
    """
    pair = ["mmsi_a", "mmsi_b"]
    met = F.unix_seconds("collision_ts")
    close = pairs.groupBy(*pair, F.floor(met / MINUTE).alias("minute")).agg(F.min(met).alias("close"))
    minutes = pairs_at_risk(minute_states(pings, cfg), cfg).join(close, [*pair, "minute"], "full")
    in_order, reverse = (Window.partitionBy(*pair).orderBy(order) for order in (F.asc("minute"), F.desc("minute")))
    at_risk = F.col("cpa_km").isNotNull()
    before = F.last(F.when(at_risk, F.col("minute")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = at_risk & F.coalesce((F.col("minute") - before) * MINUTE > AHEAD_SEC, F.lit(True))
    minutes = minutes.withColumn("begins", begins.cast("int")).withColumn("next_close", F.last("close", ignorenulls=True).over(reverse))
    minutes = minutes.withColumn("warning_no", F.sum("begins").over(in_order).cast("int"))
    # Close moments before a pair's first warning have number 0. All of a pair's rows are in one
    # task by now, so whether any warning foresaw a close moment is known without joining pings again.
    groups = minutes.groupBy(*pair, "warning_no").agg(
        F.min(F.when(at_risk, F.col("minute") * MINUTE)).alias("first"), F.max(F.when(at_risk, F.col("minute") * MINUTE)).alias("last"),
        F.min("cpa_km").alias("cpa_km"), F.min(F.when(at_risk, F.col("next_close"))).alias("next_close"), F.min("close").alias("close"),
    )
    groups = groups.withColumn("foreseen", F.when(F.col("next_close") <= F.col("last") + AHEAD_SEC, F.col("next_close")))
    of_pair = Window.partitionBy(*pair)
    groups = groups.withColumns({
        "unannounced": F.when(F.count("foreseen").over(of_pair) == 0, F.min("close").over(of_pair)),
        "is_first": F.col("warning_no") == F.min("warning_no").over(of_pair),
    })

    def row(number: Column, first: Column, last: Column, km: Column, close: Column) -> Column:
        times = {"first_ts": first, "last_ts": last, "close_ts": close}
        times = {name: F.timestamp_seconds(sec).alias(name) for name, sec in times.items()}
        return F.struct(number.alias("warning_no"), times["first_ts"], times["last_ts"], km.alias("cpa_km"), times["close_ts"])

    none = F.lit(None).cast("bigint")
    warning = row(F.col("warning_no"), F.col("first"), F.col("last"), F.col("cpa_km"), F.col("foreseen"))
    missed = row(F.lit(0), none, none, none.cast("double"), F.col("unannounced"))
    rows = F.array(F.when(F.col("warning_no") > 0, warning), F.when(F.col("is_first") & F.col("unannounced").isNotNull(), missed))
    return groups.select(*pair, F.inline(F.array_compact(rows)))


def warnings_sql(cfg: DetectionConfig = DEFAULT, pings: str = "despiked", pairs: str = "pairs") -> str:
    """DuckDB statement of the warnings, comparing all vessels of each minute."""
    east = KM_PER_DEGREE * math.cos(math.radians(cfg.centre_lat))
    return f""",
latest AS (
  SELECT mmsi, epoch(ts)::BIGINT AS sec, ceil(epoch(ts) / 60)::BIGINT AS minute, lat, lon, sog * 1.852 / 3600 AS v, radians(cog) AS c,
    row_number() OVER (PARTITION BY mmsi, ceil(epoch(ts) / 60) ORDER BY ts DESC, lat, lon, sog, cog) AS rn
  FROM {pings} WHERE cog >= 0 AND cog < 360
),
states AS (
  SELECT mmsi, minute, v * sin(c) AS vx, v * cos(c) AS vy, lon * {east!r} + v * sin(c) * (minute * 60 - sec) AS x,
    lat * {KM_PER_DEGREE} + v * cos(c) * (minute * 60 - sec) AS y
  FROM latest WHERE rn = 1
),
moves AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, minute, a.x - b.x AS dx, a.y - b.y AS dy, a.vx - b.vx AS dvx, a.vy - b.vy AS dvy
  FROM states a JOIN states b USING (minute) WHERE a.mmsi < b.mmsi
),
nearest AS (
  SELECT *, CASE WHEN dvx * dvx + dvy * dvy > 0 THEN greatest(0, least(600, -(dx * dvx + dy * dvy) / (dvx * dvx + dvy * dvy))) ELSE 0 END AS t FROM moves
),
risky AS (SELECT mmsi_a, mmsi_b, minute, sqrt((dx + dvx * t) ** 2 + (dy + dvy * t) ** 2) AS km FROM nearest WHERE km <= {cfg.collision_km}),
gaps AS (SELECT *, minute - lag(minute) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY minute) AS pause FROM risky),
runs AS (SELECT *, sum((pause IS NULL OR pause > 10)::INTEGER) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY minute) AS warning_no FROM gaps),
warned AS (SELECT mmsi_a, mmsi_b, warning_no, min(minute) * 60 AS first, max(minute) * 60 AS last, min(km) AS cpa_km FROM runs GROUP BY ALL),
timed AS (
  SELECT w.*, (SELECT min(collision_ts) FROM {pairs} p WHERE p.mmsi_a = w.mmsi_a AND p.mmsi_b = w.mmsi_b
    AND epoch(p.collision_ts) BETWEEN w.first AND w.last + 600) AS close_ts
  FROM warned w
)
SELECT mmsi_a, mmsi_b, warning_no::INTEGER AS warning_no, make_timestamp((first * 1000000)::BIGINT) AS first_ts,
  make_timestamp((last * 1000000)::BIGINT) AS last_ts, cpa_km, close_ts FROM timed
UNION ALL
SELECT mmsi_a, mmsi_b, 0, NULL, NULL, NULL, min(collision_ts) FROM {pairs} p
WHERE NOT EXISTS (SELECT 1 FROM timed t WHERE t.mmsi_a = p.mmsi_a AND t.mmsi_b = p.mmsi_b AND close_ts IS NOT NULL) GROUP BY ALL"""
