"""Why a vessel's track ends after a close encounter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds after the closest moment between which a vessel should have been heard.
WINDOW_FROM_SEC, WINDOW_TO_SEC = 180, 600
BLOCK_SEC = 600
STOPPED_REASONS = ("not_under_way", "too_slow")
_SIDE = ["mmsi_a", "mmsi_b", "side"]
_DAY_SEC = 86400


def _block(sec):
    return F.floor(sec / BLOCK_SEC)


def silent_sides(closest: DataFrame, pings: DataFrame) -> DataFrame:
    """``(mmsi_a, mmsi_b, side, mmsi, start, end)`` for each vessel of a close
    encounter without a ping from ``start`` to ``end``, seconds both included."""
    side = lambda name: F.struct(F.lit(name).alias("side"), F.col(f"mmsi_{name}").alias("mmsi"))
    met = F.unix_seconds("collision_ts")
    sides = closest.select("mmsi_a", "mmsi_b", (met + WINDOW_FROM_SEC).alias("start"), (met + WINDOW_TO_SEC).alias("end"), F.inline(F.array(side("a"), side("b"))))
    heard = pings.select("mmsi", F.unix_seconds("ts").alias("sec")).withColumn("block", _block(F.col("sec")))
    looked = sides.withColumn("block", F.explode(F.sequence(_block(F.col("start")), _block(F.col("end")))))
    heard = looked.join(heard, ["mmsi", "block"]).where(F.col("sec").between(F.col("start"), F.col("end")))
    return sides.join(heard.select(*_SIDE).distinct(), _SIDE, "left_anti")


def _heard_again(sides: DataFrame, lines: DataFrame) -> DataFrame:
    """``_SIDE`` and ``later``, the vessel's first line in a time block after the window's last one.

    A vessel's lines are reduced to the first of each block before they are sorted
    with its encounters, so a task holds a row for every ten minutes, not for every line.
    """
    firsts = lines.groupBy("mmsi", "block").agg(F.min("sec").alias("first"))
    ends = sides.select("mmsi", _block(F.col("end")).alias("block"), F.lit(None).cast("bigint").alias("first"), *_SIDE)
    both = ends.unionByName(firsts, allowMissingColumns=True)
    following = Window.partitionBy("mmsi").orderBy(F.desc("block")).rangeBetween(Window.unboundedPreceding, -1)
    return both.withColumn("later", F.min("first").over(following)).where("side is not null").select(*_SIDE, "later")


def _missing_days(sides: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """``_SIDE`` of the windows that start on a day without a complete file, in a time its files don't cover."""
    day = F.unix_date("file_date").cast("bigint").alias("day")
    whole = files.where("status = 'ok'").select(day).distinct()
    sides = sides.withColumn("day", F.floor(F.col("start") / _DAY_SEC)).join(whole, "day", "left_anti")
    partial = files.select(F.col("file_name").alias("source_file"), day).join(whole, "day", "left_anti")
    covered = lines.join(partial, "source_file").select("day", "sec", "block").distinct()
    looked = sides.withColumn("block", F.explode(F.sequence(_block(F.col("start")), _block(F.col("end")))))
    covered = looked.join(covered, ["day", "block"]).where(F.col("sec").between(F.col("start"), F.col("end")))
    return sides.select(*_SIDE).join(covered.select(*_SIDE).distinct(), _SIDE, "left_anti")


def silence_causes(closest: DataFrame, pings: DataFrame, reports: DataFrame, files: DataFrame, tiers: DataFrame) -> DataFrame:
    """One row for each vessel of a close encounter that was not heard three to ten minutes later, with the cause.

    ``reports`` has every report line's ``source_file``, ``mmsi``, ``ts`` and ``reason`` for
    which cleaning rejected it, ``files`` the manifest of the files, and ``tiers`` the
    validation tier of each pair.
    """
    sides = silent_sides(closest, pings)
    lines = reports.where("ts is not null").select("source_file", "mmsi", "reason", F.unix_seconds("ts").alias("sec"))
    lines = lines.withColumn("block", _block(F.col("sec")))
    looked = sides.withColumn("block", F.explode(F.sequence(_block(F.col("start")), _block(F.col("end")))))
    inside = F.col("sec").between(F.col("start"), F.col("end"))
    found = looked.join(lines, ["mmsi", "block"]).groupBy(*_SIDE).agg(
        F.max(inside & F.coalesce(F.col("reason").isin(*STOPPED_REASONS), F.lit(False))).alias("stopped"),
        F.max(inside & F.coalesce(F.col("reason") == "out_of_scope", F.lit(False))).alias("outside"),
        F.max(inside).alias("any_line"),
        F.min(F.when(F.col("sec") > F.col("end"), F.col("sec"))).alias("soon"),
    )
    missing = _missing_days(sides, lines, files).withColumn("missing", F.lit(True))
    cause = (
        F.when(F.col("stopped"), "stopped")
        .when(F.col("outside"), "out_of_scope")
        .when(F.col("any_line"), "bad_reports")
        .when(F.col("missing"), "missing_data")
        .otherwise("silent")
    )
    joined = sides.join(found, _SIDE, "left").join(missing, _SIDE, "left").join(_heard_again(sides, lines), _SIDE, "left")
    return joined.join(tiers.select("mmsi_a", "mmsi_b", "tier"), ["mmsi_a", "mmsi_b"], "left").select(
        *_SIDE, "mmsi", cause.alias("cause"), F.timestamp_seconds(F.coalesce("soon", "later")).alias("heard_again"), "tier"
    )


def silence_sql(closest: str = "closest", pings: str = "despiked", tiers: str = "assessed") -> str:
    """DuckDB statement of the causes, looking up each window among all lines."""
    within = lambda ts: f"epoch({ts}) BETWEEN s.start_sec AND s.end_sec"
    line = lambda extra: f"EXISTS (SELECT 1 FROM tagged t WHERE t.p_mmsi = s.mmsi AND {within('t.p_ts')}{extra})"
    return f""",
watched AS (
  SELECT mmsi_a, mmsi_b, side, CASE side WHEN 'a' THEN mmsi_a ELSE mmsi_b END AS mmsi,
    epoch(collision_ts)::BIGINT + {WINDOW_FROM_SEC} AS start_sec, epoch(collision_ts)::BIGINT + {WINDOW_TO_SEC} AS end_sec
  FROM {closest}, (VALUES ('a'), ('b')) v(side)
),
quiet AS (SELECT * FROM watched s WHERE NOT EXISTS (SELECT 1 FROM {pings} p WHERE p.mmsi = s.mmsi AND {within('p.ts')})),
quiet_days AS (SELECT *, make_timestamp(start_sec * 1000000)::DATE AS day FROM quiet)
SELECT s.mmsi_a, s.mmsi_b, side, s.mmsi,
  CASE WHEN {line(" AND reason IN ('not_under_way', 'too_slow')")} THEN 'stopped'
    WHEN {line(" AND reason = 'out_of_scope'")} THEN 'out_of_scope' WHEN {line("")} THEN 'bad_reports'
    WHEN NOT EXISTS (SELECT 1 FROM report_files f WHERE f.file_date = s.day AND f.status = 'ok')
      AND NOT EXISTS (SELECT 1 FROM tagged t JOIN report_files f ON f.file_name = t.source_file WHERE f.file_date = s.day AND {within('t.p_ts')})
      THEN 'missing_data'
    ELSE 'silent' END AS cause,
  (SELECT min(t.p_ts) FROM tagged t WHERE t.p_mmsi = s.mmsi AND epoch(t.p_ts) > s.end_sec) AS heard_again, e.tier
FROM quiet_days s LEFT JOIN {tiers} e ON e.mmsi_a = s.mmsi_a AND e.mmsi_b = s.mmsi_b"""
