"""Checks of the input itself: files, late lines, repeats and vessel identities.

Dimension tables (the file manifest) are joined without hints; Spark
broadcasts them when their measured size is under its broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.text import display_text, display_text_sql
from wakeline.operators.cleaning import clean_pings_cte, parse_reports


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def input_inventory(raw: DataFrame) -> DataFrame:
    """Each input file with its number of report lines."""
    return raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))


def _file_stats(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per source file: lines, late lines, largest lateness in days, unparsed times."""
    parsed = parse_reports(raw).select("source_file", "ts")
    manifest = files.select(F.col("file_name").alias("source_file"), "file_date")
    day = utc_date(F.col("ts"))
    late = F.col("file_date").isNotNull() & (day < F.col("file_date"))
    return (
        parsed.join(manifest, "source_file", "left")
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
            F.max(F.when(late, F.datediff("file_date", day))).alias("max_late_days"),
            F.count_if(F.col("ts").isNull()).alias("unparsed_times"),
        )
    )


def late_reports(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: lines, lines sent on an earlier day than the file's, and the largest delay in days."""
    return _file_stats(raw, files).select(
        "source_file", "lines", "late", F.col("max_late_days").cast("int").alias("max_late_days")
    )


def month_file_check(raw: DataFrame, files: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row per day of the period: its file, status, lines, late and unparsed lines, completeness."""
    spark = raw.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("file_date")
    )
    stats = _file_stats(raw, files)
    out = (
        days.join(files.select("file_date", "file_name", "status"), "file_date", "left")
        .join(stats, F.col("file_name") == F.col("source_file"), "left")
        .select(
            "file_date",
            "file_name",
            "status",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("late", F.lit(0)).cast("bigint").alias("late_lines"),
            F.coalesce("unparsed_times", F.lit(0)).cast("bigint").alias("unparsed_times"),
        )
    )
    return out.withColumn("complete", F.coalesce((F.col("status") == "ok") & (F.col("lines") > 0), F.lit(False)))


def duplicate_reports(pings: DataFrame) -> DataFrame:
    """Per vessel with any repeat: exact repeated pings and seconds with conflicting positions.

    Distinct counts are built from grouped counts, so a vessel sending a large
    share of all reports is combined map-side rather than in one task.
    """
    exact = (
        pings.groupBy("mmsi", "ts", "lat", "lon", "sog", "name", "ship_type")
        .count()
        .groupBy("mmsi")
        .agg((F.sum("count") - F.count(F.lit(1))).alias("exact_repeats"))
    )
    conflicts = (
        pings.select("mmsi", "ts", "lat", "lon")
        .distinct()
        .groupBy("mmsi", "ts")
        .count()
        .groupBy("mmsi")
        .agg(F.count_if(F.col("count") >= 2).alias("conflicting_seconds"))
    )
    return (
        exact.join(conflicts, "mmsi", "full")
        .select(
            "mmsi",
            F.coalesce("exact_repeats", F.lit(0)).cast("bigint").alias("exact_repeats"),
            F.coalesce("conflicting_seconds", F.lit(0)).cast("bigint").alias("conflicting_seconds"),
        )
        .filter((F.col("exact_repeats") > 0) | (F.col("conflicting_seconds") > 0))
    )


def vessel_names(pings: DataFrame) -> DataFrame:
    """Per vessel, each display name and type it broadcast, with count and time span."""
    return (
        pings.groupBy(
            "mmsi",
            display_text(F.col("name")).alias("display_name"),
            display_text(F.col("ship_type")).alias("display_type"),
        )
        .agg(F.count(F.lit(1)).alias("pings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


# --- DuckDB statements that state the same results, for tests ------------------

INPUT_INVENTORY_SQL = "SELECT source_file, count(*) AS lines FROM ais_reports GROUP BY source_file"

_FILE_STATS = """stats AS (
  SELECT r.source_file, count(*) AS lines,
    count(*) FILTER (WHERE f.file_date IS NOT NULL AND CAST(p_ts AS DATE) < f.file_date) AS late,
    max(CASE WHEN CAST(p_ts AS DATE) < f.file_date THEN f.file_date - CAST(p_ts AS DATE) END) AS max_late_days,
    count(*) FILTER (WHERE p_ts IS NULL) AS unparsed_times
  FROM parsed r LEFT JOIN report_files f ON f.file_name = r.source_file
  GROUP BY r.source_file
)"""

LATE_REPORTS_SQL = f"""WITH {clean_pings_cte()},
{_FILE_STATS}
SELECT source_file, lines, late, CAST(max_late_days AS INTEGER) AS max_late_days FROM stats"""

MONTH_FILE_CHECK_SQL = f"""WITH {clean_pings_cte()},
{_FILE_STATS},
days AS (SELECT CAST(d AS DATE) AS file_date FROM range(DATE '2021-12-01', DATE '2022-01-01', INTERVAL 1 DAY) t(d))
SELECT d.file_date, f.file_name, f.status, coalesce(s.lines, 0) AS lines, coalesce(s.late, 0) AS late_lines,
  coalesce(s.unparsed_times, 0) AS unparsed_times, coalesce(f.status = 'ok' AND coalesce(s.lines, 0) > 0, false) AS complete
FROM days d LEFT JOIN report_files f ON f.file_date = d.file_date LEFT JOIN stats s ON s.source_file = f.file_name"""

DUPLICATE_REPORTS_SQL = f"""WITH {clean_pings_cte()},
ex AS (SELECT mmsi, count(*) - count(DISTINCT (ts, lat, lon, sog, name, ship_type)) AS exact_repeats FROM clean_pings GROUP BY mmsi),
cf AS (SELECT mmsi, count(*) AS conflicting_seconds FROM (
  SELECT mmsi, ts FROM clean_pings GROUP BY mmsi, ts HAVING count(DISTINCT (lat, lon)) >= 2) GROUP BY mmsi)
SELECT ex.mmsi, ex.exact_repeats, coalesce(cf.conflicting_seconds, 0) AS conflicting_seconds
FROM ex LEFT JOIN cf USING (mmsi) WHERE ex.exact_repeats > 0 OR coalesce(cf.conflicting_seconds, 0) > 0"""

VESSEL_NAMES_SQL = f"""WITH {clean_pings_cte()}
SELECT mmsi, {display_text_sql('name')} AS display_name, {display_text_sql('ship_type')} AS display_type,
  count(*) AS pings, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean_pings GROUP BY ALL"""
