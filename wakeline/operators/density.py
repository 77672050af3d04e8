"""Traffic density: the time vessels spend in each grid cell, and close encounters per time spent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT, DetectionConfig
from wakeline.operators.encounters import encounter_hotspots
from wakeline.operators.interpolation import track_lines


def _crossings(field: str, width: float) -> Column:
    """Where on a track line, from 0 to 1, it crosses cell edges in one coordinate."""
    v0, v1 = F.col(f"{field}0"), F.col(f"{field}1")
    first, last = F.floor(F.least(v0, v1) / width) + 1, F.ceil(F.greatest(v0, v1) / width) - 1
    shares = F.transform(F.sequence(first, last), lambda edge: (edge * width - v0) / (v1 - v0))
    return F.when(first <= last, shares).otherwise(F.array().cast("array<double>"))


def cell_seconds(pings: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """``(cell_y, cell_x, seconds)``: the time all vessels together spent in each cell.

    Each line between two reports is cut at the cell edges it crosses; its time is
    divided by length. Partial sums are combined before the shuffle, so a busy
    harbour or vessel costs no more than others.
    """
    lines = track_lines(pings).where("s1 > s0")
    cuts = F.array_sort(F.concat(F.array(F.lit(0.0), F.lit(1.0)), _crossings("lat", cfg.grid_deg), _crossings("lon", cfg.grid_deg)))
    stretch = lambda i: F.struct(F.get("cuts", i - 1).alias("start"), F.get("cuts", i).alias("end"))
    lines = lines.withColumn("cuts", cuts)
    lines = lines.select("*", F.inline(F.transform(F.sequence(F.lit(1), F.size("cuts") - 1), stretch)))
    middle = (F.col("start") + F.col("end")) / 2
    cell = lambda field: F.floor((F.col(f"{field}0") + (F.col(f"{field}1") - F.col(f"{field}0")) * middle) / cfg.grid_deg).cast("int")
    spent = (F.col("end") - F.col("start")) * (F.col("s1") - F.col("s0"))
    return lines.groupBy(cell("lat").alias("cell_y"), cell("lon").alias("cell_x")).agg(F.sum(spent).alias("seconds"))


def traffic_density(pings: DataFrame, closest: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """Vessel hours per cell, its close encounters, and encounters per 1,000 vessel hours.

    Cells with less than a second of vessel time and no encounter are left out.
    """
    met = encounter_hotspots(closest, cfg).select("cell_y", "cell_x", F.col("pairs").alias("encounters"))
    cells = cell_seconds(pings, cfg).join(met, ["cell_y", "cell_x"], "full")
    hours, encounters = F.coalesce("seconds", F.lit(0.0)) / 3600, F.coalesce("encounters", F.lit(0))
    # Sums of parts of a second may fall just short of it.
    return cells.where((F.round("seconds", 6) >= 1) | (encounters > 0)).select(
        "cell_y", "cell_x", hours.alias("vessel_hours"), encounters.cast("bigint").alias("encounters"),
        F.when(hours > 0, 1000 * encounters / hours).alias("per_1000_hours"),
    )


def density_sql(cfg: DetectionConfig = DEFAULT, lines: str = "lines", closest: str = "closest") -> str:
    """DuckDB statement of the density, from the overlap of each line with each cell around it."""
    g = cfg.grid_deg
    cells = lambda field: f"unnest(range(floor(least({field}0, {field}1) / {g})::INTEGER, floor(greatest({field}0, {field}1) / {g})::INTEGER + 1))"

    def part(field: str, cell: str, pick: str, still: int) -> str:
        edges = ", ".join(f"({cell} + {k}) * {g} - {field}0" for k in (0, 1))
        shares = ", ".join(f"({e}) / ({field}1 - {field}0)" for e in edges.split(", "))
        return f"CASE WHEN {field}0 = {field}1 THEN {still} ELSE {pick}({shares}) END"

    return f""",
rows_crossed AS (SELECT *, {cells('lat')} AS cell_y FROM {lines} WHERE s1 - s0 <= 600),
cells_crossed AS (SELECT *, {cells('lon')} AS cell_x FROM rows_crossed),
parts AS (
  SELECT cell_y, cell_x, (s1 - s0) * greatest(0, least(1, {part('lat', 'cell_y', 'greatest', 1)}, {part('lon', 'cell_x', 'greatest', 1)})
    - greatest(0, {part('lat', 'cell_y', 'least', 0)}, {part('lon', 'cell_x', 'least', 0)})) AS seconds
  FROM cells_crossed
),
spent AS (SELECT cell_y, cell_x, sum(seconds) AS seconds FROM parts GROUP BY ALL),
met AS (
  SELECT floor(collision_lat / {g})::INTEGER AS cell_y, floor(collision_lon / {g})::INTEGER AS cell_x, count(*) AS encounters
  FROM {closest} GROUP BY ALL
)
SELECT cell_y, cell_x, coalesce(seconds, 0) / 3600 AS vessel_hours, coalesce(encounters, 0) AS encounters,
  CASE WHEN seconds > 0 THEN 1000 * coalesce(encounters, 0) / (seconds / 3600) END AS per_1000_hours
FROM spent FULL JOIN met USING (cell_y, cell_x) WHERE round(seconds, 6) >= 1 OR encounters > 0"""
