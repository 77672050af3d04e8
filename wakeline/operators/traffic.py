"""Cheap traffic estimates: distinct vessels per day, speed quantiles, busy cells.

Each is one aggregation pass with mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles) or plain counts, so
partial results combine map-side and no group is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT, DetectionConfig
from wakeline.functions.text import display_text
from wakeline.operators.inventory import utc_date

# Relative standard deviation of the distinct-count sketch; the guaranteed
# bound is a few times this.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_vessels_per_day(pings: DataFrame) -> DataFrame:
    """Estimated distinct vessels per UTC day."""
    return pings.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("mmsi", rsd=DISTINCT_RSD).cast("bigint").alias("vessels_est")
    )


def approx_speed_quantiles(pings: DataFrame) -> DataFrame:
    """Per display ship type: exact count and approximate median and 95th percentile speed."""
    q = F.percentile_approx("sog", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        pings.groupBy(display_text(F.col("ship_type")).alias("ship_type"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("ship_type", "n", F.col("_q")[0].alias("sog_p50"), F.col("_q")[1].alias("sog_p95"))
    )


def approx_busy_cells(pings: DataFrame, cfg: DetectionConfig = DEFAULT, share: float = 0.0075) -> DataFrame:
    """Grid cells holding at least ``share`` of all pings, with their counts.

    Counts per cell are exact (a combining aggregate), and the total comes from
    the cell counts, whose number is bounded by the area, not the data.
    """
    g = cfg.grid_deg
    cells = pings.groupBy(
        F.floor(F.col("lat") / g).cast("int").alias("cell_y"), F.floor(F.col("lon") / g).cast("int").alias("cell_x")
    ).agg(F.count(F.lit(1)).alias("pings_est"))
    total = F.sum("pings_est").over(Window.partitionBy())
    return cells.withColumn("_n", total).filter(F.col("pings_est") >= F.col("_n") * share).drop("_n")
