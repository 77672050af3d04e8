"""Result tables for selected events: report rows, map tracks and extents.

They replace single-machine console and plotting code with Spark jobs that
work for any number of events at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT, DetectionConfig
from wakeline.functions.geo import mercator_x, mercator_y, round_half_away
from wakeline.functions.text import display_text
from wakeline.operators.proximity import maybe_broadcast

REPORT_COLUMNS = [
    "mmsi_a", "name_a", "ship_type_a", "mmsi_b", "name_b", "ship_type_b", "collision_ts",
    "collision_lat", "collision_lon", "dist_m", "pre_dist_m", "near_dist_m", "post_dist_m",
    "a_collision_to_near_m", "b_collision_to_near_m", "approach_m", "diverge_m",
    "approach_rate_knots", "diverge_rate_knots", "near_consistent", "both_continue_normally_after",
    "post_impact_anomaly", "is_tug_like", "validation_score",
]
_KM_TO_M = {
    "dist_m": "dist_km", "pre_dist_m": "pre_dist_km", "near_dist_m": "near_dist_km",
    "post_dist_m": "post_dist_km", "a_collision_to_near_m": "a_collision_to_near_km",
    "b_collision_to_near_m": "b_collision_to_near_km", "approach_m": "approach_km", "diverge_m": "diverge_km",
}
TRAJECTORY_COLUMNS = ["mmsi_a", "mmsi_b", "mmsi", "ts", "lat", "lon", "sog", "name", "ship_type"]
PROJECTED_COLUMNS = ["mmsi_a", "mmsi_b", "kind", "mmsi", "ts", "lat", "lon", "x", "y"]
# Padding of a map window: this share of the range plus this many metres per side.
EXTENT_PAD_SHARE = 0.3
EXTENT_PAD_M = 500.0


def event_report(assessed: DataFrame) -> DataFrame:
    """Human-readable rows: display names, rounded position, metres, rates, flags, score."""
    return assessed.select(
        "mmsi_a",
        display_text(F.col("name_a")).alias("name_a"),
        display_text(F.col("ship_type_a")).alias("ship_type_a"),
        "mmsi_b",
        display_text(F.col("name_b")).alias("name_b"),
        display_text(F.col("ship_type_b")).alias("ship_type_b"),
        "collision_ts",
        round_half_away("collision_lat", 6).alias("collision_lat"),
        round_half_away("collision_lon", 6).alias("collision_lon"),
        *[round_half_away(F.col(km) * 1000.0, 1).alias(m) for m, km in _KM_TO_M.items()],
        round_half_away("approach_rate_knots", 1).alias("approach_rate_knots"),
        round_half_away("diverge_rate_knots", 1).alias("diverge_rate_knots"),
        "near_consistent", "both_continue_normally_after", "post_impact_anomaly", "is_tug_like",
        round_half_away("validation_score", 3).alias("validation_score"),
        *[c for c in ("tier",) if c in assessed.columns],
    )


def extract_trajectories(
    events: DataFrame, pings: DataFrame, cfg: DetectionConfig = DEFAULT, max_events: int | None = None
) -> DataFrame:
    """Both vessels' pings within ``window_sec`` of each event (ends included),
    ordered by pair, vessel and time for drawing."""
    if "event_sec" not in events.columns:
        events = events.withColumn("event_sec", F.unix_seconds("collision_ts"))
    sides = events.select(
        "mmsi_a", "mmsi_b", "event_sec",
        F.explode(F.array(F.col("mmsi_a"), F.col("mmsi_b"))).alias("mmsi"),
    )
    p = pings.withColumn("_sec", F.unix_seconds("ts"))
    bound = None if max_events is None else 2 * max_events
    joined = p.join(maybe_broadcast(sides, bound), "mmsi").filter(
        F.abs(F.col("_sec") - F.col("event_sec")) <= cfg.window_sec
    )
    return joined.select(*TRAJECTORY_COLUMNS).orderBy("mmsi_a", "mmsi_b", "mmsi", "ts")


def project_tracks(trajectories: DataFrame, events: DataFrame) -> DataFrame:
    """Track pings (kind ``ping``) and event points (kind ``event``) in web-map metres."""
    pings = trajectories.select("mmsi_a", "mmsi_b", F.lit("ping").alias("kind"), "mmsi", "ts", "lat", "lon")
    points = events.select(
        "mmsi_a", "mmsi_b", F.lit("event").alias("kind"), F.lit(None).cast("string").alias("mmsi"),
        F.col("collision_ts").alias("ts"), F.col("collision_lat").alias("lat"), F.col("collision_lon").alias("lon"),
    )
    return (
        pings.unionByName(points)
        .withColumn("x", mercator_x("lon"))
        .withColumn("y", mercator_y("lat"))
        .select(*PROJECTED_COLUMNS)
    )


def track_polylines(projected: DataFrame, trajectories: DataFrame | None = None) -> DataFrame:
    """One time-ordered path per event and vessel with start, end and a label.

    A path covers one vessel for the event window only, so the collected list
    is bounded by the window, not by the data.
    """
    pts = projected.filter(F.col("kind") == "ping")
    grouped = pts.groupBy("mmsi_a", "mmsi_b", "mmsi").agg(
        F.array_sort(F.collect_list(F.struct("ts", "x", "y"))).alias("path"),
        F.count(F.lit(1)).alias("n"),
    )
    out = grouped.select(
        "mmsi_a", "mmsi_b", "mmsi", "path", "n",
        F.col("path")[0]["x"].alias("start_x"), F.col("path")[0]["y"].alias("start_y"),
        F.element_at("path", -1)["x"].alias("end_x"), F.element_at("path", -1)["y"].alias("end_y"),
    )
    if trajectories is None:
        return out.withColumn("label", F.col("mmsi"))
    names = trajectories.groupBy("mmsi_a", "mmsi_b", "mmsi").agg(
        F.max_by(display_text(F.col("name")), F.struct("ts", display_text(F.col("name")))).alias("_name")
    )
    return (
        out.join(names, ["mmsi_a", "mmsi_b", "mmsi"], "left")
        .withColumn("label", F.concat(F.coalesce("_name", F.lit("N/A")), F.lit(" ("), F.col("mmsi"), F.lit(")")))
        .drop("_name")
    )


def event_extent(projected: DataFrame) -> DataFrame:
    """Map window per event: bounds of its points padded by 30% of the range plus 500 m."""
    b = projected.groupBy("mmsi_a", "mmsi_b").agg(
        F.min("x").alias("_x0"), F.max("x").alias("_x1"), F.min("y").alias("_y0"), F.max("y").alias("_y1")
    )
    px = EXTENT_PAD_SHARE * (F.col("_x1") - F.col("_x0")) + EXTENT_PAD_M
    py = EXTENT_PAD_SHARE * (F.col("_y1") - F.col("_y0")) + EXTENT_PAD_M
    return b.select(
        "mmsi_a", "mmsi_b",
        (F.col("_x0") - px).alias("x_min"), (F.col("_x1") + px).alias("x_max"),
        (F.col("_y0") - py).alias("y_min"), (F.col("_y1") + py).alias("y_max"),
    )
