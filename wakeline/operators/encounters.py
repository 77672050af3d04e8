"""Analyses of close encounters beyond the single best event: where, when,
who with, how often, and what happened afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT, DetectionConfig
from wakeline.operators.components import connected_components
from wakeline.operators.features import event_sides
from wakeline.operators.inventory import utc_date

SECONDS_PER_DAY = 86400


def encounter_hotspots(closest: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """Closest-approach points counted per grid cell."""
    g = cfg.grid_deg
    return closest.groupBy(
        F.floor(F.col("collision_lat") / g).cast("int").alias("cell_y"),
        F.floor(F.col("collision_lon") / g).cast("int").alias("cell_x"),
    ).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("dist_km") <= 0.1).alias("under_100m"),
        F.min("dist_km").alias("min_dist_km"),
    )


def vessel_encounter_history(closest: DataFrame, events: DataFrame) -> DataFrame:
    """Per vessel: partners it came close to, its closest call, and how many of
    its pairs reached validation."""
    flagged = closest.join(
        events.select("mmsi_a", "mmsi_b", F.lit(1).alias("_in_top")), ["mmsi_a", "mmsi_b"], "left"
    )
    both = flagged.select(
        F.inline(
            F.array(
                F.struct(F.col("mmsi_a").alias("mmsi"), F.col("mmsi_b").alias("partner")),
                F.struct(F.col("mmsi_b").alias("mmsi"), F.col("mmsi_a").alias("partner")),
            )
        ),
        "dist_km",
        "collision_ts",
        "_in_top",
    )
    return both.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("partners"),
        F.min(F.struct("dist_km", "partner", "collision_ts")).alias("_c"),
        F.count("_in_top").alias("in_top_events"),
    ).select(
        "mmsi",
        "partners",
        F.col("_c.dist_km").alias("closest_km"),
        F.col("_c.partner").alias("closest_partner"),
        F.col("_c.collision_ts").alias("closest_ts"),
        "in_top_events",
    )


def encounters_by_day(pairs: DataFrame) -> DataFrame:
    """Per UTC day: close ping pairs, distinct vessel pairs and vessels, least distance."""
    p = pairs.withColumn("day", utc_date(F.col("collision_ts")))
    per_pair = p.groupBy("day", "mmsi_a", "mmsi_b").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("dist_km").alias("_min")
    )
    # Each pair counts with its first vessel, so one pass gives pairs and vessels.
    sides = F.array(
        F.struct(F.col("mmsi_a").alias("mmsi"), F.col("_rows"), F.lit(1).alias("_pairs")),
        F.struct(F.col("mmsi_b").alias("mmsi"), F.lit(0).cast("bigint").alias("_rows"), F.lit(0).alias("_pairs")),
    )
    per_vessel = per_pair.select("day", "_min", F.inline(sides)).groupBy("day", "mmsi").agg(
        F.sum("_rows").alias("_rows"), F.sum("_pairs").alias("_pairs"), F.min("_min").alias("_min")
    )
    return per_vessel.groupBy("day").agg(
        F.sum("_rows").alias("close_pairs"),
        F.sum("_pairs").alias("vessel_pairs"),
        F.count(F.lit(1)).alias("vessels"),
        F.min("_min").alias("min_dist_km"),
    )


def daily_best_events(ranked: DataFrame) -> DataFrame:
    """Per UTC day, the best-ranked accepted event of that day."""
    best = F.struct("rank", "mmsi_a", "mmsi_b", "collision_ts", "dist_km", "validation_score", "tier")
    return (
        ranked.withColumn("day", utc_date(F.col("collision_ts")))
        .groupBy("day")
        .agg(F.min(F.when(F.col("tier") != "rejected", best)).alias("_b"))
        .filter(F.col("_b").isNotNull())
        .select("day", "_b.mmsi_a", "_b.mmsi_b", "_b.collision_ts", "_b.dist_km", "_b.validation_score", "_b.tier")
    )


def next_ping_after(probes: DataFrame, pings: DataFrame) -> DataFrame:
    """For each probe ``(..., mmsi, after_sec)``, the epoch second of the vessel's
    first ping strictly later (``next_sec``, NULL if none).

    An as-of lookup without a per-vessel window over the whole archive: probes
    and pings are sorted together within (vessel, UTC day), and probes with no
    later ping that day take the first ping of the vessel's next day with any,
    from a small per-vessel-day summary. Pings of vessels without a probe are
    left out before any shuffle of the archive, where the probes are few.
    """
    keys = [c for c in probes.columns if c not in ("mmsi", "after_sec")]
    pings = pings.join(probes.select("mmsi").distinct(), "mmsi", "left_semi")
    p = pings.select(
        "mmsi", F.unix_seconds("ts").alias("_t"), F.lit(False).alias("_probe"),
        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in keys],
    )
    q = probes.select("mmsi", F.col("after_sec").alias("_t"), F.lit(True).alias("_probe"), *keys)
    u = p.unionByName(q).withColumn("_day", F.floor(F.col("_t") / SECONDS_PER_DAY))
    # Descending time, pings after probes at equal seconds: the running minimum
    # of earlier rows is the first ping strictly after each probe.
    w = Window.partitionBy("mmsi", "_day").orderBy(F.col("_t").desc(), F.col("_probe").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    u = u.withColumn("_in_day", F.min(F.when(~F.col("_probe"), F.col("_t"))).over(w))
    probed = u.filter(F.col("_probe"))
    firsts = pings.groupBy("mmsi", F.floor(F.unix_seconds("ts") / SECONDS_PER_DAY).alias("_day")).agg(
        F.min(F.unix_seconds("ts")).alias("_first")
    )
    probe_days = probed.select("mmsi", "_day").distinct()
    later = Window.partitionBy("mmsi").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = (
        firsts.join(probe_days, ["mmsi", "_day"], "full")
        .withColumn("_later", F.min("_first").over(later))
        .select("mmsi", "_day", "_later")
    )
    return (
        probed.join(days, ["mmsi", "_day"], "left")
        .withColumn("next_sec", F.coalesce("_in_day", "_later"))
        .select(*keys, "mmsi", F.col("_t").alias("after_sec"), "next_sec")
    )


def silent_after_encounter(
    events: DataFrame, tracks: DataFrame, pings: DataFrame, cfg: DetectionConfig = DEFAULT
) -> DataFrame:
    """Per event side: pings in the post phase, seconds to the next report after
    the near phase, and whether the vessel went silent."""
    post = (
        tracks.filter(F.col("phase") == "post")
        .groupBy("mmsi_a", "mmsi_b", "side")
        .agg(F.count(F.lit(1)).alias("post_pings"))
    )
    sides = event_sides(events).withColumn("after_sec", F.col("event_sec") + cfg.near_edge_sec)
    nxt = next_ping_after(sides.select("mmsi_a", "mmsi_b", "side", "event_sec", "mmsi", "after_sec"), pings)
    return (
        nxt.join(post, ["mmsi_a", "mmsi_b", "side"], "left")
        .select(
            "mmsi_a", "mmsi_b", "side", "mmsi",
            F.coalesce("post_pings", F.lit(0)).cast("bigint").alias("post_pings"),
            (F.col("next_sec") - F.col("event_sec")).alias("next_report_sec"),
        )
        .withColumn("silent", F.col("post_pings") == 0)
    )


def pair_encounter_episodes(pairs: DataFrame, gap_sec: int = 600) -> DataFrame:
    """Every separate encounter of each vessel pair: runs of close pairs whose
    consecutive event times are at most ``gap_sec`` apart.

    Pairs within one stretch of ``gap_sec`` always belong together, so they are summed
    up first, on the way out of the pair join. Only these sums, a few for each hour that
    two vessels spend side by side, are put in order.
    """
    pair = ["mmsi_a", "mmsi_b"]
    closest = F.min(F.struct("dist_km", "collision_ts"))
    stretch = F.floor(F.unix_seconds("collision_ts") / max(gap_sec, 1)).alias("_stretch")
    sums = pairs.groupBy(*pair, stretch).agg(
        F.min("collision_ts").alias("start_ts"),
        F.max("collision_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("rows"),
        closest.alias("_c"),
    )
    in_time = Window.partitionBy(*pair).orderBy("_stretch")
    before = F.unix_seconds(F.lag("end_ts").over(in_time))
    starts = before.isNull() | (F.unix_seconds("start_ts") - before > gap_sec)
    sums = sums.withColumn("_starts", starts.cast("int"))
    episodes = sums.withColumn("episode_no", F.sum("_starts").over(in_time).cast("int")).groupBy(*pair, "episode_no").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("rows").alias("rows"), F.min("_c").alias("_c")
    )
    return episodes.select(
        *pair, "episode_no", "start_ts", "end_ts", "rows",
        F.col("_c.dist_km").alias("min_dist_km"),
        F.col("_c.collision_ts").alias("closest_ts"),
    )


def encounter_clusters(closest: DataFrame) -> DataFrame:
    """Connected components of the close-encounter graph: each vessel with the
    smallest id of its component and the component size."""
    labels = connected_components(closest, "mmsi_a", "mmsi_b").select(
        F.col("node").alias("mmsi"), F.col("component").alias("cluster")
    )
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster").select("mmsi", "cluster", "cluster_size")


def area_occupancy(pings: DataFrame) -> DataFrame:
    """Per UTC hour: distinct vessels and pings. Distinct vessels come from a
    grouped count per (hour, vessel), combined map-side."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    per_vessel = pings.groupBy(hour.alias("hour"), "mmsi").agg(F.count(F.lit(1)).alias("_n"))
    return per_vessel.groupBy("hour").agg(F.count(F.lit(1)).alias("vessels"), F.sum("_n").cast("bigint").alias("pings"))
