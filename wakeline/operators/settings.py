"""Comparison of detection settings by what they accept and what they miss."""

from __future__ import annotations

import itertools
import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT, DetectionConfig
from wakeline.operators.validation import assess
from wakeline.session import ScratchTables

#: Limits compared: distance of the closest moment, distance of the tracks around it (metres).
MAX_DIST_M, MAX_NEAR_M = (100, 200, 300, 500), (250, 500, 750, 1000)
KEY = ["max_dist_m", "max_near_m", "post_anomaly_required"]


def compare_settings(
    features: DataFrame,
    matches: DataFrame,
    cfg: DetectionConfig = DEFAULT,
    max_dist_m: tuple[int, ...] = MAX_DIST_M,
    max_near_m: tuple[int, ...] = MAX_NEAR_M,
) -> DataFrame:
    """Events accepted, and collisions caught and missed, for every combination of three settings.

    ``features`` are the events' feature rows, ``matches`` the reports matched to them.
    The events are judged once, by everything that does not vary, and counted by the
    tightest limits each would pass. A combination's figures are sums of those counts.
    """
    fixed = assess(features, replace(cfg, max_near_event_km=math.inf, require_post_impact_anomaly=False))
    # Written once: the optimizer takes very long over joins on top of the nested flag expressions.
    fixed = fixed.select("mmsi_a", "mmsi_b", "dist_km", "near_dist_km", "is_fallback", "both_continue_normally_after")
    fixed = ScratchTables(features.sparkSession, "settings").write(fixed, "events")
    outcomes = matches.where("matched").groupBy(F.col("pair_a").alias("mmsi_a"), F.col("pair_b").alias("mmsi_b"))
    outcomes = outcomes.agg(F.max(F.col("outcome") == "collision").alias("collision"))

    def tightest(km: str, limits: tuple[int, ...]) -> F.Column:
        passed = F.lit(None).cast("int")
        for limit in sorted(limits, reverse=True):
            passed = F.when(F.col(km) <= limit / 1000, F.lit(limit)).otherwise(passed)
        return passed

    cells = (
        fixed.join(outcomes, ["mmsi_a", "mmsi_b"], "left")
        .select(
            F.when(F.col("is_fallback"), tightest("dist_km", max_dist_m)).alias("_dist"),
            tightest("near_dist_km", max_near_m).alias("_near"),
            (~F.col("both_continue_normally_after")).alias("_anomaly"),
            F.coalesce(F.col("collision"), F.lit(False)).alias("_collision"),
            F.coalesce(~F.col("collision"), F.lit(False)).alias("_other"),
        )
        .groupBy("_dist", "_near", "_anomaly")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("_collision").alias("_collisions"), F.count_if("_other").alias("_others"))
    )
    combinations = list(itertools.product(max_dist_m, max_near_m, (False, True)))
    schema = "max_dist_m int, max_near_m int, post_anomaly_required boolean"
    limits = F.array(*[F.struct(*[F.lit(v).alias(c) for v, c in zip(x, KEY)]) for x in combinations])
    passes = (F.col("_dist") <= F.col("max_dist_m")) & (F.col("_near") <= F.col("max_near_m"))
    passes = F.coalesce(passes & (F.col("_anomaly") | ~F.col("post_anomaly_required")), F.lit(False))
    total = lambda n, when: F.sum(F.when(when, F.col(n)).otherwise(0))
    # The counts are at most two for each pair of limits; each goes to every combination.
    summed = cells.select("*", F.inline(limits)).groupBy(*KEY).agg(
        total("_n", passes).alias("accepted"),
        total("_collisions", passes).alias("collisions_accepted"),
        total("_collisions", ~passes).alias("collisions_missed"),
        total("_others", passes).alias("others_accepted"),
    )
    every = cells.sparkSession.createDataFrame(combinations, schema).join(summed, KEY, "left")
    return every.select(*KEY, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in summed.columns if c not in KEY])
