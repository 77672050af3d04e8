"""Matching reported incidents to detected encounters, and scoring agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.parsing import strip

# An incident matches a pair's closest moment at most this far from its reported time.
MATCH_WINDOW_SEC = 7200


def incident_pairs(incidents: DataFrame) -> DataFrame:
    """Incidents with their vessels trimmed and put in string order as ``pair_a``, ``pair_b``."""
    a, b = strip(F.col("mmsi_a")), strip(F.col("mmsi_b"))
    return incidents.withColumns({"_a": F.least(a, b), "_b": F.greatest(a, b), "_named_b": b.isNotNull()})


def incident_match(incidents: DataFrame, closest: DataFrame, tiers: DataFrame) -> DataFrame:
    """Each incident with the closest encounter of its two vessels within two
    hours of the reported time, if any, and that encounter's tier."""
    inc = incident_pairs(incidents)
    cand = closest.select(
        F.col("mmsi_a").alias("_ca"), F.col("mmsi_b").alias("_cb"), "dist_km", "collision_ts"
    ).join(tiers.select(F.col("mmsi_a").alias("_ca"), F.col("mmsi_b").alias("_cb"), "tier"), ["_ca", "_cb"], "left")
    cond = (
        inc["_named_b"]
        & (inc["_a"] == cand["_ca"])
        & (inc["_b"] == cand["_cb"])
        & (F.abs(F.unix_seconds(cand["collision_ts"]) - F.unix_seconds(inc["reported_at"])) <= MATCH_WINDOW_SEC)
    )
    m = inc.join(cand, cond, "left")
    matched = F.col("_ca").isNotNull()
    return m.select(
        "report_id",
        "outcome",
        matched.alias("matched"),
        F.col("_ca").alias("pair_a"),
        F.col("_cb").alias("pair_b"),
        "dist_km",
        (F.unix_seconds("collision_ts") - F.unix_seconds("reported_at")).alias("offset_sec"),
        F.when(matched, F.coalesce("tier", F.lit("not_ranked"))).alias("tier"),
    )


def detection_evaluation(matches: DataFrame, incidents: DataFrame) -> DataFrame:
    """Reports and distinct incidents per (inquiry outcome, detected tier or no_match)."""
    inc = incident_pairs(incidents).select(
        "report_id", "_a", "_b", F.floor(F.unix_seconds("reported_at") / 3600).alias("_hour")
    )
    rows = matches.join(inc, "report_id").withColumn(
        "detected", F.when(F.col("matched"), F.col("tier")).otherwise(F.lit("no_match"))
    )
    per_incident = rows.groupBy("outcome", "detected", "_a", "_b", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    return per_incident.groupBy("outcome", "detected").agg(
        F.sum("_n").cast("bigint").alias("reports"), F.count(F.lit(1)).alias("incidents")
    )
