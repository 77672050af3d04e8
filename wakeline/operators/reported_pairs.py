"""Validation of a user's own list of suspected encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT, DetectionConfig
from wakeline.functions.parsing import strip
from wakeline.operators.features import event_features
from wakeline.operators.incidents import MATCH_WINDOW_SEC
from wakeline.operators.proximity import CLOSEST_COLUMNS, all_events, is_passenger_pair
from wakeline.operators.validation import assess, ranking, tier_rank
from wakeline.session import ScratchTables

NO_ENCOUNTER = "no_encounter"
EVENT_KEY = ("mmsi_a", "mmsi_b", "event_sec")


def conform_reports(reports: DataFrame, report_id: str = "report_id", vessels: tuple[str, ...] = ("mmsi_a", "mmsi_b"), at: str = "reported_at") -> DataFrame:
    """``(report_id, vessel, other, at_sec)`` of any table that names vessels and times.

    ``vessels`` are the columns of one or two ids. White space around ids is ignored;
    ``other`` is null where only one vessel is named. Equal rows count once.
    """
    ids = [F.nullif(strip(F.col(v).cast("string")), F.lit("")) for v in vessels]
    one, other = (ids + [F.lit(None).cast("string")])[:2]
    named = reports.select(F.col(report_id).alias("report_id"), one.alias("_a"), other.alias("_b"), F.unix_seconds(F.col(at).cast("timestamp")).alias("at_sec"))
    return named.select(
        "report_id",
        F.coalesce("_a", "_b").alias("vessel"),
        F.when(F.col("_a").isNotNull(), F.col("_b")).alias("other"),
        "at_sec",
    ).distinct()


def reported_encounters(reports: DataFrame, pairs: DataFrame, cfg: DetectionConfig = DEFAULT, window_sec: int = MATCH_WINDOW_SEC) -> DataFrame:
    """For each report and pair it could mean, the pair's closest moment within ``window_sec`` of the time named.

    A close pair is looked up under both its vessels, so a report that names one vessel
    finds all partners of that vessel by the same join on vessel and time block.
    """
    if cfg.exclude_passenger_pairs:
        pairs = pairs.where(~is_passenger_pair())
    sec = F.unix_seconds("collision_ts")
    sides = F.explode(F.array(F.struct(F.col("mmsi_a").alias("vessel"), F.col("mmsi_b").alias("partner")), F.struct(F.col("mmsi_b").alias("vessel"), F.col("mmsi_a").alias("partner"))))
    rest = [c for c in CLOSEST_COLUMNS if c not in ("mmsi_a", "mmsi_b")]
    order = ["dist_km", "time_diff_sec", "collision_ts", "ts_a", "ts_b"]
    moment = F.struct(*order, *[c for c in rest if c not in order]).alias("moment")
    known = pairs.select("mmsi_a", "mmsi_b", moment, sec.alias("_sec"), sides.alias("_s")).select(
        "mmsi_a", "mmsi_b", "moment", "_sec", "_s.*", F.floor(F.col("_sec") / window_sec).alias("block")
    )
    blocks = F.sequence(F.floor((F.col("at_sec") - window_sec) / window_sec), F.floor((F.col("at_sec") + window_sec) / window_sec))
    asked = reports.withColumn("block", F.explode(blocks))
    found = asked.join(known, ["vessel", "block"]).where(
        (F.col("other").isNull() | (F.col("other") == F.col("partner"))) & (F.abs(F.col("_sec") - F.col("at_sec")) <= window_sec)
    )
    best = found.groupBy("report_id", "mmsi_a", "mmsi_b").agg(F.min("moment").alias("moment"))
    return best.select("report_id", "mmsi_a", "mmsi_b", "moment.*")


def validate_reported_pairs(reports: DataFrame, pairs: DataFrame, pings: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """Every report with the encounters it could mean, validated at the time it names and ranked.

    ``reports`` comes from :func:`conform_reports`. The event of a pair is its closest
    moment near that time, even if it came closer on another day. A report without an
    event gives one row of tier ``no_encounter``.
    """
    scratch = ScratchTables(pings.sparkSession, "reported-pairs")
    found = scratch.write(reported_encounters(reports, pairs, cfg).withColumn("event_sec", F.unix_seconds("collision_ts")), "encounters")
    events = all_events(found.dropDuplicates(EVENT_KEY))
    judged = assess(event_features(events, pings, cfg, key=EVENT_KEY), cfg)
    # Written once: the optimizer takes very long over joins on top of the nested flag expressions.
    judged = judged.select(*EVENT_KEY, "dist_km", "time_diff_sec", "collision_ts", "near_dist_km", "is_tug_like", "validation_score", "tier")
    rows = found.select("report_id", *EVENT_KEY).join(scratch.write(judged, "judged"), list(EVENT_KEY))
    by_report = Window.partitionBy("report_id").orderBy(tier_rank(F.col("tier")), *ranking())
    ranked = rows.withColumn("rank", F.row_number().over(by_report))
    return (
        reports.select("report_id").distinct()
        .join(ranked, "report_id", "left")
        .select(
            "report_id", F.coalesce("rank", F.lit(1)).cast("int").alias("rank"), "mmsi_a", "mmsi_b", "collision_ts", "dist_km",
            "near_dist_km", "is_tug_like", "validation_score", F.coalesce("tier", F.lit(NO_ENCOUNTER)).alias("tier"),
        )
    )
