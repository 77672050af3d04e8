"""The detection job: raw reports to ranked, validated encounter events.

:class:`Detection` wires the operators together lazily; every attribute is a
DataFrame and nothing runs until the caller asks for a result.
:func:`run_detection_job` is the batch entry point that reads daily CSV
files and writes every result table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.config import DEFAULT, DetectionConfig
from wakeline.operators.cleaning import FUNNEL_CATEGORIES, clean_and_count, clean_pings
from wakeline.operators.features import FEATURE_OUTPUT_COLUMNS, event_features, event_tracks
from wakeline.operators.proximity import closest_per_pair, is_passenger_pair, proximity_pairs, top_events
from wakeline.operators.results import (
    event_extent,
    event_report,
    extract_trajectories,
    project_tracks,
    track_polylines,
)
from wakeline.operators.tracks import SHARES_SECOND, remove_spikes
from wakeline.operators.validation import assess, select_best

STAGES = [
    "raw_lines", "clean_pings", "spikes_removed", "despiked_pings", "close_pairs",
    "passenger_pairs_dropped", "vessel_pairs", "events", "tug_like_events", "strict", "relaxed", "fallback",
]


class Detection:
    """Lazily built stages of one detection run over raw report lines.

    ``despiked`` may be supplied (for example read from a track store) to skip
    cleaning and spike removal.
    """

    def __init__(self, raw: DataFrame | None, cfg: DetectionConfig = DEFAULT, despiked: DataFrame | None = None):
        if raw is None and despiked is None:
            raise ValueError("give raw report lines or despiked pings")
        self.raw = raw
        self.cfg = cfg
        if despiked is not None:
            self.__dict__["despiked"] = self.__dict__["_marked"] = despiked

    def store(self, stage: str, path: str) -> None:
        """Write a stage's table to ``path``; later stages read it from there."""
        table = getattr(self, stage)
        table.write.mode("overwrite").parquet(path)
        self.__dict__[stage] = table.sparkSession.read.schema(table.schema).parquet(path)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_pings(self.raw, self.cfg)

    @cached_property
    def _marked(self) -> DataFrame:
        """Despiked pings, persisted: the pair join and the event
        track join read them, and recomputing means re-parsing the raw lines.
        Memory and disk, so a large month spills instead of failing; a lost
        block is rebuilt from lineage. Pings that share their second are marked
        for the pair join."""
        return remove_spikes(self.clean, self.cfg, mark_shared=True).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def despiked(self) -> DataFrame:
        return self._marked.drop(SHARES_SECOND)

    @cached_property
    def pairs(self) -> DataFrame:
        return proximity_pairs(self._marked, self.cfg)

    @cached_property
    def closest(self) -> DataFrame:
        """One row per vessel pair, persisted: events, their features and most analyses
        read it more than once, and recomputing means joining all pings again."""
        return closest_per_pair(self.pairs, self.cfg).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def events(self) -> DataFrame:
        return top_events(self.closest, self.cfg)

    @cached_property
    def tracks(self) -> DataFrame:
        return event_tracks(self.events, self.despiked, self.cfg, self.cfg.candidate_limit)

    @cached_property
    def features(self) -> DataFrame:
        return event_features(self.events, self.despiked, self.cfg, self.cfg.candidate_limit)

    @cached_property
    def assessed(self) -> DataFrame:
        """Every event with features, flags, score and tier."""
        return assess(self.features, self.cfg)

    def best(self, n: int = 1) -> DataFrame:
        return select_best(self.assessed, n)

    def report(self, n: int = 1) -> DataFrame:
        """The job's answer: report rows of the ``n`` best events, with tier."""
        return event_report(self.best(n))

    def trajectories(self, n: int = 1) -> DataFrame:
        return extract_trajectories(self.best(n), self.despiked, self.cfg, max_events=n)

    def projected(self, n: int = 1) -> DataFrame:
        return project_tracks(self.trajectories(n), self.best(n))

    def stage_counts(self, cleaning: dict[str, int] | None = None) -> DataFrame:
        """Rows at each stage, one row per stage, always all of them.

        ``cleaning`` has the lines in each cleaning category where they are known;
        else the report lines are read to count them.
        """
        spark = self.despiked.sparkSession

        def rows(df: DataFrame, **counts: F.Column) -> DataFrame:
            agg = df.agg(*[c.alias(k) for k, c in counts.items()])
            pairs = [F.struct(F.lit(k).alias("stage"), F.col(k).cast("bigint").alias("n")) for k in counts]
            return agg.select(F.inline(F.array(*pairs)))

        one = F.count(F.lit(1))
        parts = [
            rows(self.despiked, despiked_pings=one),
            rows(self.pairs, close_pairs=one, passenger_pairs_dropped=F.count_if(is_passenger_pair())),
            rows(self.closest, vessel_pairs=one),
            rows(
                self.assessed,
                events=one,
                tug_like_events=F.count_if("is_tug_like"),
                strict=F.count_if("is_strict"),
                relaxed=F.count_if("is_relaxed"),
                fallback=F.count_if("is_fallback"),
            ),
        ]
        if cleaning is not None:
            known = [("raw_lines", sum(cleaning.values())), ("clean_pings", cleaning["kept"])]
            parts.append(spark.createDataFrame(known, "stage string, n bigint"))
        elif self.raw is not None:
            parts += [rows(self.raw, raw_lines=one), rows(self.clean, clean_pings=one)]
        counts = parts[0]
        for part in parts[1:]:
            counts = counts.unionByName(part)
        spikes = counts.agg(
            F.sum(
                F.when(F.col("stage") == "clean_pings", F.col("n")).when(F.col("stage") == "despiked_pings", -F.col("n"))
            ).alias("n")
        ).select(F.lit("spikes_removed").alias("stage"), "n")
        if cleaning is not None or self.raw is not None:
            counts = counts.unionByName(spikes)
        order = spark.createDataFrame(list(enumerate(STAGES)), "ord int, stage string")
        return (
            order.join(counts, "stage", "left")
            .select("stage", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "ord")
            .orderBy("ord")
            .drop("ord")
        )


def detect_collisions(raw: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """The most collision-like encounter as a report row with its tier, or no row."""
    return Detection(raw, cfg).report(1)


def run_detection_job(
    spark: SparkSession, input_path: str, output_path: str, cfg: DetectionConfig = DEFAULT, n: int = 1
) -> DataFrame:
    """Read daily CSV report files, detect, and write every result table.

    The files are read once, for ``clean_pings``; the lines that each rule removes are
    counted on the way. Writes Parquet tables under ``output_path``: ``clean_pings``,
    ``tracks`` (despiked pings,
    partitioned by day), ``close_pairs`` and ``assessed_events``, which later
    stages read back instead of recomputing, and
    ``event_report``, ``trajectories``, ``projected_tracks``, ``polylines``,
    ``extent``, ``stage_counts`` and ``cleaning_funnel``. Returns the report.
    """
    from wakeline.sources.reports import read_report_csv

    out = output_path.rstrip("/")
    clean, counts = clean_and_count(read_report_csv(spark, input_path), cfg)
    clean.write.mode("overwrite").parquet(f"{out}/clean_pings")
    clean = spark.read.schema(clean.schema).parquet(f"{out}/clean_pings")
    # A table of no lines at all has no counts.
    lines = {c: int(counts.get.get(c) or 0) for c in FUNNEL_CATEGORIES}
    despiked = remove_spikes(clean, cfg)
    by_day = despiked.withColumn("day", F.to_date("ts"))
    by_day.write.mode("overwrite").partitionBy("day").parquet(f"{out}/tracks")
    # With a schema, so that a month without a kept ping is an empty table.
    despiked = spark.read.schema(despiked.schema).parquet(f"{out}/tracks")
    det = Detection(None, cfg, despiked=despiked)
    det.store("pairs", f"{out}/close_pairs")
    det.store("assessed", f"{out}/assessed_events")
    report = det.report(n)
    report.write.mode("overwrite").parquet(f"{out}/event_report")
    best = spark.read.parquet(f"{out}/event_report")
    events = det.best(n)
    traj = extract_trajectories(events, despiked, cfg, max_events=n)
    traj.write.mode("overwrite").parquet(f"{out}/trajectories")
    traj = spark.read.parquet(f"{out}/trajectories")
    projected = project_tracks(traj, events)
    projected.write.mode("overwrite").parquet(f"{out}/projected_tracks")
    projected = spark.read.parquet(f"{out}/projected_tracks")
    track_polylines(projected, traj).write.mode("overwrite").parquet(f"{out}/polylines")
    event_extent(projected).write.mode("overwrite").parquet(f"{out}/extent")
    det.stage_counts(lines).write.mode("overwrite").parquet(f"{out}/stage_counts")
    funnel = spark.createDataFrame(list(lines.items()), "category string, rows bigint")
    funnel.coalesce(1).write.mode("overwrite").parquet(f"{out}/cleaning_funnel")
    return best
