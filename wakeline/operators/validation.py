"""Validation flags, the collision-likeness score, acceptance tiers and rankings.

Everything here is a projection over the wide feature rows; only the final
rankings sort, and they sort a set bounded by the top-k cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT, DetectionConfig

FLAG_COLUMNS = [
    "both_moving", "stationary_pair", "always_close", "enough_track_context", "has_evidence",
    "has_approach", "has_divergence", "very_close", "post_condition", "plausible_motion",
    "near_consistent", "both_continue_normally_after", "post_impact_anomaly",
]
TIERS = ["strict", "relaxed", "fallback", "rejected"]
SCORE_COLUMNS = [
    "mmsi_a", "mmsi_b", "dist_km", "time_diff_sec", "near_dist_km", "approach_km", "diverge_km",
    "is_tug_like", "validation_score",
]


def _true(c: Column) -> Column:
    """A condition that is false, never NULL, when an input is NULL."""
    return F.coalesce(c, F.lit(False))


def _z(c: str, default: float) -> Column:
    return F.coalesce(F.col(c), F.lit(default))


def with_flags(f: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """Adds every validation flag to wide feature rows; each is true or false."""
    d = F.col("dist_km")
    pre, near, post = F.col("pre_dist_km"), F.col("near_dist_km"), F.col("post_dist_km")
    ca, cb = F.col("a_collision_to_near_km"), F.col("b_collision_to_near_km")

    def moving(s: str) -> Column:
        return (_z(f"{s}_win_span_km", 0.0) >= cfg.min_window_movement_km) | (
            _z(f"{s}_win_avg_sog", 0.0) >= cfg.min_sog_knots
        )

    def context(s: str) -> Column:
        return (
            (F.col(f"{s}_win_n") >= cfg.min_track_pings)
            & (F.col(f"{s}_pre_n") >= cfg.min_pre_pings)
            & (F.col(f"{s}_near_n") >= cfg.min_near_pings)
        )

    def continues(s: str) -> Column:
        return (F.col(f"{s}_post_n") >= cfg.post_continue_min_pings) & (
            F.col(f"{s}_post_sog") >= cfg.post_continue_sog_knots
        )

    close = cfg.formation_close_km
    flags = {
        "both_moving": _true(moving("a") & moving("b")),
        "always_close": _true((_z("pre_dist_km", 999.0) < close) & (d < close) & (_z("post_dist_km", 999.0) < close)),
        "enough_track_context": _true(context("a") & context("b")),
        "has_evidence": pre.isNotNull() & near.isNotNull(),
        "has_approach": _true(F.col("approach_km") >= cfg.valid_approach_km),
        "has_divergence": _true(post.isNull() | (F.col("diverge_km") >= cfg.valid_diverge_km)),
        "very_close": _true(d <= cfg.very_close_km),
        "plausible_motion": _true(
            (F.col("approach_rate_knots") <= cfg.max_rel_speed_knots)
            & (post.isNull() | (F.col("diverge_rate_knots") <= cfg.max_rel_speed_knots))
        ),
        "near_consistent": _true(
            (near <= cfg.max_near_event_km)
            & ((near - d) <= cfg.max_near_minus_candidate_km)
            & (ca <= cfg.max_collision_to_near_km)
            & (cb <= cfg.max_collision_to_near_km)
        ),
        "both_continue_normally_after": _true(continues("a") & continues("b")),
    }
    f = f.withColumns(flags)
    anomaly = ~F.col("both_continue_normally_after") if cfg.require_post_impact_anomaly else F.lit(True)
    return f.withColumns(
        {
            "stationary_pair": ~F.col("both_moving"),
            "post_condition": F.col("has_divergence")
            | F.col("very_close")
            | _true((d <= close) & (pre >= close)),
            "post_impact_anomaly": anomaly,
        }
    )


def _ind(c: str, negate: bool = False) -> Column:
    col = ~F.col(c) if negate else F.col(c)
    return F.when(col, F.lit(1.0)).otherwise(F.lit(0.0))


def with_score(f: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """Adds ``validation_score`` (never NULL) to flagged feature rows."""
    score = (
        2.0 * F.least(F.greatest(_z("approach_km", 0.0), F.lit(0.0)), F.lit(3.0))
        + 1.2 * F.least(F.greatest(_z("diverge_km", 0.0), F.lit(0.0)), F.lit(3.0))
        + 0.1 * _z("a_win_span_km", 0.0)
        + 0.1 * _z("b_win_span_km", 0.0)
        - cfg.distance_score_penalty * F.col("dist_km")
        - 10.0 * _z("near_dist_km", 10.0)
        - 3.0 * _z("a_collision_to_near_km", 10.0)
        - 3.0 * _z("b_collision_to_near_km", 10.0)
        - 100.0 * (_ind("is_tug_like") + _ind("plausible_motion", True) + _ind("near_consistent", True))
        - 80.0 * _ind("post_impact_anomaly", True)
        - 30.0 * (_ind("always_close") + _ind("stationary_pair") + _ind("enough_track_context", True))
    )
    return f.withColumn("validation_score", score)


def with_tiers(f: DataFrame) -> DataFrame:
    """Adds ``is_strict``, ``is_relaxed``, ``is_fallback`` and the best ``tier``."""
    gate = (
        F.col("enough_track_context")
        & F.col("plausible_motion")
        & F.col("near_consistent")
        & F.col("post_impact_anomaly")
        & F.col("both_moving")
        & ~F.col("is_tug_like")
        & ~F.col("always_close")
    )
    strict = gate & F.col("has_evidence") & (F.col("has_approach") | F.col("very_close")) & F.col("post_condition")
    relaxed = (
        gate
        & F.col("has_evidence")
        & _true((F.col("approach_km") > 0.01) | (F.col("dist_km") <= 0.10) | (F.col("near_dist_km") <= 0.25))
    )
    f = f.withColumns({"is_strict": _true(strict), "is_relaxed": _true(relaxed), "is_fallback": _true(gate)})
    tier = (
        F.when(F.col("is_strict"), F.lit("strict"))
        .when(F.col("is_relaxed"), F.lit("relaxed"))
        .when(F.col("is_fallback"), F.lit("fallback"))
        .otherwise(F.lit("rejected"))
    )
    return f.withColumn("tier", tier)


def assess(features: DataFrame, cfg: DetectionConfig = DEFAULT) -> DataFrame:
    """Flags, score and tier for wide feature rows."""
    return with_tiers(with_score(with_flags(features, cfg), cfg))


def tier_rank(tier: Column) -> Column:
    return F.when(tier == "strict", 0).when(tier == "relaxed", 1).when(tier == "fallback", 2).otherwise(3)


def ranking() -> list[Column]:
    return [
        F.round("validation_score", 9).desc(),
        F.col("near_dist_km").asc_nulls_last(),
        F.col("dist_km").asc_nulls_last(),
        F.col("time_diff_sec").asc_nulls_last(),
        F.col("mmsi_a").asc(),
        F.col("mmsi_b").asc(),
    ]


def select_best(assessed: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` best events of the best non-empty tier; no rows if all are rejected.

    One top-n sort by (tier, score, ...) replaces a count per tier: the best
    non-empty tier comes first, and of the ``n`` rows taken only those of the
    first row's tier are kept (a window over those ``n`` rows alone).
    """
    top = assessed.withColumn("_tier_rank", tier_rank(F.col("tier"))).orderBy(F.col("_tier_rank"), *ranking()).limit(n)
    first_tier = F.min("_tier_rank").over(Window.partitionBy())
    keep = (F.col("_tier_rank") == F.col("_best")) & (F.col("tier") != "rejected")
    return top.withColumn("_best", first_tier).filter(keep).drop("_tier_rank", "_best")


def rank_encounters(assessed: DataFrame) -> DataFrame:
    """All events with score and tier, ranked by tier then score (1 = best).

    A global ranking: one sorted partition, which is safe because the input is
    the top-k event set, not the pings.
    """
    w = Window.orderBy(tier_rank(F.col("tier")), *ranking())
    return assessed.withColumn("rank", F.row_number().over(w))


def event_diagnostics(assessed: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` highest-scoring events whatever their tier, with metrics and flags."""
    return assessed.orderBy(F.round("validation_score", 9).desc(), "mmsi_a", "mmsi_b").limit(n)


# --- DuckDB statements that state the same results, for tests ------------------

def assessed_cte(cfg: DetectionConfig = DEFAULT, source: str = "features") -> str:
    """CTEs ``flags`` and ``assessed`` over wide feature rows."""
    c = cfg
    close = c.formation_close_km

    def moving(s: str) -> str:
        return (
            f"(coalesce({s}_win_span_km, 0) >= {c.min_window_movement_km} "
            f"OR coalesce({s}_win_avg_sog, 0) >= {c.min_sog_knots})"
        )

    def context(s: str) -> str:
        return f"({s}_win_n >= {c.min_track_pings} AND {s}_pre_n >= {c.min_pre_pings} AND {s}_near_n >= {c.min_near_pings})"

    def cont(s: str) -> str:
        return f"({s}_post_n >= {c.post_continue_min_pings} AND {s}_post_sog >= {c.post_continue_sog_knots})"

    anomaly = "NOT both_continue_normally_after" if c.require_post_impact_anomaly else "true"
    return f"""flags0 AS (
  SELECT *,
    coalesce({moving('a')} AND {moving('b')}, false) AS both_moving,
    coalesce(coalesce(pre_dist_km, 999) < {close} AND dist_km < {close} AND coalesce(post_dist_km, 999) < {close}, false) AS always_close,
    coalesce({context('a')} AND {context('b')}, false) AS enough_track_context,
    pre_dist_km IS NOT NULL AND near_dist_km IS NOT NULL AS has_evidence,
    coalesce(approach_km >= {c.valid_approach_km}, false) AS has_approach,
    coalesce(post_dist_km IS NULL OR diverge_km >= {c.valid_diverge_km}, false) AS has_divergence,
    coalesce(dist_km <= {c.very_close_km}, false) AS very_close,
    coalesce(approach_rate_knots <= {c.max_rel_speed_knots} AND (post_dist_km IS NULL OR diverge_rate_knots <= {c.max_rel_speed_knots}), false) AS plausible_motion,
    coalesce(near_dist_km <= {c.max_near_event_km} AND near_dist_km - dist_km <= {c.max_near_minus_candidate_km}
      AND a_collision_to_near_km <= {c.max_collision_to_near_km} AND b_collision_to_near_km <= {c.max_collision_to_near_km}, false) AS near_consistent,
    coalesce({cont('a')} AND {cont('b')}, false) AS both_continue_normally_after
  FROM {source}
),
flags AS (
  SELECT *, NOT both_moving AS stationary_pair,
    has_divergence OR very_close OR coalesce(dist_km <= {close} AND pre_dist_km >= {close}, false) AS post_condition,
    {anomaly} AS post_impact_anomaly
  FROM flags0
),
scored AS (
  SELECT *,
    2.0 * least(greatest(coalesce(approach_km, 0), 0), 3) + 1.2 * least(greatest(coalesce(diverge_km, 0), 0), 3)
    + 0.1 * coalesce(a_win_span_km, 0) + 0.1 * coalesce(b_win_span_km, 0)
    - {c.distance_score_penalty} * dist_km - 10 * coalesce(near_dist_km, 10)
    - 3 * coalesce(a_collision_to_near_km, 10) - 3 * coalesce(b_collision_to_near_km, 10)
    - 100 * (is_tug_like::INT + (NOT plausible_motion)::INT + (NOT near_consistent)::INT)
    - 80 * (NOT post_impact_anomaly)::INT
    - 30 * (always_close::INT + stationary_pair::INT + (NOT enough_track_context)::INT) AS validation_score,
    enough_track_context AND plausible_motion AND near_consistent AND post_impact_anomaly AND both_moving
      AND NOT is_tug_like AND NOT always_close AS gate
  FROM flags
),
assessed AS (
  SELECT *,
    gate AND has_evidence AND (has_approach OR very_close) AND post_condition AS is_strict,
    gate AND has_evidence AND coalesce(approach_km > 0.01 OR dist_km <= 0.10 OR near_dist_km <= 0.25, false) AS is_relaxed,
    gate AS is_fallback,
    CASE WHEN gate AND has_evidence AND (has_approach OR very_close) AND post_condition THEN 'strict'
         WHEN gate AND has_evidence AND coalesce(approach_km > 0.01 OR dist_km <= 0.10 OR near_dist_km <= 0.25, false) THEN 'relaxed'
         WHEN gate THEN 'fallback' ELSE 'rejected' END AS tier
  FROM scored
)"""


TIER_ORDER_SQL = "CASE tier WHEN 'strict' THEN 0 WHEN 'relaxed' THEN 1 WHEN 'fallback' THEN 2 ELSE 3 END"
RANKING_SQL = (
    "round(validation_score, 9) DESC, near_dist_km ASC NULLS LAST, dist_km ASC NULLS LAST, "
    "time_diff_sec ASC NULLS LAST, mmsi_a, mmsi_b"
)
