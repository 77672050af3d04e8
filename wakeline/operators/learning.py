"""Learning from reported incidents: a collision classifier over event
features, and a refit of the validation score's weights.

Training rows are the validated events matched to incident reports; models
are Spark ML estimators, so training and scoring run on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.session import require_checkpoint_dir

# Score terms (name, hand-set weight, expression over assessed events).
SCORE_TERMS: list[tuple[str, float, Column]] = [
    ("approach_km", 2.0, F.least(F.greatest(F.coalesce("approach_km", F.lit(0.0)), F.lit(0.0)), F.lit(3.0))),
    ("diverge_km", 1.2, F.least(F.greatest(F.coalesce("diverge_km", F.lit(0.0)), F.lit(0.0)), F.lit(3.0))),
    ("a_win_span_km", 0.1, F.coalesce("a_win_span_km", F.lit(0.0))),
    ("b_win_span_km", 0.1, F.coalesce("b_win_span_km", F.lit(0.0))),
    ("dist_km", -25.0, F.col("dist_km")),
    ("near_dist_km", -10.0, F.coalesce("near_dist_km", F.lit(10.0))),
    ("a_collision_to_near_km", -3.0, F.coalesce("a_collision_to_near_km", F.lit(10.0))),
    ("b_collision_to_near_km", -3.0, F.coalesce("b_collision_to_near_km", F.lit(10.0))),
    ("is_tug_like", -100.0, F.col("is_tug_like").cast("double")),
    ("not_plausible_motion", -100.0, (~F.col("plausible_motion")).cast("double")),
    ("not_near_consistent", -100.0, (~F.col("near_consistent")).cast("double")),
    ("no_post_impact_anomaly", -80.0, (~F.col("post_impact_anomaly")).cast("double")),
    ("always_close", -30.0, F.col("always_close").cast("double")),
    ("stationary_pair", -30.0, F.col("stationary_pair").cast("double")),
    ("not_enough_track_context", -30.0, (~F.col("enough_track_context")).cast("double")),
]
EXTRA_FEATURES: list[tuple[str, Column]] = [
    ("validation_score", F.col("validation_score")),
    ("approach_rate_knots", F.col("approach_rate_knots")),
    ("diverge_rate_knots", F.col("diverge_rate_knots")),
    ("post_missing", F.col("post_dist_km").isNull().cast("double")),
    ("time_diff_sec", F.col("time_diff_sec").cast("double")),
]
FOLDS = 5


def labelled_events(assessed: DataFrame, matches: DataFrame) -> DataFrame:
    """Assessed events with ``label`` 1 if any matched report says collision,
    0 if matched only by other outcomes, NULL if unmatched."""
    labels = (
        matches.filter(F.col("matched"))
        .groupBy(F.col("pair_a").alias("mmsi_a"), F.col("pair_b").alias("mmsi_b"))
        .agg(F.max((F.col("outcome") == "collision").cast("double")).alias("label"))
    )
    return assessed.join(labels, ["mmsi_a", "mmsi_b"], "left")


def _features(df: DataFrame, with_extra: bool = True) -> DataFrame:
    cols = [e.alias(f"f_{n}") for n, _, e in SCORE_TERMS]
    if with_extra:
        cols += [e.alias(f"f_{n}") for n, e in EXTRA_FEATURES]
    names = [f"f_{n}" for n, _, _ in SCORE_TERMS] + ([f"f_{n}" for n, _ in EXTRA_FEATURES] if with_extra else [])
    return df.select("mmsi_a", "mmsi_b", "label", *cols).fillna(0.0, subset=names)


def _model(names: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.1, elasticNetParam=0.0, maxIter=100),
        ]
    )


def learn_encounter_classifier(assessed: DataFrame, matches: DataFrame) -> DataFrame:
    """Every event with ``p_collision`` in [0, 1].

    Labelled events are scored by a model trained on the other folds only;
    unlabelled events by a model trained on all labelled ones. With a single
    class among the labels, the labelled share of collisions is returned.
    """
    require_checkpoint_dir(assessed.sparkSession)
    # The event set is bounded by the top-k cut; checkpointing it once keeps
    # every training iteration from re-running detection.
    data = (
        _features(labelled_events(assessed, matches))
        .withColumn("_fold", F.pmod(F.xxhash64("mmsi_a", "mmsi_b"), F.lit(FOLDS)))
        .checkpoint()
    )
    names = [c for c in data.columns if c.startswith("f_")]
    train = data.filter(F.col("label").isNotNull())
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("p"), F.countDistinct("label").alias("k")).first()
    prior = 0.5 if stats["p"] is None else float(stats["p"])
    if stats["k"] is None or stats["k"] < 2:
        return data.select("mmsi_a", "mmsi_b", F.lit(prior).alias("p_collision"))
    p1 = vector_to_array(F.col("probability"))[1]
    scored = []
    unlabelled = data.filter(F.col("label").isNull())
    scored.append(_model(names).fit(train).transform(unlabelled).select("mmsi_a", "mmsi_b", p1.alias("p_collision")))
    for k in range(FOLDS):
        fit_on = train.filter(F.col("_fold") != k)
        held = train.filter(F.col("_fold") == k)
        if fit_on.select("label").distinct().count() < 2:
            scored.append(held.select("mmsi_a", "mmsi_b", F.lit(prior).alias("p_collision")))
            continue
        scored.append(_model(names).fit(fit_on).transform(held).select("mmsi_a", "mmsi_b", p1.alias("p_collision")))
    out = scored[0]
    for s in scored[1:]:
        out = out.unionByName(s)
    return out


def learn_score_weights(assessed: DataFrame, matches: DataFrame) -> DataFrame:
    """Per score term: the hand-set weight and a weight fitted to incident outcomes.

    Fitted weights are logistic-regression coefficients on unscaled terms,
    rescaled so the distance weight keeps its hand-set magnitude, which makes
    them comparable to the hand-set ones. NULL when labels hold one class.
    """
    require_checkpoint_dir(assessed.sparkSession)
    data = _features(labelled_events(assessed, matches), with_extra=False).filter(F.col("label").isNotNull()).checkpoint()
    names = [f"f_{n}" for n, _, _ in SCORE_TERMS]
    spark = assessed.sparkSession
    hand = spark.createDataFrame([(n, w) for n, w, _ in SCORE_TERMS], "term string, hand_weight double")
    if data.select("label").distinct().count() < 2:
        return hand.withColumn("fitted_weight", F.lit(None).cast("double"))
    lr = LogisticRegression(featuresCol="_raw", labelCol="label", regParam=0.1, maxIter=100)
    model = lr.fit(VectorAssembler(inputCols=names, outputCol="_raw", handleInvalid="keep").transform(data))
    coefs = [float(c) for c in model.coefficients]
    dist = coefs[[n for n, _, _ in SCORE_TERMS].index("dist_km")]
    scale = 25.0 / abs(dist) if dist else 1.0
    fitted = spark.createDataFrame(
        [(n, c * scale) for (n, _, _), c in zip(SCORE_TERMS, coefs)], "term string, fitted_weight double"
    )
    return hand.join(fitted, "term")
