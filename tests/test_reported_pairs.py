"""Validation of reported encounters against the encounters the whole job finds."""

from pyspark.sql import functions as F

from wakeline.operators import reported_pairs
from wakeline.plans.detection import Detection
from wakeline.sources.reports import read_reports


def test_reports_are_validated_at_the_time_they_name(spark, small_dir):
    det = Detection(read_reports(spark, small_dir))
    known = {(r.mmsi_a, r.mmsi_b): r for r in det.assessed.collect()}
    pairs = det.pairs
    first = min(known)
    # Made-up reports of encounters that took place, in either order, and of some that did not.
    rows = [(i, f" {b}\t", a, r.collision_ts) for i, ((a, b), r) in enumerate(sorted(known.items()))]
    n = len(rows)
    rows += [(n, *first, known[first].collision_ts.replace(year=2020)), (n + 1, first[0], " ", known[first].collision_ts), (n + 2, first[0], first[0], known[first].collision_ts)]
    listed = spark.createDataFrame(rows, "case long, ship string, partner string, seen timestamp")
    reports = reported_pairs.conform_reports(listed.unionByName(listed), "case", ("ship", "partner"), "seen")
    made = reported_pairs.validate_reported_pairs(reports, pairs, det.despiked).collect()
    by_report = {}
    for r in made:
        by_report.setdefault(r.report_id, []).append(r)
    assert set(by_report) == set(range(n + 3))
    for i, pair in enumerate(sorted(known)):
        (r,), want = by_report[i], known[pair]
        assert (r.rank, r.mmsi_a, r.mmsi_b, r.collision_ts, r.tier, r.is_tug_like) == (1, *pair, want.collision_ts, want.tier, want.is_tug_like)
        assert abs(r.validation_score - want.validation_score) < 1e-9 and r.dist_km == want.dist_km
    for i in (n, n + 2):
        (r,) = by_report[i]
        assert (r.rank, r.tier, r.mmsi_a, r.collision_ts, r.validation_score) == (1, "no_encounter", None, None, None)
    # A report that names one vessel lists all it met around that time.
    at = F.abs(F.unix_seconds("collision_ts") - int(known[first].collision_ts.timestamp())) <= 7200
    met = pairs.where(at & ((F.col("mmsi_a") == first[0]) | (F.col("mmsi_b") == first[0]))).select("mmsi_a", "mmsi_b").distinct().count()
    alone = by_report[n + 1]
    assert 1 <= len(alone) <= met and sorted(r.rank for r in alone) == list(range(1, len(alone) + 1))
    assert first in {(r.mmsi_a, r.mmsi_b) for r in alone}


def test_a_table_of_single_vessels_is_accepted(spark):
    listed = spark.createDataFrame([(1, None, "2021-12-05 10:00:00"), (2, "219000001", None)], "id int, mmsi string, at string")
    rows = {r.report_id: r for r in reported_pairs.conform_reports(listed, "id", ("mmsi",), "at").collect()}
    assert (rows[1].vessel, rows[1].other, rows[2].vessel, rows[2].at_sec) == (None, None, "219000001", None)
