"""Operators on small hand-built rows: boundaries, quirks and brute-force checks."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from wakeline.config import DetectionConfig
from wakeline.operators import cleaning, encounters, foresight, proximity, tracks, validation
from wakeline.sources.reports import MissingColumnsError, conform_schema, normalize_name, read_reports

RAW_SCHEMA = (
    "source_file string, timestamp string, type_of_mobile string, mmsi string, latitude string, "
    "longitude string, navigational_status string, sog string, name string, ship_type string"
)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def line(ts="01/12/2021 10:00:00", mmsi="219000001", lat="55.2", lon="14.2", sog="10.0", tom="Class A", nav=None):
    return ("f.csv", ts, tom, mmsi, lat, lon, nav, sog, "V", "Cargo")


def test_header_names_are_normalised():
    assert normalize_name("# Timestamp") == "timestamp"
    assert normalize_name(" Type of mobile ") == "type_of_mobile"
    assert normalize_name("Ship-type.") == "ship_type"


def test_missing_required_columns_are_named(spark):
    df = spark.createDataFrame([("1", "2")], "mmsi string, latitude string")
    with pytest.raises(MissingColumnsError, match="timestamp.*longitude"):
        conform_schema(df)


def test_bad_values_become_null(spark):
    rows = [
        line(lat="55,1234"), line(lat="abc"), line(lat=" "), line(sog="NaN"), line(lat="1.5d"),
        line(ts="7/12/2021 15:00:00"), line(ts="31/11/2021 10:00:00"), line(ts="2021-12-07T10:00:00Z"),
        line(lat=" 55.5 ", mmsi=" 219000001 "), line(lat="5.5e1"),
    ]
    out = cleaning.parse_reports(raw(spark, rows)).collect()
    assert [r.lat for r in out[:3]] == [None, None, None]
    assert out[3].sog == 0.0
    assert out[4].lat is None
    assert [r.ts for r in out[5:8]] == [None, None, None]
    assert out[8].lat == 55.5 and out[8].mmsi == "219000001"
    assert out[9].lat == 55.0


def test_first_failing_rule_wins(spark):
    rows = [
        line(mmsi=None),
        line(mmsi="222222222"),
        line(mmsi="992191234"),
        line(lat="91"),
        line(lat="0.0001", lon="0.0002"),
        line(tom="  Base Station "),
        line(nav="  Moored "),
        line(sog="0.4"),
        line(ts="30/11/2021 23:59:59"),
        line(lat="56.2"),
        line(),
    ]
    reasons = [r.reason for r in cleaning.tag_reports(raw(spark, rows)).collect()]
    assert reasons == [
        "malformed", "bad_id", "bad_id", "bad_position", "bad_position", "not_under_way", "not_under_way",
        "too_slow", "out_of_scope", "out_of_scope", None,
    ]


def pings(spark, rows):
    base = dt.datetime(2021, 12, 5, tzinfo=dt.timezone.utc)
    data = [(m, base + dt.timedelta(seconds=s), la, lo, 10.0, "V", "Cargo") for m, s, la, lo in rows]
    return spark.createDataFrame(
        data, "mmsi string, ts timestamp, lat double, lon double, sog double, name string, ship_type string"
    )


def test_single_spike_is_removed_and_two_adjacent_stay(spark):
    # Ping 3 jumps 5 km and comes back; pings 7 and 8 both jump away together.
    step = 0.0005
    rows = [("219000001", 60 * i, 55.0 + step * i, 14.0) for i in range(12)]
    rows[3] = ("219000001", 180, 55.05, 14.0)
    rows[7] = ("219000001", 420, 55.05, 14.1)
    rows[8] = ("219000001", 480, 55.05, 14.1)
    kept = tracks.remove_spikes(pings(spark, rows)).select(F.unix_seconds("ts") - 1638662400).collect()
    secs = sorted(r[0] for r in kept)
    assert 180 not in secs
    assert 420 in secs and 480 in secs


def test_two_ping_track_with_bad_leg_loses_both(spark):
    rows = [("219000002", 0, 55.0, 14.0), ("219000002", 60, 55.2, 14.0)]
    assert tracks.remove_spikes(pings(spark, rows)).count() == 0


def test_neighbours_cross_midnight(spark):
    # Two pings 20 s apart on either side of midnight: the later one's previous
    # leg must be the earlier one.
    rows = [("219000003", 86400 - 10, 55.0, 14.0), ("219000003", 86400 + 10, 55.001, 14.0)]
    legs = tracks.track_legs(pings(spark, rows)).orderBy("ts").collect()
    assert legs[0].next_sec == 20 and legs[1].prev_sec == 20
    assert legs[0].prev_sec is None and legs[1].next_sec is None


def brute_force_pairs(rows, km, sec):
    out = set()
    for a in rows:
        for b in rows:
            if a[0] >= b[0] or abs(a[1] - b[1]) > sec:
                continue
            p1, p2 = math.radians(a[2]), math.radians(b[2])
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
            if 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0))) <= km:
                out.add((a[0], b[0], a[1], b[1]))
    return out


def test_exact_join_equals_brute_force_and_grid_is_a_subset(spark):
    rng = random.Random(7)
    rows = [
        (f"2190000{rng.randrange(10, 60)}", rng.randrange(0, 1800), 55.0 + rng.random() * 0.06, 14.0 + rng.random() * 0.1)
        for _ in range(400)
    ]
    rows = list({(r[0], r[1]): r for r in rows}.values())
    df = pings(spark, rows)
    base = 1638662400
    got = {
        (r.mmsi_a, r.mmsi_b, r.a - base, r.b - base)
        for r in proximity.proximity_pairs(df)
        .select("mmsi_a", "mmsi_b", F.unix_seconds("ts_a").alias("a"), F.unix_seconds("ts_b").alias("b"))
        .collect()
    }
    assert got == brute_force_pairs(rows, 0.5, 90)
    grid = proximity.proximity_pairs(df, DetectionConfig(blocking="grid")).count()
    assert grid <= len(got)


def test_proximity_plan_has_no_cartesian_or_nested_loop(spark):
    df = pings(spark, [("219000001", 0, 55.0, 14.0)])
    plan = proximity.proximity_pairs(df)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_select_best_returns_no_row_when_all_rejected(spark):
    df = spark.createDataFrame(
        [("1", "2", "rejected", 1.0, 0.1, 0.1, 5)],
        "mmsi_a string, mmsi_b string, tier string, validation_score double, near_dist_km double, "
        "dist_km double, time_diff_sec int",
    )
    assert validation.select_best(df).count() == 0


def test_select_best_keeps_only_the_best_tier(spark):
    df = spark.createDataFrame(
        [
            ("1", "2", "relaxed", 9.0, 0.1, 0.1, 5),
            ("1", "3", "strict", -5.0, 0.1, 0.1, 5),
            ("1", "4", "strict", -4.0, None, 0.1, 5),
        ],
        "mmsi_a string, mmsi_b string, tier string, validation_score double, near_dist_km double, "
        "dist_km double, time_diff_sec int",
    )
    best = validation.select_best(df, n=3).collect()
    assert [(r.mmsi_b, r.tier) for r in best] == [("4", "strict"), ("3", "strict")]


def test_spike_removal_reads_its_input_once(spark, small_dir):
    despiked = tracks.remove_spikes(cleaning.clean_pings(read_reports(spark, small_dir))).groupBy("mmsi").count()
    despiked.collect()
    plan = despiked._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1


def test_pairs_of_repeated_seconds_are_the_closest_ones(spark):
    # Positions made up for the test: vessel 1 reports thrice in one second, once twice
    # the same, and two of its positions lie in different cells near vessel 2.
    rows = [
        ("219000001", 0, 55.0199, 14.0), ("219000001", 0, 55.0201, 14.0), ("219000001", 0, 55.0201, 14.0),
        ("219000002", 10, 55.0205, 14.0), ("219000002", 10, 55.0230, 14.0), ("219000002", 40, 55.0190, 14.0),
    ]
    found = proximity.proximity_pairs(pings(spark, rows)).orderBy("ts_b").collect()
    assert [(r.lat_a, r.lat_b) for r in found] == [(55.0201, 55.0205), (55.0199, 55.0190)]


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_close_pairs_are_not_shuffled(spark):
    # Positions made up for the test.
    df = pings(spark, [("219000001", 0, 55.0, 14.0), ("219000002", 0, 55.0, 14.0)])
    plan = _final_plan(proximity.proximity_pairs(df))
    assert "Exchange" not in plan[: plan.index("Join")]


def test_pair_analyses_join_the_pings_once(spark):
    # Positions made up for the test.
    df = pings(spark, [("219000001", 0, 55.0, 14.0), ("219000002", 0, 55.0, 14.0)])
    pairs = proximity.proximity_pairs(df)
    for analysis in (proximity.blocking_loss, encounters.encounters_by_day, encounters.pair_encounter_episodes):
        assert _final_plan(analysis(pairs)).count("Join") == 1


def test_closest_moments_of_changed_vessels_need_one_shuffle_after_the_join(spark):
    # Positions made up for the test.
    df = pings(spark, [("219000001", 0, 55.0, 14.0), ("219000002", 0, 55.0, 14.0)])
    moved = df.where("mmsi = '219000001'")
    found = proximity.closest_per_pair(proximity.proximity_pairs(moved, others=df))
    plan = _final_plan(found)
    assert plan[: plan.index("Join")].count("Exchange") == 1 and found.count() == 1


def test_few_pings_are_copied_for_the_pair_join(spark):
    # Positions made up for the test.
    rng = random.Random(3)
    rows = [("219000001", rng.randrange(0, 40000), 55.0 + rng.random(), 14.0 + rng.random()) for _ in range(2000)]
    df = pings(spark, rows)
    a, b = proximity._blocked_sides(df, df, DetectionConfig())
    assert a.agg(F.sum(F.size("_pings_a"))).first()[0] == 2000
    assert b.agg(F.sum(F.size("_pings_b"))).first()[0] < 2 * 2000


def test_marked_seconds_give_the_same_pairs_without_grouping_the_other_pings(spark):
    # Positions made up for the test: vessel 1 reports twice in one second.
    rows = [
        ("219000001", 0, 55.0199, 14.0), ("219000001", 0, 55.0201, 14.0), ("219000001", 60, 55.0210, 14.0),
        ("219000002", 10, 55.0205, 14.0), ("219000002", 40, 55.0190, 14.0),
    ]
    marked = tracks.remove_spikes(pings(spark, rows), mark_shared=True)
    assert marked.where(tracks.SHARES_SECOND).count() == 2
    found = proximity.proximity_pairs(marked)
    assert sorted(found.collect()) == sorted(proximity.proximity_pairs(marked.drop(tracks.SHARES_SECOND)).collect())
    assert found.count() == 4


def test_rounds_of_a_busy_vessel_are_counted_by_day(spark):
    # Positions made up for the test: the first ping of vessel 1 is a spike, on the first of two days.
    rows = [("219000001", t, 55.0, 14.0) for t in (0, 60, 180, 90000, 90060)] + [("219000002", 0, 55.0, 14.0)]
    spike = (F.col("mmsi") == "219000001") & (F.unix_seconds("ts") == 1638662400)
    counted = tracks._count_round(pings(spark, rows).withColumns({"rounds": F.lit(0), "_spike": spike}))
    assert sorted((r.mmsi, r.rounds) for r in counted.collect()) == [("219000001", 1)] * 4 + [("219000002", 0)]
    # The next round reads the pings as they are, dealt out by vessel and day.
    legs = _final_plan(tracks.track_legs(counted))
    dealt = [line for line in legs.splitlines() if "Exchange hashpartitioning(mmsi" in line and "_day" in line]
    assert len(dealt) == 2


def test_warnings_join_pings_once(spark):
    # Positions made up for the test: 1 and 2 meet head-on, 3 and 4 are close though no course foresaw it.
    schema = "mmsi string, ts timestamp, lat double, lon double, sog double, cog double"
    at = lambda minute: dt.datetime(2021, 12, 5, 10, minute, tzinfo=dt.timezone.utc)
    moving = [("1", at(0), 55.0, 14.00, 10.0, 90.0), ("2", at(0), 55.0, 14.05, 10.0, 270.0)]
    df = spark.createDataFrame(moving, schema)
    close = [("1", "2", at(5)), ("3", "4", at(7)), ("3", "4", at(6))]
    pairs = spark.createDataFrame(close, "mmsi_a string, mmsi_b string, collision_ts timestamp")
    found = foresight.collision_warnings(df, pairs)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "RDD" in line and "collision_ts" in line]) == 1
    rows = found.selectExpr("mmsi_a", "warning_no", "unix_seconds(first_ts) AS first", "unix_seconds(close_ts) AS close").collect()
    second = lambda minute: int(at(minute).timestamp())
    assert sorted(map(tuple, rows)) == [("1", 1, second(0), second(5)), ("3", 0, None, second(6))]
