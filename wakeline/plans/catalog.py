"""Named result tables over a folder of report tables.

Each function takes a session and a folder holding ``ais_reports.parquet``
(and, where named, ``report_files.parquet`` and ``incident_reports.parquet``)
and returns a lazy DataFrame. They use the default settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.config import DEFAULT, DetectionConfig
from wakeline.functions.geo import round_half_away_sql
from wakeline.functions.parsing import strip_sql
from wakeline.operators import (
    cleaning,
    density,
    encounters,
    features,
    foresight,
    incidents,
    interpolation,
    inventory,
    proximity,
    reported_pairs,
    results,
    settings,
    silence,
    situations,
    thinning,
    tracks,
    traffic,
    validation,
    witnesses,
)
from wakeline.plans.detection import Detection
from wakeline.sources.reports import read_reports, read_table

GRID = DetectionConfig(blocking="grid")
# Every close pair is an event, for statements that check analyses without the top-k cut.
UNCUT = DetectionConfig(candidate_limit=2**31 - 1)


def detection(spark: SparkSession, folder: str, cfg: DetectionConfig = DEFAULT) -> Detection:
    return Detection(read_reports(spark, folder), cfg)


# --- reading and cleaning ------------------------------------------------------

def parse_reports(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.parse_reports(read_reports(spark, folder))


def clean_pings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_pings(read_reports(spark, folder))


def quarantine_reports(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quarantine_reports(read_reports(spark, folder))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_funnel(read_reports(spark, folder))


def ship_id_check(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.ship_id_check(read_reports(spark, folder))


def input_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.input_inventory(read_reports(spark, folder))


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.late_reports(read_reports(spark, folder), read_table(spark, folder, "report_files"))


def month_file_check(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.month_file_check(
        read_reports(spark, folder), read_table(spark, folder, "report_files"), DEFAULT.period_start, _day_before(DEFAULT.period_end)
    )


def duplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.duplicate_reports(detection(spark, folder).clean)


def vessel_names(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.vessel_names(detection(spark, folder).clean)


def _day_before(day: str) -> str:
    import datetime as dt

    return (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()


# --- tracks --------------------------------------------------------------------

def track_legs(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.track_legs(detection(spark, folder).clean)


def flag_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.flag_spikes(detection(spark, folder).clean)


def remove_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder).despiked


def iterative_spike_removal(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.iterative_spike_removal(detection(spark, folder).clean)


def vessel_activity(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.vessel_activity(detection(spark, folder).despiked)


def track_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.track_gaps(detection(spark, folder).despiked)


def vessel_search(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.vessel_search(detection(spark, folder).clean)


# --- close pairs and events ------------------------------------------------------

def proximity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder).pairs


def proximity_pairs_grid(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder, GRID).pairs.select(
        "mmsi_a", "mmsi_b", "ts_a", "ts_b", "time_diff_sec", "dist_km", "collision_ts", "collision_lat", "collision_lon"
    )


def blocking_loss(spark: SparkSession, folder: str) -> DataFrame:
    return proximity.blocking_loss(detection(spark, folder).pairs)


def closest_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder).closest


def top_events(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder).events


def event_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder).tracks


def phase_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return features.phase_centroids(detection(spark, folder).tracks)


def movement_span(spark: SparkSession, folder: str) -> DataFrame:
    return features.movement_span(detection(spark, folder).tracks)


def event_features(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder).features.select(*features.FEATURE_OUTPUT_COLUMNS)


def validation_flags(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder).assessed.select("mmsi_a", "mmsi_b", *validation.FLAG_COLUMNS)


def score_events(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder).assessed.select(*validation.SCORE_COLUMNS)


def encounter_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder).assessed.select("mmsi_a", "mmsi_b", "is_strict", "is_relaxed", "is_fallback", "tier")


def select_best(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder).best(1).select(
        "mmsi_a", "mmsi_b", "dist_km", "time_diff_sec", "near_dist_km", "validation_score", "tier"
    )


def rank_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return validation.rank_encounters(detection(spark, folder).assessed).select(
        "mmsi_a", "mmsi_b", "collision_ts", "collision_lat", "collision_lon", "dist_km", "time_diff_sec",
        "near_dist_km", "validation_score", "is_tug_like", "tier", F.col("rank").cast("int").alias("rank"),
    )


def event_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return validation.event_diagnostics(detection(spark, folder).assessed).select(
        "mmsi_a", "mmsi_b", "dist_km", "pre_dist_km", "near_dist_km", "post_dist_km", "approach_rate_knots",
        "diverge_rate_knots", "is_tug_like", "always_close", "enough_track_context", "plausible_motion",
        "near_consistent", "post_impact_anomaly", "validation_score", "tier",
    )


def event_report(spark: SparkSession, folder: str) -> DataFrame:
    return results.event_report(detection(spark, folder).assessed).drop("tier")


def detect_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder).report(1)


def detect_collisions_grid(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder, GRID).report(1).select(
        "mmsi_a", "mmsi_b", "collision_ts", "collision_lat", "collision_lon", "dist_m", "validation_score", "tier"
    )


# --- map data for the selected event -------------------------------------------

def extract_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder).trajectories(1)


def project_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder).projected(1)


def track_polylines(spark: SparkSession, folder: str) -> DataFrame:
    det = detection(spark, folder)
    return results.track_polylines(det.projected(1), det.trajectories(1))


def event_extent(spark: SparkSession, folder: str) -> DataFrame:
    return results.event_extent(detection(spark, folder).projected(1))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return detection(spark, folder).stage_counts()


# --- encounter analyses -------------------------------------------------------

def encounter_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.encounter_hotspots(detection(spark, folder).closest)


def vessel_encounter_history(spark: SparkSession, folder: str) -> DataFrame:
    det = detection(spark, folder)
    return encounters.vessel_encounter_history(det.closest, det.events)


def encounters_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.encounters_by_day(detection(spark, folder).pairs)


def daily_best_events(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.daily_best_events(validation.rank_encounters(detection(spark, folder).assessed))


def silent_after_encounter(spark: SparkSession, folder: str) -> DataFrame:
    det = detection(spark, folder)
    return encounters.silent_after_encounter(det.events, det.tracks, det.despiked)


def pair_encounter_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.pair_encounter_episodes(detection(spark, folder).pairs)


def encounter_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.encounter_clusters(detection(spark, folder).closest)


def area_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.area_occupancy(detection(spark, folder).clean)


def approx_vessels_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_vessels_per_day(detection(spark, folder).clean)


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_speed_quantiles(detection(spark, folder).clean)


def approx_busy_cells(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_busy_cells(detection(spark, folder).clean)


def incident_match(spark: SparkSession, folder: str) -> DataFrame:
    det = detection(spark, folder)
    tiers = det.assessed.select("mmsi_a", "mmsi_b", "tier")
    return incidents.incident_match(read_table(spark, folder, "incident_reports"), det.closest, tiers)


def detection_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    inc = read_table(spark, folder, "incident_reports")
    return incidents.detection_evaluation(incident_match(spark, folder), inc)


def interpolated_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """How close vessels came between their reports, next to the closest pair of single reports."""
    det = detection(spark, folder)
    return interpolation.interpolated_encounters(det.despiked, det.pairs)


def encounter_witnesses(spark: SparkSession, folder: str) -> DataFrame:
    """The other vessels within 5 km and ten minutes of every close encounter."""
    det = detection(spark, folder)
    return witnesses.encounter_witnesses(det.closest, det.despiked)


def encounter_situations(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the vessels of each close encounter met head-on, crossing or overtaking, and which had to give way."""
    det = detection(spark, folder)
    return situations.encounter_situations(det.closest, det.despiked)


def collision_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings from speeds and courses ten minutes ahead, and the close encounters that none foresaw."""
    pings = tracks.remove_spikes(cleaning.clean_pings_with_course(read_reports(spark, folder)), mark_shared=True).persist()
    return foresight.collision_warnings(pings, Detection(None, despiked=pings).pairs)


def silence_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why vessels were not heard three to ten minutes after a close encounter, and whether they were later."""
    det = detection(spark, folder)
    reports = cleaning.parse_reports(det.raw).withColumn("reason", cleaning.rejection_reason())
    tiers = validation.assess(features.event_features(proximity.all_events(det.closest), det.despiked))
    return silence.silence_causes(det.closest, det.despiked, reports, read_table(spark, folder, "report_files"), tiers)


def thin_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The positions needed to tell every other reported one to within 50 m."""
    return thinning.thin_tracks(detection(spark, folder).despiked)


def traffic_density(spark: SparkSession, folder: str) -> DataFrame:
    """Vessel hours per grid cell, and close encounters per 1,000 of them."""
    det = detection(spark, folder)
    return density.traffic_density(det.despiked, det.closest)


def validate_reported_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Reported incidents with the encounters they could mean, validated at the time reported."""
    det = detection(spark, folder)
    reports = reported_pairs.conform_reports(read_table(spark, folder, "incident_reports"))
    return reported_pairs.validate_reported_pairs(reports, det.pairs, det.despiked)


def compare_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters accepted and reported collisions missed under 32 combinations of settings."""
    det = detection(spark, folder)
    feats = features.event_features(proximity.all_events(det.closest), det.despiked)
    no_tier = det.closest.select("mmsi_a", "mmsi_b", F.lit(None).cast("string").alias("tier"))
    matches = incidents.incident_match(read_table(spark, folder, "incident_reports"), det.closest, no_tier)
    return settings.compare_settings(feats, matches)


def learn_encounter_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from wakeline.operators import learning

    det = detection(spark, folder)
    return learning.learn_encounter_classifier(det.assessed, incident_match(spark, folder))


def learn_score_weights(spark: SparkSession, folder: str) -> DataFrame:
    from wakeline.operators import learning

    det = detection(spark, folder)
    return learning.learn_score_weights(det.assessed, incident_match(spark, folder))


# --- persistent tables -------------------------------------------------------

def _scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for a table under the session's shared checkpoint folder."""
    import uuid

    from wakeline.session import require_checkpoint_dir

    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def build_track_store(spark: SparkSession, folder: str) -> DataFrame:
    from wakeline.plans.stores import build_track_store as build
    from wakeline.plans.stores import read_track_store

    path = _scratch(spark, "track_store")
    build(detection(spark, folder).despiked, path)
    return read_track_store(spark, path).select(*cleaning.PING_COLUMNS, "day", "seq")


def ingest_reports(spark: SparkSession, folder: str) -> DataFrame:
    from wakeline.plans.stores import ReportIngest

    ingest = ReportIngest(spark, _scratch(spark, "ingest"))
    ingest.load(read_reports(spark, folder))
    return ingest.pings()


def incremental_detection(spark: SparkSession, folder: str) -> DataFrame:
    from wakeline.plans.incremental import IncrementalDetection

    job = IncrementalDetection(spark, _scratch(spark, "incremental"))
    return job.run(read_reports(spark, folder), read_table(spark, folder, "report_files"))


# --- streaming jobs, run to the end of the table --------------------------------

def _stream(spark: SparkSession, folder: str):
    from wakeline.streaming import jobs

    return jobs, jobs.read_report_stream(spark, f"{folder}/ais_reports.parquet")


def stream_clean_pings(spark: SparkSession, folder: str) -> DataFrame:
    jobs, stream = _stream(spark, folder)
    root = _scratch(spark, "stream_clean")
    jobs.stream_clean_pings(stream, f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select(*cleaning.PING_COLUMNS)


def stream_area_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    jobs, stream = _stream(spark, folder)
    root = _scratch(spark, "stream_occupancy")
    table = jobs.BatchTable(spark, f"{root}/state", jobs.OCCUPANCY_STATE_SCHEMA)
    jobs.stream_area_occupancy(stream, table, f"{root}/checkpoint")
    return jobs.area_occupancy_from(table)


def stream_ingest_monitor(spark: SparkSession, folder: str) -> DataFrame:
    jobs, stream = _stream(spark, folder)
    root = _scratch(spark, "stream_monitor")
    table = jobs.BatchTable(spark, f"{root}/counters", jobs.MONITOR_SCHEMA)
    jobs.stream_ingest_monitor(stream, read_table(spark, folder, "report_files"), table, f"{root}/checkpoint")
    return jobs.ingest_counters_from(table)


def stream_proximity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    jobs, stream = _stream(spark, folder)
    root = _scratch(spark, "stream_pairs")
    pings = jobs.BatchTable(spark, f"{root}/pings", jobs.DAY_PING_SCHEMA)
    pairs = jobs.BatchTable(spark, f"{root}/pairs", jobs.PAIR_SCHEMA)
    jobs.stream_proximity_pairs(stream, pings, pairs, f"{root}/checkpoint")
    return jobs.proximity_pairs_from(pairs)


def stream_spike_removal(spark: SparkSession, folder: str) -> DataFrame:
    from wakeline.plans.incremental import TrackStore

    jobs, stream = _stream(spark, folder)
    root = _scratch(spark, "stream_spikes")
    store = TrackStore(spark, f"{root}/store")
    jobs.stream_spike_removal(stream, store, f"{root}/checkpoint")
    return store.despiked().select(*cleaning.PING_COLUMNS)


def stream_encounter_alerts(spark: SparkSession, folder: str) -> DataFrame:
    from wakeline.plans.incremental import EncounterAlerts, IncrementalDetection

    jobs, stream = _stream(spark, folder)
    root = _scratch(spark, "stream_alerts")
    alerts = EncounterAlerts(IncrementalDetection(spark, f"{root}/store"))
    jobs.stream_encounter_alerts(stream, alerts, f"{root}/checkpoint")
    return alerts.table()


# --- DuckDB statements that state the same results, for tests ------------------
# Built from the per-operator CTEs; each is one statement over the views
# ``ais_reports``, ``report_files`` and ``incident_reports``.

def _chain(cfg: DetectionConfig = DEFAULT, upto: str = "assessed") -> str:
    parts = [tracks.despiked_cte(cfg)]
    steps = [
        ("pairs", proximity.pairs_cte(cfg)),
        ("closest", proximity.closest_cte(cfg)),
        ("events", proximity.events_cte(cfg)),
        ("tracks", features.tracks_cte(cfg)),
        ("features", features.features_cte(cfg)),
        ("assessed", validation.assessed_cte(cfg)),
    ]
    for name, cte in steps:
        parts.append(cte)
        if name == upto:
            break
    return "WITH " + ",\n".join(parts)


_PAIR_SELECT = ", ".join(proximity.PAIR_COLUMNS)
r = round_half_away_sql


def round_sql(x: str, digits: int) -> str:
    """Half-away-from-zero rounding, as the report rows round."""
    return round_half_away_sql(x, digits)
_REPORT_SELECT = f"""mmsi_a,
  {{na}} AS name_a, {{ta}} AS ship_type_a, mmsi_b, {{nb}} AS name_b, {{tb}} AS ship_type_b, collision_ts,
  {r('collision_lat', 6)} AS collision_lat, {r('collision_lon', 6)} AS collision_lon,
  {r('dist_km * 1000', 1)} AS dist_m, {r('pre_dist_km * 1000', 1)} AS pre_dist_m,
  {r('near_dist_km * 1000', 1)} AS near_dist_m, {r('post_dist_km * 1000', 1)} AS post_dist_m,
  {r('a_collision_to_near_km * 1000', 1)} AS a_collision_to_near_m,
  {r('b_collision_to_near_km * 1000', 1)} AS b_collision_to_near_m,
  {r('approach_km * 1000', 1)} AS approach_m, {r('diverge_km * 1000', 1)} AS diverge_m,
  {r('approach_rate_knots', 1)} AS approach_rate_knots, {r('diverge_rate_knots', 1)} AS diverge_rate_knots,
  near_consistent, both_continue_normally_after, post_impact_anomaly, is_tug_like,
  {r('validation_score', 3)} AS validation_score"""


def _report_select() -> str:
    from wakeline.functions.text import display_text_sql

    return _REPORT_SELECT.format(
        na=display_text_sql("name_a"), ta=display_text_sql("ship_type_a"),
        nb=display_text_sql("name_b"), tb=display_text_sql("ship_type_b"),
    )


_BEST = f"""best AS (
  SELECT * FROM assessed WHERE tier <> 'rejected'
    AND {validation.TIER_ORDER_SQL} = (SELECT min({validation.TIER_ORDER_SQL}) FROM assessed WHERE tier <> 'rejected')
  ORDER BY {validation.RANKING_SQL} LIMIT 1
)"""

PROXIMITY_PAIRS_SQL = _chain(upto="pairs") + f"\nSELECT {_PAIR_SELECT} FROM pairs"
PROXIMITY_PAIRS_GRID_SQL = (
    _chain(GRID, upto="pairs")
    + "\nSELECT mmsi_a, mmsi_b, ts_a, ts_b, time_diff_sec, dist_km, collision_ts, collision_lat, collision_lon FROM pairs"
)
CLOSEST_PER_PAIR_SQL = _chain(upto="closest") + "\nSELECT * FROM closest"
TOP_EVENTS_SQL = _chain(upto="events") + "\nSELECT * FROM events"
EVENT_TRACKS_SQL = _chain(upto="tracks") + f"\nSELECT {', '.join(features.TRACK_COLUMNS)} FROM tracks"
PHASE_CENTROIDS_SQL = _chain(upto="features") + "\nSELECT * FROM centroids"
MOVEMENT_SPAN_SQL = _chain(upto="features") + "\nSELECT * FROM spans"
EVENT_FEATURES_SQL = _chain(upto="features") + f"\nSELECT {', '.join(features.FEATURE_OUTPUT_COLUMNS)} FROM features"
VALIDATION_FLAGS_SQL = _chain() + f"\nSELECT mmsi_a, mmsi_b, {', '.join(validation.FLAG_COLUMNS)} FROM assessed"
SCORE_EVENTS_SQL = _chain() + f"\nSELECT {', '.join(validation.SCORE_COLUMNS)} FROM assessed"
ENCOUNTER_TIERS_SQL = _chain() + "\nSELECT mmsi_a, mmsi_b, is_strict, is_relaxed, is_fallback, tier FROM assessed"
SELECT_BEST_SQL = (
    _chain() + ",\n" + _BEST
    + "\nSELECT mmsi_a, mmsi_b, dist_km, time_diff_sec, near_dist_km, validation_score, tier FROM best"
)
RANK_ENCOUNTERS_SQL = _chain() + f"""
SELECT mmsi_a, mmsi_b, collision_ts, collision_lat, collision_lon, dist_km, time_diff_sec, near_dist_km,
  validation_score, is_tug_like, tier,
  CAST(row_number() OVER (ORDER BY {validation.TIER_ORDER_SQL}, {validation.RANKING_SQL}) AS INTEGER) AS rank
FROM assessed"""
EVENT_DIAGNOSTICS_SQL = _chain() + """
SELECT mmsi_a, mmsi_b, dist_km, pre_dist_km, near_dist_km, post_dist_km, approach_rate_knots, diverge_rate_knots,
  is_tug_like, always_close, enough_track_context, plausible_motion, near_consistent, post_impact_anomaly,
  validation_score, tier
FROM assessed ORDER BY round(validation_score, 9) DESC, mmsi_a, mmsi_b LIMIT 50"""
EVENT_REPORT_SQL = _chain() + f"\nSELECT {_report_select()} FROM assessed"
DETECT_COLLISIONS_SQL = _chain() + ",\n" + _BEST + f"\nSELECT {_report_select()}, tier FROM best"
DETECT_COLLISIONS_GRID_SQL = (
    _chain(GRID) + ",\n" + _BEST
    + f"""
SELECT mmsi_a, mmsi_b, collision_ts, {round_sql('collision_lat', 6)} AS collision_lat,
  {round_sql('collision_lon', 6)} AS collision_lon, {round_sql('dist_km * 1000', 1)} AS dist_m,
  {round_sql('validation_score', 3)} AS validation_score, tier FROM best"""
)

ENCOUNTER_HOTSPOTS_SQL = _chain(upto="closest") + """
SELECT CAST(floor(collision_lat / 0.05) AS INTEGER) AS cell_y, CAST(floor(collision_lon / 0.05) AS INTEGER) AS cell_x,
  count(*) AS pairs, count(*) FILTER (WHERE dist_km <= 0.1) AS under_100m, min(dist_km) AS min_dist_km
FROM closest GROUP BY ALL"""
VESSEL_ENCOUNTER_HISTORY_SQL = _chain(upto="events") + """,
sided AS (
  SELECT c.mmsi_a AS mmsi, c.mmsi_b AS partner, c.dist_km, c.collision_ts, e.mmsi_a IS NOT NULL AS top
  FROM closest c LEFT JOIN events e USING (mmsi_a, mmsi_b)
  UNION ALL
  SELECT c.mmsi_b, c.mmsi_a, c.dist_km, c.collision_ts, e.mmsi_a IS NOT NULL
  FROM closest c LEFT JOIN events e USING (mmsi_a, mmsi_b)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY dist_km, partner) AS rn,
  count(*) OVER (PARTITION BY mmsi) AS partners, count(*) FILTER (WHERE top) OVER (PARTITION BY mmsi) AS in_top_events
  FROM sided)
SELECT mmsi, partners, dist_km AS closest_km, partner AS closest_partner, collision_ts AS closest_ts, in_top_events
FROM ranked WHERE rn = 1"""
ENCOUNTERS_BY_DAY_SQL = _chain(upto="pairs") + """,
dp AS (SELECT CAST(collision_ts AS DATE) AS day, * FROM pairs),
vd AS (SELECT day, count(DISTINCT m) AS vessels FROM (SELECT day, mmsi_a AS m FROM dp UNION ALL SELECT day, mmsi_b FROM dp) GROUP BY day)
SELECT day, count(*) AS close_pairs, count(DISTINCT (mmsi_a, mmsi_b)) AS vessel_pairs, any_value(vd.vessels) AS vessels,
  min(dist_km) AS min_dist_km
FROM dp JOIN vd USING (day) GROUP BY day"""
_RANKED = f""",
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY {validation.TIER_ORDER_SQL}, {validation.RANKING_SQL}) AS INTEGER) AS rank
  FROM assessed)"""
DAILY_BEST_EVENTS_SQL = _chain() + _RANKED + """,
daily AS (SELECT *, row_number() OVER (PARTITION BY CAST(collision_ts AS DATE) ORDER BY rank) AS rn
  FROM ranked WHERE tier <> 'rejected')
SELECT CAST(collision_ts AS DATE) AS day, mmsi_a, mmsi_b, collision_ts, dist_km, validation_score, tier
FROM daily WHERE rn = 1"""
PAIR_ENCOUNTER_EPISODES_SQL = _chain(upto="pairs") + """,
gaps AS (SELECT *, CASE WHEN lag(collision_ts) OVER w IS NULL
    OR epoch(collision_ts) - epoch(lag(collision_ts) OVER w) > 600 THEN 1 ELSE 0 END AS start
  FROM pairs WINDOW w AS (PARTITION BY mmsi_a, mmsi_b ORDER BY collision_ts, ts_a, ts_b)),
numbered AS (SELECT *, sum(start) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY collision_ts, ts_a, ts_b
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no FROM gaps)
SELECT mmsi_a, mmsi_b, CAST(episode_no AS INTEGER) AS episode_no, min(collision_ts) AS start_ts, max(collision_ts) AS end_ts,
  count(*) AS rows, min(dist_km) AS min_dist_km, arg_min(collision_ts, (dist_km, collision_ts)) AS closest_ts
FROM numbered GROUP BY mmsi_a, mmsi_b, episode_no"""
AREA_OCCUPANCY_SQL = """WITH """ + cleaning.clean_pings_cte() + """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour, count(DISTINCT mmsi) AS vessels, count(*) AS pings
FROM clean_pings GROUP BY 1"""
_A, _B = strip_sql("mmsi_a"), strip_sql("mmsi_b")
_MATCH = f""",
inc AS (SELECT *, least({_A}, {_B}) AS ia, greatest({_A}, {_B}) AS ib, {_B} IS NOT NULL AS named_b FROM incident_reports),
matched AS (
  SELECT i.report_id, i.outcome, c.mmsi_a IS NOT NULL AS matched, c.mmsi_a AS pair_a, c.mmsi_b AS pair_b, c.dist_km,
    CAST(epoch(c.collision_ts) - epoch(i.reported_at) AS BIGINT) AS offset_sec,
    CASE WHEN c.mmsi_a IS NOT NULL THEN coalesce(a.tier, 'not_ranked') END AS tier,
    i.ia, i.ib, floor(epoch(i.reported_at) / 3600) AS hr
  FROM inc i LEFT JOIN closest c ON i.named_b AND c.mmsi_a = i.ia AND c.mmsi_b = i.ib
    AND abs(epoch(c.collision_ts) - epoch(i.reported_at)) <= 7200
  LEFT JOIN assessed a ON a.mmsi_a = c.mmsi_a AND a.mmsi_b = c.mmsi_b
)"""
INCIDENT_MATCH_SQL = _chain() + _MATCH + """
SELECT report_id, outcome, matched, pair_a, pair_b, dist_km, offset_sec, tier FROM matched"""
DETECTION_EVALUATION_SQL = _chain() + _MATCH + """
SELECT outcome, CASE WHEN matched THEN tier ELSE 'no_match' END AS detected, count(*) AS reports,
  count(DISTINCT (ia, ib, hr)) AS incidents
FROM matched GROUP BY ALL"""

INTERPOLATED_ENCOUNTERS_SQL = _chain(upto="pairs") + ",\n" + interpolation.approaches_cte() + """
SELECT mmsi_a, mmsi_b, make_timestamp(sec * 1000000) AS cpa_ts, cpa_km, ping_dist_km
FROM approaches LEFT JOIN (SELECT mmsi_a, mmsi_b, min(dist_km) AS ping_dist_km FROM pairs GROUP BY ALL) USING (mmsi_a, mmsi_b)"""
ENCOUNTER_WITNESSES_SQL = _chain(upto="closest") + ",\n" + witnesses.witnesses_cte() + "\nSELECT * FROM witnesses"
ENCOUNTER_SITUATIONS_SQL = _chain(upto="closest") + ",\n" + interpolation.seconds_cte() + situations.situations_sql()
TRAFFIC_DENSITY_SQL = _chain(upto="closest") + ",\n" + interpolation.seconds_cte() + density.density_sql()
SILENCE_CAUSES_SQL = _chain(UNCUT) + silence.silence_sql()
COLLISION_WARNINGS_SQL = (
    "WITH " + cleaning.coursed_pings_cte() + ",\n" + tracks.spikes_cte(source="coursed")
    + ",\ndespiked AS (SELECT * FROM flagged WHERE NOT (isolated_spike OR terminal_spike)),\n" + proximity.pairs_cte() + foresight.warnings_sql()
)
# One judgement of every event for every combination.
COMPARE_SETTINGS_SQL = _chain(UNCUT) + _MATCH + f""",
outcomes AS (SELECT pair_a AS mmsi_a, pair_b AS mmsi_b, bool_or(outcome = 'collision') AS collision FROM matched WHERE matched GROUP BY ALL),
combinations AS (
  SELECT * FROM (SELECT unnest({list(settings.MAX_DIST_M)})::INTEGER AS max_dist_m), (SELECT unnest({list(settings.MAX_NEAR_M)})::INTEGER AS max_near_m),
    (SELECT unnest([false, true]) AS post_anomaly_required)
),
judged AS (
  SELECT c.*, o.collision, e.mmsi_a IS NOT NULL AND coalesce(enough_track_context AND plausible_motion AND both_moving AND NOT is_tug_like
    AND NOT always_close AND near_dist_km - dist_km <= {DEFAULT.max_near_minus_candidate_km}
    AND a_collision_to_near_km <= {DEFAULT.max_collision_to_near_km} AND b_collision_to_near_km <= {DEFAULT.max_collision_to_near_km}
    AND dist_km <= max_dist_m / 1000 AND near_dist_km <= max_near_m / 1000
    AND (NOT both_continue_normally_after OR NOT post_anomaly_required), false) AS passes
  FROM combinations c LEFT JOIN (assessed e LEFT JOIN outcomes o USING (mmsi_a, mmsi_b)) ON true
)
SELECT max_dist_m, max_near_m, post_anomaly_required, count_if(passes) AS accepted, count_if(passes AND collision) AS collisions_accepted,
  count_if(NOT passes AND collision) AS collisions_missed, count_if(passes AND NOT collision) AS others_accepted
FROM judged GROUP BY ALL"""

BUILD_TRACK_STORE_SQL = "WITH " + tracks.despiked_cte() + """
SELECT *, CAST(ts AS DATE) AS day, row_number() OVER (PARTITION BY mmsi ORDER BY ts, lat, lon, sog, name NULLS FIRST, ship_type NULLS FIRST) AS seq FROM despiked"""
INGEST_REPORTS_SQL = "WITH " + cleaning.tagged_reports_cte() + """
SELECT p_mmsi AS mmsi, p_ts AS ts, p_lat AS lat, p_lon AS lon, p_sog AS sog, name, ship_type, source_file,
  CAST(p_ts AS DATE) AS day
FROM tagged WHERE reason IS NULL"""

INCREMENTAL_DETECTION_SQL = _chain(upto="closest") + "\nSELECT " + ", ".join(
    ["mmsi_a", "mmsi_b", "ts_a", "ts_b", "dist_km", "time_diff_sec", "collision_ts", "collision_lat", "collision_lon"]
) + " FROM closest"

STREAM_CLEAN_PINGS_SQL = cleaning.CLEAN_PINGS_SQL
STREAM_AREA_OCCUPANCY_SQL = AREA_OCCUPANCY_SQL
STREAM_SPIKE_REMOVAL_SQL = tracks.REMOVE_SPIKES_SQL
STREAM_ENCOUNTER_ALERTS_SQL = _chain(UNCUT) + """
SELECT mmsi_a, mmsi_b, collision_ts, dist_km, is_tug_like, validation_score, tier FROM assessed"""
STREAM_PROXIMITY_PAIRS_SQL = "WITH " + cleaning.clean_pings_cte() + ",\n" + proximity.pairs_cte(source="clean_pings") + """
SELECT mmsi_a, mmsi_b, ts_a, ts_b, time_diff_sec, dist_km, collision_ts, collision_lat, collision_lon FROM pairs"""
STREAM_INGEST_MONITOR_SQL = "WITH " + cleaning.tagged_reports_cte() + """
SELECT t.source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS kept,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
  count(*) FILTER (WHERE f.file_date IS NOT NULL AND CAST(p_ts AS DATE) < f.file_date) AS late
FROM tagged t LEFT JOIN report_files f ON f.file_name = t.source_file GROUP BY t.source_file"""
