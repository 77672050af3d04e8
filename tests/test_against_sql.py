"""Every query with a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from tests.compare import assert_same
from tests.conftest import duck
from wakeline.operators import cleaning, inventory, tracks
from wakeline.plans import catalog

CASES = {
    "parse_reports": cleaning.PARSE_REPORTS_SQL,
    "clean_pings": cleaning.CLEAN_PINGS_SQL,
    "quarantine_reports": cleaning.QUARANTINE_REPORTS_SQL,
    "cleaning_funnel": cleaning.CLEANING_FUNNEL_SQL,
    "ship_id_check": cleaning.SHIP_ID_CHECK_SQL,
    "track_legs": tracks.TRACK_LEGS_SQL,
    "flag_spikes": tracks.FLAG_SPIKES_SQL,
    "remove_spikes": tracks.REMOVE_SPIKES_SQL,
    "vessel_activity": tracks.VESSEL_ACTIVITY_SQL,
    "track_gaps": tracks.TRACK_GAPS_SQL,
    "vessel_search": tracks.VESSEL_SEARCH_SQL,
    "proximity_pairs": catalog.PROXIMITY_PAIRS_SQL,
    "proximity_pairs_grid": catalog.PROXIMITY_PAIRS_GRID_SQL,
    "closest_per_pair": catalog.CLOSEST_PER_PAIR_SQL,
    "top_events": catalog.TOP_EVENTS_SQL,
    "event_tracks": catalog.EVENT_TRACKS_SQL,
    "phase_centroids": catalog.PHASE_CENTROIDS_SQL,
    "movement_span": catalog.MOVEMENT_SPAN_SQL,
    "event_features": catalog.EVENT_FEATURES_SQL,
    "validation_flags": catalog.VALIDATION_FLAGS_SQL,
    "score_events": catalog.SCORE_EVENTS_SQL,
    "encounter_tiers": catalog.ENCOUNTER_TIERS_SQL,
    "select_best": catalog.SELECT_BEST_SQL,
    "rank_encounters": catalog.RANK_ENCOUNTERS_SQL,
    "event_diagnostics": catalog.EVENT_DIAGNOSTICS_SQL,
    "event_report": catalog.EVENT_REPORT_SQL,
    "detect_collisions": catalog.DETECT_COLLISIONS_SQL,
    "detect_collisions_grid": catalog.DETECT_COLLISIONS_GRID_SQL,
    "input_inventory": inventory.INPUT_INVENTORY_SQL,
    "late_reports": inventory.LATE_REPORTS_SQL,
    "month_file_check": inventory.MONTH_FILE_CHECK_SQL,
    "duplicate_reports": inventory.DUPLICATE_REPORTS_SQL,
    "vessel_names": inventory.VESSEL_NAMES_SQL,
    "encounter_hotspots": catalog.ENCOUNTER_HOTSPOTS_SQL,
    "vessel_encounter_history": catalog.VESSEL_ENCOUNTER_HISTORY_SQL,
    "encounters_by_day": catalog.ENCOUNTERS_BY_DAY_SQL,
    "daily_best_events": catalog.DAILY_BEST_EVENTS_SQL,
    "pair_encounter_episodes": catalog.PAIR_ENCOUNTER_EPISODES_SQL,
    "area_occupancy": catalog.AREA_OCCUPANCY_SQL,
    "incident_match": catalog.INCIDENT_MATCH_SQL,
    "detection_evaluation": catalog.DETECTION_EVALUATION_SQL,
    "interpolated_encounters": catalog.INTERPOLATED_ENCOUNTERS_SQL,
    "encounter_witnesses": catalog.ENCOUNTER_WITNESSES_SQL,
    "encounter_situations": catalog.ENCOUNTER_SITUATIONS_SQL,
    "traffic_density": catalog.TRAFFIC_DENSITY_SQL,
    "silence_causes": catalog.SILENCE_CAUSES_SQL,
    "collision_warnings": catalog.COLLISION_WARNINGS_SQL,
    "compare_settings": catalog.COMPARE_SETTINGS_SQL,
    "build_track_store": catalog.BUILD_TRACK_STORE_SQL,
    "ingest_reports": catalog.INGEST_REPORTS_SQL,
    "stream_clean_pings": catalog.STREAM_CLEAN_PINGS_SQL,
    "stream_area_occupancy": catalog.STREAM_AREA_OCCUPANCY_SQL,
    "stream_ingest_monitor": catalog.STREAM_INGEST_MONITOR_SQL,
    "stream_proximity_pairs": catalog.STREAM_PROXIMITY_PAIRS_SQL,
    "stream_encounter_alerts": catalog.STREAM_ENCOUNTER_ALERTS_SQL,
    "stream_spike_removal": catalog.STREAM_SPIKE_REMOVAL_SQL,
}


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no dirty copy of the tables")
    return path


# The dirty copy (nulls, repeated rows and keys) runs the queries whose
# statements cover every stage; the small tables run them all.
ODD_CASES = [
    "cleaning_funnel", "quarantine_reports", "track_legs", "proximity_pairs", "rank_encounters", "event_report",
    "interpolated_encounters", "encounter_witnesses", "compare_settings",
    "encounter_situations", "traffic_density", "silence_causes", "collision_warnings",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, small_dir, name):
    con = duck(small_dir)
    expected = con.execute(CASES[name]).df()
    assert_same(getattr(catalog, name)(spark, small_dir), expected)


@pytest.mark.parametrize("name", ODD_CASES)
def test_query_matches_sql_on_dirty_rows(spark, odd_dir, name):
    con = duck(odd_dir)
    expected = con.execute(CASES[name]).df()
    assert_same(getattr(catalog, name)(spark, odd_dir), expected)
