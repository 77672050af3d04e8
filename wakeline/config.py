"""Settings of the detection job, gathered in one immutable object."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class DetectionConfig:
    """All tunable thresholds; defaults reproduce the published method.

    Distances are kilometres, speeds knots, times seconds, angles degrees.
    """

    # Study area and period.
    centre_lat: float = 55.225
    centre_lon: float = 14.245
    radius_km: float = 92.6
    period_start: str = "2021-12-01"
    period_end: str = "2022-01-01"

    # Cleaning.
    min_sog_knots: float = 0.5

    # Spike removal: a leg is bad when faster than this and longer than that.
    spike_speed_knots: float = 60.0
    spike_min_km: float = 1.0

    # Close pairs.
    collision_km: float = 0.5
    time_tolerance_sec: int = 90
    grid_deg: float = 0.05
    # Cell width of the exact join: a few times the reach of collision_km; a block is
    # several cells wide, so that few pings are copied to a second one.
    cell_deg: float = 0.02
    # "exact" finds every close pair; "grid" keeps only pairs in one grid cell.
    blocking: str = "exact"
    # Time block width of the exact join: several times the tolerance, so that few pings
    # are copied to a second block; must be positive.
    time_block_sec: int = 720
    exclude_passenger_pairs: bool = True

    # Validation.
    candidate_limit: int = 5000
    window_sec: int = 600
    near_edge_sec: int = 60
    far_edge_sec: int = 180
    formation_close_km: float = 0.15
    min_window_movement_km: float = 0.05
    valid_approach_km: float = 0.05
    valid_diverge_km: float = 0.03
    very_close_km: float = 0.05
    max_rel_speed_knots: float = 80.0
    min_track_pings: int = 3
    min_pre_pings: int = 1
    min_near_pings: int = 1
    max_near_event_km: float = 0.75
    max_near_minus_candidate_km: float = 0.75
    max_collision_to_near_km: float = 1.25
    require_post_impact_anomaly: bool = True
    post_continue_sog_knots: float = 5.0
    post_continue_min_pings: int = 3
    distance_score_penalty: float = 25.0

    def __post_init__(self) -> None:
        if self.blocking not in ("exact", "grid"):
            raise ValueError(f"blocking must be 'exact' or 'grid', not {self.blocking!r}")
        if min(self.time_block_sec, self.grid_deg, self.cell_deg) <= 0:
            raise ValueError("time_block_sec, grid_deg and cell_deg must be positive")
        reach = self.radius_km * 1.1 / 111.0
        if abs(self.centre_lat) + reach >= 89.0:
            raise ValueError("the study area must not touch a pole")
        half_width = self.box_half_width_deg
        if abs(self.centre_lon) + half_width >= 180.0:
            raise ValueError("the study area must not cross the antimeridian")

    @property
    def box_half_height_deg(self) -> float:
        return 1.1 * self.radius_km / 111.0

    @property
    def box_half_width_deg(self) -> float:
        return 1.1 * self.radius_km / (111.0 * math.cos(math.radians(self.centre_lat)))

    @property
    def phase_centre_min(self) -> float:
        """Minutes between the pre and post phase centres and the event."""
        return (self.window_sec + self.far_edge_sec) / 2.0 / 60.0


DEFAULT = DetectionConfig()
