"""Vessels near an encounter: who may have seen it, caused it or come to help."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km, haversine_sql, reach_degrees
from wakeline.functions.text import SERVICE_CRAFT_PATTERN, joined_lower

REACH_KM, REACH_SEC = 5.0, 600
#: Cells and time blocks are about as wide as the reach on both sides, so an encounter touches few of them.
CELL_DEG = 0.1


def encounter_witnesses(
    encounters: DataFrame, pings: DataFrame, reach_km: float = REACH_KM, reach_sec: int = REACH_SEC, cell_deg: float = CELL_DEG
) -> DataFrame:
    """One row per encounter and other vessel with a ping within reach in space and time.

    Encounters are copied to each block of time and place that their reach touches,
    pings keep the one they lie in, so the join is on equal blocks and each pair of
    encounter and ping meets once. ``encounters`` has the vessels ``mmsi_a`` and
    ``mmsi_b``, ``collision_ts``, ``collision_lat`` and ``collision_lon``; any number of them.
    """
    block = 2 * reach_sec
    cell = lambda v, width: F.floor(v / width)
    span = lambda v, reach, width: F.explode(F.sequence(cell(v - reach, width), cell(v + reach, width)))
    dlat, dlon = reach_degrees("collision_lat", reach_km)
    e = encounters.select("mmsi_a", "mmsi_b", "collision_lat", "collision_lon", F.unix_seconds("collision_ts").alias("event_sec"))
    e = e.withColumn("block", span(F.col("event_sec"), F.lit(reach_sec), block))
    e = e.withColumn("cy", span(F.col("collision_lat"), dlat, cell_deg)).withColumn("cx", span(F.col("collision_lon"), dlon, cell_deg))
    p = pings.select(
        F.col("mmsi").alias("witness_mmsi"), "ts", "lat", "lon",
        F.coalesce(joined_lower(F.col("name"), F.col("ship_type")).rlike(SERVICE_CRAFT_PATTERN), F.lit(False)).alias("service"),
        cell(F.unix_seconds("ts"), block).alias("block"), cell(F.col("lat"), cell_deg).alias("cy"), cell(F.col("lon"), cell_deg).alias("cx"),
    )
    km = haversine_km("collision_lat", "collision_lon", "lat", "lon")
    near = (
        e.join(p, ["block", "cy", "cx"])
        .where((F.col("witness_mmsi") != F.col("mmsi_a")) & (F.col("witness_mmsi") != F.col("mmsi_b")))
        .where(F.abs(F.unix_seconds("ts") - F.col("event_sec")) <= reach_sec)
        .withColumn("km", km)
        .where(F.col("km") <= reach_km)
    )
    return (
        near.groupBy("mmsi_a", "mmsi_b", "event_sec", "witness_mmsi")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(F.struct("km", "ts")).alias("closest"),
            F.max("service").alias("is_service_craft"),
        )
        .select(
            "mmsi_a", "mmsi_b", "witness_mmsi", "pings", "first_ts", "last_ts",
            F.col("closest.km").alias("closest_km"), F.col("closest.ts").alias("closest_ts"), "is_service_craft",
        )
    )


def witnesses_cte(encounters: str = "closest", pings: str = "despiked") -> str:
    """DuckDB CTE ``witnesses``: every ping against every encounter."""
    km = haversine_sql("e.collision_lat", "e.collision_lon", "p.lat", "p.lon")
    return f"""seen AS (
  SELECT e.mmsi_a, e.mmsi_b, p.mmsi AS witness_mmsi, p.ts, {km} AS km,
    regexp_matches(lower(concat_ws(' ', p.name, p.ship_type)), '{SERVICE_CRAFT_PATTERN}') AS service
  FROM {encounters} e JOIN {pings} p ON p.mmsi <> e.mmsi_a AND p.mmsi <> e.mmsi_b
    AND abs(epoch(p.ts) - epoch(e.collision_ts)) <= {REACH_SEC}
),
witnesses AS (
  SELECT mmsi_a, mmsi_b, witness_mmsi, count(*) AS pings, min(ts) AS first_ts, max(ts) AS last_ts, min(km) AS closest_km,
    arg_min(ts, (km, ts)) AS closest_ts, bool_or(service) AS is_service_craft
  FROM seen WHERE km <= {REACH_KM} GROUP BY ALL
)"""
