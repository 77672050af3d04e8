"""How two vessels met: head-on, crossing or overtaking, and which had to give way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km, haversine_sql
from wakeline.operators.interpolation import MAX_GAP_SEC, coordinate_at, track_lines

#: Seconds before the closest moment between which a vessel's course is taken.
COURSE_FROM_SEC, COURSE_TO_SEC = 240, 180
MIN_KM = 0.001
#: A vessel seen between these angles from the bow is astern.
ASTERN_DEG = (112.5, 247.5)
HEAD_ON_DEG = (170.0, 190.0)


def bearing(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial great-circle bearing from the first point to the second, in degrees from -180 to 180."""
    p1, p2, turn = F.radians(lat1), F.radians(lat2), F.radians(lon2 - lon1)
    east = F.sin(turn) * F.cos(p2)
    north = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(turn)
    return F.degrees(F.atan2(east, north))


def positions_at(moments: DataFrame, pings: DataFrame, max_gap_sec: int = MAX_GAP_SEC) -> DataFrame:
    """``moments`` (``mmsi``, ``sec`` and more) with the vessel's ``lat`` and ``lon`` at that second.

    Moments at which the vessel has no position are left out. Track lines and
    moments meet on vessel and time block, so a busy vessel is spread over tasks.
    """
    block = lambda sec: F.floor(sec / max_gap_sec)
    lines = track_lines(pings, max_gap_sec)
    lines = lines.withColumn("_block", F.explode(F.sequence(block(F.col("s0")), block(F.col("s1")))))
    sec = F.col("sec")
    # Where two lines join, the later one gives the position.
    on_line = (sec >= F.col("s0")) & ((sec < F.col("s1")) | (sec == F.col("s0")))
    found = moments.withColumn("_block", block(sec)).join(lines, ["mmsi", "_block"]).where(on_line)
    return found.select(*moments.columns, coordinate_at("lat", sec).alias("lat"), coordinate_at("lon", sec).alias("lon"))


def encounter_situations(closest: DataFrame, pings: DataFrame) -> DataFrame:
    """One row per vessel pair of ``closest``: what each vessel saw of the other three
    minutes before, the kind of encounter, and which vessel had to give way."""
    times = {"from": COURSE_FROM_SEC, "to": COURSE_TO_SEC}
    wanted = F.array(*[
        F.struct(F.lit(f"{side}_{name}").alias("point"), F.col(f"mmsi_{side}").alias("mmsi"), (F.unix_seconds("collision_ts") - before).alias("sec"))
        for side in "ab" for name, before in times.items()
    ])
    places = positions_at(closest.select("mmsi_a", "mmsi_b", F.inline(wanted)), pings)
    points = [f"{side}_{name}" for side in "ab" for name in times]
    at = lambda point: F.max(F.when(F.col("point") == point, F.struct("lat", "lon"))).alias(point)
    met = closest.select("mmsi_a", "mmsi_b").join(places.groupBy("mmsi_a", "mmsi_b").agg(*map(at, points)), ["mmsi_a", "mmsi_b"], "left")

    def between(measure, one: str, other: str) -> Column:
        return measure(F.col(one)["lat"], F.col(one)["lon"], F.col(other)["lat"], F.col(other)["lon"])

    known = F.coalesce(F.least(*[between(haversine_km, *ends) >= MIN_KM for ends in (("a_from", "a_to"), ("b_from", "b_to"), ("a_to", "b_to"))]), F.lit(False))
    known = known & F.col("a_from").isNotNull() & F.col("a_to").isNotNull() & F.col("b_from").isNotNull() & F.col("b_to").isNotNull()
    met = met.withColumns({"a_course": between(bearing, "a_from", "a_to"), "b_course": between(bearing, "b_from", "b_to"), "known": known})
    turn = lambda angle: F.when(F.col("known"), F.pmod(angle, F.lit(360.0)))
    met = met.withColumns({
        "a_sees_b_deg": turn(between(bearing, "a_to", "b_to") - F.col("a_course")),
        "b_sees_a_deg": turn(between(bearing, "b_to", "a_to") - F.col("b_course")),
        "apart": turn(F.col("a_course") - F.col("b_course")),
    })
    a, b = F.col("a_sees_b_deg"), F.col("b_sees_a_deg")
    astern = lambda angle: (angle > ASTERN_DEG[0]) & (angle < ASTERN_DEG[1])
    gives_way = lambda own, other: (own <= ASTERN_DEG[0]) & (other >= ASTERN_DEG[1])
    case = lambda situation, vessel: F.struct(F.lit(situation).alias("situation"), F.lit(vessel).cast("string").alias("give_way"))
    judged = (
        F.when(~F.col("known"), case("unknown", None))
        .when(astern(a) & astern(b), case("unclear", None))
        .when(astern(a), case("overtaking", "b"))
        .when(astern(b), case("overtaking", "a"))
        .when(F.col("apart").between(*HEAD_ON_DEG), case("head_on", "both"))
        .when(gives_way(a, b), case("crossing", "a"))
        .when(gives_way(b, a), case("crossing", "b"))
        .otherwise(case("unclear", None))
    )
    return met.select("mmsi_a", "mmsi_b", "a_sees_b_deg", "b_sees_a_deg", judged.alias("_case")).select(
        "mmsi_a", "mmsi_b", "a_sees_b_deg", "b_sees_a_deg", "_case.*"
    )


def situations_sql(closest: str = "closest", seconds: str = "seconds") -> str:
    """DuckDB statement of the situations, from every vessel's position at every second."""
    def direction(one: str, other: str) -> str:
        turn, p1, p2 = f"radians({other}.lon - {one}.lon)", f"radians({one}.lat)", f"radians({other}.lat)"
        return f"degrees(atan2(sin({turn}) * cos({p2}), cos({p1}) * sin({p2}) - sin({p1}) * cos({p2}) * cos({turn})))"

    km = lambda one, other: haversine_sql(f"{one}.lat", f"{one}.lon", f"{other}.lat", f"{other}.lon")
    joins = "\n".join(
        f"  LEFT JOIN {seconds} {side}{n} ON {side}{n}.mmsi = c.mmsi_{side} AND {side}{n}.sec = epoch(c.collision_ts)::BIGINT - {before}"
        for side in "ab" for n, before in ((1, COURSE_FROM_SEC), (2, COURSE_TO_SEC))
    )
    turn = lambda angle: f"CASE WHEN known THEN (({angle}) % 360 + 360) % 360 END"
    return f""",
courses AS (
  SELECT c.mmsi_a, c.mmsi_b, {direction('a1', 'a2')} AS ca, {direction('b1', 'b2')} AS cb, {direction('a2', 'b2')} AS ab, {direction('b2', 'a2')} AS ba,
    coalesce({km('a1', 'a2')} >= {MIN_KM} AND {km('b1', 'b2')} >= {MIN_KM} AND {km('a2', 'b2')} >= {MIN_KM}, false) AS known
  FROM {closest} c
{joins}
),
seen AS (SELECT *, {turn('ab - ca')} AS a_sees_b_deg, {turn('ba - cb')} AS b_sees_a_deg, {turn('ca - cb')} AS apart FROM courses),
kinds AS (
  SELECT *, a_sees_b_deg > 112.5 AND a_sees_b_deg < 247.5 AS b_astern, b_sees_a_deg > 112.5 AND b_sees_a_deg < 247.5 AS a_astern,
    a_sees_b_deg <= 112.5 AND b_sees_a_deg >= 247.5 AS a_gives, b_sees_a_deg <= 112.5 AND a_sees_b_deg >= 247.5 AS b_gives
  FROM seen
)
SELECT mmsi_a, mmsi_b, a_sees_b_deg, b_sees_a_deg,
  CASE WHEN NOT known THEN 'unknown' WHEN a_astern <> b_astern THEN 'overtaking' WHEN a_astern THEN 'unclear'
    WHEN apart BETWEEN 170 AND 190 THEN 'head_on' WHEN a_gives OR b_gives THEN 'crossing' ELSE 'unclear' END AS situation,
  CASE WHEN NOT known OR (a_astern AND b_astern) THEN NULL WHEN b_astern THEN 'b' WHEN a_astern THEN 'a'
    WHEN apart BETWEEN 170 AND 190 THEN 'both' WHEN a_gives THEN 'a' WHEN b_gives THEN 'b' END AS give_way
FROM kinds"""
