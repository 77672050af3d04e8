"""Restartable loading of report files."""

from pyspark.sql import functions as F

from wakeline.operators.cleaning import parse_reports
from wakeline.operators.encounters import next_ping_after
from wakeline.sources.reports import read_report_csv

COLUMNS = "source_file string, timestamp string, mmsi string, latitude string, longitude string, sog string, type_of_mobile string, navigational_status string, name string, ship_type string"


def _lines(spark, file, mmsi):
    # A made-up report line.
    row = (file, "05/12/2021 12:00:00", mmsi, "55.200000", "14.500000", "9.5", "Class A", "Under way using engine", None, None)
    return spark.createDataFrame([row], COLUMNS)


def test_only_csv_files_are_read_and_white_space_is_trimmed(spark, tmp_path):
    # Made-up report lines; the id is padded with a tab.
    lines = '# Timestamp,MMSI,Latitude,Longitude,SOG,Type of mobile,Navigational status\n05/12/2021 12:00:00,"219000001\t"," 55.2\t",14.5,,Class A,\n'
    (tmp_path / "day.csv").write_text(lines)
    (tmp_path / "notes.txt").write_text("not a report\n")
    row = parse_reports(read_report_csv(spark, str(tmp_path))).collect()
    assert [(r.source_file, r.mmsi, r.lat, r.sog) for r in row] == [("day.csv", "219000001", 55.2, 0.0)]


def test_next_ping_is_strictly_later_and_may_be_days_away(spark):
    day = 86400
    pings = spark.createDataFrame([("a", 100), ("a", 200), ("a", 3 * day + 5), ("b", 150)], "mmsi string, sec long")
    pings = pings.select("mmsi", F.timestamp_seconds("sec").alias("ts"))
    probes = spark.createDataFrame([(1, "a", 100), (2, "a", 200), (3, "a", 3 * day + 5), (4, "c", 0)], "k long, mmsi string, after_sec long")
    rows = next_ping_after(probes, pings).collect()
    assert {r.k: r.next_sec for r in rows} == {1: 200, 2: 3 * day + 5, 3: None, 4: None}
