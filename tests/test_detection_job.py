"""The whole detection job, from CSV files to its result tables."""

from wakeline.operators.cleaning import clean_pings, cleaning_funnel
from wakeline.operators.tracks import remove_spikes
from wakeline.plans.detection import Detection, detect_collisions, run_detection_job
from wakeline.sources.reports import read_reports


def test_job_from_csv_files_gives_the_report_of_the_stored_table(spark, small_dir, tmp_path):
    raw = read_reports(spark, small_dir)
    raw.drop("source_file").write.option("header", True).csv(str(tmp_path / "reports"))
    (tmp_path / "reports" / "notes.txt").write_text("not a report")
    out = str(tmp_path / "out")
    report = run_detection_job(spark, str(tmp_path / "reports"), out).collect()
    assert len(report) == 1 and report == detect_collisions(raw).collect()
    counts = {r.stage: r.n for r in spark.read.parquet(f"{out}/stage_counts").collect()}
    assert counts == {r.stage: r.n for r in Detection(raw).stage_counts().collect()}
    funnel = spark.read.parquet(f"{out}/cleaning_funnel").collect()
    assert sorted(funnel) == sorted(cleaning_funnel(raw).collect())
    assert counts["close_pairs"] == spark.read.parquet(f"{out}/close_pairs").count() > 0
