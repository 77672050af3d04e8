"""Reading raw position reports.

Daily CSV files are read with every column as a string and no schema
inference; header names are normalised so that ``# Timestamp`` and
``timestamp`` name the same column. Typing happens later, leniently.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("timestamp", "mmsi", "latitude", "longitude")
OPTIONAL_COLUMNS = ("sog", "type_of_mobile", "navigational_status", "name", "ship_type")


class MissingColumnsError(ValueError):
    """Raised when report files lack a required column."""


def normalize_name(name: str) -> str:
    """Trim, lower-case, turn space, dot and dash into ``_``, drop a leading
    ``#`` and outer underscores."""
    n = name.strip().lower()
    n = re.sub(r"[ .\-]", "_", n)
    n = n.lstrip("#")
    return n.strip("_")


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Rename every column to its normalised header name."""
    return raw.toDF(*[normalize_name(c) for c in raw.columns])


def conform_schema(raw: DataFrame) -> DataFrame:
    """Fail naming missing required columns; add absent optional ones as NULL text."""
    missing = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    if missing:
        raise MissingColumnsError(f"report files lack required columns: {', '.join(missing)}")
    absent = {c: F.lit(None).cast("string") for c in OPTIONAL_COLUMNS if c not in raw.columns}
    return raw.withColumns(absent) if absent else raw


def read_report_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read daily CSV report files as one all-string table; files of other kinds are left out.

    Adds ``source_file``, the file name each line came from. Files whose header
    does not match the first file's columns fail instead of being misread.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
        .option("encoding", "UTF-8")
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
    raw = raw.select(*[F.col(f"`{c}`") for c in raw.columns], F.col("_metadata.file_name").alias("_source_file"))
    df = conform_schema(normalize_columns(raw))
    return df.withColumnRenamed("_source_file", "source_file")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The raw report lines stored as a Parquet table, header names already normalised."""
    return conform_schema(normalize_columns(read_table(spark, folder, "ais_reports")))
