"""Lenient parsing of report text: a bad value becomes NULL, never an error.

Spark 4 runs in ANSI mode, where a plain cast of bad text raises. These
expressions gate each value with a pattern first and use ``try_*`` forms, so a
month of dirty input cannot fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters removed around ids, numbers and states.
WHITE_SPACE = " \t\n\v\f\r"
# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent. Excludes comma decimals, NaN, Infinity and Java suffixes like "1.5d".
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Report time text: exactly dd/MM/yyyy HH:mm:ss, in UTC.
TIMESTAMP_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"


def strip(text: Column) -> Column:
    """The text without white space around it."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_decimal(text: Column) -> Column:
    """Trimmed decimal text as a double; anything else is NULL."""
    t = strip(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_utc_timestamp(text: Column) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` text read as a UTC instant, whatever the session zone.

    The text is given an explicit ``+0000`` offset, so the result does not depend
    on ``spark.sql.session.timeZone``. Impossible dates give NULL.
    """
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(TIMESTAMP_FORMAT + " Z")),
    )


DECIMAL_SQL = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast({x} AS DOUBLE) END"
TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({x}, '%d/%m/%Y %H:%M:%S') END"
)


def strip_sql(x: str) -> str:
    """DuckDB form of :func:`strip`."""
    return f"trim({x}, '{WHITE_SPACE}')"


def decimal_sql(x: str) -> str:
    """DuckDB form of :func:`parse_decimal`."""
    return DECIMAL_SQL.format(x=strip_sql(x))


def timestamp_sql(x: str) -> str:
    """DuckDB form of :func:`parse_utc_timestamp` (a UTC wall-clock TIMESTAMP)."""
    return TIMESTAMP_SQL.format(x=x)
