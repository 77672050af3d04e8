"""Text rules: ship ids, display names and vessel-kind keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ship id: nine digits, the first 2 to 7 (maritime identification digits of a
# ship station), and not one digit repeated (222222222 ... 777777777).
SHIP_ID_PATTERN = r"^[2-7][0-9]{8}\z"
REPEATED_DIGIT_IDS = ["222222222", "333333333", "444444444", "555555555", "666666666", "777777777"]

# Transponders that are not vessels, compared trimmed and lower-cased.
NON_VESSEL_TRANSPONDERS = ["base station", "base_station", "aton", "aid to navigation", "aid_to_navigation"]
# Navigational states of a vessel that is not under way, trimmed and lower-cased.
NOT_UNDER_WAY_STATES = ["at anchor", "moored"]

# Passenger craft: "hsc" (high-speed craft) as a whole word, or these substrings.
PASSENGER_PATTERN = r"(?<![\p{L}0-9_])hsc(?![\p{L}0-9_])|passenger|ferry"
# Service craft (tugs, tows, pilots, rescue), matched as substrings of the
# lower-cased names and types; Danish "slæb"/"slaeb" (tow), "bugser" (tug),
# "lods" (pilot).
SERVICE_CRAFT_WORDS = ["tug", "tow", "push", "slæb", "slaeb", "bugser", "pilot", "lods", "assist", "rescue", "sar"]
SERVICE_CRAFT_PATTERN = "|".join(SERVICE_CRAFT_WORDS)

# Placeholder texts that mean "no value" in names and types, compared lower-cased.
MISSING_TEXTS = ["", "nan", "none", "null"]
NOT_AVAILABLE = "N/A"


def is_ship_id(mmsi: Column) -> Column:
    """True for a trimmed id that is a ship id; false (never NULL) otherwise."""
    return F.coalesce(mmsi.rlike(SHIP_ID_PATTERN) & ~mmsi.isin(*REPEATED_DIGIT_IDS), F.lit(False))


def display_text(c: Column) -> Column:
    """Trimmed text, with NULL and placeholder values shown as ``N/A``."""
    t = F.trim(c)
    return F.when(t.isNull() | F.lower(t).isin(*MISSING_TEXTS), F.lit(NOT_AVAILABLE)).otherwise(t)


def joined_lower(*cols: Column) -> Column:
    """Lower-cased texts joined by single spaces, NULLs skipped."""
    return F.lower(F.concat_ws(" ", *cols))


def display_text_sql(expr: str) -> str:
    """DuckDB form of :func:`display_text`."""
    return (
        f"CASE WHEN trim({expr}) IS NULL OR lower(trim({expr})) IN ('', 'nan', 'none', 'null') "
        f"THEN 'N/A' ELSE trim({expr}) END"
    )
