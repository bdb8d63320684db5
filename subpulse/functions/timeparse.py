"""Lenient but declared parsing of the time and date formats staff type.

Accepted shapes are explicit regular expressions; anything else is null,
never a guess.  What fits is cast in one step, in which an impossible
calendar day becomes null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subpulse.functions.text import ustrip

# year-month-day with '-' or '/' separators, optionally 'T' or space and H:mm[:ss]
YMD_TIME = r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2}))?)?$"
# year-month-day with '-' or '/' separators, no time
YMD_DATE = r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})$"
# strict ISO calendar date
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# a date with an optional time of day that is ignored
DATE_WITH_OPTIONAL_TIME = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ]\d{1,2}:\d{2}(?::\d{2})?)?$"
# any YYYY-MM-DD inside a longer text
ISO_DATE_ANYWHERE = r"(\d{4}-\d{2}-\d{2})"


def parse_timestamp_stripped(t: Column) -> Column:
    """parse_timestamp for text that is already stripped."""
    return F.when(t.rlike(YMD_TIME), F.replace(t, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"))


def parse_timestamp(col: Column) -> Column:
    """Parse order or sign-up times to TIMESTAMP_NTZ; null when unreadable."""
    return parse_timestamp_stripped(ustrip(col))


def parse_ymd_date(col: Column) -> Column:
    """Parse a trimmed year-month-day date with '-' or '/' separators."""
    t = ustrip(col)
    return F.when(t.rlike(YMD_DATE), F.replace(t, F.lit("/"), F.lit("-")).try_cast("date"))


def parse_iso_date(col: Column) -> Column:
    """Parse a trimmed strict YYYY-MM-DD date."""
    t = ustrip(col)
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def validity_start_stripped(t: Column) -> Column:
    """validity_start for a validity cell that is already stripped."""
    head = ustrip(F.substring_index(t, "-", 3))
    return F.when(head.rlike(DATE_WITH_OPTIONAL_TIME), head.try_cast("date"))


def validity_start(col: Column) -> Column:
    """The date written before the third '-' of a validity cell."""
    return validity_start_stripped(ustrip(col))


def validity_end(col: Column) -> Column:
    """The second YYYY-MM-DD of a validity cell; null if absent or impossible."""
    found = F.regexp_extract_all(col, F.lit(ISO_DATE_ANYWHERE), F.lit(1))
    return F.get(found, 1).try_cast("date")


def midnight(col: Column) -> Column:
    """A DATE as TIMESTAMP_NTZ at 00:00."""
    return col.cast("timestamp_ntz")
