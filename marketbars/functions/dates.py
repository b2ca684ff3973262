"""Trade-date parsing and the date texts used in file names and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.functions.csvtext import strip_ws

# Day-first date layouts found in landed files, tried in this order; a time of
# day, where present, is dropped.  Month abbreviations match in any case.
TRADE_DATE_PATTERNS = ["yyyy-MM-dd", "d-M-yyyy", "d-MMM-yyyy", "d-M-yyyy HH:mm", "yyyy-MM-dd HH:mm:ss"]

STORED_FORMAT = "yyyy-MM-dd HH:mm:ss"
COMPACT_FORMAT = "yyyyMMdd"
ISO_FORMAT = "yyyy-MM-dd"
LABEL_FORMAT = "dd-MMM-yyyy"

ARCHIVE_PREFIX = "BhavCopy_NSE_CM_0_0_0_"
ARCHIVE_SUFFIX = "_F_0000.csv.zip"
DAILY_PREFIX = "nse_"
DAILY_SUFFIX = ".csv"

IST_ZONE = "Asia/Kolkata"


# The text shape of each default pattern.  A text of one shape is parsed with
# its own pattern only, which avoids failed parse attempts on every row; text
# of no known shape falls back to trying every pattern in order.
_SHAPES = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$", "d-MMM-yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{2}:[0-9]{2}$", "d-M-yyyy HH:mm"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
]


def parse_trade_date(text: Column, patterns: list[str] | None = None) -> Column:
    """Trimmed text read with the first matching pattern; impossible or unknown text is null."""
    t = strip_ws(text)
    tried = F.coalesce(*[F.try_to_timestamp(t, F.lit(p)) for p in (patterns or TRADE_DATE_PATTERNS)])
    if patterns is not None:
        return tried.cast("date")
    out = None
    for shape, pattern in _SHAPES:
        parsed = F.try_to_timestamp(t, F.lit(pattern))
        out = F.when(t.rlike(shape), parsed) if out is None else out.when(t.rlike(shape), parsed)
    return out.otherwise(tried).cast("date")


def parse_stored_date(text: Column) -> Column:
    """Strict parse of stored 'yyyy-MM-dd HH:mm:ss' text; malformed text fails the query.

    Used when reading back files this library wrote, where a bad date means a
    corrupt file rather than dirty input.
    """
    return F.to_timestamp(text, STORED_FORMAT).cast("date")


def daily_name(d: Column) -> Column:
    """'nse_<yyyy-MM-dd>.csv', the name of a day's file."""
    return F.concat(F.lit(DAILY_PREFIX), F.date_format(d, ISO_FORMAT), F.lit(DAILY_SUFFIX))


def archive_name(d: Column) -> Column:
    """The exchange's zipped download name for a trading date."""
    return F.concat(F.lit(ARCHIVE_PREFIX), F.date_format(d, COMPACT_FORMAT), F.lit(ARCHIVE_SUFFIX))


def daily_file_date(name: Column) -> Column:
    """The date of a name 'nse_<yyyy-MM-dd>.csv' with a valid date, else null."""
    m = name.rlike(r"^nse_[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$")
    return F.when(m, F.try_to_date(F.substring(name, 5, 10), ISO_FORMAT))


def archive_date(name: Column) -> Column:
    """The yyyyMMdd date inside a download archive name, else null."""
    digits = F.regexp_extract(name, r"^BhavCopy_NSE_CM_0_0_0_([0-9]{8})_F_0000\.csv\.zip$", 1)
    return F.when(digits != "", F.try_to_date(digits, COMPACT_FORMAT))


def normal_file_name(name: Column) -> Column:
    """Map 'd_m_yyyy.csv' (one or two digit day and month, valid date) to the daily name."""
    stem = F.regexp_extract(name, r"^([0-9]{1,2}_[0-9]{1,2}_[0-9]{4})\.csv$", 1)
    d = F.when(stem != "", F.try_to_date(stem, "d_M_yyyy"))
    return F.when(d.isNotNull(), daily_name(d)).otherwise(name)


def is_weekday(d: Column) -> Column:
    """Monday to Friday (``weekday`` counts Monday as 0)."""
    return F.weekday(d) < 5


IST_OFFSET_SECONDS = 5 * 3600 + 30 * 60  # India Standard Time is UTC+05:30, without daylight saving


def ist_update_label(ts: Column) -> Column:
    """A timestamp as India Standard Time wall-clock text, 'dd-MMM HH:mm'.

    Built from epoch seconds with integer arithmetic, so the session time zone
    does not change the result.
    """
    s = F.unix_seconds(ts) + F.lit(IST_OFFSET_SECONDS)
    day = F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))
    second_of_day = F.pmod(s, F.lit(86400))
    hours = F.floor(second_of_day / F.lit(3600)).cast("int")
    minutes = F.floor(F.pmod(second_of_day, F.lit(3600)) / F.lit(60)).cast("int")
    return F.concat(
        F.date_format(day, "dd-MMM"), F.lit(" "),
        F.lpad(hours.cast("string"), 2, "0"), F.lit(":"), F.lpad(minutes.cast("string"), 2, "0"),
    )


def status_line(data_date: Column, fetched_at: Column) -> Column:
    """'Data Date: dd-MMM-yyyy | Last Update: dd-MMM HH:mm (IST)'."""
    return F.concat(
        F.lit("Data Date: "), F.date_format(data_date, LABEL_FORMAT),
        F.lit(" | Last Update: "), ist_update_label(fetched_at), F.lit(" (IST)"),
    )
