"""Parsing of activity lines ``id,name,time_of_start,obs`` as Column expressions.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation and never calls Python per row. Fields bind by position;
there is no quoting and no trimming. The result does not depend on the
session time zone: wall times are parsed as ``timestamp_ntz`` and printed
from their fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longest line accepted, in UTF-8 bytes, newline excluded.
MAX_LINE_BYTES = 256

# Reasons given to rejected lines, in the order they are tested.
LINE_TOO_LONG = "line_too_long"
TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"
BAD_TIMESTAMP = "bad_timestamp"

# Output layout of start times: UTC, milliseconds, literal T and Z.
ISO_UTC_FORMAT = "%04d-%02d-%02dT%02d:%02d:%02d.000Z"

# Accepted start-time layout: month-day-year hour:minute:second, one or two
# digit fields, a two or four digit year (two digits mean 2000-2099).
_TIME_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-([0-9]{2}|[0-9]{4}) [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
_ID_PATTERN = r"^[+-]?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """Split on every comma after dropping trailing commas (no quoting).

    An empty line, or one of commas only, gives a single empty field.
    """
    return F.split(F.when(line.endswith(","), F.rtrim(line, F.lit(","))).otherwise(line), ",", -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based), null when the line has fewer fields."""
    return F.get(fields, i)


def id_text(line: Column) -> Column:
    """The text before the first comma, or the whole line."""
    return F.substring_index(line, ",", 1)


def parse_id(text: Column) -> Column:
    """Signed 32-bit integer, or null for spaces, decimals, bare signs, overflow."""
    return F.when(text.rlike(_ID_PATTERN), text.try_cast("int"))


def lower_name(text: Column) -> Column:
    """Locale-neutral full Unicode lower-casing, without trimming."""
    return F.lower(text)


def parse_local_time(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` for ``M-D-Y h:m:s`` text, null otherwise.

    The date must exist, hour < 24 and minute, second < 60.
    """
    # Each part is cut out by itself: only texts of the accepted layout get here, and a split would run anew for each.
    date, time = F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)
    year_text = F.substring_index(date, "-", -1)
    num = [part.cast("int") for part in (
        F.substring_index(date, "-", 1), F.substring_index(F.substring_index(date, "-", 2), "-", -1), year_text,
        F.substring_index(time, ":", 1), F.substring_index(F.substring_index(time, ":", 2), ":", -1),
        F.substring_index(time, ":", -1))]
    year = F.when(F.length(year_text) == 2, num[2] + 2000).otherwise(num[2])
    ts = F.call_function("try_make_timestamp_ntz", year, num[0], num[1], num[3], num[4], num[5])
    ok = text.rlike(_TIME_PATTERN) & (num[3] < 24) & (num[4] < 60) & (num[5] < 60)
    return F.when(ok, ts)


def iso_utc(ts_ntz: Column) -> Column:
    """Print a UTC wall time as ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    text = ts_ntz.cast("string")
    # A cast is several times faster than a format, and prints years of four digits alike.
    return F.when(F.substring(text, 5, 1) == "-", F.concat(
        F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit(".000Z"))).otherwise(F.format_string(
            ISO_UTC_FORMAT,
            F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz),
            F.hour(ts_ntz), F.minute(ts_ntz), F.second(ts_ntz)))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` added, each computed once per row however often later steps use it.

    They leave through a one-row generator, which Spark does not merge with a later filter or projection.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def local_to_utc(local: Column, source_tz: str) -> Column:
    """The UTC wall time of a local time of ``source_tz``.

    Null when the local time does not exist there (a daylight-saving gap);
    a local time that occurs twice maps to the earlier instant.
    """
    if source_tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return local
    tz = F.lit(source_tz)
    utc = F.convert_timezone(tz, F.lit("UTC"), local)
    back = F.convert_timezone(F.lit("UTC"), tz, utc)
    return F.when(back == local, utc)


def record_error(fields: Column, pid: Column, utc: Column, least_fields: int = 4) -> Column:
    """The first failing check: too few fields, then the id, then the time."""
    return (F.when(F.size(fields) < least_fields, F.lit(TOO_FEW_FIELDS))
            .when(pid.isNull(), F.lit(BAD_ID))
            .when(utc.isNull(), F.lit(BAD_TIMESTAMP)))


def with_record(df: DataFrame, line_col: str = "line", source_tz: str = "UTC",
                max_bytes: int | None = None, prior_error: str | None = None,
                least_fields: int = 4) -> DataFrame:
    """Add ``id, name, time_of_start, obs, error`` parsed from ``line_col``.

    The parse runs in stages (fields, then id and time, then the error), so
    each part is computed once per row and the generated code stays small.
    ``prior_error`` names a column whose non-null value wins over the
    parse's own error (a framing error, for instance). A line longer than
    ``max_bytes`` or with fewer than ``least_fields`` fields is rejected.
    """
    line = F.col(line_col)
    staged = df.select("*", split_fields(line).alias("_fields"))
    staged = staged.select(
        "*",
        parse_id(field(F.col("_fields"), 0)).alias("_id"),
        local_to_utc(parse_local_time(field(F.col("_fields"), 2)), source_tz).alias("_utc"))
    error = record_error(F.col("_fields"), F.col("_id"), F.col("_utc"), least_fields)
    if max_bytes is not None:
        error = F.when(F.octet_length(line) > max_bytes, F.lit(LINE_TOO_LONG)).otherwise(error)
    if prior_error is not None:
        error = F.coalesce(F.col(prior_error), error)
    staged = staged.select("*", error.alias("_error"))
    ok = F.col("_error").isNull()
    record = F.struct(
        F.when(ok, F.col("_id")).alias("id"),
        F.when(ok, lower_name(field(F.col("_fields"), 1))).alias("name"),
        F.when(ok, iso_utc(F.col("_utc"))).alias("time_of_start"),
        F.when(ok, field(F.col("_fields"), 3)).alias("obs"),
        F.col("_error").alias("error"))
    # The record leaves through a one-row generator. A filter on its columns
    # (``error IS NULL`` above all) then stays above the parse: pushed below
    # a projection it would inline the parse into the filter predicate, which
    # gets no common-subexpression elimination, and split the line and run
    # every pattern several times per row. Filters on the input columns
    # still pass the generator and reach the scan.
    keep = [c for c in df.columns if c not in ("id", "name", "time_of_start", "obs", "error")]
    return staged.select(*keep, F.inline(F.array(record)))
