"""Load commands ``{"timestamp": epoch ms, "filename": name}`` as Column expressions.

Decoding is strict, as a typed JSON reader is: the value must be a JSON
object whose key ``timestamp`` (exact case) holds a JSON integer that fits
64 bits and whose key ``filename`` holds a JSON string. Nothing is coerced:
a quoted number, a fraction, an exponent form, a numeric file name or a JSON
null all fail. The text is parsed once into a variant, and every check reads
the variant's own type, so the work stays in native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
BAD_TIMESTAMP = "bad_timestamp"
MISSING_FILE = "missing_file"


def parsed(value: Column) -> Column:
    """The message value as a variant; null for null, empty or malformed text.

    The parser stops after the first JSON value, so text after it would pass.
    Wrapped in an object and in an array, only a single value parses both ways.
    An object that repeats a key is malformed.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    alone = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))).isNotNull()
    return F.when(alone, F.try_variant_get(wrapped, "$.v", "variant"))


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def command_fields(value: Column) -> dict[str, Column]:
    """``timestamp``, ``filename``, ``decoded`` and ``error`` of a message value.

    ``decoded`` is true when the types are right (whatever the time's sign);
    ``error`` is the first failure of: not_json, missing_field, wrong_type,
    bad_timestamp (a time not above zero). ``timestamp`` and ``filename`` are
    set when ``decoded`` is true.
    """
    v = parsed(value)
    ts = _field(v, "timestamp")
    fn = _field(v, "filename")
    obj = is_object(v)
    ts_ok = F.coalesce(F.schema_of_variant(ts) == "BIGINT", F.lit(False))
    fn_ok = F.coalesce(F.schema_of_variant(fn) == "STRING", F.lit(False))
    decoded = obj & ts_ok & fn_ok
    timestamp = F.when(decoded, F.try_variant_get(v, "$.timestamp", "bigint"))
    filename = F.when(decoded, F.try_variant_get(v, "$.filename", "string"))
    error = (F.when(~obj, F.lit(NOT_JSON))
             .when(ts.isNull() | fn.isNull(), F.lit(MISSING_FIELD))
             .when(~(ts_ok & fn_ok), F.lit(WRONG_TYPE))
             .when(timestamp <= 0, F.lit(BAD_TIMESTAMP)))
    return {"timestamp": timestamp, "filename": filename, "decoded": decoded, "error": error}


def encode(timestamp: Column, filename: Column) -> Column:
    """Canonical command text ``{"timestamp":T,"filename":F}`` with no spaces.

    The JSON writer escapes only quote, backslash and control characters.
    """
    return F.to_json(F.struct(timestamp.cast("bigint").alias("timestamp"),
                              filename.cast("string").alias("filename")))


def base_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def message_key() -> Column:
    """A fresh random version-4 UUID text per row."""
    return F.expr("uuid()")


def now_millis() -> Column:
    """The job's current time in epoch milliseconds."""
    return F.unix_millis(F.current_timestamp())
