"""Scalar column expressions.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utf8_decode(col: Column | str) -> Column:
    """Bytes to text as UTF-8; NULL stays NULL and empty bytes give ''."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def utf8_encode(col: Column | str) -> Column:
    """Text to UTF-8 bytes."""
    return F.encode(F.col(col) if isinstance(col, str) else col, "UTF-8")


_ISO_TIME = (r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?"
             r"(Z|[+-]\d{2}(?::?\d{2})?)?)?$")


def iso_timestamp(col: Column | str) -> Column:
    """ISO-8601 text to a UTC instant, NULL when it cannot be read.

    The date must be complete; seconds and the offset may be missing.  An offset
    such as ``+08:00`` is converted to UTC, ``Z`` means UTC and digits past
    microseconds are truncated.  Times without a date, padded text and zone
    names are not ISO-8601.
    """
    text = F.col(col) if isinstance(col, str) else col
    # Spark's parser wants seconds.
    whole = F.regexp_replace(text, r"^(.{10}T\d{2}:\d{2})(Z|[+-].*)?$", "$1:00$2")
    return F.when(text.rlike(_ISO_TIME), F.try_to_timestamp(whole))


def _text_fields(schema: T.StructType) -> set[str]:
    """Names of all string fields, nested ones included."""
    names = set()
    for field in schema.fields:
        if isinstance(field.dataType, T.StructType):
            names |= _text_fields(field.dataType)
        elif isinstance(field.dataType, T.StringType):
            names.add(field.name)
    return names


def json_object(text: Column, schema: T.StructType) -> Column:
    """The fields of a JSON object, NULL for anything else, malformed text included.

    A number in a string field gives its literal text.

    Spark's reader stops after the first value and so accepts what follows it.
    Here it has to reach the last key of an object that holds the text twice: in an
    array and as a value, so the text can only be one complete value.  Numbers are
    quoted in the second copy, as the reader would print them its own way; the
    first shows whether they were valid.
    """
    keys = "|".join(sorted(_text_fields(schema)))
    # A quoted name before a colon is a key: quotes inside a string are escaped.
    quoted = F.regexp_replace(text, rf'"({keys})"(\s*:\s*)(-?\d[\d.eE+-]*)', '"$1"$2"$3"')
    both = F.concat(F.lit('{"given":['), text, F.lit('],"value":'), quoted, F.lit(',"whole":true}'))
    form = T.StructType([T.StructField("value", schema), T.StructField("whole", T.BooleanType())])
    read = F.from_json(both, form, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.transform(F.array(read), lambda r: F.when(r["whole"], r["value"]))[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that filters on its result stay above it.

    Catalyst pushes a filter below the projection that computes a column by
    copying the column's expression into the filter, so a filter on several
    fields of a parsed JSON struct would parse every record once per field.
    A one-element ``explode`` is a generator, which filters on its output
    cannot pass; the expression is then evaluated once per row.  It never
    drops or adds rows, NULL included.
    """
    return F.explode(F.array(expr))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two instants in microseconds (bigint)."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_micros(later) - F.unix_micros(earlier)


def floor_div_micros(micros: Column, unit_micros: int) -> Column:
    """Floor division of a microsecond count, rounding toward minus infinity."""
    return F.floor(micros / F.lit(unit_micros)).cast("bigint")


def day_bucket(ts: Column | str) -> Column:
    """Whole UTC days since the Unix epoch, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return floor_div_micros(F.unix_micros(ts), MICROS_PER_DAY)


def window_bounds(ts: Column | str, size: str) -> tuple[Column, Column]:
    """Start and end of the epoch-aligned tumbling window holding ``ts``."""
    w = F.window(F.col(ts) if isinstance(ts, str) else ts, size)
    return w.start, w.end


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on equal keys where two NULLs are equal."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else (cond & c)
    return cond
