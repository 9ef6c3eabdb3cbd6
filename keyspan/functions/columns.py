"""Column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, DataType



def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, n: int) -> Column:
    """Exact integer floor division of a BIGINT column by a positive constant."""
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def epoch_ms(ts: str | Column, dtype: DataType | None = None) -> Column:
    """Milliseconds since the epoch, truncated, for TIMESTAMP or TIMESTAMP_NTZ.

    A TIMESTAMP_NTZ value is read as UTC wall-clock time, independent of the
    session time zone.
    """
    c = col(ts)
    if isinstance(dtype, TimestampNTZType):
        return floor_div(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c), 1000)
    return F.unix_millis(c)


def utc_hour(ts: str | Column) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_millis(floor_div(F.unix_millis(col(ts)), 3_600_000) * 3_600_000)


def text_field(parsed: str | Column, name: str) -> Column:
    """A field of a parsed JSON object, null unless it is text."""
    field = F.try_variant_get(col(parsed), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == F.lit("STRING"), F.try_variant_get(col(parsed), f"$.{name}", "string"))


def utc_date(ts: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), floor_div(F.unix_millis(col(ts)), 86_400_000).cast("int"))


def payload_event_id(value: str | Column) -> Column:
    """The string ``event_id`` field of a JSON object value.

    Null when the value is null, empty, not a JSON object (a bare UUID, an
    array, broken JSON) or when ``event_id`` is missing or not a string.
    Re-serialised copies with other spacing or field order give the same id.
    """
    return text_field(F.try_parse_json(col(value)), "event_id")


def join_values(left: Column, right: Column) -> Column:
    """The joined record value ``left=<l>, right=<r>``."""
    return F.concat(F.lit("left="), left, F.lit(", right="), right)
