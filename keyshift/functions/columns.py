"""Column expressions for the value conversions a migration applies.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def date_text(col: Column, dtype: T.DataType) -> Column:
    """Render a date or timestamp as 'yyyy-MM-dd' text; NULL stays NULL.

    Timestamps are cut to the calendar date they carry.  A timestamp without
    time zone is cut as stored; a zoned timestamp is cut in UTC, so the result
    never depends on the session time zone.
    """
    if isinstance(dtype, T.DateType):
        d = col
    elif isinstance(dtype, T.TimestampNTZType):
        d = col.cast("date")
    elif isinstance(dtype, T.TimestampType):
        d = F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))
    else:
        raise TypeError(f"not a date or timestamp type: {dtype}")
    return F.date_format(d, "yyyy-MM-dd")


def _checked_int(rounded: Column, what: str) -> Column:
    """Cast a whole number to int, failing the job when it does not fit."""
    return (
        F.when(
            rounded.isNotNull() & ((rounded < F.lit(INT_MIN)) | (rounded > F.lit(INT_MAX))),
            F.raise_error(F.concat(F.lit(f"{what} out of 32-bit integer range: "), rounded.cast("string"))),
        )
        .otherwise(rounded)
        .cast("int")
    )


def round_to_int(col: Column, dtype: T.DataType, what: str = "value") -> Column:
    """Round an amount to a whole number, as the source database's integer cast does.

    Decimals round half away from zero (2.5 -> 3, -2.5 -> -3); floating point
    values round half to even (2.5 -> 2, 3.5 -> 4).  NULL stays NULL; a result
    outside the 32-bit range fails the job.
    """
    if isinstance(dtype, T.DecimalType):
        rounded = F.round(col, 0)
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        rounded = F.bround(col, 0)
    elif isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return col.cast("int")
    else:
        rounded = col
    return _checked_int(rounded, what)


def base64_line(content: Column) -> Column:
    """Standard base64 of a binary column as one line (no line breaks); '' for empty."""
    return F.replace(F.base64(content), F.lit("\r\n"), F.lit(""))


def base64_mime(content: Column) -> Column:
    """Base64 split into lines of 76 characters, each ended by a line feed; '' for empty."""
    text = F.base64(content)
    # Spark breaks lines after 76 characters itself, unless a setting says otherwise.
    unbroken = (F.length(text) > 76) & ~F.contains(text, F.lit("\r\n"))
    return (
        F.when(F.octet_length(content) == 0, text)
        .when(unbroken, F.regexp_replace(text, "(.{1,76})", "$1\n"))
        .otherwise(F.concat(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\n")))
    )


def base64_length(nbytes: Column) -> Column:
    """Characters of unwrapped base64 for ``nbytes`` bytes: 4 * ceil(n / 3)."""
    return (F.lit(4) * F.ceil(nbytes / F.lit(3))).cast("long")


def key_or_null(col: Column) -> Column:
    """A reference value, with 0 treated as empty (NULL)."""
    return F.when(col != F.lit(0), col)


def json_object(*fields: str) -> Column:
    """JSON object text of the named fields, NULL members written as JSON null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
