"""Scalar Column expressions used across the trip workload.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; nothing evaluates row by row in Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _epoch_ntz() -> Column:
    """Wall-clock origin; differences from it give epoch units without a time zone."""
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_strict(*cols: ColumnOrName) -> Column:
    """SQL ``||``: NULL if any part is NULL (unlike ``concat_ws``)."""
    return F.concat(*[_col(c) for c in cols])


# A number pattern with as many places as any double has.
_ALL_PLACES = "0." + "#" * 340


def _plain_decimal(c: Column) -> Column:
    """Every digit of a floating-point number's shortest text, without an exponent."""
    text = c.cast("string")
    return (F.when(c == 0, F.lit("0"))
            .when(F.contains(text, F.lit("E")), F.call_function("format_number", c, F.lit(_ALL_PLACES)))
            .otherwise(F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))))


def plain_text(c: ColumnOrName, dtype: T.DataType) -> Column:
    """Text form of a value for hashing.

    Timestamps print as ``yyyy-MM-dd HH:mm:ss``; doubles as their shortest plain
    decimal (``12.5``, ``10``, ``10000000``), never in exponent form; integers
    and strings as they are.
    """
    c = _col(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.substring_index(c.cast("string"), ".", 1)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _plain_decimal(c)
    return c.cast("string")


def row_hash(cols: Iterable[tuple[ColumnOrName, T.DataType]], binary: bool = False) -> Column:
    """MD5 of the columns' text forms concatenated without a separator, NULL as ''.

    This is the load key of the idempotent monthly load.  Having no separator it
    can collide ((1, 23) and (12, 3)); new models use :func:`surrogate_key`.
    """
    parts = [F.coalesce(plain_text(c, t), F.lit("")) for c, t in cols]
    digest = F.md5(F.concat(*parts))
    return F.unhex(digest) if binary else digest


NULL_MARKER = "␀"


def surrogate_key(*cols: ColumnOrName, sep: str = "␟") -> Column:
    """Stable hashed key of business columns, with a separator and a NULL marker."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_MARKER)) for c in cols]
    return F.sha2(F.concat_ws(sep, *parts), 256)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Value of query parameter ``name`` in a URL, NULL if absent or unparseable."""
    return F.try_parse_url(_col(url), F.lit("QUERY"), F.lit(name))


def decode(c: ColumnOrName, mapping: Mapping, default: ColumnOrName | None = None) -> Column:
    """Code-to-label lookup through a literal map; unmatched codes give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), _col(c))
    if default is None:
        return looked_up
    dflt = F.lit(default) if not isinstance(default, Column) else default
    return F.coalesce(looked_up, dflt)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Exact elapsed seconds (fractional) between two wall-clock timestamps."""
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(18,6)").cast("double")


def duration(start: ColumnOrName, end: ColumnOrName, unit: str = "seconds") -> Column:
    """Elapsed time in ``seconds``, ``minutes`` or ``hours``; negative if end < start."""
    div = {"seconds": 1.0, "minutes": 60.0, "hours": 3600.0}[unit]
    return seconds_between(start, end) / F.lit(div)


def wall_clock_epoch_millis(ts: ColumnOrName) -> Column:
    """Epoch milliseconds of a wall-clock timestamp read as UTC, independent of session zone."""
    since = (_col(ts).cast(T.TimestampNTZType()) - _epoch_ntz()).cast("interval second")
    return F.floor(since.cast("decimal(18,6)") * 1000).cast("bigint")


def instant_from_millis(ms: ColumnOrName) -> Column:
    """UTC instant (``timestamp``) from epoch milliseconds."""
    return F.timestamp_millis(_col(ms))


def instant_from_utc_text(text: ColumnOrName, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text as a UTC instant; unparseable text gives NULL."""
    since = (parse_wall_clock(text, pattern) - _epoch_ntz()).cast("interval second")
    return F.timestamp_micros((since.cast("decimal(18,6)") * 1_000_000).cast("bigint"))


def parse_wall_clock(text: ColumnOrName, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text as ``timestamp_ntz``; unparseable text gives NULL."""
    if pattern == "yyyy-MM-dd HH:mm:ss":
        # A plain cast, unlike a pattern, does not pass through the session's time zone.
        written = _col(text).rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
        return F.when(written, _col(text).try_cast(T.TimestampNTZType()))
    return F.try_to_timestamp(_col(text), F.lit(pattern)).cast(T.TimestampNTZType())


def file_period(source_file: ColumnOrName) -> tuple[Column, Column]:
    """(year, month) parsed from the ``YYYY-MM`` in a monthly file name."""
    ym = F.regexp_extract(_col(source_file), r"(\d{4})-(\d{2})", 0)
    year = F.regexp_extract(ym, r"^(\d{4})", 1)
    month = F.regexp_extract(ym, r"-(\d{2})$", 1)
    return (F.when(ym != "", year.cast("int")), F.when(ym != "", month.cast("int")))


def file_month_start(source_file: ColumnOrName) -> Column:
    """First day of the month named in a monthly file name, as a date."""
    ym = F.regexp_extract(_col(source_file), r"(\d{4}-\d{2})", 1)
    return F.when(ym != "", F.to_date(F.concat(ym, F.lit("-01"))))


def base_code_label(code: ColumnOrName) -> Column:
    """Label a dispatching base code by the divisibility of its number.

    ``n`` is the integer after the first character (surrounding spaces ignored).
    The label is ``s/`` when 7 divides n, else ``a/`` when 3 does, else ``e/``,
    followed by n in lower-case hex with at least three digits:
    ``B02884 -> s/b44``, ``B00009 -> a/009``, ``B00010 -> e/00a``.
    """
    trimmed = F.trim(_col(code))
    n = F.substring(trimmed, F.lit(2), F.length(trimmed)).try_cast("bigint")
    prefix = F.when(n % 7 == 0, F.lit("s/")).when(n % 3 == 0, F.lit("a/")).otherwise(F.lit("e/"))
    return F.when(n.isNotNull(), F.concat(prefix, F.lower(F.format_string("%03x", n))))


_ACRONYM = re.compile(r"([A-Z]+)([A-Z][a-z])")
_CAMEL = re.compile(r"([a-z0-9])([A-Z])")


def snake_case(name: str) -> str:
    """``Trip_Pickup_DateTime -> trip_pickup_date_time``, ``PULocationID -> pu_location_id``."""
    s = _ACRONYM.sub(r"\1_\2", name)
    s = _CAMEL.sub(r"\1_\2", s)
    s = re.sub(r"[^0-9a-zA-Z]+", "_", s)
    return re.sub(r"_+", "_", s).strip("_").lower()


def safe_divide(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b``, NULL when ``b`` is zero."""
    return F.try_divide(_col(a), _col(b))


def base_code_label_py(code: str | None) -> str | None:
    """Python form of :func:`base_code_label`, for use as a scalar UDF."""
    if code is None:
        return None
    digits = code.strip()[1:]
    if not digits.isdigit():
        return None
    n = int(digits)
    prefix = "s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/"
    return f"{prefix}{n:03x}"


def base_code_label_udf() -> Column:
    """The base-code label as an Arrow-batched Python UDF (the native expression is faster)."""
    return F.udf(base_code_label_py, "string", useArrow=True)


def register_sql_macro(spark, name: str, args: str, returns: str, body: str) -> None:
    """A reusable SQL expression: ``CREATE TEMPORARY FUNCTION name(args) RETURNS type RETURN body``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")


def hour_start(ts: ColumnOrName) -> Column:
    """Wall-clock timestamp truncated to the hour (``timestamp_ntz``), independent of the session zone."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
