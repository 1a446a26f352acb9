"""Archive timestamps: ``yyyy-MM-ddTHH:mm:ss`` plus an offset (``+hhmm``,
``-hhmm``) or ``Z``, with fields that may lack zero padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STAMP = (
    r"^\s*([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])"
    r"(Z|[+-](?:0[0-9]|1[0-8])[0-5][0-9])\s*$"
)


def _field(c: Column, i: int) -> Column:
    return F.regexp_extract(c, _STAMP, i)


def local_datetime(c: Column) -> Column:
    """Wall-clock part of the stamp as ``timestamp_ntz``; null when impossible."""
    ok = c.rlike(_STAMP)
    ts = F.try_make_timestamp_ntz(
        _field(c, 1).cast("int"),
        _field(c, 2).cast("int"),
        _field(c, 3).cast("int"),
        _field(c, 4).cast("int"),
        _field(c, 5).cast("int"),
        _field(c, 6).cast("decimal(8,6)"),
    )
    return F.when(ok, ts)


def offset_seconds(c: Column) -> Column:
    """Offset east of UTC in seconds (0 for ``Z``)."""
    off = _field(c, 7)
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.substring(off, 2, 2).cast("int")
    mm = F.substring(off, 4, 2).cast("int")
    return F.when(off == "Z", F.lit(0)).otherwise(
        sign * (hh * 3600 + mm * 60)
    )


def utc_instant(c: Column) -> Column:
    """The stamp as a UTC wall-clock ``timestamp_ntz`` (null when unparseable).

    Built from fields with ``make_timestamp_ntz`` so the result never depends
    on the session time zone.
    """
    local = local_datetime(c)
    return F.when(
        local.isNotNull(),
        F.timestamp_add("SECOND", -offset_seconds(c), local),
    )


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", start, end)
