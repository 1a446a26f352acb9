"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a classic ``trim``: every code point up to U+0020.
_CONTROL_AND_SPACE = r"[\x{0}-\x{20}]"


def trim_controls(c: Column) -> Column:
    """Remove leading and trailing code points up to U+0020 (tabs, CR, spaces...)."""
    return F.regexp_replace(
        c, rf"^{_CONTROL_AND_SPACE}+|{_CONTROL_AND_SPACE}+$", ""
    )


def split_on_whitespace(c: Column) -> Column:
    """Fields of a line split on runs of white space; empty array for a blank line."""
    t = trim_controls(c)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.split(t, r"\s+")
    )
