"""Station name matching key."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from roadcast.functions.timekeys import col


def station_key(name: str | Column) -> Column:
    """Normalised station name: trimmed, white-space runs made one space, case folded.

    Readings spell names with stray case and spacing; the station list is unique
    under this key, so it joins readings to stations without double matches.
    """
    name = col(name)
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    tidy = ~name.startswith(" ") & ~name.endswith(" ")  # most names are, and need no regular expression
    for spaces in ("  ", "\t", "\n", "\x0b", "\f", "\r"):
        tidy = tidy & ~name.contains(spaces)
    return F.lower(F.when(tidy, name).otherwise(F.regexp_replace(trimmed, r"\s+", " ")))
