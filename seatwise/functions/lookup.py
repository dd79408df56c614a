"""Constant lookups."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, functions as F

from seatwise.functions.text import _col


def map_values(c: str | Column, mapping: dict) -> Column:
    """Look a value up in a constant mapping; an unknown key (or NULL) gives NULL."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(m, _col(c))
