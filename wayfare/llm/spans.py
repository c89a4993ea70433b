"""Columns of spans: arrays of structs with start, end and kind, a position in a list of names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_of_kind(spans: Column | str, kind: int) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("bigint")


def listed(spans: Column | str, names: Sequence[str]) -> Column:
    """The spans as text, each as name:start:end, joined by commas."""
    kinds = F.array(*(F.lit(name) for name in names))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s.kind + 1), s.start.cast("string"), s.end.cast("string"))), ","
    )
