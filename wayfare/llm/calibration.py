"""Chooses the cut of a classifier from examples that it didn't learn from."""

from __future__ import annotations

from collections.abc import Iterable


def lowest_cut(scored: Iterable[tuple[float, int]], precision: float) -> float | None:
    """The lowest chance from which on at least ``precision`` of the examples
    (chance, 0/1 label) are right; None where no cut reaches that."""
    scored, right, cut = sorted(scored, reverse=True), 0, None
    for n, (chance, label) in enumerate(scored, 1):
        right += label
        if right >= precision * n and (n == len(scored) or scored[n][0] < chance):
            cut = chance
    return cut
