"""Keeps a table's other columns intact while a function works on those that it needs."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def passing_on(*needed: str) -> Callable:
    """For functions from a table to a table that work with the ``needed`` columns alone.

    All other columns have names of their own meanwhile, so none can clash with one that the
    function makes for itself.  They come back under their old names and in their old order,
    before any new ones.
    """

    def wrap(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(function)
        def run(docs: DataFrame, **options) -> DataFrame:
            inside = {c: c if c in needed else f"passed_on_{i}" for i, c in enumerate(docs.columns)}
            result = function(docs.select(*[F.col(f"`{c}`").alias(n) for c, n in inside.items()]), **options)
            new = [c for c in result.columns if c not in inside.values()]
            return result.select(*[F.col(n).alias(c) for c, n in inside.items()], *new)

        return run

    return wrap
