"""Compute derived columns once per row.

Catalyst inlines a projected expression into every later reference, including
pushed-down filters, so an expensive parse (JSON, regular expressions) that
several columns and a filter depend on can run many times per row and bloat
the generated code. Passing the parsed values through a one-row generator
(``inline(array(struct(...)))``) makes them plain input columns for
everything after it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keep: Sequence[str], cols: Mapping[str, Column]) -> DataFrame:
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))
