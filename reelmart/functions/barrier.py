"""Evaluate costly per-row expressions exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns computed by costly expressions (JSON or literal parsing),
    emitted through a one-row generator.

    Catalyst pushes a filter below a projection by substituting each column
    with its expression; a condition that reads a parsed column five times
    would then parse every row five times. Filters cannot pass a generator,
    so they stay above it and read the parsed value once."""
    cols = [F.col(c) for c in df.columns] + [e.alias(n) for n, e in exprs.items()]
    return df.select(F.inline(F.array(F.struct(*cols))))
