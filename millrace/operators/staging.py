"""Keep parsed columns computed once when later steps filter on them.

Catalyst pushes a filter below the projections that define its columns and
substitutes their expressions, so a filter on a parse result re-runs the
parse (split, patterns, casts) inside the condition, once per reference.
Passing the parsed row through a one-element generator keeps those columns
opaque to the filter: it stays above the generator and reads the values the
parse already produced. Everything still runs in one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parsed_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, but later filters cannot re-evaluate its column expressions."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))
