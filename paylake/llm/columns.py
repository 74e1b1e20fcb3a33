"""Helpers for columns: values used more than once, and keys of rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.sources.storage import materialize


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    An array that a lambda reads by index would otherwise be built again for every element when the
    optimizer merges projections.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def row_keys(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``key`` and the whole row as ``document``; rows without an id get stored keys above all ids."""
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.struct("*").alias("document"))
    above = (docs.agg(F.max(id_col)).first()[0] or 0) + 1
    unnamed = rows.where("key is null").withColumn("key", F.monotonically_increasing_id() + F.lit(above))
    return rows.where("key is not null").union(materialize(unnamed))
