"""A stored table with one row per key, changed by merging rows into it.

Rows are spread over a fixed number of buckets by a hash of their key. A merge reads and rewrites only
the buckets that its rows fall into; the others stay as an earlier merge left them. In the table's folder:

- ``rows/version=V/bucket=B``: the rows of a bucket as merge V wrote them;
- ``versions/version=V``: for every bucket that has rows, the merge that wrote it last. This small file
  is written after the rows, in one piece, and makes the merge count.

Merges are numbered by the caller. One that is already counted changes nothing when it is offered
again, and one that stopped halfway is written anew. Files of earlier versions stay until the
table's owner removes them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.sources.storage import exists, materialize

#: Changes per different key of a bucket above which its changes are combined before they are brought together.
MOST_ROWS_PER_KEY = 1.5


@dataclass
class KeyedTable:
    """The table in folder ``root``, with one row per combination of ``keys``; null is a key like any other.

    ``combine`` aggregates all rows of a key, stored and merged ones, into the columns that are no keys.
    Without it the row with the largest ``order`` stays, and a merged row replaces a stored one of equal
    order. ``buckets`` can't change later; a bucket should not grow beyond what one task can rewrite.
    """

    spark: SparkSession
    root: str
    schema: T.StructType
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()
    combine: tuple[Column, ...] = ()
    buckets: int = 16

    def version(self) -> int:
        """Number of the last merge that counts, or -1."""
        if not exists(self.spark, f"{self.root}/versions"):
            return -1
        last = self.spark.read.parquet(f"{self.root}/versions").agg(F.max("version")).first()[0]
        return -1 if last is None else int(last)

    def read(self) -> DataFrame:
        """All rows as of the last merge."""
        return self._rows(self._writers(self.version()))

    def merge(self, changes: DataFrame, version: int) -> list[int]:
        """Merges ``changes`` as merge number ``version``; returns the buckets written, none if that merge already counts.

        Changes are dealt to their buckets as they are and combined there with the stored rows. Only in buckets
        where keys repeat much are the changes of a key combined before that, so a key may have any number.
        """
        last = self.version()
        if version <= last:
            return []
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")
        changes = materialize(changes.select(*self.schema.fieldNames(), bucket, F.lit(True).alias("_merged")))
        counts = changes.groupBy("bucket").agg(
            F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(F.xxhash64(*self.keys)).alias("different")
        ).collect()
        touched = {r["bucket"] for r in counts}
        crowded = [r["bucket"] for r in counts if r["rows"] > MOST_ROWS_PER_KEY * r["different"]]
        if crowded:
            repeated = F.col("bucket").isin(crowded)
            combined = self._fold(changes.where(repeated), "bucket", *self.keys).withColumn("_merged", F.lit(True))
            changes = changes.where(~repeated).unionByName(combined)
        writers = self._writers(last)
        stored = self._rows({b: v for b, v in writers.items() if b in touched}).select("*", bucket, F.lit(False).alias("_merged"))
        merged = self._fold(stored.unionByName(changes).repartitionById(self.buckets, "bucket"), "bucket", *self.keys)
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/rows/version={version}")
        writers |= dict.fromkeys(touched, version)
        kept = self.spark.createDataFrame(sorted(writers.items()), "bucket int, writer long")
        kept.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/versions/version={version}")
        return sorted(touched)

    def _fold(self, rows: DataFrame, *keys: str) -> DataFrame:
        if self.combine:
            return rows.groupBy(*keys).agg(*self.combine)
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        last = F.max_by(F.struct(*values), F.struct(*self.order, "_merged"))
        return rows.groupBy(*keys).agg(last.alias("_last")).select(*keys, "_last.*")

    def _writers(self, version: int) -> dict[int, int]:
        """Bucket -> merge that wrote it last, as of ``version``."""
        if version < 0:
            return {}
        return {r["bucket"]: r["writer"] for r in self.spark.read.parquet(f"{self.root}/versions/version={version}").collect()}

    def _rows(self, writers: dict[int, int]) -> DataFrame:
        if not writers:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.root}/rows/version={v}/bucket={b}" for b, v in sorted(writers.items())]
        return self.spark.read.schema(self.schema).parquet(*folders)
