"""Tables that a stream keeps current without reading its whole past again.

A table is one base plus the micro-batches written since.  Now and then both are
merged into a new base, and later reads never open the older files.  Layout below
the table's folder:

    base/upto=<n>/                    everything that batches up to n left standing
    newer/after=<n>/batch_id=<m>/     batches written while that base was in force

A base counts once Spark has marked its write as complete, so a stop during a merge
leaves the old base and its batches in force, and the next merge starts over.  Files
of earlier bases stay until the storage's own retention clears them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadflow.sources import files

MERGE_EVERY = 20


@dataclass(frozen=True)
class CompactedTable:
    """Rows that arrive in batches, of which ``reduce`` keeps those that still matter.

    ``reduce`` may only drop rows that no later row can bring back, and rows given
    twice must count once: then the result depends neither on the batches' borders
    nor on when they were merged.  A ``batch_id`` in ``schema`` holds the batch in
    which a row arrived.
    """

    spark: SparkSession
    path: str
    schema: StructType
    reduce: Callable[[DataFrame], DataFrame]
    merge_every: int = MERGE_EVERY

    def merged_up_to(self) -> int:
        """The last batch that the base in force holds, -1 without a base."""
        done = files.matching(self.spark, f"{self.path}/base/upto=*/_SUCCESS")
        return max((int(path.split("/upto=")[-1].split("/")[0]) for path in done), default=-1)

    def rows(self) -> DataFrame:
        """What the base and the newer batches hold, not yet reduced."""
        last = self.merged_up_to()
        newer = files.read_or_empty(self.spark, f"{self.path}/newer/after={last}", self.schema)
        if last < 0:
            return newer.select(*self.schema.names)
        base = self.spark.read.schema(self.schema).parquet(f"{self.path}/base/upto={last}")
        return base.select(*self.schema.names).union(newer.select(*self.schema.names))

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, merge if enough have gathered, and return the batch as written.

        A batch delivered again replaces itself, or repeats rows that the base has.
        """
        last = self.merged_up_to()
        folder = f"{self.path}/newer/after={last}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        if batch_id - last >= self.merge_every:
            self.reduce(self.rows()).write.mode("overwrite").parquet(f"{self.path}/base/upto={batch_id}")
        return self.spark.read.schema(batch.schema).parquet(folder)
