"""Running results of a stream, kept as a log that is folded from time to time.

Every micro-batch adds what its own messages contribute: one row for each of its keys. Sums and
minima can be merged in any order, so the result does not depend on how the stream was cut into
batches or how late a message came, and no window ever closes. No state is held between
batches; the log and the stream's checkpoint are all that a restart needs.

Every ``fold_every`` batches the log is folded into one table. A reader merges the last fold and
the few batches after it, however long the stream has been running.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.session import folder_names

FOLD_EVERY = 20


class MergedLog:
    """foreachBatch writer of rows with ``keys`` and values, and reader of their merged result.

    ``merge`` combines the values of a key, all columns but the keys, by one function such as
    ``F.sum``. Columns keep their types, so sums need types that are wide enough. A batch that is
    repeated after a failure replaces what it wrote before.
    """

    def __init__(self, path: str, schema: StructType, keys: list[str], merge: Callable[[str], Column] = F.sum, fold_every: int = FOLD_EVERY):
        self.path, self.schema, self.keys, self.merge, self.fold_every = path, schema, keys, merge, fold_every

    def _merged(self, rows: DataFrame) -> DataFrame:
        values = [self.merge(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields if f.name not in self.keys]
        return rows.groupBy(*self.keys).agg(*values).select(*self.schema.names)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._merged(batch).write.mode("overwrite").parquet(os.path.join(self.path, f"batch-{batch_id}"))
        if (batch_id + 1) % self.fold_every == 0:
            self.read(batch.sparkSession, batch_id).write.mode("overwrite").parquet(os.path.join(self.path, f"fold-{batch_id}"))

    def parts(self, spark: SparkSession, refold: int | None = None) -> list[str]:
        """The folders that make up the result: the last whole fold and the batches after it.

        ``refold`` names a fold that is about to be written and does not count.
        """
        found = {kind: [] for kind in ("batch", "fold")}
        for name in folder_names(spark, self.path):
            kind, _, number = name.partition("-")
            if kind in found and number.isdecimal():
                found[kind].append(int(number))
        whole = lambda name: "_SUCCESS" in folder_names(spark, os.path.join(self.path, name))
        last = next((n for n in sorted(found["fold"], reverse=True) if n != refold and whole(f"fold-{n}")), -1)
        batches = [f"batch-{n}" for n in sorted(found["batch"]) if n > last]
        return ([f"fold-{last}"] if last >= 0 else []) + [name for name in batches if whole(name)]

    def read(self, spark: SparkSession, refold: int | None = None) -> DataFrame:
        """The merged result of all batches; without keys one row, of NULLs before the first message."""
        paths = [os.path.join(self.path, name) for name in self.parts(spark, refold)]
        return self._merged(spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema))
