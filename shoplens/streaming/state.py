"""State kept in tables by a ``foreachBatch`` stream, safe to replay.

Each micro-batch (epoch) writes its rows to a folder of its own,
``<table>/gen=<g>/epoch=<e>``, with overwrite: a replayed epoch recomputes the
same rows from the same earlier state and replaces its own folder, so nothing
is counted twice.  After all its writes, an epoch records a commit marker.

Epochs are grouped in generations of ``generation`` epochs.  The last epoch of
a generation also writes a snapshot that folds the previous snapshot and the
generation's deltas into one table, so a read touches one snapshot and at most
one generation of deltas, whatever the age of the stream.

Tables merge in one of three ways: ``sum`` adds a value per key, ``latest``
keeps the newest row per key, and ``union`` keeps every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    merge: str = "union"  # "sum", "latest" or "union"
    keys: tuple[str, ...] = ()
    value: str = "click_count"
    # A date column the snapshot is partitioned by, so that reads limited to
    # a few days touch only those days' files.
    day: str | None = None


class EpochState:
    """The epoch-partitioned tables of one stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, specs: Sequence[TableSpec],
                 generation: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = {s.name: s for s in specs}
        self.generation = generation

    def _gen(self, epoch: int) -> int:
        return epoch // self.generation

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        """The table at ``path``, empty if nothing was written there yet."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _with_epoch(self, schema: T.StructType) -> T.StructType:
        return T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])

    def write(self, name: str, df: DataFrame, epoch: int) -> None:
        spec = self.specs[name]
        path = f"{self.root}/{name}/gen={self._gen(epoch)}/epoch={epoch}"
        df.select(*spec.schema.fieldNames()).write.mode("overwrite").parquet(path)

    def read_epoch(self, name: str, epoch: int) -> DataFrame:
        """The rows one epoch wrote, read back instead of recomputed."""
        spec = self.specs[name]
        return self._read(f"{self.root}/{name}/gen={self._gen(epoch)}/epoch={epoch}", spec.schema)

    def commit(self, epoch: int) -> None:
        """Marks the epoch complete; a snapshot closes each generation first."""
        if epoch % self.generation == self.generation - 1:
            for spec in self.specs.values():
                self._write_snapshot(spec, epoch)
        path = f"{self.root}/_commits/gen={self._gen(epoch)}/epoch={epoch}"
        self.spark.range(1).select(F.lit(epoch).alias("committed")).write.mode("overwrite").parquet(path)

    def last_committed(self) -> int | None:
        """The newest committed epoch (read outside the stream, after a run)."""
        commits = self._read(f"{self.root}/_commits", T.StructType([
            T.StructField("committed", T.LongType())]))
        row = commits.agg(F.max("committed")).first()
        return None if row is None else row[0]

    @staticmethod
    def _days(df: DataFrame, spec: TableSpec, days) -> DataFrame:
        if days is None or spec.day is None:
            return df
        return df.where(F.col(spec.day).isin(list(days)))

    def _deltas(self, spec: TableSpec, gen: int, upto: int, days=None) -> DataFrame:
        schema = self._with_epoch(spec.schema)
        path = f"{self.root}/{spec.name}/gen={gen}"
        df = self._read(path, schema)
        return self._days(df.where(F.col("epoch") <= F.lit(upto)), spec, days)

    def _snapshot(self, spec: TableSpec, gen: int, days=None) -> DataFrame:
        if gen < 0:
            return self.spark.createDataFrame([], self._with_epoch(spec.schema))
        # Every closed generation wrote a snapshot, so a missing one is lost
        # state and an error, not an empty table.
        df = self.spark.read.schema(self._with_epoch(spec.schema)).parquet(
            f"{self.root}/_snapshots/{spec.name}/gen={gen}")
        return self._days(df, spec, days)

    def _merge(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        cols = spec.schema.fieldNames()
        if spec.merge == "sum":
            return (rows.groupBy(*spec.keys)
                    .agg(F.sum(spec.value).cast("bigint").alias(spec.value), F.max("epoch").alias("epoch"))
                    .select(*cols, "epoch"))
        if spec.merge == "latest":
            newest = F.max("epoch").over(Window.partitionBy(*spec.keys))
            return rows.withColumn("_newest", newest).where(F.col("epoch") == F.col("_newest")) \
                .select(*cols, "epoch")
        return rows.select(*cols, "epoch")

    def read(self, name: str, upto: int | None, days=None) -> DataFrame:
        """The table as of the end of epoch ``upto``; empty when ``upto`` is
        None or negative (no epoch ran yet).  ``days`` limits the rows to
        those days of the table's day column, pruning snapshot files."""
        spec = self.specs[name]
        if upto is None or upto < 0:
            return self.spark.createDataFrame([], spec.schema)
        # The snapshot of the previous generation plus this generation's deltas
        # up to ``upto``; this generation's own snapshot is written only at the
        # commit of its last epoch, after that epoch has read its state.
        gen = self._gen(upto)
        base = self._snapshot(spec, gen - 1, days)
        merged = self._merge(spec, base.unionByName(self._deltas(spec, gen, upto, days)))
        return merged.select(*spec.schema.fieldNames())

    def _write_snapshot(self, spec: TableSpec, epoch: int) -> None:
        gen = self._gen(epoch)
        rows = self._snapshot(spec, gen - 1).unionByName(self._deltas(spec, gen, epoch))
        path = f"{self.root}/_snapshots/{spec.name}/gen={gen}"
        writer = self._merge(spec, rows).write.mode("overwrite")
        if spec.day:
            writer = writer.partitionBy(spec.day)
        writer.parquet(path)
