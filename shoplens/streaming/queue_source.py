"""A partitioned message queue kept in files, as a stream source.

A topic is a folder with one folder ``log_partition=<n>`` for each partition.
Its Parquet files, at any depth, hold ``log_offset``, ``arrival_time`` and
``value``; offsets count up within a partition and are unique only there.
The source keeps one position per partition, so a query that starts again goes on
after the last offset that it committed in each.  Files that are added later
are read as they come; no broker is needed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from shoplens.schemas import AD_CLICK_LOG

FOLDER = "log_partition="


@dataclass
class Segment(InputPartition):
    """The offsets from ``start`` up to ``end`` in one file of a partition."""

    partition: int
    file: str
    start: int
    end: int


class QueueReader(DataSourceStreamReader):
    def __init__(self, topic: str, position: str):
        self.topic = topic
        self.position = position
        self._bounds: dict[str, tuple[int, int]] = {}

    def _files(self) -> Iterator[tuple[int, str, int, int]]:
        """Each file's partition, path, first offset and the one after its last."""
        system, path = pyarrow.fs.FileSystem.from_uri(self.topic)
        for info in system.get_file_info(pyarrow.fs.FileSelector(path, recursive=True)):
            folders = [part for part in info.path.split("/") if part.startswith(FOLDER)]
            if not folders or not info.path.endswith(".parquet"):
                continue
            if info.path not in self._bounds:
                self._bounds[info.path] = offsets_in(pq.ParquetFile(info.path, filesystem=system))
            first, end = self._bounds[info.path]
            if first < end:
                yield int(folders[0].removeprefix(FOLDER)), info.path, first, end

    def initialOffset(self) -> dict:
        if self.position == "earliest":
            return {}
        return self.latestOffset() if self.position == "latest" else json.loads(self.position)

    def latestOffset(self) -> dict:
        ends: dict[str, int] = {}
        for partition, _, _, end in self._files():
            ends[str(partition)] = max(end, ends.get(str(partition), 0))
        return ends

    def partitions(self, start: dict, end: dict) -> list[Segment]:
        found = []
        for partition, file, first, last in self._files():
            low, high = max(first, start.get(str(partition), 0)), min(last, end.get(str(partition), 0))
            if low < high:
                found.append(Segment(partition, file, low, high))
        return found

    def read(self, partition: Segment) -> Iterator[pa.RecordBatch]:
        system, _ = pyarrow.fs.FileSystem.from_uri(self.topic)
        file = pq.ParquetFile(partition.file, filesystem=system)
        for batch in file.iter_batches(columns=["log_offset", "arrival_time", "value"]):
            offset = batch.column("log_offset")
            batch = batch.filter(pc.and_(pc.greater_equal(offset, partition.start), pc.less(offset, partition.end)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("log_offset"), pa.array([partition.partition] * batch.num_rows, pa.int32()),
                 batch.column("arrival_time").cast(pa.timestamp("us", "UTC")), batch.column("value")],
                ["log_offset", "log_partition", "arrival_time", "value"])


def offsets_in(file: pq.ParquetFile) -> tuple[int, int]:
    """The first offset in a file and the one after its last, from the footer."""
    place = file.schema_arrow.names.index("log_offset")
    groups = [file.metadata.row_group(i).column(place).statistics for i in range(file.metadata.num_row_groups)]
    return min((g.min for g in groups), default=0), max((g.max + 1 for g in groups), default=0)


class QueueSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "log_queue"

    def schema(self) -> StructType:
        return AD_CLICK_LOG

    def streamReader(self, schema: StructType) -> QueueReader:
        topic = self.options["path"]
        return QueueReader(topic if "://" in topic or topic.startswith("file:") else f"file://{topic}",
                           self.options.get("start", "earliest"))


def queue_ad_log_stream(spark: SparkSession, topic: str, start: str = "earliest") -> DataFrame:
    """Log records of a topic.  ``start`` is ``earliest``, ``latest`` or a JSON
    object with an offset for each partition; a partition that it doesn't
    name is read from its beginning.  A restarted query goes on where it was."""
    spark.dataSource.register(QueueSource)
    return spark.readStream.format(QueueSource.name()).option("start", start).load(topic)
