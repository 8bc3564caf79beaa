"""Tables that a stream changes in every micro-batch and that others read
meanwhile.

A micro-batch writes its changes to all tables in one job, to a folder of its
own, and then puts one small version file in place.  That file names every
folder that belongs to the tables, so the switch from one version to the next
is a single rename: readers see all tables as of the same micro-batch, and a
micro-batch that fails leaves nothing behind that anyone reads.  A micro-batch
that runs again after its version was written changes nothing.

After every ``generation`` of micro-batches its changes are folded into
snapshots.  Snapshots are cut into slots of days, and only slots with changes
are written anew, so days without new rows are left alone and the work for a
micro-batch doesn't grow with the age of the stream.  Folders that no newer
version names are deleted one generation later; a read may last that long.
Only folders of the same run are deleted, so each restart leaves up to two
generations of old files.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sinks.files import SharedFiles
from shoplens.sinks.tables import upsert_overwrite

#: Days this far apart share a slot, which bounds the number of slots.
SLOTS = 512
#: The epoch of rows that were stored before the stream began.
STORED = -1


@dataclass(frozen=True)
class LiveTable:
    """A table's columns and how rows of several micro-batches become one table.

    ``sum`` adds ``click_count`` per key.  ``replace`` adds it too, but stored
    rows stay as they are until the stream has a row of their key.  ``latest``
    keeps the rows of each key from the newest micro-batch that has any.
    ``union`` keeps all rows."""

    name: str
    columns: tuple[tuple[str, str], ...]
    merge: str = "union"
    keys: tuple[str, ...] = ()
    day: str | None = None

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {kind}" for name, kind in (*self.columns, ("epoch", "long")))

    def slot(self) -> Column:
        return day_slot(F.col(self.day)) if self.day else F.lit(0)

    def merged(self, rows: DataFrame) -> DataFrame:
        """The table's rows, each with its ``epoch``."""
        if self.merge == "sum":
            return self._added(rows)
        if self.merge == "replace":
            stored = rows.where(F.col("epoch") == STORED).select(*self.names, "epoch")
            return upsert_overwrite(stored, self._added(rows.where(F.col("epoch") > STORED)), self.keys)
        if self.merge == "latest":
            newest = F.max("epoch").over(Window.partitionBy(*self.keys))
            return rows.withColumn("_newest", newest).where("epoch = _newest").select(*self.names, "epoch")
        return rows.select(*self.names, "epoch")

    def _added(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.sum("click_count").cast("long").alias("click_count"),
                                            F.max("epoch").alias("epoch")).select(*self.names, "epoch")


def day_slot(day: Column) -> Column:
    """The slot of a date; null dates share one of their own."""
    return F.coalesce(F.pmod(F.unix_date(day.cast("date")), F.lit(SLOTS)), F.lit(SLOTS))


def version_file(epoch: int) -> str:
    return f"versions/{epoch + 1:012d}"


@dataclass
class Version:
    """Which folders hold the tables as of the end of an epoch."""

    epoch: int = STORED
    #: By table and slot, the generation whose snapshot holds the slot.
    snapshots: dict[str, dict[str, int]] = field(default_factory=dict)
    #: By table, the later epochs that changed it, and the slots they changed.
    changes: dict[str, list[int]] = field(default_factory=dict)
    slots: dict[str, list[int]] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)


class LiveTables:
    """The live tables under ``root``.  One stream writes them; any number of
    programs may read them at the same time, each through its own object."""

    def __init__(self, spark: SparkSession, root: str, tables: Sequence[LiveTable], generation: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = {table.name: table for table in tables}
        self.generation = generation
        self.files = SharedFiles(spark, root)
        self._made: set[str] = set()
        self._old: list[str] = []
        self._older: list[str] = []

    # -- reading --------------------------------------------------------------

    def version(self) -> Version | None:
        """The newest version; None before the tables were first written."""
        names = sorted(self.files.names("versions"))
        return Version(**json.loads(self.files.read(f"versions/{names[-1]}"))) if names else None

    def rows(self, name: str, version: Version | None, slots: Iterable[int] | None = None) -> DataFrame:
        """Snapshot rows and later changes of a table, with their ``epoch``, not
        merged yet; those of the given day slots only, if there are any."""
        table, version = self.tables[name], version or Version()
        wanted = None if slots is None or not table.day else set(slots)
        paths = [f"{self.root}/snapshots/gen={gen}/table_name={name}/slot={slot}"
                 for slot, gen in version.snapshots.get(name, {}).items() if wanted is None or int(slot) in wanted]
        paths += [f"{self.root}/changes/epoch={epoch}/table_name={name}" for epoch in version.changes.get(name, [])]
        if not paths:
            return self.spark.createDataFrame([], table.schema)
        rows = self.spark.read.schema(table.schema).parquet(*paths)
        return rows if wanted is None else rows.where(table.slot().isin(sorted(wanted)))

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """The whole table as of ``version``, by default the newest."""
        table = self.tables[name]
        return table.merged(self.rows(name, version or self.version())).select(*table.names)

    # -- writing --------------------------------------------------------------

    def start(self, stored: Mapping[str, DataFrame]) -> None:
        """Creates the tables with the stored rows, unless they exist already."""
        if self.version() is None:
            first = Version()
            if stored:
                self._snapshot(first, {name: rows.withColumn("epoch", F.lit(STORED).cast("long"))
                                       for name, rows in stored.items()}, -1)
            self._switch(first)

    def commit(self, epoch: int, changes: Mapping[str, DataFrame], slots: Mapping[str, Iterable[int]],
               notes: Mapping[str, int] | None = None) -> None:
        """Adds an epoch's rows to the tables and switches to the new version.

        ``slots`` names the day slots that each table's rows may lie in, and
        ``notes`` are numbers that the next epoch finds in the version."""
        version = self.version() or Version()
        version.epoch = epoch
        version.notes |= notes or {}
        if changes:
            folder = f"changes/epoch={epoch}"
            found = self._write(folder, {name: rows.withColumn("epoch", F.lit(epoch).cast("long"))
                                         for name, rows in changes.items()}, ["table_name"])
            for name in found:
                version.changes.setdefault(name, []).append(epoch)
                version.slots[name] = sorted({*version.slots.get(name, []), *slots.get(name, [0])})
        if epoch % self.generation == self.generation - 1:
            self._fold(version, epoch // self.generation)
        self._switch(version)

    def _write(self, folder: str, parts: Mapping[str, DataFrame], by: list[str]) -> list[str]:
        """Writes rows of several tables in one job; returns the tables that
        have any."""
        wide = None
        for name, rows in parts.items():
            table = self.tables[name]
            part = rows.select(F.lit(name).alias("table_name"), table.slot().alias("slot"), "epoch",
                               *[F.col(column).cast(kind).alias(column) for column, kind in table.columns])
            wide = part if wide is None else wide.unionByName(part, allowMissingColumns=True)
        columns = [c for c in wide.columns if c != "slot" or "slot" in by]
        wide.select(*columns).hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(
            f"{self.root}/{folder}")
        self._made.add(folder)
        return [n.removeprefix("table_name=") for n in self.files.names(folder) if n.startswith("table_name=")]

    def _snapshot(self, version: Version, parts: Mapping[str, DataFrame], gen: int) -> None:
        folder = f"snapshots/gen={gen}"
        for name in self._write(folder, parts, ["table_name", "slot"]):
            for slot in self.files.names(f"{folder}/table_name={name}"):
                if slot.startswith("slot="):
                    slot = slot.removeprefix("slot=")
                    before = version.snapshots.setdefault(name, {}).get(slot)
                    if before is not None:
                        self._drop(f"snapshots/gen={before}", f"/table_name={name}/slot={slot}")
                    version.snapshots[name][slot] = gen

    def _fold(self, version: Version, gen: int) -> None:
        """Folds the generation's changes into new snapshots of their slots."""
        for folder in self._older:
            self.files.delete(folder)
            self._made.discard(folder)
        self._older, self._old = self._old, []
        if version.changes:
            self._snapshot(version, {name: self.tables[name].merged(self.rows(name, version, version.slots[name]))
                                     for name in version.changes}, gen)
        for epoch in range(gen * self.generation, (gen + 1) * self.generation):
            self._drop(f"changes/epoch={epoch}")
            self._drop(version_file(epoch - 1))
        version.changes, version.slots = {}, {}

    def _drop(self, folder: str, part: str = "") -> None:
        """Deletes something of this run once no reader needs it."""
        if folder in self._made:
            self._old.append(folder + part)

    def _switch(self, version: Version) -> None:
        name = version_file(version.epoch)
        self.files.write(name, json.dumps(vars(version)))
        self._made.add(name)
