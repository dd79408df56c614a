"""The layered lake: Silver and Gold tables published as consistent snapshots.

A run writes what it changes into a new folder `<root>/<layer>/<snapshot>` and
only then writes a small marker under `<root>/<layer>/_published/<snapshot>`.
The marker lists the folders of every table of the layer, so a snapshot may

* replace a table (one new folder),
* append to it (the earlier folders and a new one), or
* take it over unchanged (the earlier folders).

Readers resolve the newest marker.  A run stopped part way leaves none and is
invisible: the previous layer stays readable, never a mix of old and new.
One writer per layer at a time: of two that run together, the later commit wins.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Table folders that this process has published, by lake and layer; no others are ever removed.
_WRITTEN: dict[tuple[str, str], set[str]] = defaultdict(set)

MARKER_SCHEMA = "snapshot string, folders map<string, array<string>>, meta string"


def new_snapshot_id() -> str:
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Snapshot:
    """One published state of a layer; `folders` has each table's folders below the layer."""
    layer: str
    snapshot: str
    folders: dict[str, list[str]]
    meta: dict

    @property
    def tables(self) -> tuple[str, ...]:
        return tuple(self.folders)


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def begin(self, layer: str, base: Snapshot | None = None) -> "SnapshotWriter":
        """Start a snapshot; nothing is visible to readers until commit().

        Tables of `base` that the run doesn't write are taken over as they are."""
        return SnapshotWriter(self, layer, new_snapshot_id(), base)

    def publish(self, layer: str, tables: dict[str, DataFrame], meta: dict | None = None,
                base: Snapshot | None = None) -> Snapshot:
        """Write every table into a new snapshot, then publish it atomically."""
        w = self.begin(layer, base)
        for name, df in tables.items():
            w.write(name, df)
        return w.commit(meta)

    def snapshots(self, layer: str) -> list[Snapshot]:
        """Published snapshots of a layer, newest first."""
        try:
            markers = (self.spark.read.schema(MARKER_SCHEMA)
                       .option("recursiveFileLookup", "true").json(f"{self.root}/{layer}/_published"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        snaps = [Snapshot(layer, r.snapshot, r.folders or {}, json.loads(r.meta or "{}"))
                 for r in markers.collect() if r.snapshot]
        return sorted(snaps, key=lambda s: s.snapshot, reverse=True)

    def latest(self, layer: str, required: tuple[str, ...] = ()) -> Snapshot | None:
        """The newest snapshot, or None if there is none or it lacks a required table."""
        newest = next(iter(self.snapshots(layer)), None)
        return newest if newest and set(required) <= set(newest.tables) else None

    def read(self, layer: str, name: str, snapshot: Snapshot | None = None) -> DataFrame:
        snap = snapshot or self.latest(layer, (name,))
        if snap is None:
            raise FileNotFoundError(f"the newest {layer} snapshot under {self.root} holds no {name!r}")
        return self.read_folders(layer, snap.folders[name])

    def read_folders(self, layer: str, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{layer}/{f}" for f in folders])

    def expire(self, layer: str, keep: int, needed: Collection[str] = ()) -> None:
        """Withdraw all snapshots of a layer but the newest `keep` and those `needed`, and
        delete the folders that no remaining snapshot lists.

        Only what this process has published is removed; snapshots of earlier runs stay
        readable and keep the folders they list.  A snapshot is withdrawn before its data
        goes, so a stop in between harms no reader, and the next call removes the rest."""
        written = _WRITTEN[self.root, layer]
        for old in self.snapshots(layer)[keep:]:
            if old.snapshot not in needed and any(f.startswith(f"{old.snapshot}/") for f in written):
                self._remove(f"{self.root}/{layer}/_published/{old.snapshot}")
        listed = {f for snap in self.snapshots(layer) for folders in snap.folders.values() for f in folders}
        for folder in written - listed:
            self._remove(f"{self.root}/{layer}/{folder}")
            written.discard(folder)
            snapshot = folder.split("/")[0]
            if not any(f.startswith(f"{snapshot}/") for f in written):
                self._remove(f"{self.root}/{layer}/{snapshot}")

    def _remove(self, folder: str) -> None:
        """Delete a folder wherever it is stored; one that is gone already is fine."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def row_counts(self, snapshot: Snapshot) -> DataFrame:
        """Row count of every table of a snapshot, read back from storage."""
        parts = [self.read(snapshot.layer, n, snapshot)
                 .agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(n).alias("table_name"), "rows") for n in snapshot.tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class SnapshotWriter:
    """Tables of one unpublished snapshot.  Tables written earlier can be read
    back (cutting lineage) to build later ones from exactly what was stored."""

    def __init__(self, lake: Lake, layer: str, snapshot: str, base: Snapshot | None = None):
        self.lake, self.layer, self.snapshot = lake, layer, snapshot
        self.folders: dict[str, list[str]] = dict(base.folders) if base else {}

    def new_folder(self, name: str) -> str:
        """Make `name` consist of one new folder; returns the path to write it to."""
        self.folders[name] = [f"{self.snapshot}/{name}"]
        return f"{self.lake.root}/{self.layer}/{self.snapshot}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table; returns it as stored."""
        df.write.mode("errorifexists").parquet(self.new_folder(name))
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a table without writing its earlier rows again; returns all of it."""
        earlier = self.folders.get(name, [])
        df.write.mode("errorifexists").parquet(self.new_folder(name))
        self.folders[name] = earlier + self.folders[name]
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.lake.read_folders(self.layer, self.folders[name])

    def commit(self, meta: dict | None = None) -> Snapshot:
        marker = self.lake.spark.createDataFrame(
            [(self.snapshot, self.folders, json.dumps(meta or {}, default=str))], MARKER_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").json(
            f"{self.lake.root}/{self.layer}/_published/{self.snapshot}")
        _WRITTEN[self.lake.root, self.layer] |= {f for own in self.folders.values() for f in own if f.startswith(f"{self.snapshot}/")}
        return Snapshot(self.layer, self.snapshot, self.folders, meta or {})


def default_lake_root(spark: SparkSession, raw_root: str) -> str:
    """Where jobs keep their layers when no lake is given: the session's
    `seatwise.lake.root` if set, else a folder under the session's warehouse
    directory, one per raw source."""
    import hashlib

    base = spark.conf.get("seatwise.lake.root", None) or \
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/seatwise"
    tag = hashlib.sha1(raw_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    When the session has none (a local run), one is set under the warehouse
    directory, which is where the session keeps its other tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            current = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/seatwise-checkpoints"
        sc.setCheckpointDir(current)
    return current.rstrip("/")
