"""Parquet tables under one storage root, with crash-safe commits.

There is no table format with transactions available, so each table is a
folder of *loads*: ``<table>/load_id=<id>/`` written by one Spark job, plus
a commit marker in ``<table>/_commits/`` created after that job succeeded.
Readers only see committed loads, so a write stopped at any point leaves the
previous state readable, and a load is never half visible.

* An append adds its load to the table.
* A snapshot marker lists all folders that make up the table from then on:
  one new load (:meth:`overwrite`), the old months next to new ones
  (:meth:`replace_partitions`), or all loads with some written anew
  (:meth:`rewrite_loads`).  Folders that are listed no more stay on disk.

Processing state of raw loads (which loads the cleaned tables already hold)
is kept in ``<table>/_state/`` as small records, so marking rows processed
never rewrites raw data.

Folders whose names start with ``_`` are hidden from Spark's Parquet reader,
so the commit and state records never mix with table rows.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STATE_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("seq", T.StringType()),
    ]
)


def new_load_id(run_ts: dt.datetime | None = None) -> str:
    """Load ids sort in time order and never collide."""
    ts = run_ts or dt.datetime.now(dt.timezone.utc)
    return f"{ts:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables (``layer.name``) under a storage root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- locations and file system ---------------------------------------

    def location(self, name: str) -> str:
        return os.path.join(self.root, *name.split("."))

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _names(self, path: str) -> list[str]:
        """Sorted names in a folder, none if it is missing."""
        fs, p = self._fs(path)
        return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []

    def _has_files(self, path: str) -> bool:
        return any(not name.startswith(("_", ".")) for name in self._names(path))

    # -- commit log --------------------------------------------------------

    def _markers(self, name: str) -> list[tuple[str, str, str]]:
        """``file, load_id, kind`` of each commit in order; their number is that of the loads.

        A marker is named ``<sequence>_<load_id>.<kind>``, so one listing tells
        the table's loads.
        """
        out, seen = [], set()
        for file in self._names(os.path.join(self.location(name), "_commits")):
            if file.startswith("."):
                continue
            body, kind = file.rsplit(".", 1)
            load_id = body.split("_", 1)[1]
            if load_id not in seen:
                seen.add(load_id)
                out.append((file, load_id, kind))
        return out

    def _commit(
        self, name: str, load_id: str, kind: str, schema: T.StructType, folders: list[str], note: dict | None = None
    ) -> None:
        # The schema lets a load without rows read as an empty table of the right shape.
        content = {"schema": schema.jsonValue(), "folders": folders, "note": note or {}}
        marker = f"{time.time_ns():020d}_{load_id}.{kind}"
        fs, p = self._fs(os.path.join(self.location(name), "_commits", marker))
        out = fs.create(p, False)
        out.write(bytearray(json.dumps(content).encode("utf-8")))
        out.close()

    def _content(self, name: str, marker: str) -> dict:
        fs, p = self._fs(os.path.join(self.location(name), "_commits", marker))
        stream = fs.open(p)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text)

    def _folders(self, name: str) -> list[str]:
        """Folders that make up the table: those of the newest snapshot and of later appends."""
        markers = self._markers(name)
        start = max((k for k, (_, _, kind) in enumerate(markers) if kind == "snapshot"), default=-1)
        listed = self._content(name, markers[start][0])["folders"] if start >= 0 else []
        return [*listed, *[f"load_id={load_id}" for _, load_id, _ in markers[start + 1 :]]]

    def exists(self, name: str) -> bool:
        return bool(self._markers(name))

    # -- reads -------------------------------------------------------------

    def version(self, name: str) -> str | None:
        """Id of the newest commit: it changes whenever the table does."""
        markers = self._markers(name)
        return markers[-1][1] if markers else None

    def current_load(self, name: str) -> str | None:
        """Newest committed snapshot load (or None)."""
        snaps = [load_id for _, load_id, kind in self._markers(name) if kind == "snapshot"]
        return snaps[-1] if snaps else None

    def note(self, name: str) -> dict:
        """What the newest commit was written with."""
        markers = self._markers(name)
        return self._content(name, markers[-1][0])["note"] if markers else {}

    def loads(self, name: str) -> list[str]:
        """Ids of the loads that make up the table."""
        return list(dict.fromkeys(f.split("/")[0].split("=", 1)[1] for f in self._folders(name)))

    def read(self, name: str) -> DataFrame | None:
        """Current contents of a table, or None when it was never committed."""
        return self._rows(name, self._folders(name)) if self.exists(name) else None

    def _rows(self, name: str, folders: list[str]) -> DataFrame:
        markers = self._markers(name)
        fields = [f for f in T.StructType.fromJson(self._content(name, markers[-1][0])["schema"]) if f.name != "load_id"]
        schema = T.StructType([*fields, T.StructField("load_id", T.StringType())])
        paths = [os.path.join(self.location(name), folder) for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.location(name)).parquet(*paths)

    # -- writes ------------------------------------------------------------

    def _write(self, df: DataFrame, name: str, load_id: str, partition_by: list[str] | None = None) -> None:
        if partition_by:
            # One writer per partition value: a few files per month instead
            # of one per task and month.
            df = df.repartition(*partition_by)
        df.write.mode("overwrite").parquet(
            os.path.join(self.location(name), f"load_id={load_id}"), partitionBy=partition_by
        )

    def _committed(self, name: str, load_id: str) -> bool:
        return any(load_id == known for _, known, _ in self._markers(name))

    def append(self, df: DataFrame, name: str, load_id: str) -> str:
        """Add ``df`` as one load; re-running the same ``load_id`` is idempotent."""
        if not self._committed(name, load_id):
            self._write(df, name, load_id)
            self._commit(name, load_id, "append", df.schema, [])
        return load_id

    def overwrite(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        load_id: str | None = None,
        note: dict | None = None,
    ) -> str:
        """Replace the whole table with ``df`` (a new snapshot load).

        The new contents are fully written before the commit record makes
        them current, so the old snapshot stays readable until then; this
        also makes it safe to overwrite a table with a result computed from
        its own current contents.
        """
        load_id = load_id or new_load_id()
        if not self._committed(name, load_id):
            self._write(df, name, load_id, partition_by)
            self._commit(name, load_id, "snapshot", df.schema, [f"load_id={load_id}"], note)
        return load_id

    def _partitions(self, name: str, folder: str, depth: int) -> list[str]:
        """The partition folders below a load, as listed in snapshot markers."""
        if folder.count("/") == depth:
            return [folder]
        below = [n for n in self._names(os.path.join(self.location(name), folder)) if "=" in n]
        return [found for n in below for found in self._partitions(name, f"{folder}/{n}", depth)]

    def replace_partitions(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str],
        emptied: list[str] = (),
        load_id: str | None = None,
        note: dict | None = None,
    ) -> str:
        """Replace the partitions that ``df`` has rows in, all at once.

        ``emptied`` names further partitions (``month=2024-01``) that lose their
        rows unless ``df`` has some.  Creates the table when it is missing.  The
        files of other partitions stay untouched, and readers see either all
        replaced partitions or none.  Safe for a result computed from the table.
        """
        load_id = load_id or new_load_id()
        if self._committed(name, load_id):
            return load_id
        self._write(df, name, load_id, partition_by)
        depth = len(partition_by)
        new = self._partitions(name, f"load_id={load_id}", depth)
        replaced = {folder.split("/", 1)[1] for folder in new} | set(emptied)
        old = [part for folder in self._folders(name) for part in self._partitions(name, folder, depth)]
        kept = [folder for folder in old if folder.split("/", 1)[1] not in replaced]
        self._commit(name, load_id, "snapshot", df.schema, [*kept, *new], note)
        return load_id

    def rewrite_loads(self, name: str, contents: dict[str, tuple[str, DataFrame]]) -> None:
        """Replace whole loads, all at once: ``contents`` maps an id to a new id and its rows.

        Loads that aren't named stay as they are.  Rewritten ones keep their
        processing state.
        """
        state = {row["load_id"]: row["processed_at"] for row in self.load_state(name).collect()}
        for old, (new, df) in contents.items():
            self._write(df.drop("load_id"), name, new)
            if state.get(old):
                self.mark_loads(name, [new], state[old])
        now = lambda load_id: contents[load_id][0] if load_id in contents else load_id
        folders = [f"load_id={now(load_id)}" for load_id in self.loads(name)]
        self._commit(name, new_load_id(), "snapshot", self.read(name).schema, folders)

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` under the root's hidden staging folder and read it back.

        Cuts the lineage (a written table on the shared storage, which also
        survives the loss of executors) before a write that replaces data
        the plan reads from.
        """
        path = os.path.join(self.root, "_staging", new_load_id())
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def load_rows(self, name: str, load_id: str) -> int:
        """Rows of one committed load (answered from its Parquet footers; other loads aren't listed)."""
        return self._rows(name, [f for f in self._folders(name) if f.split("/")[0] == f"load_id={load_id}"]).count()

    # -- processing state of raw loads --------------------------------------

    def _state_path(self, name: str) -> str:
        return os.path.join(self.location(name), "_state")

    def mark_loads(
        self, name: str, load_ids: list[str], processed_at: dt.datetime | None
    ) -> None:
        """Record ``processed_at`` (None: pending again) for raw loads."""
        if not load_ids:
            return
        now = dt.datetime.now(dt.timezone.utc)
        seq = new_load_id(now)
        rows = [(lid, processed_at, now, seq) for lid in load_ids]
        self.spark.createDataFrame(rows, _STATE_SCHEMA).coalesce(1).write.mode("append").json(
            self._state_path(name)
        )

    def load_state(self, name: str) -> DataFrame:
        """Latest processed_at per load id (one small row per load)."""
        path = self._state_path(name)
        if not self._has_files(path):
            return self.spark.createDataFrame([], "load_id string, processed_at timestamp")
        st = self.spark.read.schema(_STATE_SCHEMA).json(path)
        return st.groupBy("load_id").agg(
            F.max_by("processed_at", F.struct("seq", "recorded_at")).alias("processed_at")
        )

    def read_raw(self, name: str) -> DataFrame | None:
        """Raw rows with processed_at taken from the load state."""
        df = self.read(name)
        if df is None:
            return None
        state = self.load_state(name).withColumnRenamed("processed_at", "_state_processed_at")
        # One small row per load goes to the raw rows: brought together by load,
        # all rows of a load would end up in one task.
        out = df.join(F.broadcast(state), "load_id", "left")
        return out.withColumn(
            "processed_at", F.col("_state_processed_at").cast("timestamp")
        ).drop("_state_processed_at")
