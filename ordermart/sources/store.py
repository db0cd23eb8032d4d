"""Layered table store with all-or-nothing commits.

Plain Parquet has no cross-table transaction, so the store keeps table data in
immutable segment folders and publishes them through an append-only commit
log. A commit is one small Parquet file that names, for every table it
touches, the segments it adds and those it removes. Data is written first and
the commit last, which gives:

* overwrite - a fresh segment takes the place of all others;
* append - a fresh segment joins the others, so an interrupted append leaves
  the table as it was and can simply be re-run;
* merge - the rows of a table are dealt to buckets by a key, and only the
  buckets that hold one of the incoming keys are written anew;
* multi-table refresh - one commit publishes all tables or none, so a failed
  load never leaves readers with a half-replaced star.

Several writers may append at once. Of two commits that remove the same
segment, only the first counts: the other has no effect, and its writer gets a
``ConcurrentWrite`` error. Segments are never rewritten or deleted by the store;
the root should live on storage shared by the whole cluster.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = (
    "commit_id string, committed_at timestamp_ntz, layer string, table_name string,"
    " added array<struct<path:string,row_count:long>>, removed array<string>, note string"
)
_UNWRITTEN = ""
"""Stands for a table's content before its first overwrite, so that two first overwrites conflict, too."""

CODEC = "zstd"
"""Order, customer and product ids are most of a table's bytes, and take about half the space of Parquet's default codec."""
BUCKETS = 16
ROWS_PER_BUCKET = 1_000_000

TableKey = tuple[str, str]


class ConcurrentWrite(RuntimeError):
    """Another writer replaced the same rows first; read them again and repeat the write."""


@dataclass
class Buckets:
    """The part of a table that a merge may change: ``rows`` as stored, or None for a table without any."""

    key: list[str]
    of: int
    rows: DataFrame | None
    segments: list[str]


def _bucket(key: list[str], of: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(of)).cast("int")


class TableStore:
    """Tables addressed as ``(layer, name)`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commit_dir(self) -> str:
        return f"{self.root}/_changes"

    def _effective_commits(self) -> tuple[dict[str, str | None], dict[TableKey, dict[str, int]]]:
        """Notes of all commits that count, and each table's segments with their row counts."""
        try:
            rows = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commit_dir).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return {}, {}
            raise
        commits: dict[tuple, list] = {}
        for row in rows:
            commits.setdefault((row.committed_at, row.commit_id), []).append(row)
        notes: dict[str, str | None] = {}
        tables: dict[TableKey, dict[str, int]] = {}
        for (_, commit_id), changes in sorted(commits.items(), key=lambda commit: commit[0]):
            held = [tables.get((change.layer, change.table_name), {_UNWRITTEN: 0}) for change in changes]
            if any(not segments.keys() >= set(change.removed) for change, segments in zip(changes, held)):
                continue
            notes[commit_id] = changes[0].note
            for change, segments in zip(changes, held):
                left = {path: count for path, count in segments.items() if path not in change.removed}
                tables[change.layer, change.table_name] = left | dict(map(tuple, change.added))
        return notes, tables

    def segments(self, layer: str, name: str) -> dict[str, int] | None:
        """Folders of a table's current version with their row counts, or None."""
        segments = self._effective_commits()[1].get((layer, name))
        return None if segments is None else {path: count for path, count in segments.items() if path != _UNWRITTEN}

    def exists(self, layer: str, name: str) -> bool:
        return self.segments(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        segments = self.segments(layer, name)
        if segments is None:
            raise KeyError(f"table {layer}.{name} has no committed version under {self.root}")
        return self.spark.read.parquet(*segments)

    def _new_segment(self, layer: str, name: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/{layer}/{name}/segment={stamp}-{uuid.uuid4().hex[:12]}"

    def _write_segment(self, df: DataFrame, layer: str, name: str) -> dict[str, int]:
        path = self._new_segment(layer, name)
        df.write.option("compression", CODEC).parquet(path)
        # The count comes from the written files' footers, not a recomputation.
        return {path: self.spark.read.parquet(path).count()}

    def _write_buckets(self, df: DataFrame, buckets: Buckets, layer: str, name: str) -> dict[str, int]:
        """One folder a bucket. A table never loses all its folders, as its columns are read from them."""
        path = f"{self._new_segment(layer, name)}/of={buckets.of}"
        dealt = df.withColumn("_bucket", _bucket(buckets.key, buckets.of))
        dealt.hint("rebalance", F.col("_bucket")).write.partitionBy("_bucket").option("compression", CODEC).parquet(path)
        counts = self.spark.read.schema("_bucket int").parquet(path).groupBy("_bucket").count().collect()
        written = {f"{path}/_bucket={bucket}": count for bucket, count in counts}
        return written or self._write_segment(df.limit(0), layer, name)

    def buckets(self, layer: str, name: str, key: list[str], incoming: DataFrame) -> Buckets:
        """The buckets of a table that hold, or would hold, a ``key`` of the incoming rows.

        A table that was never merged, or has outgrown its number of buckets, is taken whole and dealt anew.
        """
        segments = self.segments(layer, name)
        if segments is None:
            return Buckets(key, BUCKETS, None, [_UNWRITTEN])
        found = {path: re.search(r"/of=(\d+)/_bucket=(\d+)$", path) for path in segments}
        of = grown = max((int(place[1]) for place in found.values() if place), default=BUCKETS)
        total = sum(segments.values())
        while total > grown * ROWS_PER_BUCKET:
            grown *= 4
        if grown == of:
            wanted = {bucket for (bucket,) in incoming.select(_bucket(key, of)).distinct().collect()}
            found = {path: place for path, place in found.items() if not place or int(place[1]) != of or int(place[2]) in wanted}
        rows = self.spark.read.parquet(*(found or segments))
        return Buckets(key, grown, rows if found else rows.limit(0), list(found))

    def _commit(self, added: dict[TableKey, dict[str, int]], removed: dict[TableKey, list[str]], note: str | None) -> None:
        commit_id = uuid.uuid4().hex
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(commit_id, now, *key, list(paths.items()), removed.get(key, []), note) for key, paths in added.items()]
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._commit_dir)
        if removed and commit_id not in self._effective_commits()[0]:
            raise ConcurrentWrite(f"another writer replaced rows of {', '.join('.'.join(key) for key in removed)} first")

    def overwrite(self, df: DataFrame, layer: str, name: str, note: str | None = None) -> int:
        """Replace a table's rows and schema; returns the rows written."""
        return self.overwrite_all({(layer, name): df}, note=note)[(layer, name)]

    def overwrite_all(self, frames: dict[TableKey, DataFrame], note: str | None = None) -> dict[TableKey, int]:
        """Replace several tables in one commit: readers see all or none."""
        return {key: sum(paths.values()) for key, paths in self.write(overwrites=frames, note=note).items()}

    def write(
        self,
        overwrites: dict[TableKey, DataFrame] | None = None,
        appends: dict[TableKey, DataFrame] | None = None,
        merges: dict[TableKey, tuple[Buckets, DataFrame]] | None = None,
        note: str | None = None,
    ) -> dict[TableKey, dict[str, int]]:
        """Overwrite some tables, append to others and replace buckets of others, all in one commit.

        A merge gives all rows that the buckets shall hold from now on.
        Returns the new segments of each table with their row counts.
        """
        tables = self._effective_commits()[1] if overwrites else {}
        removed = {key: list(tables.get(key, [_UNWRITTEN])) for key in overwrites or {}}
        added = {key: self._write_segment(df, *key) for key, df in ((overwrites or {}) | (appends or {})).items()}
        for key, (buckets, df) in (merges or {}).items():
            added[key] = self._write_buckets(df, buckets, *key)
            removed[key] = buckets.segments
        self._commit(added, removed, note)
        return added

    def has_note(self, note: str) -> bool:
        """True when some commit carries ``note`` (used to skip replayed work)."""
        return note in self._effective_commits()[0].values()

    def append_segment(self, df: DataFrame, layer: str, name: str, note: str | None = None) -> tuple[str, int]:
        """Add rows to a table in one commit; returns the new segment and its rows."""
        ((path, count),) = self.write(appends={(layer, name): df}, note=note)[(layer, name)].items()
        return path, count

    def append(self, df: DataFrame, layer: str, name: str, note: str | None = None) -> int:
        """Add rows to a table in one commit; returns the rows appended."""
        return self.append_segment(df, layer, name, note)[1]


STORE_SETTING = "spark.ordermart.store"


def default_store_root(spark: SparkSession) -> str:
    """The folder that ``spark.ordermart.store`` names, or a fresh one under the session's warehouse."""
    lasting = spark.conf.get(STORE_SETTING, None)
    if lasting:
        return lasting
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/ordermart/run-{stamp}-{uuid.uuid4().hex[:8]}"
