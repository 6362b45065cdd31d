"""File-based tables with atomic commits.

Each write goes to a new subdirectory and is committed by creating an empty marker of the same name
in ``_commits``. Files are never renamed, overwritten or deleted, so an interrupted write leaves the
table unchanged and readers see a consistent snapshot. Concurrent writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, max_by, substring_index
from pyspark.sql.types import StructType

from reelwise.functions.draws import hash_bucket
from reelwise.operators.joins import filter_by_keys
from reelwise.sources.files import SharedPath
from reelwise.sources.formats import PARQUET, FileFormat
from reelwise.workspace import checkpointed, task_count

# Reduces a DataFrame with the table's schema to one row per key.
Combine = Callable[[DataFrame], DataFrame]

_MAX_BUCKETS = 1_024
_LAYOUT_FILE = "_layout.json"


class Commit(NamedTuple):
    """A committed write. ``kind`` is ``whole`` for a full overwrite or ``part`` for a delta."""

    number: str
    kind: str
    attempt: str
    label: str

    @property
    def name(self) -> str:
        return "-".join(self)


class CommittedFolder:
    """A table directory with a sequential commit log.

    A write may have a ``label``, such as a streaming batch ID. Later writes with the same label
    are skipped, which makes replays idempotent.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema
        self.fields = StructType.fromDDL(schema)
        self.columns = self.fields.names

    def commits(self, before: str | None = None) -> list[Commit]:
        """Return all commits, or only those preceding the label ``before``, oldest first."""
        commits = sorted(
            Commit(*name.split("-", 3)) for name in self._path("_commits").names()
        )
        return list(takewhile(lambda commit: commit.label != before, commits))

    def exists(self) -> bool:
        return bool(self.commits())

    def has_commit(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    def _commit(
        self,
        write: Callable[[str], None],
        kind: str,
        label: str | None,
        history: list[Commit],
    ) -> None:
        if any(commit.label == label for commit in history):
            return
        version = int(history[-1].number) + 1 if history else 1
        commit = Commit(
            f"{version:010d}", kind, uuid.uuid4().hex[:12], label or "unlabelled"
        )
        write(commit.name)
        self._path(f"_commits/{commit.name}").create("")

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{relative_path}")


class StoredTable(CommittedFolder):
    """A table that supports overwrites and appends."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        file_format: FileFormat = PARQUET,
    ) -> None:
        super().__init__(spark, location, schema)
        self.file_format = file_format

    def folders(self, before: str | None = None) -> list[str]:
        """List the directories of the latest snapshot, or the one preceding label ``before``."""
        commits = self.commits(before)
        start = max(
            (i for i, commit in enumerate(commits) if commit.kind == "whole"), default=0
        )
        return [f"{self.location}/{commit.name}" for commit in commits[start:]]

    def read(self, before: str | None = None) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has no commits."""
        return self.file_format.read(self.spark, self.folders(before), self.schema)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        self._store(rows, "whole", label)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        self._store(rows, "part", label)

    def _store(self, rows: DataFrame, kind: str, label: str | None) -> None:
        def write(commit_name: str) -> None:
            self.file_format.write(
                rows.select(*self.columns), f"{self.location}/{commit_name}"
            )

        self._commit(write, kind, label, self.commits())


class KeyedTable(CommittedFolder):
    """A table with one row per key and last-write-wins semantics.

    Writes are hash-bucketed and sorted by key, so lookups and upserts access only the buckets
    containing their keys. A bucket with ``max_parts`` parts is compacted into one by the next
    upsert that affects it. The bucket count is set on the first write and on each replace, from
    the session's shuffle partitions (or default parallelism, if higher), up to 1,024.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        max_parts: int = 24,
    ) -> None:
        super().__init__(spark, location, schema)
        self.keys = list(keys)
        self.max_parts = max_parts

    def parts(self, before: str | None = None) -> list[list[str]]:
        """Return each bucket's part directories, oldest first."""
        return self._layout(self.commits(before))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest row for each key."""
        return self._read_buckets(self.parts(before))

    def rows_for(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Look up the stored rows for the keys in ``keys_df``, which should be cheap to reread."""
        layout = self.parts(before)
        leading_key = col(self.keys[0])
        if not any(layout):
            return self._load([])
        buckets, min_key, max_key = keys_df.agg(
            collect_set(self._bucket(len(layout))),
            F.min(leading_key),
            F.max(leading_key),
        ).first()
        versioned_df = self._layered(
            part for bucket in buckets for part in layout[bucket]
        )
        in_range = versioned_df.filter(leading_key.between(min_key, max_key))
        return self._newest(filter_by_keys(in_range, keys_df, self.keys))

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        layout = self._layout([])
        self._commit(
            lambda name: self._write(rows, name, layout), "whole", label, self.commits()
        )

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Insert or update ``rows``, whose keys must be unique and non-null."""
        history = self.commits()

        def write(commit_name: str) -> None:
            layout, updates = self._layout(history), rows.select(*self.columns)
            if max(map(len, layout)) >= self.max_parts:
                updates = checkpointed(updates)
                affected = updates.agg(collect_set(self._bucket(len(layout)))).first()[
                    0
                ]
                to_compact = {
                    bucket
                    for bucket in affected
                    if len(layout[bucket]) >= self.max_parts
                }
                compacted = self._read_buckets(
                    [layout[bucket] for bucket in to_compact]
                )
                updates = updates.unionByName(
                    compacted.join(updates, self.keys, "left_anti")
                )
                layout = [
                    [] if bucket in to_compact else parts
                    for bucket, parts in enumerate(layout)
                ]
            self._write(updates, commit_name, layout)

        self._commit(write, "part", label, history)

    def accumulate(
        self,
        rows: DataFrame,
        combine: Combine,
        label: str | None = None,
        keep: bool = False,
    ) -> tuple[DataFrame, DataFrame]:
        """Apply ``combine`` to ``rows`` and the matching stored rows, then upsert the result.

        Returns the rows for those keys before and after the upsert, even when ``label`` is
        replayed. Set ``keep`` to checkpoint both; otherwise reading them triggers recomputation.
        """
        maybe_checkpoint = checkpointed if keep else lambda rows: rows
        rows = checkpointed(rows.select(*self.columns))
        before = maybe_checkpoint(self.rows_for(rows, label))
        after = maybe_checkpoint(combine(before.union(rows)))
        self.upsert(after, label)
        return before, after

    def merge(self, rows: DataFrame, combine: Combine | None = None) -> None:
        """Upsert only new or changed rows, optionally combining them with the stored rows first.

        Merging the same rows again is therefore a no-op.
        """
        if not self.exists():
            self.replace(rows)
            return
        rows = checkpointed(rows.select(*self.columns))
        existing = checkpointed(self.rows_for(rows))
        merged = (
            combine(existing.union(rows)).select(*self.columns) if combine else rows
        )
        changed = checkpointed(merged.subtract(existing))
        if not changed.isEmpty():
            self.upsert(changed)

    def _bucket(self, num_buckets: int) -> Column:
        return hash_bucket(
            num_buckets, *[col(k).cast(self.fields[k].dataType) for k in self.keys]
        )

    def _layout(self, commits: list[Commit]) -> list[list[str]]:
        if not commits:
            return [[] for _ in range(task_count(self.spark, _MAX_BUCKETS))]
        return json.loads(self._path(f"{commits[-1].name}/{_LAYOUT_FILE}").read())

    def _write(
        self, rows: DataFrame, commit_name: str, layout: list[list[str]]
    ) -> None:
        """Write ``rows`` by bucket, then save the updated layout in the same commit directory."""
        bucketed = rows.select(*self.columns, self._bucket(len(layout)).alias("bucket"))
        # Small updates often span many partitions; rebalance to avoid a small file for each.
        ordered = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.keys
        )
        ordered.write.partitionBy("bucket").parquet(f"{self.location}/{commit_name}")
        for entry in self._path(commit_name).names():
            if bucket_match := re.fullmatch("bucket=([0-9]+)", entry):
                layout[int(bucket_match[1])].append(f"{commit_name}/{entry}")
        self._path(f"{commit_name}/{_LAYOUT_FILE}").create(json.dumps(layout))

    def _read_buckets(self, layout: list[list[str]]) -> DataFrame:
        """Merge parts on read. Base parts, usually the largest, are anti-joined, not aggregated."""
        base = self._load(parts[0] for parts in layout if parts)
        if not any(parts[1:] for parts in layout):
            return base
        deltas = self._layered(part for parts in layout for part in parts[1:])
        unchanged = base.join(deltas.select(*self.keys), self.keys, "left_anti")
        return self._newest(deltas).unionByName(unchanged)

    def _load(self, parts: Iterable[str]) -> DataFrame:
        return PARQUET.read(
            self.spark, [f"{self.location}/{part}" for part in parts], self.schema
        )

    def _layered(self, parts: Iterable[str]) -> DataFrame:
        version = substring_index(
            substring_index("_metadata.file_path", "/", -3), "-", 1
        )
        return self._load(parts).withColumn("_layer", version.cast("bigint"))

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.columns if name not in self.keys]
        latest = [max_by(name, "_layer").alias(name) for name in value_columns]
        return (
            versioned_df.groupBy(*self.keys)
            .agg(F.max("_layer"), *latest)
            .select(*self.columns)
        )
