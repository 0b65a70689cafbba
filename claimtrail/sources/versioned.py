"""Versioned Parquet tables with support for upserts and deletes.

Each commit is written to a new directory and then published by creating an empty marker file. A job that fails
between these steps leaves the previous version intact, and files that readers may be using are never overwritten.
Upserts write only the changed rows, which are merged with the latest snapshot on read. Assumes a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimtrail.operators.joins import lookup_join
from claimtrail.operators.sizing import with_sized_shuffles
from claimtrail.sources.files import HadoopPath, write_schema_file, read_folder

DELETED = "_deleted"

# Commit types. Within a version, the snapshot sorts after the changes that it includes.
_CHANGES, _SNAPSHOT = "changes", "snapshot"


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class VersionedTable:
    """A merge-on-read table at `path` whose rows are upserted or deleted by their non-null `keys`.

    A write may specify its version. Writing an already published version is a no-op, which makes streaming batch
    replays idempotent. After `compact_after` upserts, the table is compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 8,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_after = compact_after

    def version(self) -> int | None:
        """Return the latest published version, or None if there are no commits."""
        return max((commit.version for commit in self._commits()), default=None)

    def has_version(self, version: int) -> bool:
        """Return whether `version` or a later version has been published."""
        return any(commit.version >= version for commit in self._commits())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        snapshot, *upserts = self._live_commits(version)
        base_df = self._open(snapshot)
        if not upserts:
            return base_df
        changes = reduce(
            DataFrame.unionByName,
            [
                self._open(commit).withColumn("_version", lit(commit.version))
                for commit in upserts
            ],
        )
        unchanged = lookup_join(
            base_df, changes.select(*self.keys), self.keys, "left_anti"
        )
        if len(upserts) > 1:
            latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
            changes = changes.withColumn("_newest", latest_version).filter(
                "_version = _newest"
            )
        return with_sized_shuffles(
            changes.filter(~col(DELETED))
            .select(*base_df.columns)
            .unionByName(unchanged)
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with `rows`, which may be derived from the table itself."""
        self._write_version(rows, _SNAPSHOT, version)

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Replace the existing rows for each key in `changes` with that key's non-tombstone rows.

        A tombstone is a row whose `DELETED` column is true. The column is optional in `changes`.
        """
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, lit(False))
        if self.version() is None:
            self.replace(changes.filter(~col(DELETED)).drop(DELETED), version)
            return
        self._write_version(changes, _CHANGES, version)
        if len(self._live_commits()) > self.compact_after:
            self.compact()

    def replace_keys(
        self, keys_df: DataFrame, rows: DataFrame, version: int | None = None
    ) -> None:
        """Upsert `rows` and delete the distinct keys in `keys_df` that have no match in `rows`."""
        tombstones = keys_df.select(*self.keys, lit(True).alias(DELETED))
        self.upsert(
            rows.withColumn(DELETED, lit(False)).unionByName(
                tombstones, allowMissingColumns=True
            ),
            version,
        )

    def compact(self) -> None:
        """Compact the upserts into a snapshot so that reads need only a plain scan."""
        latest_commit = self._live_commits()[-1]
        if latest_commit.kind == _CHANGES:
            self._publish(self.read(), _SNAPSHOT, latest_commit.version)

    def superseded_folders(self) -> list[str]:
        """List directories not needed by the last two versions, for cleanup under the owner's retention policy."""
        oldest_required = self._live_commits(
            max(self.version() - 1, self._commits()[0].version)
        )[0]
        return [
            f"{self.path}/{commit.folder}"
            for commit in self._commits()
            if commit < oldest_required
        ]

    def _write_version(
        self, rows: DataFrame, commit_type: str, version: int | None
    ) -> None:
        if version is None:
            version = max((commit.version + 1 for commit in self._commits()), default=0)
        if not self.has_version(version):
            self._publish(rows, commit_type, version)

    def _publish(self, rows: DataFrame, commit_type: str, version: int) -> None:
        commit_dir = f"{version:010d}-{commit_type}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{commit_dir}")
        write_schema_file(f"{self.path}/{commit_dir}", rows)
        HadoopPath(self.spark, f"{self.path}/_published/{commit_dir}").create()

    def _open(self, commit: _Commit) -> DataFrame:
        return read_folder(self.spark, f"{self.path}/{commit.folder}")

    def _commits(self) -> list[_Commit]:
        markers = HadoopPath(self.spark, f"{self.path}/_published").children()
        return sorted(
            _Commit(int(name.split("-")[0]), name.split("-")[1], name)
            for name in markers
        )

    def _live_commits(self, version: int | None = None) -> list[_Commit]:
        """Return the latest snapshot and its subsequent upserts, as of `version`."""
        commits = [
            commit
            for commit in self._commits()
            if version is None or commit.version <= version
        ]
        snapshot_indices = [
            index for index, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        if not snapshot_indices:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return commits[snapshot_indices[-1] :]
