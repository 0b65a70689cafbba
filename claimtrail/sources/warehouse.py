"""Project table storage: a directory of Parquet tables registered in the Spark catalog."""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimtrail.session import new_scratch_path, get_shuffle_partitions
from claimtrail.sources.files import (
    COMMITTER_V2_OPTIONS,
    HadoopPath,
    write_schema_file,
    read_folder,
)

_REPORT_SECONDS = 120


class TableExistsError(RuntimeError):
    """Raised when a write would replace a table without `overwrite`, or one the warehouse did not create."""


def _get_observed_metrics(observation: Observation) -> dict[str, object]:
    """Return a completed write's metrics, or an empty dict on timeout. Spark may drop the metrics event under load."""
    metrics = {}
    fetch_thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    fetch_thread.start()
    fetch_thread.join(_REPORT_SECONDS)
    return dict(metrics)


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[a-z_][a-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain lower-case name")
    return name


class Warehouse:
    """A catalog database whose tables are stored as subdirectories of one location.

    Requires a `location`, a `database` name, or both. The catalog tracks each table's bucketing and manages
    its files. Without a metastore, catalog entries are lost when the session ends, but a later session can
    still find the tables by path and read, append to or overwrite them.

    The warehouse records the tables it creates in `_tables/` and never overwrites or drops any others.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
    ) -> None:
        if not (location or database):
            raise ValueError("a warehouse needs a location or a database name")
        self.spark = spark
        uri = location and HadoopPath(spark, location).uri()
        self.database = _validate_name(
            database or f"claimtrail_{hashlib.sha256(uri.encode()).hexdigest()[:16]}"
        )
        if uri:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{uri}}",
                uri=uri,
            )
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.location = unquote(spark.catalog.getDatabase(self.database).locationUri)
        if uri and uri != self.location:
            raise ValueError(
                f"database {self.database} is stored at {self.location}, not at {uri}"
            )

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> Warehouse:
        """Return the warehouse at `location`, defaulting to a new one in the shared scratch directory."""
        return cls(spark, location or new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the table's directory path."""
        return f"{self.location}/{_validate_name(name)}"

    def _identifier(self, name: str) -> str:
        return f"{self.database}.{_validate_name(name)}"

    def _in_catalog(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._identifier(name))

    def _owned_by_catalog(self, name: str) -> bool:
        catalog = self.spark.catalog
        return (
            self._in_catalog(name)
            and catalog.getTable(self._identifier(name)).tableType == "MANAGED"
        )

    def _listing(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.location}/_tables/{_validate_name(name)}")

    def exists(self, name: str) -> bool:
        """Return whether the table exists, even if only partially written."""
        return (
            self._in_catalog(name) or HadoopPath(self.spark, self.path(name)).exists()
        )

    def has_data(self, name: str) -> bool:
        """Return whether the table's directory is non-empty, regardless of catalog state."""
        return bool(HadoopPath(self.spark, self.path(name)).children())

    def can_drop(self, name: str) -> bool:
        """Return whether the table is absent or is a managed table created by this warehouse."""
        return (
            not self.exists(name)
            or self._listing(name).exists()
            and self._owned_by_catalog(name)
        )

    def check_writable(self, names: Sequence[str], overwrite: bool = False) -> None:
        """Raise `TableExistsError` if any table exists, unless this warehouse created it and `overwrite` is set."""
        existing = [name for name in names if self.exists(name)]
        if existing and not overwrite:
            raise TableExistsError(
                f"{self.location} already holds {', '.join(existing)}"
            )
        unowned = [name for name in existing if not self._listing(name).exists()]
        if unowned:
            raise TableExistsError(
                f"{self.location} holds {', '.join(unowned)}, which something else wrote"
            )

    def read(self, name: str) -> DataFrame:
        """Read the table from the catalog, falling back to its directory."""
        if self._in_catalog(name):
            return self.spark.table(self._identifier(name))
        return read_folder(self.spark, self.path(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        cluster_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        overwrite: bool = False,
    ) -> DataFrame:
        """Write `df` to the table `name` and return a DataFrame that reads the saved table.

        Args:
            cluster_by: Columns to sort by. The table is bucketed by the first, so later joins and aggregations
                on that column avoid a shuffle. The bucket count equals the shuffle partition count, so data
                last shuffled by that column is written without another shuffle.
            partition_by: Partition columns. Each value gets a directory that can be read independently.
            overwrite: Replace the table if it exists, instead of failing.
        """
        return self._save(
            name, self._in_buckets(df, cluster_by), cluster_by, partition_by, overwrite
        )

    def write_measured(
        self,
        name: str,
        df: DataFrame,
        metrics: Sequence[Column],
        *,
        cluster_by: Sequence[str] = (),
        overwrite: bool = False,
    ) -> dict[str, object]:
        """Write `df` as `write` does and return the named aggregates in `metrics`, computed over the written rows.

        The write tasks collect the metrics, so no extra job or scan is needed. Metrics are observed after the
        final shuffle because an earlier stage may be retried after executor loss, which would double-count rows.
        """
        observation = Observation()
        observed_df = self._in_buckets(df, cluster_by).observe(observation, *metrics)
        saved_df = self._save(name, observed_df, cluster_by, (), overwrite)
        return (
            _get_observed_metrics(observation)
            or saved_df.agg(*metrics).first().asDict()
        )

    def _in_buckets(self, df: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
        return (
            df.repartition(get_shuffle_partitions(self.spark), cluster_by[0])
            if cluster_by
            else df
        )

    def _save(
        self,
        name: str,
        df: DataFrame,
        cluster_by: Sequence[str],
        partition_by: Sequence[str],
        overwrite: bool,
    ) -> DataFrame:
        self.check_writable([name], overwrite)
        if not self._listing(name).exists():
            self._listing(name).create()
        writer = df.write
        if cluster_by:
            writer = writer.bucketBy(
                get_shuffle_partitions(self.spark), cluster_by[0]
            ).sortBy(*cluster_by)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if overwrite and self.exists(name) and not self._owned_by_catalog(name):
            writer = writer.options(
                path=self.path(name), partitionOverwriteMode="static"
            )
        writer.saveAsTable(
            self._identifier(name), "parquet", "overwrite" if overwrite else "error"
        )
        if df.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self._identifier(name))
        saved_df = self.read(name)
        write_schema_file(self.path(name), saved_df)
        return saved_df

    def append(self, name: str, df: DataFrame) -> None:
        """Atomically append a single-partition DataFrame to a table that is neither bucketed nor partitioned."""
        df.write.options(**COMMITTER_V2_OPTIONS).parquet(self.path(name), mode="append")
        if self._in_catalog(name):
            self.spark.catalog.refreshTable(self._identifier(name))

    def drop(self, name: str) -> bool:
        """Drop the table if it exists, and return whether it is now absent.

        Data is deleted only through the catalog, and only for managed tables. Unmanaged directories are left in place.
        """
        if self.can_drop(name):
            self.spark.sql(f"DROP TABLE IF EXISTS {self._identifier(name)}")
        return not self.exists(name)
