"""Load a job's input tables from DataFrames, Parquet paths or catalog tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimtrail.functions.dates import service_period
from claimtrail.sources import schemas
from claimtrail.sources.footers import read_footer_date_bounds, get_parquet_location

Source = DataFrame | str

TABLE_NAMES = (
    "rx_claims",
    "claim_updates",
    "claim_extract",
    "patient_activity",
    "products",
    "pharmacies",
    "data_grades",
    "market_baskets",
    "qc_tracker",
)


def is_path(source: Source) -> bool:
    """Return whether `source` is a Parquet path: a string that contains a slash or ends in `.parquet`."""
    return isinstance(source, str) and ("/" in source or source.endswith(".parquet"))


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a Parquet path or catalog table. A DataFrame is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    return spark.read.parquet(source) if is_path(source) else spark.table(source)


class Inputs:
    """Lazily loads each input table and validates it against its declared schema.

    Each table is read from `<folder>/<name>.parquet`, unless a keyword argument with its name overrides the source:

        Inputs(spark, "s3a://lake/dimensions", rx_claims="pharmacy.claims")

    Another `Inputs` instance can be passed instead of the folder, both here and in every built-in query.
    """

    def __init__(
        self, spark: SparkSession, folder: str | Inputs | None = None, **sources: Source
    ) -> None:
        unknown_tables = set(sources) - set(TABLE_NAMES)
        if unknown_tables:
            raise ValueError(f"unknown input tables: {sorted(unknown_tables)}")
        self.spark = spark
        self._folder = folder
        self._sources = sources

    def source(self, name: str) -> Source:
        """Resolve the source of the table `name`."""
        if name in self._sources:
            return self._sources[name]
        if isinstance(self._folder, Inputs):
            return self._folder.source(name)
        if self._folder is None:
            raise ValueError(f"no folder and no source was given for {name}")
        return f"{self._folder}/{name}.parquet"

    def _open(
        self, name: str, schema: StructType, keep_others: bool = False
    ) -> DataFrame:
        return schemas.conform_to_schema(
            read_source(self.spark, self.source(name)), schema, name, keep_others
        )

    @cached_property
    def _fact(self) -> DataFrame:
        return read_source(self.spark, self.source("rx_claims"))

    @cached_property
    def claims(self) -> DataFrame:
        """The claims fact table, with the 27 columns required to build a journey."""
        return schemas.conform_to_schema(self._fact, schemas.CLAIMS, "rx_claims")

    @cached_property
    def loaded_claims(self) -> DataFrame:
        """The claims fact table, including the load timestamp and payer message."""
        return schemas.conform_to_schema(self._fact, schemas.LOADED_CLAIMS, "rx_claims")

    @cached_property
    def service_period(self) -> Column:
        """A struct of the fact table's `first` and `last` service date, from Parquet footers or a fallback scan."""
        source = self.source("rx_claims")
        path = (
            source
            if is_path(source)
            else isinstance(source, str) and get_parquet_location(self.spark, source)
        )
        period = read_footer_date_bounds(self._fact, path, "svc_dt") if path else None
        return service_period(self.claims) if period is None else period

    @cached_property
    def claim_updates(self) -> DataFrame:
        """A delivery of new, restated and withdrawn claims."""
        return self._open("claim_updates", schemas.CLAIM_UPDATES)

    @cached_property
    def claim_extract(self) -> DataFrame:
        """The raw lines of the delivered text extracts."""
        return self._open("claim_extract", schemas.CLAIM_EXTRACT)

    @cached_property
    def patient_activity(self) -> DataFrame:
        """The date ranges in which a data supplier observed each patient."""
        return self._open("patient_activity", schemas.PATIENT_ACTIVITY)

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension: drug codes and all their grouping columns."""
        return self._open("products", schemas.PRODUCTS, keep_others=True)

    @cached_property
    def pharmacies(self) -> DataFrame:
        """The pharmacy dimension, mapping each pharmacy to its channel."""
        return self._open("pharmacies", schemas.PHARMACIES)

    @cached_property
    def data_grades(self) -> DataFrame:
        """The data grade dimension, describing the completeness of each source grade."""
        return self._open("data_grades", schemas.DATA_GRADES)

    @cached_property
    def market_baskets(self) -> DataFrame:
        """The product lists for multiple studies."""
        return self._open("market_baskets", schemas.MARKET_BASKETS)

    @cached_property
    def qc_tracker(self) -> DataFrame:
        """The row counts logged by previous builds."""
        return self._open("qc_tracker", schemas.TRACKER)


# The input to a built-in query: a directory path or an `Inputs` instance.
Data = str | Inputs
