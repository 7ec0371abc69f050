"""The Parquet data lake: the raw archive and its derived layers, all partitioned by day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tickframe.frames import derive
from tickframe.functions.times import date_partition_columns
from tickframe.locations import Location
from tickframe.session import configure
from tickframe.sources.day_folders import PartitionFilter, DailyPartitions
from tickframe.sources.tables import localize_time_to_utc

DATE_PARTITION_COLUMNS = ("year", "month", "day")
PARTITION_DATE = "make_date(year, month, day)"


@dataclass(frozen=True)
class Layer:
    """A table with Hive-style partitioning, first by ``keys`` and then by the UTC date of ``time``.

    With ``files_in_order``, rows are range-partitioned so that the files within a day are also ordered by time.
    This requires a sampling pass, which is cheap after an aggregation but would repeat a raw scan.
    """

    path: str
    keys: Sequence[str]
    time: str = "timestamp"
    files_in_order: bool = False

    @property
    def partitions(self) -> list[str]:
        return [*self.keys, *DATE_PARTITION_COLUMNS]

    def folders(self, spark: SparkSession) -> DailyPartitions:
        return DailyPartitions(spark, self.path, self.keys)

    def write(self, df: DataFrame, skip_shuffle: bool = False) -> DataFrame:
        """Write ``df`` with ``replace_days`` and read back the entire layer."""
        self.replace_days(df, skip_shuffle)
        return self.read(df.sparkSession, df.schema)

    def replace_days(self, df: DataFrame, skip_shuffle: bool = False) -> None:
        """Overwrite only the daily partitions present in ``df``.

        A small partition is written as one file and a large one is split across tasks. Each file is sorted by time.
        Set ``skip_shuffle`` if the rows are already evenly distributed by market.
        """
        spark = df.sparkSession
        sort_columns = [*self.partitions, self.time]
        dated_df = derive(df, **date_partition_columns(self.time))
        if skip_shuffle:
            partitioned_df = dated_df
        elif self.files_in_order:
            partitioned_df = dated_df.repartitionByRange(*sort_columns)
        else:
            partitioned_df = dated_df.hint("rebalance", *self.partitions)
        writer = partitioned_df.sortWithinPartitions(*sort_columns).write.partitionBy(
            *self.partitions
        )
        # Dynamic overwrite commits partitions one at a time, so skip that overhead for a new layer.
        if Location(spark, self.path).exists():
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
        writer.parquet(self.path)

    def read(
        self,
        spark: SparkSession,
        schema: StructType | None = None,
        only: PartitionFilter | None = None,
    ) -> DataFrame:
        """Read the layer with its partition columns, which support partition pruning.

        ``only`` also skips file listing for excluded partitions. If omitted, ``schema`` is inferred from one partition.
        """
        configure(spark)
        paths = self.folders(spark).chosen(only) if only else [self.path]
        if schema is None:
            schema = spark.read.parquet(
                paths[0] if only and paths else self.folders(spark).any_day()
            ).schema
        read_schema = self._with_partitions(schema)
        if not paths:
            return spark.createDataFrame([], read_schema)
        return (
            spark.read.schema(read_schema).option("basePath", self.path).parquet(*paths)
        )

    def _with_partitions(self, schema: StructType) -> StructType:
        """Add explicitly typed partition columns so that all-digit symbols are not inferred as numbers."""
        fields = [field for field in schema if field.name not in self.partitions]
        fields += [
            StructField(
                name, IntegerType() if name in DATE_PARTITION_COLUMNS else StringType()
            )
            for name in self.partitions
        ]
        return StructType(fields)


def raw_layer(path: str) -> Layer:
    """Return the layer of archived books or trades, partitioned by market and day."""
    return Layer(path, ("exchange", "symbol"), "time")


def archive_layer(path: str) -> Layer:
    """Return the daily archiver's layer of books or trades, partitioned by instrument and day."""
    return Layer(path, ("exchange", "instrument"), "time")


def intermediate_layer(lake_path: str) -> Layer:
    """Return the layer of book snapshots enriched with spread, mid price and imbalances."""
    return Layer(f"{lake_path}/intermediate/book", ("exchange", "symbol"))


def feature_layer(lake_path: str, feature_type: str) -> Layer:
    """Return the layer of time-bucketed ``book`` or ``trades`` features."""
    return Layer(
        f"{lake_path}/feature/{feature_type}",
        ("exchange", "symbol", "bucket_size"),
        files_in_order=True,
    )


def read_raw(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    only: PartitionFilter | None = None,
) -> DataFrame:
    """Read archived books or trades, with ``year``, ``month`` and ``day`` columns for partition pruning.

    The directory levels are exchange, symbol or instrument, year, month and day. Month and day are not zero-padded.
    Directories are named ``column=value`` or by value alone, in which case the files contain exchange and symbol.
    ``only`` filters the partitions and always receives the second level as ``symbol``.
    """
    configure(spark)
    read_schema = StructType.fromDDL(schema) if schema else None
    exchange_dirs = [
        name
        for name in Location(spark, path).children()
        if name.startswith("exchange=")
    ]
    if exchange_dirs:
        market_dirs = Location(spark, f"{path}/{exchange_dirs[0]}").children()
        by_instrument = any(name.startswith("instrument=") for name in market_dirs)
        partition_filter = only and (
            lambda keys_df: only(keys_df.withColumnRenamed("instrument", "symbol"))
        )
        return localize_time_to_utc(
            (archive_layer if by_instrument else raw_layer)(path).read(
                spark, read_schema, partition_filter
            )
        )
    paths = raw_layer(path).folders(spark).chosen(only) if only else [path]
    reader = spark.read.schema(read_schema) if read_schema else spark.read
    raw_df = reader.parquet(
        *paths or [raw_layer(path).folders(spark).any_day()], recursiveFileLookup=True
    )
    path_parts_expr = "split(_metadata.file_path, '/')"
    date_exprs = {
        name: f"try_cast(element_at({path_parts_expr}, {index}) AS INT)"
        for index, name in enumerate(DATE_PARTITION_COLUMNS, -4)
    }
    dated_df = localize_time_to_utc(derive(raw_df, **date_exprs))
    return dated_df if paths else dated_df.limit(0)
