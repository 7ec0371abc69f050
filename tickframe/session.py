"""Spark session configuration and shared scratch storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickframe.locations import Location

# Defaults, applied only where the session has no explicit value.
_TUNING_CONFIG = {
    # The JVM does not JIT-compile larger methods, which makes stages over 80-column books three times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Window partitions above this row count move to a spillable buffer, which is expensive to initialize.
    "spark.sql.windowExec.buffer.in.memory.threshold": "65536",
    # Split skewed join partitions even if this requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep small shuffles parallel, since little data can still mean many daily partitions to write.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Unlike the default type, this one has the statistics that time filters need for row group pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming deduplication state must not be limited by the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_LOW_DISK_USAGE_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_application_folders: dict[tuple[str, str], str] = {}
_scoped_tables: ContextVar[list[Location] | None] = ContextVar(
    "scoped_tables", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session without the web UI; under spark-submit, leave ``master`` unset."""
    builder = SparkSession.builder.appName("tickframe").config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Set the session time zone to UTC, which all venues use, and apply tuning defaults. All readers call this."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, value in _TUNING_CONFIG.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce disk usage with stronger compression and shuffle file cleanup after each query.

    Shuffle files otherwise remain until driver garbage collection, accumulating across a job's passes.
    """
    previous_config = {
        name: spark.conf.get(name, None) for name in _LOW_DISK_USAGE_CONFIG
    }
    try:
        for name, value in _LOW_DISK_USAGE_CONFIG.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_config.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path that is accessible to all executors until the application ends."""
    shared_folder = _get_shared_folder(spark)
    app_key = (spark.sparkContext.applicationId, shared_folder)
    if app_key not in _application_folders:
        folder = f"{shared_folder.rstrip('/')}/tickframe-{uuid.uuid4().hex}"
        Location(spark, folder).create_temporary()
        _application_folders[app_key] = folder
    return f"{_application_folders[app_key]}/{name}-{uuid.uuid4().hex[:12]}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch folder."""
    return output or new_scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in shared scratch storage and read it back.

    This truncates the lineage and is resilient to executor loss. Downstream steps benefit from column
    pruning, and the optimizer can use the actual table size to choose a join strategy.
    """
    return _store(rows, _scoped_tables.get())


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the tables written by ``materialize`` in this context and delete them on exit.

    Yields a variant of ``materialize`` that registers tables in the parent scope, for results that outlive this one.
    """
    tables: list[Location] = []
    materialize_in_parent = partial(_store, scope=_scoped_tables.get())
    token = _scoped_tables.set(tables)
    try:
        yield materialize_in_parent
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.delete()


def _store(rows: DataFrame, scope: list[Location] | None) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "table")
    if scope is not None:
        scope.append(Location(spark, path))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickframe-"))
    return sc.getCheckpointDir()
