"""Streaming job builders for append, foreachBatch, full-table merge and daily partition merge."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickframe.frames import aggregate, derive, project, build_sort_key
from tickframe.session import materialize, scratch_scope
from tickframe.sources.lake import Layer
from tickframe.streaming.outputs import VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that resumes from its checkpoint, paired with a function that reads its output."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str = "10 seconds") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def drain(self) -> DataFrame:
        """Process all available input, stop the query, and return the current result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def showing(self, transform: Callable[[DataFrame], DataFrame]) -> StreamJob:
        """Return a copy of this job with ``transform`` applied to its result."""
        return StreamJob(self.writer, lambda: transform(self.result()))


def build_message_writer(messages: DataFrame) -> DataStreamWriter:
    """Build a writer that maps ``channel`` and ``payload`` to the ``key`` and ``value`` message-bus sinks expect."""
    return project(messages, key="channel", value="payload").writeStream


def append_job(
    stream_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Build a job that appends the stream to the ``messages`` table under ``folder``."""
    path = f"{folder}/messages"
    writer = (
        _checkpointed_writer(stream_df, folder)
        .format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        writer,
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
    )


def batch_job(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = materialize,
    ordered_by: Sequence[str] = (),
) -> StreamJob:
    """Build a job that calls ``process_batch``, which must be idempotent, with each micro-batch and its id.

    ``prepare`` is applied to each batch first. The default materializes the batch so that repeated reads
    decode it only once. If the result depends on ``seq`` order within a key, pass the key columns as
    ``ordered_by``: the job then fails on an out-of-order row instead of producing incorrect results.
    """
    high_water_marks = VersionedTable(stream_df.sparkSession, f"{folder}/reached")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            prepared_df = prepare(batch)
            if ordered_by:
                high_water_marks.commit(
                    _advance_high_water_marks(
                        high_water_marks.followed_by(prepared_df, batch_id), ordered_by
                    ),
                    batch_id,
                )
            process_batch(prepared_df, batch_id)

    return StreamJob(
        _checkpointed_writer(stream_df, folder)
        .outputMode(output_mode)
        .foreachBatch(run_batch),
        read_result,
    )


def as_it_comes(batch: DataFrame) -> DataFrame:
    """Return the batch unchanged. Use as ``prepare`` for stateless streams whose batches are read only once."""
    return batch


def merge_job(
    stream_df: DataFrame,
    folder: str,
    merge: Callable[[DataFrame], DataFrame],
    prepare: Callable[[DataFrame], DataFrame] = as_it_comes,
    ordered_by: Sequence[str] = (),
) -> StreamJob:
    """Maintain the ``current`` table under ``folder``; ``merge`` reduces existing and new rows to the next version."""
    table = VersionedTable(stream_df.sparkSession, f"{folder}/current")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.commit(merge(table.followed_by(batch, batch_id).drop("is_new")), batch_id)

    return batch_job(
        stream_df,
        folder,
        process_batch,
        table.read,
        prepare=prepare,
        ordered_by=ordered_by,
    )


def daily_merge_job(
    stream_df: DataFrame,
    folder: str,
    table: Layer,
    merge: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Maintain a ``table`` partitioned by day; ``merge`` recomputes the affected days from all their input rows.

    Batches are written to a ``log`` partitioned by day, and only the days present in a batch are reread and
    overwritten. Batch cost therefore does not grow with history, and late rows always update their day.
    """
    spark = stream_df.sparkSession
    log_path = f"{folder}/log"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        log_df = derive(
            batch,
            log_day=f"ifnull(string(to_date({table.time})), 'none')",
            batch_id=str(batch_id),
        )
        writer = log_df.hint("rebalance", "log_day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(log_path, mode="overwrite", partitionBy=["log_day", "batch_id"])
        affected_paths = [
            f"{log_path}/log_day={day}"
            for day in log_df.selectExpr("collect_set(log_day)").first()[0]
        ]
        table.replace_days(
            merge(
                spark.read.schema(stream_df.schema).parquet(
                    *affected_paths, recursiveFileLookup=True
                )
            )
        )

    def read_result() -> DataFrame:
        schema = merge(spark.createDataFrame([], stream_df.schema)).schema
        return table.read(spark, schema).select(
            *(col(field.name).cast(field.dataType) for field in schema)
        )

    return batch_job(stream_df, folder, process_batch, read_result)


def deduplicate_keep_first(
    stream_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate a stream on ``keys``, emitting the first row by ``order`` once. Requires update output mode.

    Unlike ``dropDuplicates``, this also respects ``order`` within a batch. If an earlier row arrives in a
    later batch, it is emitted too, and is then detected as out of order downstream.
    """
    timestamped_df = derive(stream_df, batch_time="current_timestamp()")
    sort_key = build_sort_key(order)
    first_rows = aggregate(
        timestamped_df,
        keys,
        **{
            name: f"min_by({name}, {sort_key})"
            for name in stream_df.columns
            if name not in keys
        },
        is_from_this_batch=f"min(struct({', '.join(order)}, batch_time)).batch_time = max(batch_time)",
    )
    return first_rows.where("is_from_this_batch").drop("is_from_this_batch")


def _advance_high_water_marks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum ``seq`` per key, failing the query if a new row is below the stored high-water mark."""
    is_late = "min(seq) FILTER (WHERE is_new) < max(seq) FILTER (WHERE NOT is_new)"
    error_message = (
        f"concat('rows arrived out of order for ', to_json(struct({', '.join(keys)})))"
    )
    return aggregate(
        df, keys, seq=f"IF({is_late}, raise_error({error_message}), max(seq))"
    )


def _checkpointed_writer(stream_df: DataFrame, folder: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
