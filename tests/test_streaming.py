"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.brute_force import venues
from tests.brute_force.common import group_by
from tests.comparing import assert_matches_brute_force, assert_same_rows, collect_rows
from tickframe.cli import find_jobs
from tickframe.plans import live
from tickframe.session import materialize
from tickframe.sources.tables import stream_table
from tickframe.streaming import channels
from tickframe.streaming.jobs import append_job, batch_job, build_message_writer
from tickframe.streaming.outputs import AppendLog, VersionedTable

ARRIVAL_ORDER_COLUMNS = {
    "venue_messages": "seq",
    "feed_messages": "seq",
    "minute_bars": "seq",
    "account_polls": "polled_at",
    "hedge_requests": "requested_at",
    "market_listings": "fetched_at",
}
STREAMING_JOBS = [name for name in find_jobs() if name.startswith("stream_")]


def write_incremental_batches(tables, folder: Path, shares=(0.1, 0.56, 1.0)):
    """Write the tables in batches, yielding the folder after each. Rows within a batch are sorted newest first."""
    folder.mkdir()
    shutil.copy(f"{tables.folder}/subaccounts.parquet", folder)
    for index, (start, end) in enumerate(zip((0, *shares), shares)):
        for name, order_col in ARRIVAL_ORDER_COLUMNS.items():
            table = pq.read_table(f"{tables.folder}/{name}.parquet").sort_by(order_col)
            batch = table[int(start * len(table)) : int(end * len(table))]
            (folder / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                batch.sort_by([(order_col, "descending")]),
                folder / f"{name}.parquet" / f"{index}.parquet",
            )
        yield str(folder)


def delete_last_commit(output_dir: Path):
    """Delete the latest checkpoint commit to simulate a crash after the outputs were written."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_JOBS if name != "stream_hedge_decisions"]
)
def test_recovers_from_restarts_and_batch_replay(spark, awkward, tmp_path, name):
    output_dir = tmp_path / "output"
    for index, folder in enumerate(
        write_incremental_batches(awkward, tmp_path / "input")
    ):
        if index == 2:
            delete_last_commit(output_dir)
        result = getattr(live, name)(spark, folder, str(output_dir))
    assert_matches_brute_force(name, result, awkward)


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_JOBS if name.endswith("_alerts")]
)
def test_alerts_handle_first_batch_with_no_finalized_checks(
    spark, awkward, tmp_path, name
):
    for folder in write_incremental_batches(
        awkward, tmp_path / "input", shares=(0, 1.0)
    ):
        result = getattr(live, name)(spark, folder, str(tmp_path / "output"))
    assert_matches_brute_force(name, result, awkward)


def test_redelivered_hedge_requests_are_deduplicated(spark, awkward, tmp_path):
    for name in ("market_listings", "account_polls"):
        shutil.copy(f"{awkward.folder}/{name}.parquet", tmp_path)
    requests = pq.read_table(f"{awkward.folder}/hedge_requests.parquet")
    output_dir = tmp_path / "output"
    (tmp_path / "hedge_requests.parquet").mkdir()
    for index, batch in enumerate((requests[:120], requests[80:])):
        pq.write_table(batch, tmp_path / "hedge_requests.parquet" / f"{index}.parquet")
        result = live.stream_hedge_decisions(spark, str(tmp_path), str(output_dir))
        delete_last_commit(output_dir)
    assert_matches_brute_force("stream_hedge_decisions", result, awkward)


def test_skewed_market_is_split_within_each_micro_batch(
    spark, awkward, blocks_of, tmp_path
):
    with blocks_of(25):
        for folder in write_incremental_batches(
            awkward, tmp_path / "input", shares=(0.5, 1.0)
        ):
            result = live.stream_live_book(spark, folder, str(tmp_path / "output"))
    assert_matches_brute_force("stream_live_book", result, awkward)


def test_trade_tape_retains_latest_40_trades_per_channel(spark, sample, tmp_path):
    live.stream_trade_tape(spark, sample.folder, str(tmp_path))
    tapes = group_by(venues.stream_trade_tape(sample), lambda row: row[0]).values()
    assert max(map(len, tapes)) > 40
    latest_df = (
        VersionedTable(spark, f"{tmp_path}/newest")
        .read()
        .select("channel", "message_id")
    )
    assert_same_rows(latest_df, [row[:2] for tape in tapes for row in tape[-40:]])


def test_routes_messages_by_channel_and_quarantines_invalid_messages(
    spark, awkward, tmp_path
):
    live.stream_message_routing(spark, awkward.folder, str(tmp_path))
    routes = set(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/messages").select("route", "outcome")
        )
    )
    assert {
        ("fills", "routed"),
        ("ticker", "routed"),
        ("skipped", "subscribed"),
    } <= routes
    reasons = {outcome for route, outcome in routes if route == "quarantine"}
    assert reasons == {"malformed", "error", "no_data", "unknown_channel"}


def test_order_updates_are_written_to_key_value_sink_as_envelopes(
    spark, awkward, tmp_path
):
    writer = build_message_writer(
        channels.build_order_messages(
            stream_table(spark, awkward.folder, "venue_messages")
        )
    )
    options = {"checkpointLocation": f"{tmp_path}/checkpoint"}
    writer.trigger(availableNow=True).start(
        f"{tmp_path}/bus", "json", **options
    ).awaitTermination()
    messages = spark.read.json(f"{tmp_path}/bus").collect()
    assert {message.key for message in messages} == {"stream:ftx:orders"}
    published = sorted(
        (body["date"], body["data"]["order_id"])
        for body in (json.loads(m.value) for m in messages)
    )
    assert published == sorted(
        (row[-1], row[2]) for row in venues.stream_order_updates(awkward)
    )


def test_running_job_processes_new_files(spark, awkward, tmp_path):
    batches = write_incremental_batches(awkward, tmp_path / "input")
    job = append_job(
        stream_table(spark, next(batches), "venue_messages"), f"{tmp_path}/output"
    )
    query = job.start("3 seconds")
    try:
        query.processAllAvailable()
        initial_count = job.result().count()
        list(batches)
        query.processAllAvailable()
    finally:
        query.stop()
    assert 0 < initial_count < job.result().count() == len(awkward.venue_messages)


def test_scratch_tables_are_cleaned_up_after_batch(spark, awkward, tmp_path):
    files = []

    def process_batch(batch_df, _):
        files.extend(batch_df.inputFiles() + materialize(batch_df).inputFiles())

    batch_job(
        stream_table(spark, awkward.folder, "minute_bars"),
        str(tmp_path),
        process_batch,
        lambda: None,
    ).drain()
    assert files
    assert not any(Path(file.removeprefix("file://")).exists() for file in files)


def test_append_log_is_idempotent_and_ignores_uncommitted_writes(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        log.read()
    log.commit(spark.range(2), 0)
    log.commit(spark.range(50), 0)
    spark.range(70).write.parquet(f"{tmp_path}/_draft-of-a-lost-task")
    log.commit(spark.range(2, 3), 1)
    assert sorted(collect_rows(log.read())) == [(0,), (1,), (2,)]


def test_versioned_table_prunes_only_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).commit(spark.range(1), 0)
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in range(1, 8):
        table.commit(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert collect_rows(table.read()) == [(7,)]
    assert collect_rows(table.before(7)) == [(6,)]
    assert sorted(path.name[-1] for path in tmp_path.glob("batch_id=*")) == list(
        "034567"
    )
