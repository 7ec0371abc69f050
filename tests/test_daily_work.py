"""Tests that the cost of a nightly run or micro-batch does not grow with history. All input data is synthetic."""

import json
from datetime import date, datetime, timedelta, timezone

from tests.comparing import assert_same_rows, read_csv_records, collect_rows
from tests.made_up_tables import add_file
from tickframe.operators import daily_replay
from tickframe.operators.orders import filter_polls_for_requests
from tickframe.plans import archive
from tickframe.sources.feed import prefilter_lines_for_days
from tickframe.sources.lake import Layer, archive_layer
from tickframe.sources.tables import stream_table
from tickframe.streaming.jobs import daily_merge_job

DAYS = [date(2021, 3, day) for day in (1, 2, 3, 4)]


def write_feed(folder):
    """Write a feed with ten deltas and one trade per day, and no snapshots.

    One delta arrives a day late, and a liquidation for the first day's trade arrives at the end of the feed.
    """
    messages = []
    for day_index, day in enumerate(DAYS):
        for step in range(10):
            level = {"price": 100 + day_index * 3 + step, "amount": step % 4}
            timestamp = (
                f"{DAYS[1] if (day_index, step) == (2, 1) else day}T10:00:0{step}Z"
            )
            messages.append(
                {
                    "type": "book_change",
                    "timestamp": timestamp,
                    "bids": [level],
                    "asks": [],
                }
            )
        messages.append(
            {
                "type": "trade",
                "timestamp": f"{day}T11:00:00Z",
                "id": day_index,
                "price": 1,
                "amount": 1,
                "side": "buy",
            }
        )
    messages.append({"type": "liquidation", "id": 0})
    feed_rows = [
        {
            "seq": seq,
            "exchange": "ftx",
            "symbol": "BTC-0326",
            "line": json.dumps(message),
        }
        for seq, message in enumerate(messages)
    ]
    listing = {"exchange": "ftx", "source": "live", "type": "future", "enabled": True}
    fetch_times = [datetime(2021, 3, day.day + 1, tzinfo=timezone.utc) for day in DAYS]
    symbols = ("BTC-0326", "ETH-PERP", "BTC-MOVE-0326")
    add_file(
        folder,
        "market_listings",
        [
            {**listing, "name": symbol, "fetched_at": ts}
            for symbol in symbols
            for ts in fetch_times
        ],
    )
    add_file(folder, "subaccounts", [])
    return add_file(folder, "feed_messages", feed_rows)


def test_nightly_runs_match_full_run_without_rescanning_history(
    spark, tmp_path, monkeypatch
):
    folder = write_feed(tmp_path)
    output_dir = tmp_path / "archive"
    decoded_counts = []
    original_decode = daily_replay.decode_feed
    monkeypatch.setattr(
        daily_replay,
        "decode_feed",
        lambda df: decoded_counts.append(df.count()) or original_decode(df),
    )
    report_df = archive.archive_nightly_run(spark, folder, str(output_dir), year=2021)
    assert decoded_counts == [11, 24, 22, 22]
    assert_same_rows(
        report_df.where("liquidations > 0").select("archive_date", "instrument"),
        [(DAYS[0], "BTCH21")],
    )

    other_partition_files = {
        file
        for file in output_dir.glob("*/exchange=*/**/*.parquet")
        if file.parent.name != "day=2"
    }
    archive.archive_day(spark, folder, DAYS[1], str(output_dir), ["BTCH21"], year=2021)
    assert all(file.exists() for file in other_partition_files)
    statuses = [
        sorted(
            row["status"]
            for row in read_csv_records(output_dir / f"reports/{DAYS[1]}/run={run}")
        )
        for run in (1, 2)
    ]
    assert statuses == [["archived", "empty", "skipped"], ["archived"]]
    for dataset, full_run in (
        ("book", archive.archive_books),
        ("trades", archive.archive_trades),
    ):
        expected_df = full_run(spark, folder, year=2021)
        assert_same_rows(
            archive_layer(f"{output_dir}/{dataset}")
            .read(spark)
            .select(expected_df.columns),
            collect_rows(expected_df),
        )


def test_archive_day_decodes_only_lines_for_target_day(spark, tmp_path, monkeypatch):
    decoded_counts = []
    original_decode = archive.decode_feed
    monkeypatch.setattr(
        archive,
        "decode_feed",
        lambda df: decoded_counts.append(df.count()) or original_decode(df),
    )
    report_df = archive.archive_day(
        spark, write_feed(tmp_path), DAYS[1], str(tmp_path / "archive"), year=2021
    )
    # Expect the day's 11 on-time messages, the late delta and the liquidation.
    assert decoded_counts == [13]
    assert_same_rows(
        report_df.where("status = 'archived'").select("book_rows", "trade_rows"),
        [(12, 1)],
    )


def test_prefilter_skips_adjacent_dates_only_for_unambiguous_utc_timestamps(spark):
    included_timestamps = [
        "2021-01-01T10:00:00Z",
        "2020-12-31T23:30:00-01:00",
        "2021-01-02T00:30:00.5+01:00",
        "2021-01-02T00:00:10+00:00:30",
        "2020-12-31 20:00:00 America/New_York",
        "2020-12-31T25:00:00Z",
    ]
    excluded_timestamps = [
        "2020-12-31T23:59:59.999999Z",
        "2021-01-02T00:00:00+00:00",
        "2021-01-03T00:30:00+01:00",
    ]
    rows = [
        (ts, json.dumps({"localTimestamp": excluded_timestamps[0], "timestamp": ts}))
        for ts in included_timestamps + excluded_timestamps
    ]
    filtered_df = prefilter_lines_for_days(
        spark.createDataFrame(rows, "time STRING, line STRING"), [date(2021, 1, 1)]
    )
    assert_same_rows(filtered_df.select("time"), list(zip(included_timestamps)))


def test_nightly_runs_quarantine_undated_malformed_lines_once(spark, tmp_path):
    # These synthetic lines are intentionally malformed.
    malformed_lines = [
        None,
        "",
        '"text"',
        '{"type": "trade", "timesta',
        '{"type": "book_change", "bids": [{"price": 1, "amount": 1}',
        '{"type": "trade", "id": 7}',
        '{"type": "trade", "timestamp": "2021-13-45T00:00:00Z"}',
        '{"type": "trade", "localTimestamp": "1999-01-01T00:00:00Z", "timesta',
    ]
    other_day_line = '{"type": "trade", "timestamp": "2021-06-01T00:00:00Z"}'
    lines = list(enumerate([*malformed_lines, other_day_line], 100))
    write_feed(tmp_path)
    rows = [
        {"seq": seq, "exchange": "ftx", "symbol": "BTC-0326", "line": line}
        for seq, line in lines
    ]
    folder = add_file(tmp_path, "feed_messages", rows)
    output_dir = tmp_path / "archive"
    for day in DAYS[:2]:
        archive.archive_day(spark, folder, day, str(output_dir), year=2021)
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/undecodable").select("seq", "line"),
            lines[:-1],
        )


def test_micro_batch_merges_only_affected_days(spark, tmp_path):
    merged_counts = []

    def aggregate_daily_volume(df):
        merged_counts.append(df.count())
        return (
            df.selectExpr("date_trunc('day', start) AS start", "volume")
            .groupBy("start")
            .sum()
            .toDF("start", "volume")
        )

    for day in (0, 1, 2, 3, 0):
        folder = add_file(
            tmp_path, "minute_bars", [{"time": day * 86_400_000, "volume": 1}] * 3
        )
        bars_df = stream_table(spark, folder, "minute_bars").selectExpr(
            "timestamp_millis(time) AS start", "volume"
        )
        result_df = daily_merge_job(
            bars_df,
            f"{tmp_path}/out",
            Layer(f"{tmp_path}/out/days", [], "start"),
            aggregate_daily_volume,
        ).drain()
    assert [count for count in merged_counts if count] == [3, 3, 3, 3, 6]
    assert_same_rows(
        result_df.selectExpr("day(start)", "volume"), [(1, 6), (2, 3), (3, 3), (4, 3)]
    )


def test_hedger_selects_only_polls_relevant_to_batch(spark):
    timestamps = [
        datetime(2020, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hour)
        for hour in range(20)
    ]
    rows = [
        (subaccount, ts, None if ts == timestamps[9] else [])
        for subaccount in "ab"
        for ts in timestamps
    ]
    polls_df = spark.createDataFrame(
        rows, "subaccount STRING, polled_at TIMESTAMP, positions ARRAY<INT>"
    )
    filtered_df = filter_polls_for_requests(
        spark.createDataFrame(zip(timestamps[10:12]), "requested_at TIMESTAMP"),
        polls_df,
    )
    assert_same_rows(
        filtered_df.selectExpr("subaccount", "hour(polled_at)"),
        [(subaccount, hour) for subaccount in "ab" for hour in (8, 10, 11)],
    )
