"""Tests for the side outputs that jobs write and publish in addition to their returned rows."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.brute_force import accounts, feed, fix, venues
from tests.brute_force.common import group_by, to_instrument_name
from tests.comparing import assert_same_rows, read_csv_records, collect_rows
from tickframe.plans import archive, desk, fix_journal, live, order_logs, strategies
from tickframe.streaming.outputs import AppendLog, VersionedTable


def test_position_view_publishes_one_sorted_message_per_poll(spark, awkward, tmp_path):
    desk.position_view(spark, awkward.folder, str(tmp_path))
    published = {
        time: json.loads(text)
        for time, _, text in collect_rows(spark.read.parquet(f"{tmp_path}/messages"))
    }
    polls = group_by(accounts.position_view(awkward), lambda row: row[0])
    assert published.keys() == polls.keys()
    for time, body in published.items():
        assert body["date"] == time.strftime("%d/%m/%Y %H:%M:%S UTC")
        assert [(row["symbol"], row["subaccount"]) for row in body["data"]] == sorted(
            (r[2], r[1]) for r in polls[time]
        )


def test_maker_stats_publishes_monthly_shares_per_instrument(spark, awkward, tmp_path):
    desk.maker_stats(spark, awkward.folder, str(tmp_path))
    named_rows = (
        (row, to_instrument_name(row[1])) for row in accounts.maker_stats(awkward)
    )
    expected = [
        (row[0], f"stream:ftx:mmstats:{name}", f"{row[7]},{row[6]}")
        for row, name in named_rows
        if name
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/instrument_messages"), expected)


def test_ranking_report_is_sorted_by_rank_and_never_overwritten(
    spark, sample, tmp_path
):
    desk.market_volume_ranking(spark, sample.folder, str(tmp_path))
    records = read_csv_records(tmp_path / "ranking")
    assert list(records[0]) == ["Book", "Award", "Volume", "Size"]
    assert [record["Book"] for record in records] == [
        row[0] for row in accounts.market_volume_ranking(sample)
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        desk.market_volume_ranking(spark, sample.folder, str(tmp_path))


def test_strategy_results_are_sorted_by_net_profit_descending(spark, awkward, tmp_path):
    strategies.strategy_performance(
        spark, awkward.folder, str(tmp_path), rules=["candle_long", "mama"]
    )
    profit_percents = [
        float(record["net_profit_percent"])
        for record in read_csv_records(tmp_path / "results")
    ]
    assert len(profit_percents) == 8
    assert profit_percents == sorted(profit_percents, reverse=True)


def test_trade_log_is_partitioned_by_rule(spark, awkward, tmp_path):
    log_df = strategies.round_trip_log(spark, awkward.folder, str(tmp_path))
    for rule, count in collect_rows(log_df.groupBy("rule").count()):
        assert len(read_csv_records(tmp_path / "trades" / f"rule={rule}")) == count


def test_backfill_calendar_uses_custom_market_list(spark, awkward, tmp_path):
    (tmp_path / "markets.csv").write_text(
        "market,instrument,type,enabled,expiry\nNEW-0327,NEWH20,future,true,2020-03-27\n"
    )
    period = date(2020, 3, 27), date(2020, 3, 28)
    archive.archive_backfill_calendar(
        spark, awkward.folder, str(tmp_path), *period, f"{tmp_path}/markets.csv"
    )
    days = [list(record.values()) for record in read_csv_records(tmp_path / "calendar")]
    assert days == [["2020-03-27", "1", "NEWH20"], ["2020-03-28", "0", ""]]


def test_invalid_feed_lines_are_quarantined_unchanged(spark, awkward, tmp_path):
    archive.feed_decode(spark, awkward.folder, str(tmp_path))
    expected = [
        (m.seq, m.exchange, m.symbol, m.line)
        for m in feed.decode_messages(awkward, "invalid")
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), expected)


def test_messages_and_tails_reconstruct_journal(spark, awkward, tmp_path):
    fix_journal.fix_message_table(spark, awkward.folder, str(tmp_path))
    tails = dict(
        collect_rows(spark.read.parquet(f"{tmp_path}/tails").select("seq", "tail"))
    )
    for row in awkward.fix_log:
        complete_messages = "".join(
            field + fix.SOH for message in fix.cut(row)[0] for field in message
        )
        assert complete_messages + tails.get(row.seq, "") == (row.msg or "")


def test_reject_report_preserves_raw_lines(spark, awkward, tmp_path):
    rejects_df = order_logs.order_log_rejects(spark, awkward.folder, str(tmp_path))
    reported_lines = sorted(
        record["line"] for record in read_csv_records(tmp_path / "rejects")
    )
    assert reported_lines == sorted(
        line for (line,) in collect_rows(rejects_df.select("line"))
    )


@pytest.mark.parametrize(
    ("name", "channel"),
    [("wallet_view", "wallets"), ("account_summary", "accountinfo")],
)
def test_report_rows_are_published_as_one_message_per_poll(
    spark, awkward, tmp_path, name, channel
):
    report_df = getattr(desk, name)(spark, awkward.folder, str(tmp_path))
    messages = collect_rows(spark.read.parquet(f"{tmp_path}/messages"))
    assert len({time for time, _, _ in messages}) == len(messages)
    assert {message_channel for _, message_channel, _ in messages} == {
        f"public:ftx:{channel}"
    }
    published = (
        {**row, "polled_at": time}
        for time, _, payload in messages
        for row in json.loads(payload)["data"]
    )
    assert_same_rows(
        report_df, [tuple(map(row.get, report_df.columns)) for row in published]
    )


def test_spot_fills_are_published_and_errors_quarantined(spark, awkward, tmp_path):
    fills_df = desk.spot_fills(spark, awkward.folder, str(tmp_path)).select(
        "subaccount", "price", "size"
    )
    published = (
        json.loads(row.payload)["data"]
        for row in spark.read.parquet(f"{tmp_path}/messages").collect()
    )
    assert_same_rows(
        fills_df, [tuple(map(data.get, fills_df.columns)) for data in published]
    )
    payloads = {row.seq: row.payload for row in awkward.venue_messages}
    errors = spark.read.parquet(f"{tmp_path}/errors").collect()
    assert errors
    assert all(json.loads(payloads[row.seq])["error"] is not None for row in errors)


def test_markets_without_instrument_name_are_reported(spark, sample, tmp_path):
    master_df = live.stream_instrument_master(
        spark, sample.folder, f"{tmp_path}/master"
    )
    unnamed_markets = collect_rows(master_df.where("instrument = ''").select("market"))
    assert unnamed_markets
    assert_same_rows(
        VersionedTable(spark, f"{tmp_path}/master/unnamed").read().select("market"),
        unnamed_markets,
    )
    names_df = archive.instrument_names_by_year(spark, sample.folder, str(tmp_path))
    reported_markets = [
        (record["market"],)
        for record in read_csv_records(tmp_path / "unnamed" / "current_year=2021")
    ]
    assert_same_rows(
        names_df.where("instrument = '' AND current_year = 2021").select("market"),
        reported_markets,
    )


def test_each_five_minute_bin_is_emitted_once(spark, awkward, tmp_path):
    candles_df = live.stream_candle_triples(spark, awkward.folder, str(tmp_path))
    bins_df = AppendLog(spark, f"{tmp_path}/bins").read()
    assert bins_df.count() == bins_df.select("symbol", "end_time").distinct().count()
    closing_bins_df = bins_df.where("bin_no % 3 = 0").selectExpr(
        "symbol", "bin_no DIV 3", "end_time", "close"
    )
    assert_same_rows(
        candles_df.select("symbol", "candle_no", "end_time", "close"),
        collect_rows(closing_bins_df),
    )


def test_stores_latest_spot_position_per_subaccount(spark, awkward, tmp_path):
    live.stream_spot_positions(spark, awkward.folder, str(tmp_path))
    current_df = (
        VersionedTable(spark, f"{tmp_path}/current")
        .read()
        .where("position IS NOT NULL")
        .select("position.*")
    )
    assert_same_rows(
        current_df,
        {row[1]: row for row in sorted(venues.stream_spot_positions(awkward))}.values(),
    )


def test_latency_backfill_supports_reruns_into_same_directory(spark, awkward, tmp_path):
    for run in (1, 2):
        summary = collect_rows(
            order_logs.order_latency_backfill(spark, awkward.folder, str(tmp_path))
        )
        assert len(read_csv_records(tmp_path / "summary" / f"run={run}")) == len(
            summary
        )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/latencies"), summary)
