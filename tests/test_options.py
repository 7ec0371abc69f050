"""Tests for optional parameters that change a job's output."""

from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import accounts, bars, venues
from tests.comparing import assert_same_rows, collect_rows
from tickframe.operators import alerts, features, latency, orders
from tickframe.plans import archive, live
from tickframe.plans.bars import bar_gap_fill
from tickframe.sources.market_files import read_listing_times, read_market_list
from tickframe.sources.tables import SCHEMAS, read_table, stream_table
from tickframe.streaming import monitors

NOON = datetime(2020, 3, 1, 12, tzinfo=timezone.utc)


def test_legacy_trade_features_count_sells_as_liquidations(spark):
    sides = [("buy", True), ("sell", False), ("sell", False)]
    rows = [
        (seq, NOON, "ftx", "X-PERP", seq, 10.0, 1.0, *side)
        for seq, side in enumerate(sides)
    ]
    trades_df = spark.createDataFrame(rows, SCHEMAS["market_trades"])
    for legacy, expected in ((False, (1 / 3, 1)), (True, (2 / 3, 3))):
        features_df = features.trade_features(trades_df, widths=[60], legacy=legacy)
        assert_same_rows(
            features_df.select("liquidation_mean", "liquidation_count"), [expected]
        )


def test_legacy_latencies_keep_only_subsecond_component(spark):
    rows = [
        ("om.log", 7, 1, NOON, "new"),
        ("om.log", 7, 2, NOON + timedelta(seconds=1.25), "confirm_new"),
    ]
    log_df = spark.createDataFrame(
        rows,
        "source_file STRING, orderid INT, line_no INT, ts TIMESTAMP, action STRING",
    )
    assert collect_rows(
        latency.compute_transition_latencies(log_df).select("latency_us")
    ) == [(1_250_000,)]
    assert collect_rows(
        latency.compute_transition_latencies(log_df, legacy=True).select("latency_us")
    ) == [(250_000,)]


def test_gap_fill_can_forward_fill_volume(spark, awkward):
    expected, volume = [], None
    for symbol, start, *_, bar_volume, is_filled, _ in bars.bar_gap_fill(awkward):
        volume = volume if is_filled else bar_volume
        expected.append((symbol, start, volume))
    filled_df = bar_gap_fill(spark, awkward.folder, repeat_volume=True)
    assert_same_rows(filled_df.select("symbol", "start", "volume"), expected)


def test_select_markets_applies_all_filters(spark, sample):
    day = date(2020, 3, 27)
    markets = list(accounts.select_markets(sample))
    selected_df = archive.select_markets(
        spark, sample.folder, types=["future"], coins=["ETH", "BTC"], active_on=day
    )
    active = [row for row in markets if row[5] or (row[6] and row[6] >= day)]
    assert_same_rows(
        selected_df,
        [row for row in active if row[3] in ("ETH", "BTC") and row[4] == "future"],
    )
    expiring = [row for row in markets if row[6] == day]
    assert expiring
    assert_same_rows(
        archive.select_markets(spark, sample.folder, expiring_on=day), expiring
    )


def test_market_files_support_qualified_enum_names_and_ascii_tables(
    spark, awkward, tmp_path
):
    markets_path = tmp_path / "markets.csv"
    listings_path = tmp_path / "listed.txt"
    markets_path.write_text(
        "market,instrument,type,enabled,expiry\nNEW-PERP,NEWUSDP,MarketType.perpetual,True,\n"
    )
    listings_path.write_text(
        " ticker   | listed_at\n----+----\n NEW-PERP | 2020-03-02 08:37:00.25 \nOLD,2019-01-01 00:00:00\n"
    )
    assert collect_rows(read_market_list(spark, str(markets_path))) == [
        ("NEW-PERP", "NEWUSDP", "perpetual", True, None)
    ]
    assert sorted(
        collect_rows(read_listing_times(spark, str(listings_path)).select("market"))
    ) == [("NEW-PERP",), ("OLD",)]
    period = date(2020, 3, 1), date(2020, 3, 2)
    calendar_df = archive.archive_backfill_calendar(
        spark,
        awkward.folder,
        str(tmp_path),
        *period,
        str(markets_path),
        str(listings_path),
    )
    assert_same_rows(calendar_df, [(period[0], 0, ""), (period[1], 1, "NEWUSDP")])


def test_hedge_cap_applies_to_short_positions_only_when_absolute(spark):
    sizes = {"at_cap": 5000.0, "long": 5001.0, "short": -9000.0}
    positions_type = "ARRAY<STRUCT<market STRING, net_size DOUBLE, avg_px DOUBLE>>"
    holdings_df = spark.createDataFrame(
        [(name, NOON, [("X-PERP", size, 1.0)]) for name, size in sizes.items()],
        f"subaccount STRING, polled_at TIMESTAMP, held {positions_type}",
    )
    requests_df = spark.createDataFrame(
        [(n, NOON, "XUSDP", "buy", "1", n) for n in sizes], SCHEMAS["hedge_requests"]
    )
    markets_df = spark.createDataFrame(
        [("XUSDP", "X-PERP")], "symbol STRING, market STRING"
    )
    for absolute, short_decision in ((False, "hedge"), (True, "over_cap")):
        decisions_df = orders.compute_hedge_decisions(
            requests_df, markets_df, holdings_df, absolute=absolute
        )
        expected = [
            ("at_cap", "hedge"),
            ("long", "over_cap"),
            ("short", short_decision),
        ]
        assert_same_rows(decisions_df.select("request_id", "decision"), expected)


def test_hedge_job_with_watermark_drops_duplicate_and_stale_requests(
    spark, awkward, tmp_path
):
    source_dir = tmp_path / "hedge_requests.parquet"
    source_dir.mkdir()
    schema = pq.read_schema(f"{awkward.folder}/hedge_requests.parquet")
    listings_df, polls_df = (
        read_table(spark, awkward.folder, name)
        for name in ("market_listings", "account_polls")
    )
    for batch_no, offsets in enumerate(
        ({"first": 0}, {"first": 0, "second": 1}, {"stale": -30, "late": -3})
    ):
        rows = [
            {"request_id": name, "requested_at": NOON + timedelta(hours=hours)}
            for name, hours in offsets.items()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), source_dir / f"{batch_no}.parquet"
        )
        requests_df = stream_table(spark, str(tmp_path), "hedge_requests")
        job = monitors.hedge_job(
            requests_df,
            lambda: listings_df,
            lambda: polls_df,
            f"{tmp_path}/output",
            watermark="1 day",
        )
        decisions_df = job.drain()
    assert_same_rows(
        decisions_df.select("request_id"), [("first",), ("second",), ("late",)]
    )


def test_recent_close_does_not_suppress_alert_without_grace_period(spark, sample):
    alerts_df = live.stream_order_silence_alerts(spark, sample.folder, grace=0)
    assert not alerts_df.where(f"seconds_late < {alerts.SILENCE_SECONDS}").isEmpty()
    overdue_df = alerts_df.where(
        f"seconds_late IS NULL OR seconds_late >= {alerts.SILENCE_SECONDS}"
    )
    assert_same_rows(overdue_df, list(venues.stream_order_silence_alerts(sample)))


def test_trend_alerts_can_detect_falling_trend(spark):
    shares = [0.3, 0.3, 0.2, 0.1]
    rows = [
        ("X-PERP", NOON.date(), NOON - timedelta(minutes=9 - n), share, share)
        for n, share in enumerate(shares)
    ]
    schema = "market STRING, day DATE, polled_at TIMESTAMP, today_deep DOUBLE, today_bbo DOUBLE"
    readings_df = spark.createDataFrame(rows, schema)
    check_index = int(NOON.timestamp()) // alerts.TREND_SECONDS
    noon_check = alerts.CheckRange(alerts.TREND_SECONDS, check_index, check_index)
    assert alerts.trend_alerts(readings_df, noon_check).isEmpty()
    alerts_df = alerts.trend_alerts(readings_df, noon_check, rising=False)
    assert collect_rows(
        alerts_df.select("check_time", "deep_0", "deep_1", "deep_2")
    ) == [(NOON, 0.3, 0.2, 0.1)]
