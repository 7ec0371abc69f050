"""Small test cases with hand-computed expected values. All rows and messages are synthetic."""

import math
from datetime import date, datetime, timedelta, timezone

from tests.comparing import assert_same_rows, collect_rows
from tickframe.operators import flow, quoting, snapshots
from tickframe.operators.anchored_bars import build_numbered_bars
from tickframe.operators.fix_sessions import build_integrity_report
from tickframe.operators.series import OrderedSeries
from tickframe.sources import fix
from tickframe.sources.tables import MARKET_KEY, SCHEMAS, read_table

NOON = datetime(2020, 4, 10, 12, tzinfo=timezone.utc)


def trades(spark, *rows):
    """Build a DataFrame of trades priced at 100 from (seconds after noon, size, side) tuples."""
    trade_rows = [
        (
            seq,
            NOON + timedelta(seconds=seconds),
            "ftx",
            "X-PERP",
            seq,
            100.0,
            size,
            side,
            False,
        )
        for seq, (seconds, size, side) in enumerate(rows)
    ]
    return spark.createDataFrame(trade_rows, SCHEMAS["market_trades"])


def make_fix_log(spark, text):
    return spark.createDataFrame(
        [(1, 1, fix.INBOUND, text.replace("|", fix.SOH))], SCHEMAS["fix_log"]
    )


def test_order_flow_decays_by_whole_seconds(spark):
    flow_df = flow.compute_flow_at_trades(
        trades(spark, (0, 1.0, "buy"), (60.9, 2.0, "sell"))
    )
    assert_same_rows(flow_df.select("seq", "flow"), [(0, 100), (1, 100 / math.e - 200)])


def test_bars_close_after_eleven_seconds_and_last_bar_stays_open(spark):
    trades_df = trades(spark, *((seconds, 1.0, "buy") for seconds in (0, 10.9, 11, 30)))
    bars_df = build_numbered_bars(OrderedSeries.of(trades_df, MARKET_KEY, ["seq"]))
    assert_same_rows(
        bars_df.selectExpr("bar_no", "trades", "second(closed_at)"),
        [(1, 2, 11), (2, 1, 30)],
    )


def test_crossed_book_has_zero_spread_and_uses_bid_as_midprice(spark):
    level_schema = (
        "bidprice0 DOUBLE, bidsize0 DOUBLE, askprice0 DOUBLE, asksize0 DOUBLE"
    )
    schema = (
        f"seq BIGINT, time TIMESTAMP, exchange STRING, symbol STRING, {level_schema}"
    )
    crossed_df = spark.createDataFrame(
        [(1, NOON, "ftx", "X-PERP", 101.0, 1.0, 100.0, 1.0)], schema
    )
    top_of_book_df = snapshots.compute_top_of_book(crossed_df)
    assert collect_rows(top_of_book_df.select("spread", "midprice", "update_kind")) == [
        (0, 101, "bbo_update")
    ]


def test_level_arrays_round_trip_through_wide_format(spark, sample):
    levels_df = snapshots.to_level_arrays(
        read_table(spark, sample.folder, "book_snapshots")
    )
    assert_same_rows(
        snapshots.to_level_arrays(snapshots.to_wide(levels_df)), collect_rows(levels_df)
    )


def test_quoting_targets_ten_days_into_month(spark):
    share_exprs = (
        "0.0 AS today_deep",
        "0.0 AS today_bbo",
        "0.5 AS month_deep",
        "0.125 AS month_bbo",
    )
    poll_exprs = (
        "TIMESTAMP'2020-04-10 12:31:00' AS polled_at",
        "'X-PERP' AS market",
        "'a' AS subaccounts",
    )
    shares_df = spark.range(1).selectExpr(*poll_exprs, *share_exprs)
    assert collect_rows(
        quoting.maker_stats(shares_df).select("month_deep_snaps", "month_bbo_snaps")
    ) == [(228.5, 58)]
    assert collect_rows(
        quoting.compute_maker_targets(shares_df).drop("polled_at", "market")
    ) == [(20, 26, 9, 25, 8)]


def test_repeating_group_parsing_ignores_declared_counts(spark):
    text = "8=FIX.4.4|35=8|453=9|448=A|802=1|523=x|523=y|803=2|448=B|447=D|802=0|523=z|55=X|448=C|10=000|"
    entries_df = fix.parse_group_entries(
        fix.parse_messages(make_fix_log(spark, text))
    ).drop(*fix.ARRIVAL_ORDER)
    parties = [(453, 1, None, "448=A"), (453, 2, None, "448=B|447=D")]
    assert_same_rows(
        entries_df,
        [
            *parties,
            (802, 1, 1, "523=x"),
            (802, 2, 1, "523=y|803=2"),
            (802, 3, 2, "523=z"),
        ],
    )


def test_body_length_and_checksum_use_characters_not_bytes(spark):
    def make_message(body_length, encode):
        payload = f"8=FIX.4.4|9={body_length}|58=é|"
        return f"{payload}10={sum(encode(payload.replace('|', fix.SOH))) % 256:03}|"

    text = (
        make_message(5, lambda payload: map(ord, payload))
        + make_message(6, str.encode)
        + "8=FIX"
    )
    assert collect_rows(
        build_integrity_report(fix.split_records(make_fix_log(spark, text)))
    ) == [(1, 0, 2, 1, 0, 1, 1, 1)]
