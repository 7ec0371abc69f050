"""Check that data lake loads read and write only the required partitions."""

import math
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tickframe.plans import archive, lake
from tickframe.sources.lake import (
    Layer,
    archive_layer,
    feature_layer,
    intermediate_layer,
    raw_layer,
    read_raw,
)
from tickframe.sources.loads import DELTA_LOAD, INITIAL_LOAD, build_partition_filter

BOOK_SCHEMA = """seq BIGINT, time TIMESTAMP, exchange STRING, symbol STRING,
    BidPrice0 DOUBLE, BidSize0 DOUBLE, BidPrice1 DOUBLE, BidSize1 DOUBLE,
    AskPrice0 DOUBLE, AskSize0 DOUBLE, AskPrice1 DOUBLE, AskSize1 DOUBLE"""


def make_snapshots(spark, days_by_symbol):
    levels = (100.0, 3.0, 99.0, 5.0, 101.0, 1.0, 102.0, 1.0)
    rows = [
        (day, datetime(2020, 3, day, hour, tzinfo=timezone.utc), "ftx", symbol, *levels)
        for symbol, days in days_by_symbol.items()
        for day in days
        for hour in (1, 12)
    ]
    return spark.createDataFrame(rows, BOOK_SCHEMA)


def list_data_files(folder, pattern="**"):
    return set(Path(folder).glob(f"{pattern}/*.parquet"))


def corrupt_files(files):
    """Overwrite the files with invalid Parquet data so that any job reading them fails."""
    assert files
    for file in files:
        file.write_bytes(b"not a Parquet file")


def test_computes_metrics_for_two_level_book(spark, tmp_path):
    raw_layer(f"{tmp_path}/raw").write(make_snapshots(spark, {"BTC-PERP": [1]}))
    book_df = lake.load_book_intermediate(
        spark, INITIAL_LOAD, f"{tmp_path}/raw", f"{tmp_path}/lake"
    )
    metrics_df = book_df.select(
        "symbol", "spread", "midprice", "bbo_imbalance", "book_imbalance", "bidsize1"
    )
    assert_same_rows(metrics_df, [("BTCUSDP", 1, 100.5, 0.75, 0.8, 5)] * 2)
    assert list_data_files(
        tmp_path,
        "lake/intermediate/book/exchange=ftx/symbol=BTCUSDP/year=2020/month=3/day=1",
    )


def test_delta_load_reads_and_overwrites_only_recent_days_and_new_symbols(
    spark, tmp_path
):
    raw_dir = f"{tmp_path}/raw"
    lake_dir = f"{tmp_path}/lake"
    raw_layer(raw_dir).write(
        make_snapshots(spark, {"BTC-PERP": [7, 8, 9, 10], "ETH-PERP": [8, 12]})
    )
    lake.load_book_intermediate(spark, DELTA_LOAD, raw_dir, lake_dir)
    lake.load_book_features(spark, INITIAL_LOAD, lake_dir)
    raw_layer(raw_dir).write(
        make_snapshots(spark, {"BTC-PERP": [11], "XRP-0327": [2, 10]})
    )
    corrupt_files(
        list_data_files(raw_dir, "**/day=[78]")
        | list_data_files(lake_dir, "intermediate/**/day=[78]")
    )
    old_feature_files = list_data_files(lake_dir, "feature/**/day=[78]")

    for _ in range(2):
        lake.load_book_intermediate(spark, DELTA_LOAD, raw_dir, lake_dir)
        written_df = lake.load_book_features(spark, DELTA_LOAD, lake_dir)
        assert {Path(file).parent.name for file in written_df.inputFiles()}.isdisjoint(
            ["day=7", "day=8"]
        )
        features_df = feature_layer(lake_dir, "book").read(spark)
        counts_df = (
            features_df.where("bucket_size = '60_second_bucketing'")
            .groupBy("symbol", "day", "load_type")
            .count()
        )
        days = {"BTCUSDP": [7, 8, 9, 10, 11], "ETHUSDP": [8, 12], "XRPH20": [2, 10]}
        assert_same_rows(
            counts_df,
            [
                (s, d, INITIAL_LOAD if d in (7, 8) else DELTA_LOAD, 2)
                for s in days
                for d in days[s]
            ],
        )
    assert list_data_files(lake_dir, "feature/**/day=[78]") == old_feature_files


def test_delta_load_starts_one_day_before_earliest_symbol_high_water_mark(
    spark, tmp_path
):
    raw_dir = f"{tmp_path}/raw"
    lake_dir = f"{tmp_path}/lake"
    raw_layer(raw_dir).write(
        make_snapshots(spark, {"BTC-PERP": [3, 4, 9, 10], "ETH-PERP": [5]})
    )
    lake.load_book_intermediate(spark, INITIAL_LOAD, raw_dir, lake_dir)
    for symbols, days in (
        (["XRP-PERP"], []),
        (["BTC-PERP"], [9, 10]),
        (None, [4, 5, 9, 10]),
    ):
        book_df = lake.load_book_intermediate(
            spark, DELTA_LOAD, raw_dir, lake_dir, symbols
        )
        assert_same_rows(
            book_df.where(f"load_type = '{DELTA_LOAD}'").select("day"),
            [(day,) for day in days] * 2,
        )


def test_delta_load_recovers_from_partial_commit(spark, tmp_path, monkeypatch):
    raw_dir = f"{tmp_path}/raw"
    lake_dir = f"{tmp_path}/lake"
    original_replace_days = Layer.replace_days
    raw_layer(raw_dir).write(make_snapshots(spark, {"BTC-PERP": [1, 5]}))
    lake.load_book_intermediate(spark, INITIAL_LOAD, raw_dir, lake_dir)
    raw_layer(raw_dir).write(
        make_snapshots(spark, {"BTC-PERP": [6, 10], "ETH-PERP": [2, 10]})
    )

    def commit_last_day_then_fail(layer, df, in_place=False):
        original_replace_days(layer, df.where("day = 10"), in_place)
        raise OSError("a made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Layer, "replace_days", commit_last_day_then_fail)
        lake.load_book_intermediate(spark, DELTA_LOAD, raw_dir, lake_dir)
    lake.load_book_intermediate(spark, DELTA_LOAD, raw_dir, lake_dir)
    book_df = intermediate_layer(lake_dir).read(spark)
    expected = [(1, INITIAL_LOAD), *((day, DELTA_LOAD) for day in (5, 6, 10, 2, 10))]
    assert_same_rows(book_df.select("day", "load_type"), expected * 2)


def test_symbol_filter_loads_all_markets_in_shared_partition_and_prunes_others(
    spark, tmp_path
):
    raw_layer(f"{tmp_path}/raw").write(
        make_snapshots(spark, {"ETH-0327": [1], "ETH-0330": [1], "BTC-PERP": [1]})
    )
    corrupt_files(list_data_files(tmp_path, "raw/*/symbol=BTC-PERP/**"))
    book_df = lake.load_book_intermediate(
        spark, INITIAL_LOAD, f"{tmp_path}/raw", f"{tmp_path}/lake", ["ETH-0327"]
    )
    assert collect_rows(book_df.select("symbol")) == [("ETHH20",)] * 4


def test_raw_layer_supports_non_hive_partition_paths(spark, tmp_path):
    for day in (1, 10):
        make_snapshots(spark, {"BTC-PERP": [day]}).coalesce(1).write.parquet(
            f"{tmp_path}/raw/ftx/BTC-PERP/2020/3/{day}"
        )
    lake.load_book_intermediate(
        spark, INITIAL_LOAD, f"{tmp_path}/raw", f"{tmp_path}/lake"
    )
    lake.load_book_intermediate(
        spark, DELTA_LOAD, f"{tmp_path}/raw", f"{tmp_path}/lake"
    )
    book_df = intermediate_layer(f"{tmp_path}/lake").read(spark)
    assert_same_rows(
        book_df.select("day", "load_type"), [(1, INITIAL_LOAD), (10, DELTA_LOAD)] * 2
    )


def test_raw_layer_supports_naive_timestamps_and_unsigned_ids(spark, tmp_path):
    market = {
        "time": [datetime(2020, 3, 1, 23, 59, 59)],
        "exchange": ["ftx"],
        "symbol": ["BTC-PERP"],
    }
    book = {
        "BidPrice0": [100.0],
        "BidSize0": [3.0],
        "AskPrice0": [101.0],
        "AskSize0": [1.0],
    }
    trade = {
        "trade_id": pa.array([2**40], pa.uint64()),
        "price": [100.0],
        "size": [2.0],
        "side": ["buy"],
    }
    for dataset, columns in (("book", book), ("trades", trade)):
        partition_dir = tmp_path / dataset / "ftx/BTCUSDP/2020/3/1"
        partition_dir.mkdir(parents=True)
        pq.write_table(pa.table(market | columns), partition_dir / "day.parquet")
    lake_dir = f"{tmp_path}/lake"
    minute = datetime(2020, 3, 1, 23, 59, tzinfo=timezone.utc)
    lake.load_book_intermediate(spark, INITIAL_LOAD, f"{tmp_path}/book", lake_dir)
    lake.load_book_features(spark, INITIAL_LOAD, lake_dir)
    lake.load_trade_features(spark, INITIAL_LOAD, f"{tmp_path}/trades", lake_dir)
    result_df = lake.lookup_features(
        spark, lake_dir, "ftx", minute.date(), minute.date()
    )
    assert_same_rows(result_df, [("BTCUSDP", minute, 1, 1, 100.5, 1, 0, 2)])


def test_rejects_unknown_load_type(spark, tmp_path):
    raw_layer(f"{tmp_path}/raw").write(make_snapshots(spark, {"BTC-PERP": [1]}))
    with pytest.raises(ValueError, match="unknown load type"):
        lake.load_book_intermediate(
            spark, "full-load", f"{tmp_path}/raw", f"{tmp_path}/lake"
        )
    assert not (tmp_path / "lake").exists()


def test_feature_lookup_prunes_partitions_and_handles_empty_days(
    spark, awkward, tmp_path
):
    expected = collect_rows(
        lake.lake_feature_lookup(spark, awkward.folder, str(tmp_path)).where(
            "symbol = 'ETHH20'"
        )
    )
    corrupt_files(
        list_data_files(tmp_path, "**/bucket_size=10_*/**")
        | list_data_files(tmp_path, "**/symbol=BTCUSDP/**")
    )
    result_df = lake.lookup_features(
        spark,
        str(tmp_path),
        "ftx",
        date(2020, 2, 29),
        date(2020, 3, 1),
        60,
        ["ETH-0327"],
    )
    assert_same_rows(result_df, expected)
    assert (
        lake.lookup_features(
            spark, str(tmp_path), "ftx", date(2021, 1, 1), date(2021, 1, 2)
        ).count()
        == 0
    )


def test_archive_overwrites_only_requested_partitions_and_loads_into_lake(
    spark, sample, tmp_path
):
    all_rows = collect_rows(archive.archive_trades(spark, sample.folder, str(tmp_path)))
    files_before = list_data_files(tmp_path)
    undecodable_rows = collect_rows(spark.read.parquet(f"{tmp_path}/undecodable"))
    rerun_df = archive.archive_trades(
        spark, sample.folder, str(tmp_path), [date(2020, 3, 1)], ["BTCUSDP"]
    )
    assert_same_rows(
        rerun_df,
        [
            row
            for row in all_rows
            if (row[1].date(), row[4]) == (date(2020, 3, 1), "BTCUSDP")
        ],
    )
    assert_same_rows(
        archive_layer(f"{tmp_path}/trades").read(spark).select(rerun_df.columns),
        all_rows,
    )
    assert undecodable_rows
    assert_same_rows(spark.read.parquet(f"{tmp_path}/undecodable"), undecodable_rows)
    replaced_partitions = {
        file.parent.relative_to(tmp_path).as_posix()
        for file in files_before - list_data_files(tmp_path)
    }
    assert replaced_partitions == {
        "trades/exchange=ftx/instrument=BTCUSDP/year=2020/month=3/day=1"
    }
    features_df = lake.load_trade_features(
        spark, INITIAL_LOAD, f"{tmp_path}/trades", f"{tmp_path}/lake"
    )
    assert collect_rows(features_df.selectExpr("sum(trade_count)")) == [
        (3 * len(all_rows),)
    ]


def test_archive_lookup_prunes_partitions_by_day_and_instrument(
    spark, sample, tmp_path
):
    day = date(2020, 3, 1)
    archived_df = archive.archive_trades(spark, sample.folder, str(tmp_path))
    expected = collect_rows(
        archived_df.where(f"instrument = 'ETHH20' AND to_date(time) = '{day}'")
    )
    assert expected
    corrupt_files(
        list_data_files(tmp_path, "**/instrument=BTCUSDP/**")
        | list_data_files(tmp_path, "**/day=2")
    )
    result_df = archive.lookup_archive(
        spark, f"{tmp_path}/trades", "ftx", day, day, ["ETHH20"]
    )
    assert_same_rows(result_df.select(archived_df.columns), expected)


def test_vendor_csv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "csv" / "ftx").mkdir(parents=True)
    (tmp_path / "csv" / "ftx" / "day.csv").write_text(
        "timestamp,symbol,asks[0].price,asks[0].amount,bids[0].price,bids[0].amount\n"
        "2020-03-01T00:00:01.5Z,BTC-PERP,101,1,100,3\n"
        "1583020802000000,BTC-PERP,103,1,100,1\n"
        "2020-03-01T00:00:03Z,BTC-PERP,,,100,1\n"
    )
    features_df = lake.load_vendor_books(spark, f"{tmp_path}/csv", f"{tmp_path}/lake")
    actual_df = features_df.select(
        "exchange",
        "symbol",
        "count_events",
        "spread_mean",
        "spread_std",
        "book_imbalance_mean",
    )
    assert_same_rows(actual_df, [("ftx", "BTC-PERP", 3, 2, math.sqrt(2), 0.75)] * 3)


def test_delta_load_lists_only_raw_partitions_matching_filter(spark, tmp_path):
    raw_dir = f"{tmp_path}/raw"
    lake_dir = f"{tmp_path}/lake"
    raw_layer(raw_dir).write(
        make_snapshots(
            spark,
            {"BTC-PERP": range(1, 9), "BTC/USD": range(1, 9), "BTC_USDT": range(1, 9)},
        )
    )
    lake.load_book_intermediate(spark, INITIAL_LOAD, raw_dir, lake_dir)
    for symbols, symbol_count in ((None, 3), (["BTC_USDT", "BTC/USD"], 2)):
        partition_filter = build_partition_filter(
            spark, intermediate_layer(lake_dir), DELTA_LOAD, symbols
        )
        partitions = sorted(
            Path(file).parent.name
            for file in read_raw(spark, raw_dir, only=partition_filter).inputFiles()
        )
        assert partitions == ["day=7"] * symbol_count + ["day=8"] * symbol_count


def test_load_uses_given_year_for_futures_symbols(spark, tmp_path):
    raw_layer(f"{tmp_path}/raw").write(make_snapshots(spark, {"BTC-0326": [1]}))
    book_df = lake.load_book_intermediate(
        spark, INITIAL_LOAD, f"{tmp_path}/raw", f"{tmp_path}/lake", ["BTC-0326"], 2021
    )
    assert collect_rows(book_df.select("symbol")) == [("BTCH21",)] * 2
