"""Tests for jobs that ingest folders of text files. All contents are synthetic, some intentionally malformed."""

import gzip
from datetime import date, datetime, timezone

import pytest

from tests.comparing import assert_same_rows, read_csv_records, collect_rows
from tickframe.plans import bars, order_logs
from tickframe.sources.text_files import read_lines
from tickframe.sources.vendor_csv import read_bar_csv

HEADER = "2020-03-01 10:00:00.0,orderid,price,size,fillqty,action,state,side,leavesqty,sym,a,b,c,d,e"


def write(folder, files):
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("".join(line + "\n" for line in lines))
    return str(folder)


def make_log_line(second, action, order="1"):
    return f"2020-03-01 10:00:{second},{order},9.5,2,0,{action},Sent,1,2,EOSUSDT,Limit,GTC,PostOnly,,ladder"


def test_line_numbers_are_correct_across_file_splits(spark, settings, tmp_path):
    files = {
        name: [f"{name} {n}" if n % 7 else "" for n in range(1, 400)]
        for name in ("a.log", "x y+z/100%.log")
    }
    folder = write(tmp_path, files)
    (tmp_path / "packed.log.gz").write_bytes(gzip.compress(b"one\r\ntwo"))
    with settings(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    ):
        lines_df = read_lines(spark, folder)
    files["packed.log.gz"] = ["one", "two"]
    assert_same_rows(
        lines_df,
        [
            (name, line_no, line)
            for name in files
            for line_no, line in enumerate(files[name], 1)
        ],
    )


def test_cleaning_routes_every_log_line_to_output_or_errors(spark, tmp_path):
    short_line = (
        '20200301T10:00:02.5,2,9.5,x,0,new,Sent,1,2,EOS\0USDT,Limit,GTC,"Post,Only"'
    )
    lines = [
        HEADER,
        make_log_line("01.0", "new"),
        short_line,
        "",
        make_log_line("03.0", "reject"),
        make_log_line("61.0", "new"),
    ]
    folder = write(
        tmp_path / "logs",
        {"run/om.log": lines, "run/om.log.bak": lines, "custom.log": lines},
    )
    cleaned_df = order_logs.clean_log_folder(spark, folder, f"{tmp_path}/out")
    actual_df = cleaned_df.select(
        "source_file", "line_no", "size", "execinst", "strategy"
    )
    assert_same_rows(
        actual_df,
        [
            ("run/om.log", 2, 2, "PostOnly", "ladder"),
            ("run/om.log", 3, None, "Post,Only", "ftx_market_maker"),
        ],
    )
    reasons = {
        error["line_no"]: error["reason"]
        for error in read_csv_records(tmp_path / "out" / "errors")
    }
    assert reasons == {
        "1": "header",
        "4": "field_count",
        "5": "reject",
        "6": "bad_time",
    }


def test_upload_loads_whole_files_once_and_reports_failures(spark, tmp_path):
    valid_lines = [
        HEADER,
        make_log_line("01.0", "new"),
        make_log_line("02.0", "reject"),
    ]
    files = {
        "good_om.csv": valid_lines,
        "bad/om.log": [*valid_lines, make_log_line("03.0", "new", order="n/a")],
        "idle/om.log": [HEADER],
    }
    folder = write(tmp_path / "logs", files)
    output_dir = tmp_path / "out"
    expected = [
        ("good_om.csv", "loaded", 2, 0, None, 2),
        ("bad/om.log", "failed", 3, 1, 4, 0),
        ("idle/om.log", "empty", 0, 0, None, 0),
    ]
    assert_same_rows(
        order_logs.upload_log_folder(spark, folder, str(output_dir)), expected
    )
    assert [
        error["source_file"] for error in read_csv_records(output_dir / "errors")
    ] == ["bad/om.log"]

    write(tmp_path / "logs", {"bad/om.log": valid_lines})
    expected[1] = ("bad/om.log", "loaded", 2, 0, None, 2)
    assert_same_rows(
        order_logs.upload_log_folder(spark, folder, str(output_dir)), expected
    )
    assert spark.read.parquet(str(output_dir / "order_log")).count() == 4


def test_watch_log_folder_appends_four_rows_per_new_log(spark, tmp_path):
    lines = [
        HEADER,
        make_log_line("01.0", "new"),
        make_log_line("02.25", "confirm_new"),
    ]
    for name in ("first/om.log", "second/om.log", "second/notes.txt"):
        summary_df = order_logs.watch_log_folder(
            spark, write(tmp_path / "logs", {name: lines}), f"{tmp_path}/out"
        )
    assert summary_df.count() == 8
    latencies_df = summary_df.where("count > 0").select(
        "source_file", "to_state", "percentile_50"
    )
    assert_same_rows(
        latencies_df,
        [
            ("first/om.log", "confirm_new", 1_250_000),
            ("second/om.log", "confirm_new", 1_250_000),
        ],
    )


def test_bar_layouts_differ_in_timestamp_format_and_null_handling(spark, tmp_path):
    files = {
        "epoch_ms/BTCUSD/2020.csv": ["t,o,c,h,l,v", "1583020800000,1,2,3,0.5,"],
        "positional/BTCUSD/2020.csv": [
            ",o,c,h,l,v,t",
            "0,1,2,3,0.5,,2020-03-01 00:00:00",
        ],
    }
    bar = ("BTCUSD", datetime(2020, 3, 1, tzinfo=timezone.utc), 1, 3, 0.5, 2)
    assert sorted(collect_rows(bars.load_bar_csv(spark, write(tmp_path, files)))) == [
        ("epoch_ms", *bar, None),
        ("positional", *bar, 0),
    ]
    with pytest.raises(FileNotFoundError):
        bars.load_bar_csv(spark, f"{tmp_path}/epoch_ms")


@pytest.mark.parametrize(
    "job",
    [
        order_logs.clean_log_folder,
        order_logs.upload_log_folder,
        order_logs.watch_log_folder,
    ],
)
def test_hidden_logs_skipped_by_spark_are_reported(spark, tmp_path, job):
    hidden_paths = [".c/om.log", "_old/deep/om.log", "b/_x_om.csv"]
    folder = write(
        tmp_path / "logs",
        dict.fromkeys(
            [*hidden_paths, "a/om.log", "_notes.txt"],
            [HEADER, make_log_line("01.0", "new")],
        ),
    )
    with pytest.warns(UserWarning, match="3 hidden order logs"):
        result_df = job(spark, folder, f"{tmp_path}/out")
    assert set(collect_rows(result_df.select("source_file"))) == {("a/om.log",)}
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/not_loaded"), zip(hidden_paths)
    )


def test_failed_upload_is_reported_once_across_retries(spark, tmp_path):
    folder = write(
        tmp_path / "logs",
        {"a/om.log": [HEADER, make_log_line("01.0", "new"), "cut,off"]},
    )
    for _ in range(2):
        order_logs.upload_log_folder(spark, folder, f"{tmp_path}/out")
    assert [
        record["source_file"]
        for record in read_csv_records(tmp_path / "out" / "errors")
    ] == ["a/om.log"]


def test_hive_default_partition_is_read_as_empty_symbol(spark, tmp_path):
    folder = write(
        tmp_path,
        {"symbol=__HIVE_DEFAULT_PARTITION__/bars.csv": ["header", "0,1,2,3,1,5"]},
    )
    assert collect_rows(read_bar_csv(spark, folder, "epoch_ms").select("symbol")) == [
        ("",)
    ]
