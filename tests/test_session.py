"""Tests for shared scratch storage and the CLI."""

import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.brute_force import accounts
from tests.comparing import collect_rows
from tickframe import cli
from tickframe.session import (
    materialize,
    new_scratch_folder,
    scratch_scope,
    sparing_disk,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(outer_df).inputFiles()
    assert outer_df.count() == 3
    assert not any(Path(file.removeprefix("file://")).exists() for file in scoped_files)


def test_cli_parses_options_using_job_parameter_types():
    arguments = [
        "lookup_features",
        "lake",
        "ftx",
        "2020-03-01",
        "2020-03-02",
        "--seconds",
        "30",
        "--symbols",
        "A",
        "B",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert (options.first_day, options.seconds, options.symbols) == (
        date(2020, 3, 1),
        30,
        ["A", "B"],
    )


def test_cli_runs_job_and_saves_result(spark, awkward, tmp_path):
    options = [
        "--text",
        "bÜRO",
        "--sort-by",
        "net_size",
        "--no-descending",
        "--page",
        "1",
        "--page-size",
        "3",
    ]
    cli.main(
        ["position_search", awkward.folder, *options, "--save", f"{tmp_path}/page"]
    )
    match_count = sum(row[1] == "Büro" for row in accounts.position_view(awkward))
    page_df = spark.read.parquet(f"{tmp_path}/page").select(
        "row_no", "subaccount", "net_size", "total_matches"
    )
    assert sorted(collect_rows(page_df)) == [
        (n, "Büro", -2.0, match_count) for n in (1, 2, 3)
    ]


def test_sparing_disk_deletes_shuffle_files_and_restores_config(spark, settings):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    with settings({"spark.sql.parquet.compression.codec": "gzip"}):
        with sparing_disk(spark):
            materialized_df = materialize(spark.range(1_000).repartition(3))
        assert spark.conf.get("spark.sql.parquet.compression.codec") == "gzip"
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
    assert materialized_df.count() == 1_000
