"""Tests for the command-line interface."""

import pytest

from firstlight.cli import build_parser, jobs, main
from firstlight.streaming.daily_active import DailyActive
from tests.support import (
    add_file,
    assert_rows_equal,
    day,
    make_log_line,
    millis_at,
    make_topic_record,
)


def test_every_job_has_help(capsys):
    parser = build_parser()
    for argv in [[], *([name] for name in jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*argv, "--help"])
    assert "--batch-seconds" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, tmp_path, out_dir, capsys):
    for n in range(2):
        add_file(
            tmp_path,
            "topic_records",
            [make_topic_record(n, 1, make_log_line(f"m{n}", millis_at(1)), topic="T")],
        )
    result_dir = str(tmp_path / "result")
    options = "--topic T --group G --zone UTC --files-per-batch 1".split()
    main(
        [
            "dau_stream",
            str(tmp_path),
            "--out-dir",
            out_dir,
            "--result-dir",
            result_dir,
            *options,
        ]
    )
    result_df = spark.read.parquet(result_dir).select("mid", "dt", "hr")
    assert_rows_equal(result_df, [("m0", day(-1), "17"), ("m1", day(-1), "17")])
    ledger_df = DailyActive(spark, out_dir).ledger.read()
    assert_rows_equal(
        ledger_df.select("topic", "group_id", "batch_id"),
        [("T", "G", 0), ("T", "G", 1)],
    )
    assert "m1" in capsys.readouterr().out


def test_any_actor_flag_disables_actor_filter():
    args = build_parser().parse_args(["movie_search", "tables", "--any-actor"])
    assert (args.words, args.actor) == ("red", None)
