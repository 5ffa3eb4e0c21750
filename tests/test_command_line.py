"""Tests for the CLI, including end-to-end runs of jobs that share a store."""

from datetime import timedelta

import pytest

from hopscope.cli import JOBS, build_parser, main
from tests.support import building as b
from tests.support.captures import write_ping_captures
from tests.support.comparing import collect_sorted_rows

TYPICAL_MEDIANS = [
    ("cloudlet_epc", 2, 0.18),
    ("epc_cloudlet", 2, 0.12),
    ("epc_xran", 2, 0.35),
    ("ue_xran_adjust", 2, 12.0),
    ("xran_epc", 2, 0.3),
    ("xran_ue_adjust", 2, 7.0),
]


def options(command: str) -> dict:
    return vars(build_parser().parse_args(command.split()))


def test_options_are_parsed_to_job_parameter_types():
    args = options(
        "segments_incremental d --cuts 2024-01-01 2024-01-02T01:00+01:00 --grace 1.5m"
    )
    assert args["cuts"] == [b.parse_utc("2024-01-01"), b.parse_utc("2024-01-02")]
    assert args["grace"] == timedelta(seconds=90)
    assert "close" not in args
    assert options("segments_incremental d --close")["close"] is True
    assert options("trailing_range_medians d --ranges week=7d")["ranges"] == {
        "week": timedelta(7)
    }


def test_rejects_invalid_period(capsys):
    with pytest.raises(SystemExit):
        options("bucketed_stats d --bucket 5")
    assert "invalid period value" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in ["--help", *JOBS]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "usage: hopscope" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("collect", "assemble"),
    [
        (["capture_replay"], ["segments_wide"]),
        (["stream_captures"], ["stream_segments", "--close"]),
    ],
)
def test_end_to_end_from_raw_files_to_dashboard(
    spark, data_dir, tmp_path, collect, assemble
):
    capture_dir, log_dir, report_dir = (
        str(tmp_path / name) for name in ("captures", "logs", "report")
    )
    common_args = [data_dir, "--store-dir", data_dir]
    log_path = tmp_path / "logs/device_id=3/ntpserver=tick/ostype=LINUX/clock.log"
    b.write_file(log_path, b.make_chrony_line("2024-10-20T08:00:00-04:00").encode())
    main(["chrony_log_ingest", *common_args, "--log-dir", log_dir], spark)
    for sequence in (1, 2):
        write_ping_captures(tmp_path / "captures", sequence, b.NOON + sequence * b.DAY)
        main([*collect, *common_args, "--capture-dir", capture_dir], spark)
        main([*assemble, *common_args], spark)
    main(
        ["hop_summary", data_dir, "--start", "2024-10-20", "--output", report_dir],
        spark,
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(report_dir), "hop", "samples", "median_ms"
        )
        == TYPICAL_MEDIANS
    )
