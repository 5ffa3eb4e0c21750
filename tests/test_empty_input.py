"""Tests that every job treats missing tables as empty."""

import pytest

from hopscope.cli import JOBS

# These reports return one row per hop, range, table or listed measurement, even with empty input.
FIXED_ROW_COUNTS = {
    "describe_hops": 8,
    "hop_medians": 8,
    "hop_summary": 6,
    "rtt_summary": 2,
    "store_housekeeping": 7,
    "table_purge": 4,
    "trailing_range_medians": 18,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_treats_missing_tables_as_empty(spark, tmp_path, name):
    assert len(JOBS[name](spark, str(tmp_path)).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
