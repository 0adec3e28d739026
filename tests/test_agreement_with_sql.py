"""Batch jobs that have a reference SQL query must return the same rows as DuckDB."""

import pytest

from meterflow.jobs import discover_jobs, expected_sql, sql_files
from meterflow.operators.primitives.joins import BROADCAST_BYTES_SETTING
from tests.support.compare import assert_matches_sql

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name in sql_files() and not name.endswith("_stream")
}


@pytest.mark.parametrize("name", ["usage_log_append", "key_quota_exhaustion"])
def test_job_matches_sql_when_lookup_tables_exceed_broadcast_threshold(
    spark, data_dir, settings, name
):
    settings(
        {BROADCAST_BYTES_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert (
        assert_matches_sql(
            discover_jobs()[name](spark, data_dir), expected_sql(name), data_dir
        )
        > 0
    )
