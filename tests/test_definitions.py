"""Check that every job with a SQL definition matches it on sample, edge-case and empty exports."""

import pytest

from tests.support import (
    NO_BROADCAST,
    assert_same_table,
    prefetch_fixture_results,
    run_sql,
    create_session,
)
from tillhouse.definitions import build_definition_sql, has_definition
from tillhouse.jobs import all_jobs

JOBS = {name: job for name, job in all_jobs().items() if has_definition(name)}

# Spark config for each export fixture. The edge-case exports run with auto-broadcast disabled, to
# exercise the join strategies used for large tables, and in a time zone with daylight saving.
SCENARIOS = {
    "sample_dir": {},
    "awkward_dir": {**NO_BROADCAST, "spark.sql.session.timeZone": "America/New_York"},
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def result_of(request, spark):
    sessions = {
        exports: create_session(spark, conf) for exports, conf in SCENARIOS.items()
    }
    input_dirs = {exports: request.getfixturevalue(exports) for exports in SCENARIOS}
    yield from prefetch_fixture_results(
        request,
        lambda name, exports: JOBS[name](
            sessions[exports], input_dirs[exports]
        ).toArrow(),
    )


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("exports", SCENARIOS)
def test_job_matches_sql_definition(request, result_of, name, exports):
    expected = run_sql(build_definition_sql(name), request.getfixturevalue(exports))
    assert_same_table(result_of(name=name, exports=exports), expected)
