"""Check that every job with a SQL definition returns the same result as that query."""

import pytest

from claimloom.definitions import PACKAGE_DIR, load_sql_definition
from claimloom.jobs import JOBS
from claimloom.session import changed_settings
from tests.support import assert_matches_sql, submit_for_selected_tests

SQL_DEFINITION_NAMES = {path.stem for path in PACKAGE_DIR.rglob("*.sql")}
JOBS_WITH_SQL = [name for name in JOBS if name in SQL_DEFINITION_NAMES]


def assert_job_matches_sql(spark, name, data_dir, may_be_empty=False):
    assert_matches_sql(
        JOBS[name](spark, data_dir), load_sql_definition(name), data_dir, may_be_empty
    )


@pytest.fixture(scope="module")
def messy_outcomes(spark, messy_dir, request):
    return submit_for_selected_tests(
        request, lambda name: assert_job_matches_sql(spark, name, messy_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_messy_claims(messy_outcomes, name):
    messy_outcomes[name].result()


@pytest.mark.parametrize(
    "name", ["cohort_study_run", "flagged_patients", "clean_cohort_index"]
)
def test_matches_sql_on_sample_tables_without_broadcasts(
    spark, small_dir, without_broadcasts, name
):
    assert_job_matches_sql(spark, name, small_dir)


@pytest.mark.thorough
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, medium_dir, name):
    assert_job_matches_sql(spark, name, medium_dir)


@pytest.mark.thorough
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir, may_be_empty=True)


@pytest.mark.thorough
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_with_non_default_session_settings_and_no_broadcasts(
    spark, messy_dir, without_broadcasts, name
):
    session_overrides = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ansi.enabled": "false",
    }
    with changed_settings(spark, session_overrides):
        assert_job_matches_sql(spark, name, messy_dir)
