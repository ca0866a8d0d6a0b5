"""Check every job against its SQL or Python reference on sample, edge-case and empty inputs."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.registry import discover_jobs
from tests.support import awkward
from tests.support.expectations import assert_expected_rows
from tests.support.tables import rows_of, write_tables

JOBS = discover_jobs()


@pytest.fixture(scope="module", params=["awkward", "sample", "empty"])
def folder(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    tables = awkward.build_all_tables() if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="module")
def results(spark, folder, start_ahead):
    def run(name):
        result_df = JOBS[name](spark, str(folder))
        return result_df.schema, rows_of(result_df)

    return start_ahead(test_job_gives_the_expected_rows, run)


@pytest.mark.parametrize("name", JOBS)
def test_job_gives_the_expected_rows(name, folder, results):
    schema, rows = results[name].result()
    if expected_arrow_schema := assert_expected_rows(name, rows, folder):
        expected_spark_schema = from_arrow_schema(
            expected_arrow_schema, prefer_timestamp_ntz=True
        )
        assert schema.simpleString() == expected_spark_schema.simpleString()
