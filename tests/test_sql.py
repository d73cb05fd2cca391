"""Compare each job's output with its equivalent DuckDB query on the sample tables."""

from datetime import datetime, timezone

import duckdb
import pytest

from fleetframe import schemas
from fleetframe.plans import sql
from fleetframe.sources.tables import table_path
from tests.compare import assert_same_rows, collect_rows
from tests.settings import get_configured_jobs


@pytest.fixture(scope="module")
def database(sample):
    with duckdb.connect() as connection:
        for table in schemas.TABLES:
            connection.read_parquet(table_path(sample.data_dir, table)).create_view(
                table
            )
        yield connection


def with_zone(value):
    return value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value


@pytest.mark.parametrize("name", sql.list_sql_jobs())
def test_job_matches_duckdb_query(spark, sample, database, side_by_side, name):
    def run_job(name):
        result_df = get_configured_jobs()[name](spark, sample.data_dir)
        return result_df.columns, collect_rows(result_df)

    columns, rows = side_by_side(run_job)
    cursor = database.execute(sql.build_statement(name))
    assert columns == [column[0] for column in cursor.description]
    assert rows
    assert_same_rows(rows, (map(with_zone, row) for row in cursor.fetchall()))
