"""Compare each query that has a reference SQL definition with DuckDB's result for that SQL."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seatcast import queries
from seatcast.queries import sql
from seatcast.queries.cohorts import OUTREACH_COHORT_SQL, stored_query_run
from seatcast.sources.schemas import TABLES
from tests.building import (
    make_arrow_table,
    make_edge_case_town,
    make_key_collision_town,
)
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [
    name for name in sql.names() if name in queries.get_query_registry()
]


@pytest.fixture(scope="module")
def tables(tiny_dir, tmp_path_factory) -> str:
    """Write the generated tables plus edge cases and random key collisions; return the directory."""
    output_dir = tmp_path_factory.mktemp("mixed")
    towns = (make_edge_case_town(), make_key_collision_town(seed=0))
    for name in TABLES:
        generated_table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        extra_tables = (make_arrow_table(name, town.rows[name]) for town in towns)
        pq.write_table(
            pa.concat_tables([generated_table, *extra_tables]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(
        queries.get_query_registry()[name](spark, tables),
        sql.load_definition(name),
        tables,
    )


def test_example_stored_query_matches_duckdb(spark, tables):
    statement = OUTREACH_COHORT_SQL.replace(":as_of", "DATE '2023-04-11'")
    assert_matches_sql(stored_query_run(spark, tables), statement, tables)
