"""Helpers for comparing Spark results with expected rows computed in DuckDB or plain Python."""

import math

import duckdb

from starloom.specifications import expand_includes
from tests.support.tables import ALL_TABLES

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return its Spark dtypes and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = f"{data_dir}/{table.name}.parquet"
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{path}')"
            )
        result = connection.execute(expand_includes(query))
        duckdb_types = [(name, str(dtype)) for name, dtype, *_ in result.description]
        dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype in duckdb_types
        ]
        return dtypes, result.fetchall()


def fetch_sql_rows(data_dir, query):
    """Return the rows of a query, expanding each ``{{name}}`` to the named SQL specification."""
    return run_sql(data_dir, query)[1]


def assert_meets_specification(df, spec_name, data_dir):
    """Assert that the DataFrame's columns, types and rows match the named SQL specification."""
    dtypes, expected = run_sql(data_dir, "FROM {{" + spec_name + "}}")
    assert df.dtypes == dtypes, f"{df.dtypes} is not {dtypes}"
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring row order and small floating-point differences."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(
            expected_row
        ), f"{actual_row} is not {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def _sort_key(row):
    exact_key = [
        (value is None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_key, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
