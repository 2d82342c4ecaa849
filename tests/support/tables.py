"""Build small source tables from Python dictionaries. Omitted columns default to null."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.model.operational import ADDRESS, CUSTOMER, LANDING_FEED, SOURCE_TABLES
from starloom.model.personal import ERASURE_REQUESTS
from starloom.model.star import PRIOR_CUSTOMER_DIM
from starloom.sources.base import FrameSource

ALL_TABLES = (*SOURCE_TABLES, PRIOR_CUSTOMER_DIM, LANDING_FEED, ERASURE_REQUESTS)


def on_day(day, hour=12, minute=0, second=0):
    """Return a timestamp on the given day of March 2024."""
    return datetime(2024, 3, day, hour, minute, second)


def make_change_row(table, key, batch=1, at=None, **values):
    """Build a change log row. The update time ``at`` defaults to noon on day number ``batch``."""
    return {
        table.key: key,
        table.inserted_at: on_day(1, hour=8),
        table.updated_at: at or on_day(batch),
        "batch_id": batch,
        **values,
    }


def account(key, batch=1, at=None, **values):
    """Build a customer row, prefixing each column name in ``values`` with "customer_"."""
    return make_change_row(
        CUSTOMER, key, batch, at, **{f"customer_{k}": v for k, v in values.items()}
    )


def make_address_row(key, customer, kind, text, batch=1, at=None):
    """Build a customer address row."""
    values = {
        "customer_id": customer,
        "customer_address_type": kind,
        "customer_address": text,
    }
    return make_change_row(ADDRESS, key, batch, at, **values)


def create_arrow_table(table, rows):
    """Create an Arrow table from the rows, using the table's declared schema."""
    unknown_columns = {name for row in rows for name in row} - set(table.schema.names)
    assert not unknown_columns, f"{table.name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def create_df(spark, table, rows):
    """Create a DataFrame from the rows, using the table's declared schema."""
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def create_source(spark, rows_by_table):
    """Create an in-memory source containing the given rows."""
    return FrameSource(
        spark,
        {table: create_df(spark, table, rows) for table, rows in rows_by_table.items()},
    )


def write_tables(data_dir, rows_by_table):
    """Write one Parquet file per table, empty unless rows are provided for it."""
    for table in ALL_TABLES:
        arrow_table = create_arrow_table(table, rows_by_table.get(table, []))
        pq.write_table(arrow_table, Path(data_dir) / f"{table.name}.parquet")
    return str(data_dir)


def read_table(data_dir, table):
    """Read a table's rows from Parquet as dictionaries."""
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def append_file(data_dir, table, rows):
    """Atomically add a Parquet file to the table's directory to simulate a feed delivery."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )
