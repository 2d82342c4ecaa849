"""Ingestion and strict parsing of the inventory system's CSV records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    to_csv,
    url_decode,
    when,
)
from pyspark.sql.types import StructField

from starloom.model.operational import LANDING_FEED
from starloom.model.tables import LONG, TEXT, TIMESTAMP, SourceTable
from starloom.operators.frames import conform_to_schema

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Accepted timestamp formats are "yyyy-MM-dd HH:mm:ss" and "MM/dd/yyyy HH:mm:ss".
_YEAR_FIRST_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MONTH_FIRST_DATE_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) "

# RFC 4180 quoting, with whitespace preserved.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CORRUPT_RECORD_COLUMN = "_malformed"
_READ_OPTIONS = {**_DIALECT, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}

# Just under the column limit (maxColumns) of Spark's CSV parser.
_MAX_FIELDS = 20_000

# Spark truncates a single record at U+FFFF, so that character is escaped during parsing.
_ESCAPES = {"\ue000": "\ue000a", "\uffff": "\ue000b"}


def read_csv_files(
    spark: SparkSession,
    path: str | Sequence[str],
    table: SourceTable,
    batch_id: int | None = None,
) -> DataFrame:
    """Read CSV files as landing-feed records, including headers and malformed records.

    If ``batch_id`` is omitted, each file must be under a ``batch_id=<number>`` partition directory,
    and its ``file_name`` is the path starting at that directory.

    Quoted fields may contain line breaks, so each file is read by a single task; large batches
    should be split into many files. Record ids increase monotonically within a file.
    """
    column_names = [field.name for field in table.payload_fields]
    # Set lineSep explicitly, since auto-detection could pick up a line ending in a quoted field.
    reader = spark.read.options(
        multiLine=True, lineSep="\n", maxColumns=2**18, **_READ_OPTIONS
    )
    raw_df = reader.csv(path, _string_schema(table))
    file_name_col = col("_metadata.file_name")
    batch_id_col = lit(batch_id)
    if batch_id is None:
        encoded_path = regexp_extract(
            "_metadata.file_path", r".*/(batch_id=-?\d+/.*)", 1
        )
        file_name_col = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        batch_id_col = regexp_extract(encoded_path, r"-?\d+", 0)
    cleaned_df = raw_df.withColumn(
        column_names[-1], regexp_replace(column_names[-1], r"\r\z", "")
    )
    records_df = cleaned_df.select(
        monotonically_increasing_id().alias("record_id"),
        lit(table.system).alias("source_system"),
        lit(table.name).alias("entity"),
        file_name_col.alias("file_name"),
        col("_metadata.file_modification_time").alias("received_at"),
        coalesce(_CORRUPT_RECORD_COLUMN, to_csv(struct(*column_names), _DIALECT)).alias(
            "payload"
        ),
        batch_id_col.alias("batch_id"),
    )
    return conform_to_schema(records_df, LANDING_FEED.schema)


def parse_csv_records(records_df: DataFrame, table: SourceTable) -> DataFrame:
    """Drop header lines and add the table's typed columns and a rejection ``reason``.

    ``reason`` is null for a valid record. Otherwise it names the first failed check, in order:
    ``null_payload``, ``field_count``, ``missing:<column>``, ``invalid:<column>``.
    """
    is_header = col("payload").startswith(f"{table.schema.names[0]},").eqNullSafe(True)
    parsed_df = records_df.where(~is_header).withColumn(
        "raw",
        from_csv(
            _sanitize_payload(col("payload")), _string_schema(table), _READ_OPTIONS
        ),
    )
    typed_df = parsed_df.withColumns(
        {field.name: _cast_field(field) for field in table.payload_fields}
    )

    reason = when(isnull("payload"), "null_payload")
    reason = reason.when(
        isnull("raw") | isnotnull(f"raw.{_CORRUPT_RECORD_COLUMN}"), "field_count"
    )
    for name in (table.key, table.inserted_at, table.updated_at):
        reason = reason.when(isnull(f"raw.{name}"), f"missing:{name}")
    for name in (
        field.name for field in table.payload_fields if field.dataType != TEXT
    ):
        reason = reason.when(isnotnull(f"raw.{name}") & isnull(name), f"invalid:{name}")
    return typed_df.withColumn("reason", reason).drop("raw")


def _sanitize_payload(payload: Column) -> Column:
    """Escape the payload, or return null if its field count would make the parser fail the job."""
    delimiter_count = regexp_count(regexp_replace(payload, '"[^"]*+"', ""), lit(","))
    is_parsable = (octet_length(payload) < _MAX_FIELDS) | (
        delimiter_count < _MAX_FIELDS
    )
    for char, escaped in _ESCAPES.items():
        payload = replace(payload, lit(char), lit(escaped))
    return when(is_parsable, payload)


def _string_schema(table: SourceTable) -> str:
    column_names = [
        *(field.name for field in table.payload_fields),
        _CORRUPT_RECORD_COLUMN,
    ]
    return ", ".join(f"{name} string" for name in column_names)


def _cast_field(field: StructField) -> Column:
    """Validate a field's format and cast it, or return null. A plain cast would be too lenient."""
    text = col(f"raw.{field.name}")
    if field.dataType == LONG:
        text = when(text.rlike(_INTEGER_PATTERN), text)
    elif field.dataType == TIMESTAMP:
        text = regexp_replace(text, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2 ")
        text = when(text.rlike(_YEAR_FIRST_TIMESTAMP_PATTERN), text)
    else:
        for char, escaped in reversed(_ESCAPES.items()):
            text = replace(text, lit(escaped), lit(char))
    return text.try_cast(field.dataType)
