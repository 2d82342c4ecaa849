"""Parsing and validation of e-commerce JSON change messages against their table schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    from_json,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructField

from starloom.model.tables import DATE, TEXT, TIMESTAMP, SourceTable, columns

# ISO 8601 without a time zone. Spark's JSON reader would also accept numbers and looser formats.
_ISO_PATTERNS = {
    DATE: r"\A(?!0000)\d{4}-\d\d-\d\d\z",
    TIMESTAMP: r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?\z",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_END_MARKER_SQL = "string(xxhash64(payload))"


def parse_json_messages(
    records_df: DataFrame, tables: Sequence[SourceTable]
) -> DataFrame:
    """Parse each landing-feed payload with the schema of the table given by its ``entity``.

    The result keeps the input columns and adds one struct column named after each table, plus
    ``row_id``, ``updated_at``, ``supplied_fields`` and ``reason``. ``reason`` is null for a valid
    message, and otherwise ``unknown_entity``, ``null_payload``, ``unreadable`` (not a single JSON
    object, or a numeric or boolean type mismatch), ``missing:<column>`` or ``invalid:<column>``.
    """
    parsed_df = records_df.withColumns(
        {f"_{table.name}": _parse_payload(table) for table in tables}
    )
    typed_df = parsed_df.withColumns({table.name: _cast_row(table) for table in tables})
    validation_result = coalesce(
        *[when(_matches_entity(table), _validate_message(table)) for table in tables]
    )
    is_valid = isnull("verdict.reason")
    return typed_df.withColumn("verdict", validation_result).select(
        *records_df.columns,
        *[table.name for table in tables],
        *[
            when(is_valid, col(f"verdict.{name}")).alias(name)
            for name in ("row_id", "updated_at", "supplied_fields")
        ],
        when(isnull("verdict"), "unknown_entity")
        .otherwise(col("verdict.reason"))
        .alias("reason"),
    )


def _matches_entity(table: SourceTable) -> Column:
    return col("entity") == table.name


def _parse_payload(table: SourceTable) -> Column:
    """Parse the payload with the table's schema, leaving dates and timestamps as strings.

    Spark stops parsing after the first JSON value. To detect trailing content, the payload is
    wrapped in an array with an end marker derived from its hash, which any such content displaces.
    """
    field_types = {
        field.name: TEXT if field.dataType in _ISO_PATTERNS else field.dataType
        for field in table.payload_fields
    }
    envelope_schema = columns(
        objects=ArrayType(columns(**field_types, _seal=TEXT)), malformed=TEXT
    )
    envelope = format_string(
        '{"objects": [%s, {"_seal": "%s"}]}', "payload", expr(_END_MARKER_SQL)
    )
    return when(
        _matches_entity(table),
        from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS),
    )


def _cast_row(table: SourceTable) -> Column:
    field_exprs = [
        f"{_cast_field_sql(table, field)} AS {field.name}"
        for field in table.payload_fields
    ]
    return expr(f"struct({', '.join(field_exprs)})")


def _cast_field_sql(table: SourceTable, field: StructField) -> str:
    raw_sql = _raw_field_sql(table, field.name)
    if field.dataType not in _ISO_PATTERNS:
        return raw_sql
    iso_match_sql = f"regexp_substr({raw_sql}, r'{_ISO_PATTERNS[field.dataType]}')"
    return f"try_cast({iso_match_sql} AS {field.dataType.simpleString()})"


def _raw_field_sql(table: SourceTable, name: str) -> str:
    return f"get(_{table.name}.objects, 0).{name}"


def _validate_message(table: SourceTable) -> Column:
    row, envelope = table.name, f"_{table.name}"
    rejection_rules = {
        "null_payload": "payload IS NULL",
        "unreadable": f"{envelope}.malformed IS NOT NULL"
        f" OR get({envelope}.objects, 1)._seal IS DISTINCT FROM {_END_MARKER_SQL}",
    }
    for name in (table.key, table.updated_at):
        rejection_rules[f"missing:{name}"] = f"{_raw_field_sql(table, name)} IS NULL"
    for name in (
        field.name for field in table.payload_fields if field.dataType in _ISO_PATTERNS
    ):
        is_present = f"{_raw_field_sql(table, name)} IS NOT NULL"
        rejection_rules[f"invalid:{name}"] = f"{is_present} AND {row}.{name} IS NULL"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    non_null_flags = [
        f"int({row}.{field.name} IS NOT NULL)" for field in table.payload_fields
    ]
    return struct(
        col(f"{row}.{table.key}").alias("row_id"),
        col(f"{row}.{table.updated_at}").alias("updated_at"),
        expr(" + ".join(non_null_flags)).alias("supplied_fields"),
        expr(f"CASE {when_clauses} END").alias("reason"),
    )
