"""The erasure register, used to redact erased customers' PII on every warehouse write.

Source systems keep sending a customer's rows after an erasure. Sanitizing on write enforces the
erasure in one place, regardless of which job loads the data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from starloom.model.operational import ADDRESS, CUSTOMER, INVENTORY, ORDER, POS_LINE
from starloom.model.personal import OWNER_COLUMNS, get_pii_columns
from starloom.model.star import CUSTOMER_DIM
from starloom.model.tables import LONG, TEXT, StoredTable, Table, columns
from starloom.operators.joins import lookup
from starloom.storage.keyed_table import KeyedTable

LOYALTY_CARD = "loyalty_card"

# The IDs of erased customers, their loyalty cards and their records (by table name). A POS line's
# entry also lists any unassigned cards that appear in some of its versions.
ERASED_IDS = StoredTable(
    "erased_ids",
    columns(subject=TEXT, erased_id=LONG, unheld_cards=ArrayType(LONG)),
    key=("subject", "erased_id"),
    partitioned_by=("subject",),
)

_OWNER_COLUMN_BY_TABLE = {**OWNER_COLUMNS, CUSTOMER_DIM: "customer_key"}

# Patterns that extract the event ID and customer ID from a raw CSV record. If it has too few or too
# many fields, the customer ID is either the eighth field or the third from the end.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,]*+)'
_CSV_NUMBER_PATTERN = r'\s*"?\s*([+-]?\d+)\s*"?\s*'
_CSV_EVENT_ID_PATTERN = rf"\A{_CSV_NUMBER_PATTERN},"
_CSV_CUSTOMER_ID_PATTERNS = (
    rf"\A(?:{_CSV_FIELD_PATTERN},){{7}}{_CSV_NUMBER_PATTERN}(?:,|\z)",
    rf"\A(?:{_CSV_FIELD_PATTERN},){{7}}(?s:.*,)?{_CSV_NUMBER_PATTERN}(?:,[^,]*+){{2}}\z",
)


class ErasureRegister:
    """Tracks erased IDs and redacts PII from the rows that match them."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ERASED_IDS)

    def screen(self, table: Table, df: DataFrame) -> DataFrame:
        """Set the PII columns of erased customers to null."""
        pii_columns = self.guarded_columns(table)
        if not pii_columns or not self.table.exists():
            return df
        redacted = {name: when(~col("_erased"), col(name)) for name in pii_columns}
        return self._flagged(table, df).withColumns(redacted).select(*df.columns)

    def exposed(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows that still contain an erased customer's PII."""
        has_pii = " OR ".join(
            f"{name} IS NOT NULL" for name in self.guarded_columns(table)
        )
        return (
            self._flagged(table, df)
            .where(f"_erased AND ({has_pii})")
            .select(*df.columns)
        )

    @staticmethod
    def guarded_columns(table: Table) -> list[str]:
        """Return the columns to redact: the raw payload, or PII in any copy of customer data."""
        if "payload" in table.schema.names:
            return ["payload"]
        return get_pii_columns(table) if _find_base_table(table) else []

    def _flagged(self, table: Table, df: DataFrame) -> DataFrame:
        """Add an ``_erased`` flag for erased customers' rows and their versions with no owner."""
        owner_refs, record_refs = _get_subject_references(table)
        has_no_owner = isnull(coalesce(*[id_col for _, id_col in owner_refs]))
        df = df.withColumns(
            {"_erased": lit(False), "_row": xxhash64(*table.schema.names)}
        )
        for index, (subject, id_col) in enumerate([*owner_refs, *record_refs]):
            ids_df = self.table.read().where(col("subject") == subject)
            joined_df = lookup(
                df.withColumn("erased_id", id_col),
                ids_df,
                "erased_id",
                spread_by="_row",
            )
            is_match = isnotnull("subject")
            if index >= len(owner_refs):
                is_match &= has_no_owner | array_contains(
                    "unheld_cards", owner_refs[0][1]
                )
            is_erased = col("_erased") | is_match.eqNullSafe(True)
            df = joined_df.withColumn("_erased", is_erased).drop(
                *ERASED_IDS.schema.names
            )
        return df


def _find_base_table(table: Table) -> Table | None:
    """Return the customer data table that this one (e.g. a replica or history) copies, if any."""
    column_names = set(table.schema.names)
    for base_table, owner_column in _OWNER_COLUMN_BY_TABLE.items():
        if owner_column in column_names and column_names.intersection(
            get_pii_columns(base_table)
        ):
            return base_table
    return None


def _get_subject_references(
    table: Table,
) -> tuple[list[tuple[str, Column]], list[tuple[str, Column]]]:
    """Return the (subject, ID column) pairs for a row's owner and those for the record itself."""
    if "payload" not in table.schema.names:
        base_table = _find_base_table(table)
        subject = LOYALTY_CARD if base_table is POS_LINE else CUSTOMER.name
        is_record = base_table not in (CUSTOMER, CUSTOMER_DIM)
        record_refs = [(base_table.name, col(base_table.key))] if is_record else []
        return [(subject, col(_OWNER_COLUMN_BY_TABLE[base_table]))], record_refs
    if "entity" in table.schema.names:
        owner_ref, *record_refs = (
            (entity.name, _extract_payload_id(rf'"{entity.key}"\s*:\s*"?\s*([+-]?\d+)'))
            for entity in (CUSTOMER, ADDRESS, ORDER)
        )
        return [owner_ref], record_refs
    owner_refs = [
        (CUSTOMER.name, _extract_payload_id(pattern))
        for pattern in _CSV_CUSTOMER_ID_PATTERNS
    ]
    return owner_refs, [(INVENTORY.name, _extract_payload_id(_CSV_EVENT_ID_PATTERN))]


def _extract_payload_id(pattern: str) -> Column:
    return regexp_extract("payload", pattern, 1).try_cast(LONG)
