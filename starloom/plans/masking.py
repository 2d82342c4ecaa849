"""Masked customer dimension for analysts: no names, passwords, full emails, cards or streets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    right,
    substring_index,
    when,
    year,
)

from starloom.functions.text import clean_email, pseudonymize
from starloom.model.star import PRIOR_CUSTOMER_DIM
from starloom.model.tables import BOOLEAN, INT, LONG, TEXT, StoredTable, columns
from starloom.runtime.secret import get_masking_secret
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse

MASKED_CUSTOMERS = StoredTable(
    "customer_dim_masked",
    columns(
        surrogate_key=LONG,
        email_token=TEXT,
        email_domain=TEXT,
        card_last4=TEXT,
        birth_year=INT,
        referral_type=TEXT,
        is_preferred=BOOLEAN,
        is_active=BOOLEAN,
        shipping_state=TEXT,
        shipping_zip3=TEXT,
    ),
    key=("surrogate_key",),
)


def mask_customers(dimension: DataFrame, secret: str) -> DataFrame:
    """Mask and generalize the dimension's PII. Email tokens are deterministic for a given secret."""
    email = clean_email("email")
    card = col("credit_card_number")
    zip_code = col("shipping_zip")
    return dimension.withColumns(
        {
            "email_token": pseudonymize(email, secret),
            "email_domain": when(email.contains("@"), substring_index(email, "@", -1)),
            "card_last4": when(length(card) >= 8, right(card, lit(4))),
            "birth_year": year("date_of_birth"),
            "shipping_zip3": when(
                zip_code.rlike(r"\A[0-9]{5}"), left(zip_code, lit(3))
            ),
        }
    ).select(*MASKED_CUSTOMERS.schema.names)


def customer_dim_masked(
    spark: SparkSession,
    data_dir: str,
    *,
    secret: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write and return a masked copy of the imported customer dimension.

    Requires a secret from the argument, the Spark config ``spark.starloom.masking.secret`` or the
    environment variable ``STARLOOM_MASKING_SECRET``.
    """
    secret = secret or get_masking_secret(spark)
    dimension = ParquetSource(spark, data_dir).read(PRIOR_CUSTOMER_DIM)
    table = Warehouse(spark, warehouse_dir).table(MASKED_CUSTOMERS)
    table.replace(mask_customers(dimension, secret))
    return table.read()
