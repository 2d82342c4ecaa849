"""Duplicate detection: accounts that belong to one person and addresses that differ by a typo."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from starloom.functions.addresses import normalize_address
from starloom.functions.text import clean_email, null_if_empty, trim_whitespace
from starloom.model.operational import ADDRESS, CUSTOMER
from starloom.operators.changelog import top_n_per_group
from starloom.operators.edit_distance import find_similar_pairs
from starloom.operators.graphs import connected_components
from starloom.operators.joins import lookup
from starloom.storage.warehouse import open_source

# Shorter strings are address fragments, which produce false-positive matches.
MIN_ADDRESS_LENGTH = 20


def cluster_linked_accounts(customers: DataFrame, max_holders: int) -> DataFrame:
    """Return each account with the lowest customer ID and the size of its cluster.

    Accounts are linked by a shared email, card or loyalty number in any of their rows. Values
    shared by more than ``max_holders`` accounts are treated as placeholders and ignored.
    """
    identifiers = {
        "email": clean_email("customer_email"),
        "card": null_if_empty(trim_whitespace("customer_credit_card_number")),
        "loyalty": col("customer_loyalty_number").cast("string"),
    }
    account_identifiers = (
        customers.withColumns(identifiers)
        .unpivot("customer_id", list(identifiers), "kind", "value")
        .where("value IS NOT NULL")
        .distinct()
    )
    # max_holders + 1 accounts are enough to detect a placeholder, so avoid shuffling the rest.
    ranked = top_n_per_group(
        account_identifiers, ["kind", "value"], ["customer_id"], max_holders + 1, "rank"
    )
    identifier_window = Window.partitionBy("kind", "value")
    # Linking each account to the lowest ID per identifier connects them without pairwise edges.
    edges = (
        ranked.select(
            F.min("customer_id").over(identifier_window).alias("first_holder"),
            "customer_id",
            count("*").over(identifier_window).alias("holders"),
        )
        .where(
            (col("customer_id") != col("first_holder"))
            & (col("holders") <= max_holders)
        )
        .drop("holders")
    )
    components = connected_components(edges).toDF("customer_id", "component")
    clusters = components.groupBy("component").agg(
        F.min("customer_id").alias("master"), count("*").alias("size")
    )
    accounts = customers.select("customer_id").distinct()
    return accounts.join(
        lookup(components, clusters, "component"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(master, customer_id) AS master_customer_id",
        "coalesce(size, 1) AS group_size",
    )


def find_similar_addresses(addresses: DataFrame, max_edits: int) -> DataFrame:
    """Return all pairs of distinct normalized addresses within an edit distance of ``max_edits``.

    Each normalized address is identified by its lowest address ID.
    """
    distinct_addresses = (
        addresses.withColumn("text", normalize_address("customer_address"))
        .where(length("text") >= MIN_ADDRESS_LENGTH)
        .groupBy("text")
        .agg(F.min("customer_address_id").alias("id"))
    )
    pairs = find_similar_pairs(distinct_addresses.select("id", "text"), max_edits)
    return pairs.toDF("address_id_a", "address_id_b", "distance")


def customer_identity_groups(
    spark: SparkSession, data_dir: str, *, max_holders: int = 10
) -> DataFrame:
    """Cluster accounts that are transitively linked by shared emails, cards or loyalty numbers."""
    return cluster_linked_accounts(
        open_source(spark, data_dir).read(CUSTOMER), max_holders
    )


def similar_addresses(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Report pairs of current customer addresses that differ only by minor typos."""
    return find_similar_addresses(
        open_source(spark, data_dir).current(ADDRESS), max_edits
    )
