"""Impute missing product categories from name, description and brand.

A word contributes its log lift to each category in which it is significantly more frequent than
elsewhere. The model is a table of word-category weights that Spark joins to the tokenized
products, so there is no limit on vocabulary size or the number of categories.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    lower,
    regexp_extract_all,
    sqrt,
    when,
)

from starloom.analytics.inputs import load_report_inputs
from starloom.model.star import NOT_AVAILABLE
from starloom.operators.changelog import first_per_group
from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize

# Hold out one in N labelled products to evaluate model accuracy.
HOLD_OUT_EVERY = 5

# Words with similar frequency everywhere are uninformative and would add to every category's score.
_MIN_LIFT = 2
# With many categories, any word is frequent in some by chance. A category must have a minimum share
# of the word's occurrences, or exceed the expected count by enough standard deviations.
_MIN_SHARE = 0.05
_MIN_DEVIATIONS = 3
# Pseudo-count of products added to each category, with catalogue-wide word frequencies.
_SMOOTHING = 5


def predict_categories(product_dim: DataFrame) -> DataFrame:
    """Return each product with its split (train, test or fill) and predicted category.

    Products with no informative words fall back to the most frequent category.
    """
    split = (
        when(col("category") == NOT_AVAILABLE, "fill")
        .when(col("surrogate_key") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    text = lower(concat_ws(" ", "name", "description", "brand"))
    words = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0))
    products = materialize(
        product_dim.select(
            "product_id", "category", split.alias("split_name"), words.alias("words")
        )
    )
    training = products.where("split_name = 'train'")
    category_sizes = training.groupBy("category").agg(count("*").alias("size"))
    fallback = (
        category_sizes.orderBy(desc("size"), "category")
        .limit(1)
        .select("category")
        .scalar()
    )

    scores = (
        products.select("product_id", explode("words").alias("word"))
        .join(materialize(_compute_word_votes(training, category_sizes)), "word")
        .groupBy("product_id", col("category").alias("choice"), "size")
        .agg(F.sum("vote").alias("votes"))
    )
    rank_order = [desc(col("votes") + _fixed_point_log(col("size"))), "choice"]
    predictions = first_per_group(scores, ["product_id"], rank_order)
    return products.join(predictions, "product_id", "left").select(
        "product_id",
        "category",
        "split_name",
        coalesce("choice", fallback).alias("predicted_category"),
    )


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product so that missing categories can be imputed."""
    return predict_categories(load_report_inputs(spark, data_dir).keyed_products())


def _compute_word_votes(training: DataFrame, category_sizes: DataFrame) -> DataFrame:
    """Return informative word-category pairs with the category ``size`` and log lift (``vote``)."""
    n_products = max(training.count(), 1)
    occurrences = training.select("category", explode("words").alias("word"))
    pair_counts = occurrences.groupBy("word", "category").agg(
        count("*").alias("inside")
    )
    word_counts = pair_counts.groupBy("word").agg(F.sum("inside").alias("anywhere"))
    rate_inside = (
        f"(inside + {_SMOOTHING} * anywhere / {n_products}) / (size + {_SMOOTHING})"
    )
    rate_outside = f"(anywhere - inside + 1) / ({n_products} - size + 1)"
    lift = expr(rate_inside) / expr(rate_outside)
    expected_count = col("size") / n_products * col("anywhere")
    is_significant = (col("inside") >= _MIN_SHARE * col("anywhere")) | (
        col("inside") - expected_count >= _MIN_DEVIATIONS * sqrt(expected_count + 1)
    )
    return (
        lookup(
            lookup(pair_counts, word_counts, "word", "inner"),
            category_sizes,
            "category",
            "inner",
        )
        .where((lift >= _MIN_LIFT) & is_significant)
        .select("word", "category", "size", _fixed_point_log(lift).alias("vote"))
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the log scaled by 1e6 as a long, so sums and ties do not depend on row order."""
    return F.round(log(value) * 1e6).cast("long")
