"""Pipeline stages that apply the operators as document filters, preserving all columns.

Every stage drops rows with a null ``doc_id``, deduplicates by ``doc_id``, passes extra columns
through regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, size, when

from starloom.llm.corpus import deduplicate_by_id, exclude_documents_by_id
from starloom.llm.decontamination import find_leaks, split_question_and_answer
from starloom.llm.jaccard_join import jaccard_join
from starloom.llm.language_id import identify_languages
from starloom.llm.language_model import UNDETERMINED, train_language_model
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.runtime.scratch import scratch_scope


def keep_identified_languages(docs: DataFrame) -> DataFrame:
    """Drop documents whose language is undetermined, such as those without text or letters.

    The model is trained on the documents' own ``lang`` tags. ``lang`` is also used as the declared
    language, and ``source`` as the host. If no text is tagged, there is no training data and all
    documents are kept.
    """
    docs = deduplicate_by_id(docs)
    model = train_language_model(docs)
    if model.languages == (UNDETERMINED,):
        return docs
    with scratch_scope(docs.sparkSession) as retain:
        inputs = docs.selectExpr("doc_id", "text", "lang AS declared", "source AS url")
        predictions = identify_languages(inputs, model)
        rejected_ids = retain(
            predictions.where(col("language") == UNDETERMINED).select("doc_id")
        )
    return exclude_documents_by_id(docs, rejected_ids)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents left blank by this.

    ``n_chars`` is recomputed for modified texts. Null or empty input texts are kept unchanged.
    """
    ranges_column = "_".join(["removed", "_" * max(map(len, docs.columns))])
    is_modified = size(ranges_column) > 0
    n_chars = when(is_modified, length("text").cast("long")).otherwise(col("n_chars"))
    return (
        remove_repeated_lines(docs, ranges_column=ranges_column)
        .where(~is_modified | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .drop(ranges_column)
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster. All blank texts are kept."""
    docs = deduplicate_by_id(docs)
    components = jaccard_join(docs, count_links=False)
    return exclude_documents_by_id(docs, components.where("doc_id <> component_id"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents containing an item from ``benchmark`` (columns ``item_id`` and ``text``)."""
    docs = deduplicate_by_id(docs)
    return exclude_documents_by_id(
        docs, find_leaks(docs, split_question_and_answer(benchmark))
    )
