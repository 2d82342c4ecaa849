"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages but the last preserve the input columns, including extra columns with any name; the
last stage ignores extra columns.

Every stage processes texts of any length without truncation, drops rows with a null ``doc_id``,
and returns empty output for empty input. Rows are deduplicated by ``doc_id``, keeping the one whose
text sorts last. Nulls in ``lang``, ``source`` and ``n_chars`` are preserved.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.cli import main
from starloom.llm import stages
from starloom.llm.corpus import read_table
from starloom.llm.queries import compute_packing_layout
from starloom.runtime.scratch import scratch_scope


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, including null and empty texts.

    A null ``lang`` or ``source`` is not used as evidence. A text is unidentified if no language
    reaches a probability of 0.5. If no text has a ``lang`` label, all documents are kept.
    """
    return stages.keep_identified_languages(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows and drop documents that contain only duplicates.

    Each window is kept in the document with the smallest ``doc_id``. ``n_chars`` is recomputed for
    modified texts. Null and empty texts pass through unchanged.
    """
    return stages.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster, plus all null and blank texts."""
    return stages.drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the benchmark table. Null and empty texts are kept."""
    return stages.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, returning one row per chunk.

    A null or empty text counts as one EOS token. Equal-length chunks are ordered by hashed ID.
    """
    return compute_packing_layout(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor recomputes at most part of one stage. A stage's other scratch files are
    deleted as soon as it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs_by_area={"Pipeline": (run,)}, program="corpus_pipeline.py")
