"""Jobs that run each operator on a directory of tables with production parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from starloom.llm.chat_format import format_chats
from starloom.llm.corpus import read_table
from starloom.llm.decontamination import find_leaks, split_question_and_answer
from starloom.llm.fingerprints import compare_snapshots
from starloom.llm.jaccard_join import jaccard_join
from starloom.llm.language_id import identify_languages, extract_page_evidence
from starloom.llm.language_model import train_language_model
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.packing import pack_best_fit, assemble_sequences
from starloom.llm.pii import replace_personal_data
from starloom.llm.token_counts import count_tokens
from starloom.llm.token_pieces import tokenize_into_pieces
from starloom.llm.toxicity import score_toxicity, train_toxicity_model
from starloom.llm.unigram import Vocabulary
from starloom.runtime.secret import get_masking_secret

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
FOLDS = 5


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return jaccard_join(read_table(spark, data_dir, "documents"), count_links=False)


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language using a model trained on the labelled documents."""
    model = train_language_model(read_table(spark, data_dir, "documents"))
    evidence = extract_page_evidence(read_table(spark, data_dir, "pages"))
    return identify_languages(evidence, model, key="page_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing benchmark items, returning one row per document and item."""
    items = split_question_and_answer(read_table(spark, data_dir, "benchmark"))
    return find_leaks(read_table(spark, data_dir, "documents"), items)


def changed_paragraphs(
    spark: SparkSession, data_dir: str, *, earlier_dir: str
) -> DataFrame:
    """Return the paragraphs added to or removed from each document since an earlier snapshot."""
    old_docs, new_docs = (
        read_table(spark, directory, "documents")
        for directory in (earlier_dir, data_dir)
    )
    return compare_snapshots(old_docs, new_docs)


def document_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document."""
    vocabulary = Vocabulary.from_sentencepiece(
        _tokenizer_path(tokenizer_dir, COUNTING_VOCABULARY)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and return each document's text and removed ranges."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, ranges_column="removed_lines")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations as training text, dropping prefixes of longer conversations."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth are ``held_out`` from training for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs.where(~is_held_out), labels.where(~is_held_out))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates keyed by the masking secret."""
    return replace_personal_data(
        read_table(spark, data_dir, "documents"), get_masking_secret(spark)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return compute_packing_layout(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def training_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packed training sequences with their token ids and document start offsets."""
    pieces = _tokenize_for_packing(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return assemble_sequences(pack_best_fit(pieces, SEQUENCE_TOKENS))


def compute_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, split and pack documents, replacing token ids with an ``ids_crc32`` checksum."""
    pieces = _tokenize_for_packing(docs, tokenizer_dir).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_best_fit(pieces.drop("ids"), SEQUENCE_TOKENS)


def _tokenize_for_packing(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    return tokenize_into_pieces(
        docs, tokenizer_path, max_length=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT_ID
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"name the folder that holds {filename} in tokenizer_dir or TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, filename)
