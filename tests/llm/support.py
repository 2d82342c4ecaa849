"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count row ranges removed node shingle digest_a id size part place score language n_tokens"
    " fingerprint edits kind declared url length"
).split()


def create_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with at most three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    new_columns = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(new_columns, lit("mine")))


def collect_by_id(df, key_col="doc_id"):
    """Collect rows into a dict keyed by `key_col`, asserting that the keys are unique."""
    rows = df.collect()
    assert len({row[key_col] for row in rows}) == len(rows)
    return {row[key_col]: row for row in rows}


def read_rows(data_dir, table_name):
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_tokenizer_path(file_name):
    """Return the path to a public tokenizer file, or skip the test if TOKENIZER_DIR is unset."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def generate_words(n_words, seed):
    """Generate random synthetic words that rarely repeat."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdklmnrst" for v in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 6))) for _ in range(n_words)
    ]


def generate_text(n_words, seed, per_line=12):
    """Generate synthetic text with `per_line` words per line."""
    words = generate_words(n_words, seed)
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, n_words, per_line)
    )


LONG_TEXT = generate_text(60_000, seed="long")

# Expected result after the operators deduplicate EDGE_CASE_ROWS: one text per ID.
EDGE_CASE_TEXTS = {
    -7: None,
    -6: "",
    -5: " \t\n\r\n",
    -4: LONG_TEXT,
    -3: generate_text(40, "sent twice"),
    -2: "z " + generate_text(40, "sorts last"),
    -1: "É́ ß İ 中文 😀\x00 a b " + "x" * 50_000,
    2**63 - 1: "one",
}
EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS.items(),
    (-3, EDGE_CASE_TEXTS[-3]),
    (-2, "a " + generate_text(40, "sorts first")),
    (-2, None),
    (None, generate_text(40, "no id")),
    (None, None),
]


def create_edge_case_documents(spark, texts_by_id):
    """Create documents from `texts_by_id` and EDGE_CASE_ROWS, with nulls and conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, [*texts_by_id.items(), *EDGE_CASE_ROWS], DOCUMENTS_SCHEMA)
    )
