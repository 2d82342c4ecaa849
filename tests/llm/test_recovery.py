"""Tests that multi-stage operators return the same results under repeated shuffle file loss."""

import random

from starloom.llm.jaccard_join import jaccard_join
from starloom.llm.packing import pack_best_fit
from tests.llm.support import create_df, generate_text
from tests.support.compare import collect_sorted_rows
from tests.support.faults import losing_shuffle_files


def test_jaccard_join_recovers_from_shuffle_file_loss(spark):
    docs = create_df(
        spark, [(i, generate_text(200 + i % 4, seed=i // 4)) for i in range(24)]
    )
    with losing_shuffle_files(spark):
        actual = collect_sorted_rows(
            jaccard_join(docs), "doc_id", "component_id", "n_links"
        )
    assert actual == [(i, i - i % 4, 3) for i in range(24)]


def test_packing_recovers_from_shuffle_file_loss(spark, as_if_large):
    lengths = random.Random(12).choices(range(8, 33), k=60)
    pieces = create_df(spark, enumerate(lengths), "doc_id long, length long")
    expected = collect_sorted_rows(pack_best_fit(pieces, 32))
    with losing_shuffle_files(spark):
        assert collect_sorted_rows(pack_best_fit(pieces, 32)) == expected
