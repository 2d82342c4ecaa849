"""Tests for the edit-distance join."""

import random

import pytest

from starloom.operators.edit_distance import find_similar_pairs
from tests.support.by_hand import find_pairs_within_edit_distance
from tests.support.compare import assert_same_rows


def add_random_typo(rng, text, alphabet):
    position = rng.randrange(len(text) + 1)
    letter = rng.choice(alphabet)
    return (
        text[:position] + rng.choice(["", letter]) + text[position + rng.randrange(2) :]
    )


def assert_finds_all_pairs(spark, texts, max_edits, **options):
    entries = list(enumerate(sorted(texts)))
    expected = find_pairs_within_edit_distance(entries, max_edits)
    assert len(expected) > 20
    result = find_similar_pairs(spark.createDataFrame(entries), max_edits, **options)
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize(
    ("max_edits", "small_side"), [(1, 1), (2, 1), (2, 1000), (3, 4)]
)
def test_pairs_are_exact_for_any_block_split_threshold(spark, max_edits, small_side):
    rng = random.Random(max_edits)
    texts = ["", "abé🌱abab", "bbaaéébb🌱a"]
    for _ in range(220):
        texts.append(add_random_typo(rng, rng.choice(texts), "abé🌱"))
    assert_finds_all_pairs(spark, set(texts), max_edits, small_side=small_side)


def test_texts_with_long_common_prefix_and_suffix(spark):
    boilerplate = "lorem ipsum " * 5
    texts = {
        f"{boilerplate}{number * 37} elm row{boilerplate}" for number in range(120)
    }
    assert_finds_all_pairs(spark, texts, max_edits=2)
