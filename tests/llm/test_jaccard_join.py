"""Tests that the Jaccard join matches a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import duckdb
import pytest

from starloom.llm import jaccard_join as module
from starloom.llm.jaccard_join import jaccard_join
from starloom.llm.queries import near_duplicate_groups, near_duplicate_links
from starloom.specifications import get_specification
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    create_edge_case_documents,
    generate_words,
)
from tests.support.compare import assert_same_rows


def brute_force_jaccard_clusters(texts, n=5, similarity=Fraction(3, 4)):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
        }

    def is_similar(s, t):
        return s and len(s & t) >= similarity * (len(s) + len(t) - len(s & t))

    links = {
        a: [b for b in shingles if a != b and is_similar(shingles[a], shingles[b])]
        for a in shingles
    }
    components = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += links[doc_id]
    return [(a, len(s), components[a], len(links[a])) for a, s in shingles.items()]


def edited(original, n_edits, rng):
    words = list(original)
    for word in generate_words(n_edits, rng.random()):
        words[rng.randrange(len(words))] = word
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    template = generate_words(90, "template")
    story = generate_words(400, "story")
    word_lists = [
        *(edited(template, rng.randint(1, 4), rng) for _ in range(70)),
        *(story[start : start + 70] for start in range(0, 330, 8)),
        *([*generate_words(50, "form"), f"no{serial}"] for serial in range(12)),
        *(
            [*generate_words(30, "footer"), *generate_words(rng.randint(1, 25), seed)]
            for seed in range(20)
        ),
        *(
            [*generate_words(34, "notice"), *generate_words(n_extra, seed)]
            for seed, n_extra in enumerate([0, 9, 9, 9], 30)
        ),
        *(
            [*generate_words(34, "banner"), *generate_words(9, seed)]
            for seed in (40, 41, 41)
        ),
        *[generate_words(30, "copy")] * 9,
        *(generate_words(length, "border") for length in (7, 8, 10)),
        ["Two", "WORDS"],
        ["two\t\n", "words"],
        ["É"],
        ["é"],
    ]
    rng.shuffle(word_lists)
    return dict(enumerate(map(" ".join, word_lists)))


def test_components_and_link_counts_with_edge_cases_and_many_blocks(spark, texts):
    result = jaccard_join(create_edge_case_documents(spark, texts), block_size=8)
    assert result.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_same_rows(
        result.collect(), brute_force_jaccard_clusters({**texts, **EDGE_CASE_TEXTS})
    )


def test_components_stay_exact_when_connected_blocks_are_skipped(spark, texts):
    docs = create_df(spark, texts.items())
    result = jaccard_join(
        docs, shingle_words=3, similarity=0.8, count_links=False, block_size=2
    )
    expected = brute_force_jaccard_clusters(texts, 3, Fraction(4, 5))
    assert_same_rows(result.collect(), [row[:3] for row in expected])


def test_large_near_duplicate_cluster_skips_redundant_tiles(spark, monkeypatch):
    rng = random.Random(2)
    template = generate_words(200, "crowd")
    tile_row_counts = []
    docs = create_df(
        spark, [(i, " ".join(edited(template, 2, rng))) for i in range(300)]
    )

    def spy_map_groups(tiles, *args, original=module.map_groups):
        tile_row_counts.append(tiles.count())
        return original(tiles, *args)

    monkeypatch.setattr(module, "map_groups", spy_map_groups)
    result = jaccard_join(docs, count_links=False, block_size=8)
    assert {row.component_id for row in result.collect()} == {0}
    assert sum(tile_row_counts) < 300 * 300 / 8 / 2


def test_links_very_long_near_duplicates(spark):
    long_text = EDGE_CASE_TEXTS[-4]
    rows = jaccard_join(
        create_df(spark, [(1, long_text), (2, long_text[5000:] + " the end")])
    ).collect()
    assert [(row.component_id, row.n_links) for row in rows] == [(1, 1), (1, 1)]


def test_empty_input(spark):
    assert jaccard_join(create_df(spark, [])).collect() == []


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_join(create_df(spark, []), similarity=0)


@pytest.mark.parametrize("job", [near_duplicate_groups, near_duplicate_links])
def test_matches_reference_sql_on_sample_documents(spark, sample_dir, job):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.execute(get_specification(job.__name__)).fetchall()
    assert_same_rows(job(spark, sample_dir).collect(), expected)
