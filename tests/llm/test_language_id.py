"""Tests for language identification from text, with metadata resolving ambiguous cases."""

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.corpus import read_table
from starloom.llm.language_id import identify_languages, extract_page_evidence
from starloom.llm.language_model import train_language_model
from starloom.llm.queries import page_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

LANGUAGE_SIGNALS_SCHEMA = "doc_id long, text string, declared string, url string"
LABELLED_SCHEMA = "text string, lang string"

# Synthetic training texts. The last word is equally likely in both languages.
ENGLISH = "the quick brown fox jumps over the lazy dog while they watch hotel"
GERMAN = "der flinke braune fuchs springt am faulen hund vorbei zumal hotel"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(ENGLISH, "en-GB"), (GERMAN, " DE")] * 50 + [
        (None, "fr"),
        ("text", None),
        ("x", "?"),
    ]
    return train_language_model(create_df(spark, rows, LABELLED_SCHEMA))


def test_training_ignores_invalid_labels_and_null_text(model):
    assert model.languages == ("de", "en", "und")
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(1, abs=1e-3)


def test_each_metadata_signal_resolves_ambiguous_text(spark, model):
    cases = [
        ("hotel", "de-AT", None, "de"),
        ("hotel", "en", None, "en"),
        ("hotel", None, "https://unseen.example.de/a", "de"),
        ("hotel", None, "unseen.example.co.uk", "en"),
        ("hotel", None, "http://user@DE.big.example:80/x", "de"),
        ("hotel", None, "http://en.big.example/x", "en"),
        ("hotel", None, "http://new.german.example/x", "de"),
        ("hotel", None, "http://new.english.example/x", "en"),
        (ENGLISH, "de", "http://de.big.example/x", "en"),
        ("совсем другой язык и другое письмо", "en", "http://en.big.example/x", "und"),
        ("12345 !!!", "en", "http://en.big.example/x", "und"),
    ]
    hosts = {
        "de.big": GERMAN,
        "en.big": ENGLISH,
        "www.german": GERMAN,
        "www.english": ENGLISH,
    }
    host_rows = [
        (text, None, f"http://{host}.example/") for host, text in hosts.items()
    ] * 30
    df = create_df(
        spark,
        [(i, *case[:3]) for i, case in enumerate(cases + host_rows)],
        LANGUAGE_SIGNALS_SCHEMA,
    )
    actual = collect_by_id(identify_languages(df, model, min_confidence=0.7))
    assert [actual[i].language for i in range(len(cases))] == [
        case[3] for case in cases
    ]
    assert (actual[4].host, actual[0].declared_language) == ("de.big.example", "de")


def test_edge_cases_and_ambiguous_text_without_metadata(spark, model):
    entity_encoded = "".join(f"&#{ord(char)};" for char in GERMAN) + f"&#{'9' * 5000};"
    df = create_df(
        spark,
        [*EDGE_CASE_ROWS, (1, "hotel", "", "::"), (2, entity_encoded)],
        LANGUAGE_SIGNALS_SCHEMA,
    )
    actual = collect_by_id(
        identify_languages(with_conflicting_columns(df), model, min_confidence=0.7)
    )
    assert {key: row.language for key, row in actual.items()} == {
        **dict.fromkeys([*EDGE_CASE_TEXTS, 1], "und"),
        2: "de",
    }
    assert all(0 < row.confidence <= 1 for row in actual.values())


def test_empty_tables(spark, model):
    assert (
        identify_languages(
            create_df(spark, [], LANGUAGE_SIGNALS_SCHEMA), model
        ).collect()
        == []
    )
    untrained = train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    result = identify_languages(
        create_df(spark, [(1, ENGLISH, "en")], LANGUAGE_SIGNALS_SCHEMA), untrained
    )
    assert collect_sorted_rows(result, "language") == [("und",)]


def test_extracts_text_and_declared_language_from_html(spark):
    pages = [
        "<HTML class=a LANG='pt-BR'><script>var a='</p>'</script><nav>menu</nav><p>um <b>dois",
        '<meta content="fr" http-equiv="Content-Language"><!-- <p>no -->a < b<style>unclosed',
        None,
    ]
    df = create_df(spark, enumerate(pages), "page_id long, html string, url string")
    actual = [
        (text and text.split(), tag)
        for _, _, text, tag in collect_sorted_rows(extract_page_evidence(df))
    ]
    assert actual == [(["um", "dois"], "pt-BR"), (["a", "<", "b"], "fr"), (None, None)]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    model = train_language_model(
        read_table(spark, sample_dir, "documents").where("doc_id % 2 = 0")
    )
    held_out = [row for row in read_rows(sample_dir, "documents") if row["doc_id"] % 2]
    predictions = model.log_likelihoods(
        pa.array([row["text"] for row in held_out])
    ).argmax(axis=1)
    assert (
        np.mean(
            [model.languages[i] == row["lang"] for i, row in zip(predictions, held_out)]
        )
        > 0.97
    )


def test_sample_page_languages_match_url_paths(spark, sample_dir):
    actual = collect_by_id(page_languages(spark, sample_dir), "page_id")
    pages = read_rows(sample_dir, "pages")
    assert (
        np.mean([f"/{actual[p['page_id']].language}/" in p["url"] for p in pages])
        > 0.97
    )
