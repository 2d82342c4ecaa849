"""Bayesian language identification from a text, its declared language and its host.

The posterior is proportional to:

    P(text | language) * P(declared language | language) * P(language | host)

The host prior uses hierarchical smoothing: corpus, top-level domain (TLD), registered domain, host.
Each level counts the predicted languages of its *other* texts and backs off to the parent level
when counts are low. The likelihood therefore dominates for long texts, and the prior for short ones.
"""

import html
import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from starloom.llm.corpus import deduplicate_by_id
from starloom.llm.language_model import LanguageModel, parse_language_code
from starloom.llm.tasks import Columns, map_chunks
from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize

# Country-code TLDs, grouped by their dominant language.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_LEVELS = ("suffix", "domain", "host")
_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]{0,252}[^/?#:\s.])"
_SUFFIX = r"\.([^.]+)$"
_DOMAIN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_NOT_PROSE = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|aside|footer)(?=[\s>]).*?(?:</\1\s*>|\z)"
    r"|<[a-z!/?][^<>]*+>"
)
_ENTITY = re.compile(r"&#?\w{1,32};")
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for each source of language evidence.

    ``declared`` is the probability that a declared language is correct. ``suffix`` is the prior
    weight of a country-code TLD's language before any texts are counted. ``smoothing`` is the
    pseudocount that each level of the hierarchy gives to its parent's prior. ``stray`` is the
    probability that a text's language is independent of its host.
    """

    declared: float = 0.9
    suffix: float = 0.7
    smoothing: float = 10
    stray: float = 0.02


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract ``text`` and ``declared`` language from ``html``, keeping ``page_id`` and ``url``."""
    markup = col("html").cast("string")
    tags = [
        nullif(regexp_extract(markup, pattern, 1), lit("")) for pattern in _DECLARATIONS
    ]
    text = regexp_replace(markup, _NOT_PROSE, " ")
    return pages.select(
        "page_id", "url", text.alias("text"), coalesce(*tags).alias("declared")
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    *,
    key: str = "doc_id",
    min_confidence: float = 0.5,
    trust: EvidenceWeights | None = None,
) -> DataFrame:
    """Identify each row's language from its ``text``, ``declared`` tag and ``url`` (or hostname).

    Returns the ``key`` column, ``language`` and ``confidence`` (the highest posterior), plus the
    audit columns ``text_language`` (the text-only prediction), ``declared_language`` and ``host``.
    The language is "und" if the text is null, has no letters, matches none of the model's languages
    or has a confidence below ``min_confidence``. Ties are broken by language code order.

    Null or unparseable tags and URLs are ignored, and long texts are not truncated. Rows with a
    null key are dropped, rows are deduplicated by key, and extra columns are ignored. Empty input
    produces an empty result.
    """
    input_cols = [col(name).cast("string") for name in ("text", "declared", "url")]
    df = deduplicate_by_id(
        df.select(col(key).cast("long").alias("id"), *input_cols), "id"
    )
    scored = materialize(_score_texts(df, model))

    language_indices = range(len(model.languages))
    hosts = materialize(
        scored.groupBy("host")
        .agg(
            array(*[count_if(col("vote") == i) for i in language_indices]).alias(
                "host_votes"
            )
        )
        .withColumns(
            {
                "suffix": _extract_host_part(_SUFFIX),
                "domain": _extract_host_part(_DOMAIN),
            }
        )
    )
    vote_totals = array(
        *[coalesce(F.sum(col("host_votes")[i]), lit(0)) for i in language_indices]
    )
    corpus_votes = np.array(hosts.select(vote_totals).first()[0])
    votes = hosts.withColumn("suffix_language", _get_country_language(col("suffix")))
    for level in _LEVELS[:-1]:
        votes = lookup(
            votes, hosts.groupBy(level).agg(vote_totals.alias(f"{level}_votes")), level
        )

    predict = partial(
        _combine_evidence,
        model.languages,
        corpus_votes,
        trust or EvidenceWeights(),
        min_confidence,
    )
    schema = (
        "id long, language string, confidence double, text_language string,"
        " declared_language string, host string"
    )
    predictions = map_chunks(
        lookup(scored, votes.drop("suffix", "domain"), "host"), predict, schema
    )
    return predictions.withColumnRenamed("id", key)


def _extract_host_part(pattern: str) -> Column:
    return nullif(regexp_extract("host", pattern, 1), lit(""))


def _get_country_language(suffix: Column) -> Column:
    cases = [
        when(suffix.isin(tlds.split()), code) for code, tlds in COUNTRY_SUFFIXES.items()
    ]
    return coalesce(*cases)


def _score_texts(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace each text with its log ``likelihoods`` and most likely language index (``vote``)."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        unescape = partial(_ENTITY.sub, lambda entity: html.unescape(entity[0]))
        texts = [unescape(text or "") for text in chunk["text"].to_pylist()]
        likelihoods = broadcast_model.value.log_likelihoods(
            pa.array(texts, pa.string())
        )
        votes = pa.array(likelihoods.argmax(axis=1), mask=~likelihoods.any(axis=1))
        return chunk["id"], chunk["declared"], chunk["host"], list(likelihoods), votes

    host = nullif(regexp_extract(lower("url"), _HOST, 1), lit(""))
    declared = parse_language_code(col("declared"))
    return map_chunks(
        df.select("id", "text", declared.alias("declared"), host.alias("host")),
        score_chunk,
        "id long, declared string, host string, likelihoods array<double>, vote int",
    )


def _combine_evidence(
    languages: tuple[str, ...],
    corpus_votes: np.ndarray,
    trust: EvidenceWeights,
    min_confidence: float,
    chunk: pa.RecordBatch,
) -> Columns:
    codes = pa.array(languages)
    undetermined = len(languages) - 1
    prior = _compute_host_prior(chunk, codes, corpus_votes, trust)
    # A declared language that the model does not support counts as evidence for "und".
    declared = pc.index_in(chunk["declared"], codes).fill_null(undetermined)
    declared = _one_hot(
        pc.if_else(chunk["declared"].is_valid(), declared, None), len(codes)
    )
    tag_likelihood = np.where(
        declared, trust.declared, (1 - trust.declared) / max(undetermined, 1)
    )

    scores = _to_matrix(chunk["likelihoods"], len(codes)) + np.log(
        prior * tag_likelihood
    )
    confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    has_letters = chunk["vote"].is_valid().to_numpy(zero_copy_only=False)
    is_confident = has_letters & (confidence >= min_confidence)
    predicted = np.where(is_confident, scores.argmax(axis=1), undetermined)
    text_language = codes.take(chunk["vote"].fill_null(undetermined))
    return (
        chunk["id"],
        codes.take(predicted),
        confidence,
        text_language,
        chunk["declared"],
        chunk["host"],
    )


def _compute_host_prior(
    chunk: pa.RecordBatch,
    codes: pa.Array,
    corpus_votes: np.ndarray,
    trust: EvidenceWeights,
) -> np.ndarray:
    """Compute leave-one-out P(language | host) per row, counting each vote at only one level."""
    n_languages = len(codes)
    counted_votes = _one_hot(chunk["vote"], n_languages).astype(float)
    exclusive_votes = {}
    for level in reversed(_LEVELS):
        votes = np.maximum(
            _to_matrix(chunk[f"{level}_votes"], n_languages), counted_votes
        )
        counted_votes, exclusive_votes[level] = votes, votes - counted_votes

    def update_prior(prior: np.ndarray | float, votes: np.ndarray) -> np.ndarray:
        weights = votes + trust.smoothing * prior
        return weights / weights.sum(axis=1, keepdims=True)

    prior = update_prior(1 / n_languages, corpus_votes - counted_votes)
    tld_language = _one_hot(pc.index_in(chunk["suffix_language"], codes), n_languages)
    prior += (
        trust.suffix * tld_language.any(axis=1, keepdims=True) * (tld_language - prior)
    )
    for level in _LEVELS:
        prior = update_prior(prior, exclusive_votes[level])
    return (1 - trust.stray) * prior + trust.stray / n_languages


def _one_hot(indices: pa.Array, width: int) -> np.ndarray:
    return indices.fill_null(-1).to_numpy()[:, None] == np.arange(width)


def _to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert equal-length lists to matrix rows, filling null lists with zeros."""
    matrix = np.zeros((len(lists), width))
    is_valid = lists.is_valid().to_numpy(zero_copy_only=False)
    matrix[is_valid] = lists.flatten().to_numpy().reshape(-1, width)
    return matrix
