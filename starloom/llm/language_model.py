"""Per-language text likelihoods from byte trigram counts over a labelled corpus."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, regexp_extract, when

from starloom.llm.tasks import Columns, map_partitions
from starloom.llm.words import (
    ALPHABETIC_BYTE_MAP,
    SPACE,
    Ragged,
    normalize_texts,
    to_padded_bytes,
)
from starloom.runtime.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_HASH_BITS = 16
_NUM_BUCKETS = 2**_HASH_BITS
_TRIGRAMS_PER_BYTE = 3
_MIN_UNSEEN_SHARE = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed trigrams, with one row per language.

    The last language is ``und`` (undetermined). Its trigram distribution is uniform, so it scores
    highest for text that matches none of the other languages.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) log-likelihood matrix. Texts without letters score all 0."""
        buckets = _hash_trigrams(texts)
        non_empty = np.flatnonzero(buckets.sizes)
        totals = np.zeros((len(buckets), len(self.languages)))
        for lang_index, log_probs in enumerate(self.log_probabilities):
            totals[non_empty, lang_index] = np.add.reduceat(
                log_probs[buckets.values], buckets.offsets[non_empty]
            )
        return totals / _TRIGRAMS_PER_BYTE


def parse_language_code(tag: Column) -> Column:
    """Extract the primary subtag of a language tag ("pt" from "pt-BR"), or null if it has none."""
    code = regexp_extract(lower(tag.cast("string")), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return when(~code.isin("", UNDETERMINED), code)


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train a model by counting ``text`` trigrams per ``lang``, skipping rows missing either.

    Counts are pre-aggregated within each task, so shuffle size does not grow with a task's input.
    """
    examples = labelled_docs.select(
        parse_language_code(col("lang")).alias("lang"), col("text").cast("string")
    )
    partial_counts = map_partitions(
        examples.dropna(), _count_trigrams, "lang string, cell int, n long"
    )
    with scratch_scope(labelled_docs.sparkSession):
        totals = materialize(
            partial_counts.groupBy("lang", "cell").agg(F.sum("n").alias("n"))
        )
        languages = sorted(
            row.lang for row in totals.select("lang").distinct().collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"{len(languages)} languages are labelled; {MAX_LANGUAGES} would fit"
            )
        table = totals.toArrow()

    counts = np.zeros((len(languages) + 1, _NUM_BUCKETS), np.float32)
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, table["cell"].to_numpy()] = table["n"].to_numpy()
    n_distinct = np.count_nonzero(counts, axis=1)[:, None]
    total = counts.sum(axis=1, keepdims=True)
    # Witten-Bell smoothing: estimate the unseen mass from the observed rate of new trigrams.
    unseen_mass = np.maximum(
        (n_distinct + 1) / (n_distinct + total + 1), _MIN_UNSEEN_SHARE
    ).astype(np.float32)
    probabilities = (1 - unseen_mass) * counts / np.maximum(
        total, 1
    ) + unseen_mass / _NUM_BUCKETS
    return LanguageModel((*languages, UNDETERMINED), np.log(probabilities))


def _count_trigrams(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = defaultdict(int)
    for chunk in chunks:
        for lang in chunk["lang"].unique():
            buckets = _hash_trigrams(
                chunk["text"].filter(pc.equal(chunk["lang"], lang))
            )
            counts[lang.as_py()] += np.bincount(buckets.values, minlength=_NUM_BUCKETS)
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled")
    for lang, totals in counts.items():
        buckets = np.flatnonzero(totals)
        yield pa.repeat(lang, len(buckets)), buckets, totals[buckets]


def _hash_trigrams(texts: pa.Array) -> Ragged:
    """Return the hash bucket of the trigram centred on each byte of each word."""
    padded = to_padded_bytes(normalize_texts(texts), ALPHABETIC_BYTE_MAP)
    codes = padded.values.astype(np.uint32)
    trigrams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    buckets = (trigrams * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS)).astype(np.intp)
    return Ragged(buckets, padded.offsets).where(padded.values[1:-1] != SPACE)
