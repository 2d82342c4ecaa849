"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms toxic documents and leaves the rest unreviewed, so no document is treated as a
negative. The features are words and stems that are significantly more frequent in confirmed
documents than in the corpus. Sampling, feature selection and scoring run in Spark; the model is
fitted on the driver, using a matrix whose size is bounded by the training parameters.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, try_divide, when, xxhash64

from starloom.llm.corpus import broadcast_if_small, select_document_texts
from starloom.llm.pu_learning import SparseRows, fit_non_negative_pu, sigmoid
from starloom.llm.shingles import build_shingle_sets
from starloom.llm.tasks import Columns, map_chunks
from starloom.llm.words import ALPHABETIC_BYTE_MAP, Ragged, normalize_texts, hash_words
from starloom.runtime.scratch import materialize, scratch_scope

_STEM_BYTES = (4, 6)
_SIGNATURE_WORDS = 5
# A feature must be at least twice as frequent in confirmed documents. It gets full weight once its
# G-test reaches three standard deviations. Weaker features are shrunk, and mainly serve to rank
# texts that have no stronger ones.
_MIN_LIFT = 2
_MIN_G_STATISTIC = 2
_TRUSTED_G_STATISTIC = 9
# Feature counts are length-normalized for texts longer than roughly this many words.
_SHORT_TEXT_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            _build_feature_matrix(texts, self.features).times(self.weights) + self.bias
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    prior: float | None = None,
    max_examples: int = 20_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Fit a model with ``toxic`` = 1 in ``labels`` as positives and all documents as unlabelled.

    Up to ``max_examples`` of each set are sampled by a hash of ``doc_id``, and near-duplicates
    count once. ``prior`` is the fraction of toxic documents. By default it is estimated from the
    labelled documents in the corpus sample, which is the only use of 0 labels. It must be provided
    if only toxic documents are labelled.

    Null labels are ignored, and duplicate labels resolve to the maximum. With no confirmed
    documents, the model has no features and predicts nothing as toxic.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    with scratch_scope(docs.sparkSession):
        sample = _sample_training_texts(
            select_document_texts(docs), labels, max_examples
        )
        n_confirmed, n_unlabelled, estimated_prior = sample.selectExpr(
            "count_if(confirmed)",
            "count_if(NOT confirmed)",
            "(count_if(NOT confirmed AND toxic) + 0.1) / (count(IF(confirmed, NULL, toxic)) + 1)",
        ).first()
        features, shrinkage = _select_features(
            sample, n_confirmed, n_unlabelled, max_features
        )
        encode = partial(_encode_examples, features=features)
        schema = (
            "doc_id long, confirmed boolean, columns array<int>, values array<float>"
        )
        examples = map_chunks(sample, encode, schema).toArrow()

    examples = examples.sort_by([("confirmed", "ascending"), ("doc_id", "ascending")])
    rows = pc.list_parent_indices(examples["columns"]).to_numpy()
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    matrix = SparseRows(
        (len(examples), len(features)), rows, columns, values * shrinkage[columns]
    )
    is_confirmed = examples["confirmed"].to_numpy()
    weights, bias = fit_non_negative_pu(
        matrix, is_confirmed, prior or float(estimated_prior)
    )
    return ToxicityModel(features, weights * shrinkage, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return a ``score`` in [0, 1] and a ``predicted`` label for each ``doc_id``.

    ``predicted`` is 1 if the score is at least ``threshold``, else 0. Scoring uses only the text,
    which is never truncated. A null or empty text scores the same as one with no matching features.
    Rows with a null ``doc_id`` are dropped, duplicate ids count once, other columns are ignored,
    and empty input returns an empty result.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        return chunk["doc_id"], model.scores(chunk["text"])

    scores = map_chunks(
        select_document_texts(docs), score_chunk, "doc_id long, score double"
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample texts and ``toxic`` labels from the ``confirmed`` documents and the full corpus."""
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(col("toxic").cast("int")) == 1).alias("toxic")
    )
    ids = materialize(docs.select("doc_id").join(doc_labels, "doc_id", "left"))

    def sample_ids(candidates: DataFrame, confirmed: bool) -> DataFrame:
        # Pre-filter, or every partition would send a full sample to the final top-N task.
        sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
        fraction = 2 * max_examples / max(candidates.count(), 1)
        sampled = (
            candidates.where(sample_key <= fraction)
            .orderBy(sample_key, "doc_id")
            .limit(max_examples)
        )
        return sampled.withColumn("confirmed", lit(confirmed))

    def add_signature(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(chunk["text"], _SIGNATURE_WORDS)
        return *chunk.columns, [
            shingle_sets[row][:1].sum() for row in range(len(shingle_sets))
        ]

    sampled = broadcast_if_small(
        sample_ids(ids.where("toxic"), True).union(sample_ids(ids, False))
    )
    schema = (
        "doc_id long, text string, toxic boolean, confirmed boolean, signature long"
    )
    with_signatures = materialize(
        map_chunks(docs.join(sampled, "doc_id"), add_signature, schema)
    )
    # Deduplicate by minimum shingle hash (MinHash), which near-duplicates usually share. Counting
    # every copy would make every word of a single toxic document look toxic.
    min_ids = with_signatures.groupBy("confirmed", "signature").agg(
        F.min("doc_id").alias("doc_id")
    )
    return with_signatures.join(
        broadcast_if_small(min_ids), ["doc_id", "confirmed"], "left_semi"
    )


def _select_features(
    sample: DataFrame, n_confirmed: int, n_unlabelled: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features most significantly overrepresented in confirmed texts, by G-test.

    Returns the feature hashes and their shrinkage factors.
    """
    counts = (
        map_chunks(
            sample,
            _count_document_frequencies,
            "feature long, confirmed long, unlabelled long",
        )
        .groupBy("feature")
        .agg(
            F.sum("confirmed").alias("confirmed"),
            F.sum("unlabelled").alias("unlabelled"),
        )
    )
    confirmed = col("confirmed")
    unlabelled = col("unlabelled")
    pooled = (confirmed + unlabelled) / max(n_confirmed + n_unlabelled, 1)

    def deviance(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, 2 * observed * log(try_divide(observed, expected))
        ).otherwise(0)

    g_statistic = sum(
        deviance(observed, total * pooled)
        + deviance(total - observed, total * (1 - pooled))
        for observed, total in ((confirmed, n_confirmed), (unlabelled, n_unlabelled))
    )
    top_features = (
        counts.where(confirmed * n_unlabelled >= _MIN_LIFT * unlabelled * n_confirmed)
        .select("feature", g_statistic.alias("statistic"))
        .where(col("statistic") >= _MIN_G_STATISTIC)
        .orderBy(desc("statistic"), "feature")
        .limit(max_features)
    )
    features, g_statistics = (
        column.to_numpy() for column in top_features.toArrow().columns
    )
    return features, np.minimum(g_statistics / _TRUSTED_G_STATISTIC, 1) ** 2


def _hash_words_and_stems(texts: pa.Array) -> Ragged:
    """Return each word's hash followed by the hashes of its stems, in word order."""
    normalized = normalize_texts(texts)
    words = hash_words(normalized, ALPHABETIC_BYTE_MAP)
    stems = [
        hash_words(normalized, ALPHABETIC_BYTE_MAP, size).values + size
        for size in _STEM_BYTES
    ]
    return Ragged(
        np.column_stack([words.values, *stems]).ravel(),
        words.offsets * (1 + len(stems)),
    )


def _count_document_frequencies(chunk: pa.RecordBatch) -> Columns:
    """Count the confirmed and unlabelled texts in the chunk that contain each feature."""
    doc_features = _hash_words_and_stems(chunk["text"]).distinct()
    features, codes, totals = np.unique(
        doc_features.values, return_inverse=True, return_counts=True
    )
    is_confirmed = chunk["confirmed"].to_numpy(zero_copy_only=False)[doc_features.rows]
    confirmed_counts = np.bincount(codes[is_confirmed], minlength=len(features))
    return features, confirmed_counts, totals - confirmed_counts


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Build a sparse matrix of the square roots of length-normalized feature counts."""
    hashes = _hash_words_and_stems(texts)
    indices = pc.index_in(hashes.values, pa.array(features)).fill_null(-1).to_numpy()
    matches = Ragged(indices, hashes.offsets).where(indices >= 0)
    n_columns = max(len(features), 1)
    flat_indices, counts = np.unique(
        matches.rows * n_columns + matches.values, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, n_columns)
    n_words = hashes.sizes[rows] / (1 + len(_STEM_BYTES))
    values = np.sqrt(counts * _SHORT_TEXT_WORDS / (n_words + _SHORT_TEXT_WORDS))
    return SparseRows((len(hashes), len(features)), rows, columns, values)


def _encode_examples(chunk: pa.RecordBatch, features: np.ndarray) -> Columns:
    matrix = _build_feature_matrix(chunk["text"], features)
    offsets = np.searchsorted(matrix.rows, np.arange(len(chunk) + 1))
    lists = [
        Ragged(entries, offsets).to_arrow()
        for entries in (matrix.columns, matrix.values)
    ]
    return chunk["doc_id"], chunk["confirmed"], *lists
