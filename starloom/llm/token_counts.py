"""Token counting with a unigram model.

Each task deduplicates the pre-tokens in a chunk of documents, segments them with a shared trie,
and sums the terminal node counts per document. There is no shuffle, so neither frequent words nor
a growing vocabulary can cause task skew.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.corpus import select_document_texts
from starloom.llm.tasks import Columns, map_chunks
from starloom.llm.unigram import Vocabulary, segment

WORD_START = "▁"


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, chunk_bytes: int = 2**23
) -> DataFrame:
    """Compute ``n_pretokens``, ``n_tokens`` and ``log_probability`` for each ``doc_id``.

    A pre-token is a whitespace-delimited string prefixed with the word-start marker. The most
    likely segmentation is used, with ties broken in favor of the longer last piece. One trie is
    built per ``chunk_bytes`` of text, which bounds memory use without affecting the result.

    Null or blank texts have no tokens, and long texts are never truncated. Rows with a null
    ``doc_id`` are dropped, duplicate ids count once, other columns are ignored, and empty input
    returns an empty result.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        words = pc.utf8_split_whitespace(chunk["text"].fill_null(""))
        dict_encoded = words.flatten().dictionary_encode()
        pretokens = pc.binary_join_element_wise(WORD_START, dict_encoded.dictionary, "")
        # Splitting produces empty strings for leading and trailing whitespace.
        is_word = pc.binary_length(dict_encoded.dictionary).to_numpy() > 0
        word_stats = [
            is_word * stat for stat in (1.0, *segment(pretokens, broadcast_vocab.value))
        ]
        rows = pc.list_parent_indices(words).to_numpy()
        codes = dict_encoded.indices.to_numpy()
        return chunk["doc_id"], *[
            np.bincount(rows, stat[codes], len(chunk)) for stat in word_stats
        ]

    schema = "doc_id long, n_pretokens long, n_tokens long, log_probability double"
    return map_chunks(
        select_document_texts(docs), count_chunk_tokens, schema, chunk_bytes
    )
