"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. In addition to PySpark and NumPy, it requires
PyArrow, pandas, regex, xxhash, tokenizers and sentencepiece.

All document operators follow :func:`starloom.llm.corpus.deduplicate_by_id`: rows with a null id are
dropped, and rows with the same id count as one document. Operators read only the columns they
name, so extra columns do not affect them.
"""
