"""Exact distinct counts of ids using bitmaps of 64-bit words.

Group by :func:`bitmap_word_index`, aggregate :func:`bitmap_bit_mask` with ``bit_or``, then sum
``bit_count``. Up to 64 adjacent ids are shuffled as a single row, and sparse ids cost no more than
they would in a plain distinct count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def bitmap_word_index(id_column: str) -> Column:
    """Return the index of the 64-bit word that contains the id's bit."""
    return shiftright(id_column, 6)


def bitmap_bit_mask(id_column: str) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    return expr(f"shiftleft(1L, int({id_column} & 63))")
