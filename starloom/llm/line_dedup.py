"""Deduplicate passages across a corpus using sliding windows of lines.

Duplicate detection shuffles only hashes and line numbers. Partial aggregation reduces even heavily
skewed windows to one row per task before the shuffle. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from starloom.llm.corpus import (
    DIGEST_COLUMNS,
    broadcast_if_small,
    digest,
    deduplicate_by_id,
)
from starloom.operators.joins import lookup

_INLINE_WHITESPACE = " \t\r\f\v"
_BYTES_PER_RANGE = 32


def remove_repeated_lines(
    docs: DataFrame, *, window_lines: int = 3, ranges_column: str | None = None
) -> DataFrame:
    """Remove all but the first occurrence of each line window, preserving all document columns.

    A window is ``window_lines`` consecutive lines, compared after trimming whitespace. Blank lines
    are skipped when building windows, but are removed if they fall inside a removed window.
    Occurrences are ordered by ``doc_id``, then by line number. Lines covered by any later
    occurrence are removed; everything else is preserved byte for byte.

    ``ranges_column`` names a column to add or replace with the removed line ranges, as zero-based
    ``first`` and ``last`` line numbers. Null texts and texts shorter than a window are unchanged,
    and a text with every line removed becomes empty. Long texts are never truncated. Rows with a
    null ``doc_id`` are dropped, duplicate ids count once, and empty input gives empty output.
    """
    if window_lines < 1:
        raise ValueError("a window needs a line")
    docs = deduplicate_by_id(docs)
    ranges = _merge_line_ranges(
        _find_duplicate_windows(
            _build_line_windows(docs.select("doc_id", "text"), window_lines)
        )
    )
    ranges = broadcast_if_small(ranges, size("ranges") * _BYTES_PER_RANGE)

    text = col("row.text")
    removed_ranges = col("ranges")
    deduplicated_text = when(removed_ranges.isNull(), text).otherwise(
        _remove_line_ranges(text, removed_ranges)
    )
    row = col("row").withField("text", deduplicated_text)
    if ranges_column:
        row = row.withField(ranges_column, coalesce(removed_ranges, array()))
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        ranges, "doc_id", "left"
    )
    return joined.select(row.alias("row")).select("row.*")


def _build_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window with its ``doc_id``, ``first`` and ``last`` line, and digest."""

    def trim_and_number(line: Column, line_number: Column) -> Column:
        return struct(
            btrim(line, lit(_INLINE_WHITESPACE)).alias("content"),
            line_number.alias("number"),
        )

    lines = F.filter(
        transform(split("text", "\n"), trim_and_number), lambda line: line.content != ""
    )
    n_windows = greatest(size("lines") - window_lines + 1, lit(0))
    line_columns = [f"line_{shift}" for shift in range(window_lines)]
    shifted_lines = [
        F.slice("lines", shift + 1, n_windows) for shift in range(window_lines)
    ]
    return (
        docs.select("doc_id", lines.alias("lines"))
        .select("doc_id", inline(arrays_zip(*shifted_lines)).alias(*line_columns))
        .select(
            "doc_id",
            col(line_columns[0]).number.alias("first"),
            col(line_columns[-1]).number.alias("last"),
            *digest(*[col(name).content for name in line_columns]),
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position = struct("doc_id", "first")
    duplicate_digests = (
        windows.groupBy(*DIGEST_COLUMNS)
        .agg(F.min(position).alias("origin"), count("*").alias("occurrences"))
        .where("occurrences > 1")
    )
    return lookup(
        windows,
        duplicate_digests,
        DIGEST_COLUMNS,
        "left_semi",
        position > col("origin"),
    )


def _merge_line_ranges(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into line ``ranges``."""
    sorted_windows = sort_array(collect_list(struct("first", "last"))).alias("covered")
    range_starts = (
        "filter(covered, (w, i) -> i = 0 OR get(covered, i - 1).last + 1 < w.first)"
    )
    range_ends = "filter(covered, (w, i) -> coalesce(get(covered, i + 1).first > w.last + 1, true))"
    ranges = f"zip_with({range_starts}, {range_ends}, (a, z) -> struct(a.first AS first, z.last AS last))"
    return (
        windows.groupBy("doc_id")
        .agg(sorted_windows)
        .selectExpr("doc_id", f"{ranges} AS ranges")
    )


def _remove_line_ranges(text: Column, ranges: Column) -> Column:
    """Rebuild the text from the lines outside the given ranges."""

    def get_remaining_lines(lines: Column) -> Column:
        prev_ends = concat(array(lit(-1)), ranges["last"])
        next_starts = concat(ranges["first"], array(size(lines)))
        return flatten(
            zip_with(
                prev_ends, next_starts, lambda a, b: F.slice(lines, a + 2, b - a - 1)
            )
        )

    # Wrap the lines in a one-element array so the text is split once rather than once per slice.
    return array_join(transform(array(split(text, "\n")), get_remaining_lines)[0], "\n")
