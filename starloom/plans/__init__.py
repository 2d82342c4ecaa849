"""Load plans that build dimensions, history, replicas and the sales fact from staged batches.

Each load processes all its input batches in one set of shuffles, produces the same result as
applying them sequentially, and skips batches already applied to its target table.
"""
