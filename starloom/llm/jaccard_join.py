"""Exact Jaccard self-join on word shingles using grouped prefix filtering.

With shingles sorted by ascending frequency, two sets can only match if their prefixes (their first
few shingles) intersect. Sets with the same prefix and size pass or fail every filter together, so
they are filtered as one group before being expanded and verified (Bouros, Ge and Mamoulis,
"Spatio-textual similarity joins", 2012). The Spark implementation has these steps:

1. Shingles unique to one document sort first and cannot match. A statistics pass prunes documents
   whose prefix has only such shingles (usually the majority) and deduplicates identical sets.
2. The remaining sets are reduced to their sorted shared shingles and grouped by prefix and size.
3. Each group is assigned to the cluster of its most frequent prefix shingle, its anchor. Many
   near-duplicates collapse into a few clusters, so the join on prefix shingles pairs a group with
   those clusters instead of with every near-duplicate.
4. For each pair of clusters, the candidate groups are split into blocks of bounded size. A task
   processes a tile (one block from each cluster): it filters the group pairs, verifies their
   members, and emits a spanning forest and link counts instead of individual pairs.
5. The forests are merged into connected components.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.llm.corpus import (
    DIGEST_COLUMNS,
    digest,
    filter_documents_by_id,
    select_document_texts,
)
from starloom.llm.jaccard_tiles import TILE_RESULT_SCHEMA, Threshold, verify_tile
from starloom.llm.shingles import compute_shingle_stats, explode_shingles
from starloom.llm.tasks import map_groups
from starloom.operators.graphs import connected_components
from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize, scratch_scope

# Fraction of the hash range sampled for shingle stats, as a multiple of the prefix-to-set ratio.
_SHINGLE_STATS_MARGIN = 1.6
# A set takes one slot in a block, plus one more per this many shared shingles.
_SHINGLES_PER_SLOT = 256
_SLOTS_PER_GROUP_SHARD = 64
# If one side has at most this many blocks, verifying all tiles is cheaper than a second pass.
_SMALL_CLUSTER_BLOCKS = 8
_SIZE_FILTER = "smallest_listed <= largest_partner AND n_shingles <= largest_wanted"


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.75,
    count_links: bool = True,
    block_size: int = 1024,
) -> DataFrame:
    """Link the documents whose shingle sets have at least the given Jaccard similarity.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``n_links`` (the number of other documents it links to).
    Counting requires verifying every link. With ``count_links=False``, ``n_links`` is omitted and
    large near-duplicate clusters only need enough verification to connect them. ``block_size``
    bounds the work per task and does not affect the result.

    Texts are tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text shorter than ``shingle_words`` forms a single shingle. Null and blank texts have no
    shingles and never match. Long texts are not truncated. The threshold is inclusive. Rows with a
    null ``doc_id`` are dropped, documents are deduplicated by id, and extra columns are ignored.
    Empty input produces an empty result.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError("similarity must lie in (0, 1], and a shingle needs a word")
    threshold = Threshold(
        *Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
    )
    with scratch_scope(docs.sparkSession) as keep:
        docs = select_document_texts(docs)
        sample_fraction = min(max(_SHINGLE_STATS_MARGIN * (1 - similarity), 0.1), 1)
        shingle_stats = materialize(
            compute_shingle_stats(docs, shingle_words, sample_fraction)
        )
        candidate_sets = materialize(_get_candidate_sets(shingle_stats, threshold))
        shingles = explode_shingles(
            filter_documents_by_id(docs, candidate_sets), shingle_words
        )
        profiles = materialize(_build_set_profiles(candidate_sets, shingles, threshold))
        nodes = _group_nodes(profiles, threshold)
        members = materialize(_build_cluster_members(nodes, threshold))

        verify = partial(
            _verify_tiles, nodes=nodes, threshold=threshold, size=block_size
        )
        forests = (
            verify(members)
            if count_links
            else _build_spanning_forests(members, verify, block_size)
        )
        result = _propagate_to_documents(
            shingle_stats, candidate_sets, profiles, forests
        )
        return keep(result if count_links else result.drop("n_links"))


def _prefix_length(threshold: Threshold) -> Column:
    distance_numerator = threshold.denominator - threshold.numerator
    return expr(f"n_shingles * {distance_numerator} div {threshold.denominator} + 1")


def _get_candidate_sets(shingle_stats: DataFrame, threshold: Threshold) -> DataFrame:
    """Return distinct sets whose prefix may contain a shared shingle, keyed by minimum ``doc_id``."""
    return (
        shingle_stats.where(
            (col("n_shingles") > 0) & (col("n_private") < _prefix_length(threshold))
        )
        .groupBy(*DIGEST_COLUMNS, "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"))
    )


def _build_set_profiles(
    candidate_sets: DataFrame, shingles: DataFrame, threshold: Threshold
) -> DataFrame:
    """Compute each set's ``shared`` shingles, rarest first, and its representative ``node``.

    Sets of equal size that differ only in unshared shingles, such as a form with a serial number,
    have the same similarity to every other set. They collapse into one node of ``n_documents``
    documents. ``is_close`` marks sets with enough shared shingles to match a set of the same size.
    It is true for at least one set in every matching pair.
    """
    frequencies = shingles.groupBy("shingle").count().where("count > 1")
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    profiles = (
        lookup(shingles, frequencies, "shingle", "inner")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(sorted_shingles.alias("shared"))
        .join(candidate_sets.drop(*DIGEST_COLUMNS), "doc_id")
    )
    size = col("n_shingles")
    n_shared = F.size("shared").cast("long")
    is_close = threshold.is_met(n_shared, size, size).alias("is_close")
    profiles = profiles.where(size - n_shared < _prefix_length(threshold))
    profiles = profiles.select("*", is_close, *digest(size, "shared"))
    nodes = profiles.groupBy(*DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("node"), F.sum("n_copies").alias("n_documents")
    )
    return lookup(profiles, nodes, DIGEST_COLUMNS).drop(*DIGEST_COLUMNS, "n_copies")


def _group_nodes(profiles: DataFrame, threshold: Threshold) -> DataFrame:
    """Return one row per node with the shared part of its ``prefix`` and its ``group_id``."""
    n_private = col("n_shingles") - F.size("shared")
    prefix = F.slice("shared", 1, (_prefix_length(threshold) - n_private).cast("int"))
    nodes = profiles.where("doc_id = node").drop("doc_id").withColumn("prefix", prefix)
    return nodes.withColumn("group_id", xxhash64("n_shingles", "prefix"))


def _build_cluster_members(nodes: DataFrame, threshold: Threshold) -> DataFrame:
    """Return candidate nodes with their ``anchor`` and neighbouring anchors, omitting shingles."""
    slots = (1 + F.size("shared") / _SHINGLES_PER_SLOT).alias("places")
    groups = nodes.groupBy(
        "group_id",
        "n_shingles",
        "prefix",
        F.size("shared").cast("long").alias("n_shared"),
    ).agg(count("*").alias("n_members"), F.sum(slots).alias("group_places"))
    groups = _add_neighbour_anchors(materialize(_assign_anchors(groups, threshold)))

    # Keep small groups in a single block and shard large ones across several.
    n_shards = ceil(col("group_places") / _SLOTS_PER_GROUP_SHARD)
    node_metadata = nodes.select("node", "is_close", "group_id", slots)
    return lookup(node_metadata, groups, "group_id", "inner").select(
        *("node", "is_close", "places", "anchor", "neighbours"),
        xxhash64("group_id", pmod(xxhash64("node"), n_shards)).alias("shard"),
        lit(None).cast("long").alias("component"),
    )


def _assign_anchors(groups: DataFrame, threshold: Threshold) -> DataFrame:
    """Apply the positional filter to prefix ``entries`` and anchor each group on its most frequent.

    If an entry is the first shingle that two sets have in common, their overlap is at most the
    number of shingles from that position onward. This gives an upper bound, ``largest_partner``,
    on the size of the other set.
    """
    overlap_factor = threshold.numerator + threshold.denominator
    max_match_size = expr(
        f"(n_shared - place) * {overlap_factor} div {threshold.numerator} - n_shingles"
    )
    entries = (
        groups.select("*", posexplode("prefix").alias("place", "shingle"))
        .drop("prefix")
        .withColumn("largest_partner", max_match_size)
    )
    posting_stats = entries.groupBy("shingle").agg(
        F.sum("n_members").alias("listed"),
        F.min("n_shingles").alias("smallest_listed"),
        F.max("largest_partner").alias("largest_wanted"),
    )
    return (
        lookup(
            entries,
            posting_stats.where("listed > 1"),
            "shingle",
            "inner",
            expr(_SIZE_FILTER),
        )
        .groupBy("group_id")
        .agg(
            F.max(struct("listed", "shingle"))["shingle"].alias("anchor"),
            F.max("group_places").alias("group_places"),
            collect_list(struct("shingle", "n_shingles", "largest_partner")).alias(
                "entries"
            ),
        )
    )


def _add_neighbour_anchors(anchored_groups: DataFrame) -> DataFrame:
    """Replace each group's entries with the anchors of clusters that have a compatible entry."""
    entries = anchored_groups.select("*", inline("entries")).drop("entries")
    clusters = entries.groupBy("shingle", col("anchor").alias("neighbour")).agg(
        F.min("n_shingles").alias("smallest_listed"),
        F.max("largest_partner").alias("largest_wanted"),
    )
    return (
        lookup(entries, clusters, "shingle", "inner", expr(_SIZE_FILTER))
        .groupBy("group_id", "anchor", "group_places")
        .agg(collect_set("neighbour").alias("neighbours"))
    )


def _verify_tiles(
    members: DataFrame,
    nodes: DataFrame,
    threshold: Threshold,
    size: int,
    star: bool = False,
) -> DataFrame:
    """Join the members' shingle sets to their tile assignments and verify each tile."""
    tiles = lookup(_assign_tiles(members, size, star), nodes, "node", "inner")
    verify = partial(verify_tile, threshold=threshold)
    return materialize(map_groups(tiles, ["a", "b"], verify, TILE_RESULT_SCHEMA))


def _assign_tiles(members: DataFrame, size: int, star: bool) -> DataFrame:
    """Assign each ``node`` a ``block`` in each of its tiles, keyed by block ids ``a`` and ``b``.

    Two members need no comparison if they share a known ``component`` or if neither ``is_close``,
    so both columns are part of the cluster key. With ``star``, cluster pairs with many blocks on
    both sides only get the tiles that include either side's first block.
    """
    members = members.withColumn("cluster", struct("anchor", "is_close", "component"))
    clusters = members.selectExpr("anchor AS neighbour", "cluster AS other").distinct()
    candidates = members.withColumn("neighbour", explode("neighbours"))
    needs_check = expr(
        "(cluster.is_close OR other.is_close) AND (cluster.component = other.component) IS NOT TRUE"
    )
    candidates = lookup(candidates, clusters, "neighbour", "inner", needs_check)
    pair_cols = ["cluster", "other"]

    pair_window = Window.partitionBy(least(*pair_cols), greatest(*pair_cols))
    min_blocks, max_blocks = (
        agg_fn("n_blocks").over(pair_window) for agg_fn in (F.min, F.max)
    )
    block_counts = (
        candidates.groupBy(*pair_cols)
        .agg(
            ceil(F.sum("places") / size).alias("n_blocks"),
            count("*").alias("n_members"),
        )
        .withColumns(
            {
                "other_blocks": min_blocks + max_blocks - col("n_blocks"),
                "fewest": min_blocks,
            }
        )
        .withColumn("n_sides", count("*").over(pair_window))
        .where("IF(cluster = other, n_members, n_sides) > 1")
    )
    block_index = pmod("shard", "n_blocks")
    first_block_only = (
        lit(star) & (col("fewest") > _SMALL_CLUSTER_BLOCKS) & (block_index > 0)
    )
    max_other_index = when(first_block_only, 0).otherwise(col("other_blocks") - 1)
    block = xxhash64(*pair_cols, block_index)
    other_block = xxhash64(*pair_cols[::-1], "other_place")
    return (
        lookup(candidates, block_counts, pair_cols, "inner")
        .withColumn(
            "other_place", explode(sequence(lit(0).cast("long"), max_other_index))
        )
        .select(
            "node",
            block.alias("block"),
            least(block, other_block).alias("a"),
            greatest(block, other_block).alias("b"),
        )
    )


def _build_spanning_forests(
    members: DataFrame, verify: partial, block_size: int
) -> DataFrame:
    """Build forests spanning every component without verifying all tiles of large clusters.

    The first pass compares blocks against first blocks only, so it is linear in the number of
    members. The second verifies the rest, skipping block pairs already in the same component.
    """
    forests = verify(members, star=True)
    hot_anchors = _find_oversized_keys(
        members, ["anchor"], _SMALL_CLUSTER_BLOCKS * block_size
    )
    if hot_anchors.isEmpty():
        return forests
    hot_members = lookup(members.drop("component"), hot_anchors, "anchor", "left_semi")
    hot_members = materialize(
        hot_members.join(_find_components(forests), "node", "left")
    )
    large_components = _find_oversized_keys(
        hot_members, ["anchor", "component"], block_size
    )
    hot_members = lookup(
        hot_members,
        large_components.withColumn("settled", lit(True)),
        ["anchor", "component"],
    )
    hot_members = hot_members.withColumn(
        "component", when(col("settled"), col("component"))
    )
    return forests.union(verify(materialize(hot_members)))


def _find_oversized_keys(
    members: DataFrame, keys: list[str], max_slots: int
) -> DataFrame:
    totals = members.groupBy(*keys).agg(F.sum("places").alias("places"))
    return totals.where(col("places") > max_slots).select(*keys)


def _find_components(forests: DataFrame) -> DataFrame:
    return connected_components(forests.where("node <> root").select("node", "root"))


def _propagate_to_documents(
    shingle_stats: DataFrame,
    candidate_sets: DataFrame,
    profiles: DataFrame,
    forests: DataFrame,
) -> DataFrame:
    """Propagate component ids and link counts from nodes to their sets and then to documents."""
    components = materialize(_find_components(forests))
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    linked_nodes = lookup(components, component_ids, "component").join(
        forests.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node"
    )
    nodes = candidate_sets.join(profiles.drop("shared", "n_shingles"), "doc_id", "left")
    nodes = nodes.withColumn("node", coalesce("node", "doc_id"))
    set_results = lookup(nodes, linked_nodes, "node").selectExpr(
        *DIGEST_COLUMNS,
        "coalesce(component_id, IF(is_close, node, doc_id)) AS component_id",
        "IF(is_close, n_documents, n_copies) - 1 + coalesce(n_links, 0) AS n_links",
    )
    return lookup(shingle_stats, set_results, DIGEST_COLUMNS).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
