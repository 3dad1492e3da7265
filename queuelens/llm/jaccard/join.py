"""Jaccard self-join that groups documents into connected components of near-duplicates."""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.components import connected_components
from queuelens.llm.jaccard.answers import TILE_KEY, compare_tiles
from queuelens.llm.jaccard.index import find_candidate_cluster_pairs
from queuelens.llm.jaccard.shingles import profile_shingle_sets, assign_coarse_clusters
from queuelens.llm.tables import (
    Materializer,
    select_texts_with_id,
    scratch_tables,
    replicate_to_tiles,
)
from queuelens.operators.joins import join_skewed
from queuelens.session import materialize

# When sizing blocks, a set takes one slot per this many shingles, with a minimum of one slot.
SHINGLES_PER_SLOT = 512
TILE_ASSIGNMENT_COLUMNS = ["doc_id", "variant", "copies", *TILE_KEY, "is_high"]


def cluster_by_jaccard(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    count_links: bool = False,
    block_sets: int = 1024,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z are lowercased; a text with fewer than `shingle_words`
    words forms a single shingle. The result is exact apart from 64-bit shingle hash collisions.
    Returns `doc_id`, `n_shingles` and `component_id`, the smallest id in the connected component.
    `count_links` adds `n_links`, the number of directly linked documents.

    Identical sets are deduplicated before the join, and highly similar sets form a coarse cluster
    (`family`). Large clusters are compared in blocks of `block_sets`. Members already connected to
    their cluster's first member need no further comparison with each other, so large groups of
    near-duplicates take linear time unless `count_links` is set.

    Null and blank texts have no shingles and no links. Texts are never truncated. Duplicate rows
    count once; if a `doc_id` has several texts, the one with the lowest `xxhash64` is used. Rows
    with a null `doc_id` and extra columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and at most at 1.")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = select_texts_with_id(documents).withColumn("variant", F.xxhash64("text"))
    with scratch_tables(documents.sparkSession) as store:
        profiles = store(profile_shingle_sets(texts, shingle_words))
        unique_sets = store(_deduplicate_sets(profiles))
        clustered = store(assign_coarse_clusters(unique_sets.drop("digest")))
        cluster_sizes = clustered.groupBy("family").agg(F.count("*").alias("kin"))
        members = store(
            join_skewed(clustered, cluster_sizes, ["family"]).withColumn(
                "settled", F.lit(False)
            )
        )
        with scratch_tables(documents.sparkSession) as store_index:
            candidates = store(
                find_candidate_cluster_pairs(
                    texts, members, exact_threshold, shingle_words, store_index
                )
            )

        compare = partial(compare_tiles, texts, exact_threshold, shingle_words)
        if count_links:
            tile_results = store(
                compare(_assign_tiles(members, candidates, block_sets, store))
            )
        else:
            tile_results = _find_spanning_links(
                members, candidates, block_sets, compare, store
            )
        components = connected_components(tile_results.select("doc_id", "root"), store)
        results = _build_document_results(
            profiles, unique_sets, components, tile_results
        )
        return materialize(results if count_links else results.drop("n_links"))


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Keep the lowest `doc_id` per distinct non-empty set, with its document count as `copies`."""
    representatives = (
        profiles.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    return profiles.join(representatives.drop("digest"), "doc_id")


def _block_count(block_sets: int) -> Column:
    total_slots = (
        F.sum(F.greatest("size", F.lit(SHINGLES_PER_SLOT))) / SHINGLES_PER_SLOT
    )
    return F.least(F.ceil(total_slots / block_sets), F.count("*"))


def _assigned_block_id(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks))


def _all_block_ids(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def _build_comparison_groups(members: DataFrame, block_sets: int) -> DataFrame:
    """Return a group id (the lowest `doc_id`) and block count per cluster and `settled` flag."""
    return members.groupBy("family", "settled").agg(
        F.min("doc_id").alias("group"), _block_count(block_sets).alias("blocks")
    )


def _find_probe_sets(
    members: DataFrame, candidates: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the sets from outside each group that must be compared with it.

    In each candidate pair the smaller cluster probes the larger, so the larger is compared with all
    its candidates at once rather than one at a time. Within a cluster, the members not marked
    `settled` probe those that are.
    """
    ranks = members.select("family", F.struct("kin", "family").alias("rank")).distinct()
    pairs = join_skewed(candidates, ranks, ["family"])
    pairs = join_skewed(pairs, ranks.toDF("partner", "rival"), ["partner"]).select(
        F.least("rank", "rival")["family"].alias("family"),
        F.greatest("rank", "rival")["family"].alias("host"),
    )
    target_groups = pairs.join(groups.withColumnRenamed("family", "host"), "host")
    cross_cluster_probes = join_skewed(
        members, target_groups.drop("host", "settled"), ["family"]
    )
    unsettled = members.filter(~F.col("settled"))
    intra_cluster_probes = join_skewed(
        unsettled, groups.filter("settled").drop("settled"), ["family"]
    )
    return cross_cluster_probes.unionByName(intra_cluster_probes)


def _assign_tiles(
    members: DataFrame, candidates: DataFrame, block_sets: int, store: Materializer
) -> DataFrame:
    """Pair each group's blocks with its probe blocks and, unless `settled`, with each other."""
    groups = store(_build_comparison_groups(members, block_sets))
    group_members = join_skewed(members, groups, ["family", "settled"])
    self_join_tiles = replicate_to_tiles(
        group_members.filter("kin > 1 AND NOT settled"), "doc_id", F.col("blocks")
    )

    probes = store(_find_probe_sets(members, candidates, groups))
    probe_block_counts = probes.groupBy("group").agg(
        _block_count(block_sets).alias("visiting")
    )
    both_sides = group_members.withColumn("is_high", F.lit(False))
    both_sides = both_sides.unionByName(probes.withColumn("is_high", F.lit(True)))
    is_probe = F.col("is_high")
    opposite_blocks = F.when(is_probe, _all_block_ids("blocks")).otherwise(
        _all_block_ids("visiting")
    )
    # Probe blocks are numbered after the group's own blocks.
    low = F.when(is_probe, F.col("met")).otherwise(_assigned_block_id("blocks"))
    high = F.when(is_probe, _assigned_block_id("visiting")).otherwise(
        F.col("met")
    ) + F.col("blocks")
    probe_tiles = join_skewed(both_sides, probe_block_counts, ["group"]).withColumn(
        "met", F.explode(opposite_blocks)
    )
    probe_tiles = probe_tiles.withColumns({"low": low, "high": high})
    return store(
        self_join_tiles.select(*TILE_ASSIGNMENT_COLUMNS).union(
            probe_tiles.select(*TILE_ASSIGNMENT_COLUMNS)
        )
    )


def _find_spanning_links(
    members: DataFrame,
    candidates: DataFrame,
    block_sets: int,
    compare: Callable[[DataFrame], DataFrame],
    store: Materializer,
) -> DataFrame:
    """Find enough links to recover every connected component.

    Each block of a multi-block cluster is first compared with itself, with the cluster's lowest
    `doc_id` replicated into every block. Members connected to that document are marked `settled`.
    """
    large_groups = (
        _build_comparison_groups(members, block_sets)
        .filter(F.col("blocks") > 1)
        .drop("settled")
    )
    is_representative = F.col("doc_id") == F.col("group")
    assigned_block = F.array(_assigned_block_id("blocks"))
    diagonal_tiles = (
        join_skewed(members, large_groups, ["family"])
        .withColumn(
            "low",
            F.explode(
                F.when(is_representative, _all_block_ids("blocks")).otherwise(
                    assigned_block
                )
            ),
        )
        .withColumns({"high": F.col("low"), "is_high": F.lit(False)})
    )
    intra_block_links = store(
        compare(store(diagonal_tiles.select(*TILE_ASSIGNMENT_COLUMNS)))
    )

    settled = join_skewed(
        intra_block_links, large_groups.select(F.col("group").alias("root")), ["root"]
    )
    settled_flags = settled.select("doc_id", F.lit(True).alias("settled")).distinct()
    flagged_members = store(
        members.drop("settled").join(settled_flags, "doc_id", "left").fillna(False)
    )
    return intra_block_links.union(
        compare(_assign_tiles(flagged_members, candidates, block_sets, store))
    )


def _build_document_results(
    profiles: DataFrame,
    unique_sets: DataFrame,
    components: DataFrame,
    tile_results: DataFrame,
) -> DataFrame:
    link_counts = tile_results.groupBy("doc_id").agg(F.sum("links").alias("links"))
    results_by_digest = (
        unique_sets.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        .join(link_counts, "doc_id", "left")
        .select(
            "digest",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return join_skewed(profiles, results_by_digest, ["digest"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
