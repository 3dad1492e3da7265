"""Iteratively refine a nearest-neighbour graph to find pairs above a cosine threshold."""

import math
import warnings
from dataclasses import dataclass
from functools import partial
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.llm.components import connected_components
from queuelens.llm.neighbours import cosines
from queuelens.llm.tables import (
    Materializer,
    repartition_and_sort,
    scratch_tables,
    replicate_to_tiles,
)
from queuelens.operators.joins import join_skewed
from queuelens.session import materialize

# A step counts as stalled if at most this fraction of the links is new.
MIN_GAIN = 0.05
# Every task holds the audit batch in memory, so cap it at this multiple of its initial size.
AUDIT_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    - `neighbours`: the initial capacity of each neighbour list.
    - `block_size`: vectors per block. Each tile compares one block with itself or with another.
    - `tables`: the number of random-hyperplane LSH tables that seed the graph. Defaults to enough
      for a pair at the threshold to collide with `collision_probability`, at any dataset size.
    - `audit_size`: the initial number of vectors compared with all others to estimate recall. More
      are sampled until `audit_linked` of them have a link, or none remain.
    - `min_recall`: the search runs until estimated recall reaches this, reseeding when it stalls.
    - `max_steps`: if set, the search stops after this many steps regardless of recall.
    """

    threshold: float = 0.95
    neighbours: int = 6
    block_size: int = 1024
    tables: int | None = None
    audit_size: int = 2000
    min_recall: float = 0.99
    max_steps: int | None = None
    collision_probability: float = 0.999
    audit_linked: int = 300

    def __post_init__(self):
        if self.min_recall > 1:
            raise ValueError("No search reaches a recall above 1.")

    def seeding(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of LSH tables and hyperplanes per table for `num_vectors` vectors."""
        num_blocks = num_vectors / self.block_size
        bits = math.ceil(math.log2(max(1, 2 * num_blocks)))
        if bits and self.tables:
            return self.tables, bits
        miss_probability = (
            1 - (1 - math.acos(min(max(self.threshold, -1), 1)) / math.pi) ** bits
        )
        for num_tables in range(1, math.ceil(num_blocks)):
            if miss_probability**num_tables <= 1 - self.collision_probability:
                return num_tables, bits
        # Fall back to a single bucket: comparing all pairs needs no more replication per vector.
        return 1, 0


@dataclass(frozen=True)
class NearDuplicateResult:
    """The result of a near-duplicate search.

    - `vectors`: `vec_id`, `n_links`, `component_id` (smallest ID in the component) and `kept`.
    - `links`: `source`, `target` and `cosine`, with `source` < `target`. Identical vectors are
      represented by their smallest ID.
    - `recall`: the mean fraction of true links found per audited vector, or None if no two distinct
      vectors are linked.
    """

    vectors: DataFrame
    links: DataFrame
    recall: float | None


def find_embedding_near_duplicates(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> NearDuplicateResult:
    """Link rows of `vec_id` and `embedding` whose cosine similarity is at least the threshold.

    There are no false positives, but some links may be missed. Warns if recall is below
    `config.min_recall`. Identical vectors are deduplicated before the search and count as linked to
    each other. The rarer links are, the more vectors the recall audit needs; with almost no links,
    it compares all pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never
    linked, nor are vectors of different dimensions. Cosine ties are broken by ID. Rows with the
    same `vec_id` are reduced to their minimum valid vector. Rows with a null `vec_id` are dropped
    and other columns are ignored. Empty input produces empty output.
    """
    with scratch_tables(embeddings.sparkSession) as store:
        cleaned = store(_clean_embeddings(embeddings))
        by_vector = cleaned.filter(F.col("vector").isNotNull()).groupBy("vector")
        nodes = store(
            by_vector.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        )
        graph, recall = _NNDescentSearch(nodes, config, store).run()
        endpoints = F.least("source", "target"), F.greatest("source", "target")
        links = materialize(
            graph.filter(F.col("cosine") >= config.threshold)
            .groupBy(endpoints[0].alias("source"), endpoints[1].alias("target"))
            .agg(F.max("cosine").alias("cosine"))
        )
        vectors = materialize(_build_vector_results(cleaned, nodes, links, store))
    if recall is not None and recall < config.min_recall:
        warnings.warn(f"The descent ended at a recall of {recall:.3f}.", stacklevel=2)
    return NearDuplicateResult(vectors, links, recall)


class _NNDescentSearch:
    """NN-descent over edges of `source`, `target`, `cosine` and `is_new` (added last step)."""

    def __init__(self, nodes: DataFrame, config: NNDescentConfig, store: Materializer):
        self._nodes = nodes.select("vec_id", "vector")
        self._descent = config
        self._store = store
        self._is_link = F.col("cosine") >= config.threshold
        self._size = nodes.count()

    def run(self) -> tuple[DataFrame, float | None]:
        """Iterate until the recall target is met and a step adds no links, or until `max_steps`."""
        ground_truth = self._true_links()
        empty_graph = self._nodes.sparkSession.range(0).selectExpr(
            "id AS source", "id AS target", "0D AS cosine", "false AS is_new"
        )
        graph = self._improve(empty_graph, self._seed_tiles(0))
        stalled = False
        for step in islice(count(1), self._descent.max_steps):
            tiles = self._neighbourhood_tiles(graph, step)
            if stalled:
                tiles = tiles.unionByName(self._seed_tiles(step))
            graph = self._improve(graph, tiles)
            new_links, total_links = (
                graph.filter(self._is_link)
                .agg(F.count_if("is_new"), F.count("*"))
                .first()
            )
            recall = self._recall(graph, ground_truth)
            below_min_recall = recall is not None and recall < self._descent.min_recall
            if not below_min_recall and not new_links:
                return graph, recall
            stalled = below_min_recall and new_links <= MIN_GAIN * total_links
        return graph, self._recall(graph, ground_truth)

    def _seed_tiles(self, step: int) -> DataFrame:
        """Build tiles covering all pairs within each LSH bucket, regardless of bucket size."""
        hash_codes = self._nodes.mapInArrow(
            partial(cosines.hyperplane_codes, *self._descent.seeding(self._size), step),
            "vec_id long, length long, code long",
        )
        buckets = self._with_blocks(
            hash_codes.select("vec_id", F.xxhash64("length", "code").alias("group"))
        )
        return replicate_to_tiles(buckets, "vec_id", F.col("blocks"))

    def _neighbourhood_tiles(self, graph: DataFrame, step: int) -> DataFrame:
        """Build tiles pairing the forward and reverse neighbours of each vector whose list changed.

        Vectors in a dense cluster share most of their neighbours, so each delegates this local join
        to the vector with the lowest hash among itself and its links. Each cluster is then joined
        roughly once.
        """

        def hash_priority(id_col: str) -> Column:
            return F.struct(
                F.xxhash64(id_col, F.lit(step)).alias("lot"), F.col(id_col).alias("id")
            )

        node_stats = graph.groupBy("source").agg(
            F.max("is_new").alias("changed"),
            F.count_if(self._is_link).alias("links"),
            F.min_by(
                "target", F.when(self._is_link, hash_priority("target")["lot"])
            ).alias("target"),
        )
        is_dense = F.col("links") >= self._descent.neighbours
        hub = F.when(
            is_dense, F.least(hash_priority("source"), hash_priority("target"))["id"]
        ).otherwise(F.col("source"))
        hubs = node_stats.filter("changed").select(hub.alias("group")).distinct()
        undirected_edges = graph.select("source", "target").union(
            graph.select("target", "source")
        )
        members = (
            undirected_edges.toDF("group", "vec_id").join(hubs, "group").distinct()
        )
        return replicate_to_tiles(self._with_blocks(members), "vec_id", F.col("blocks"))

    def _with_blocks(self, members: DataFrame) -> DataFrame:
        members = self._store(members)
        num_blocks = F.ceil(F.count("*") / self._descent.block_size).alias("blocks")
        return join_skewed(members, members.groupBy("group").agg(num_blocks), ["group"])

    def _improve(self, graph: DataFrame, tiles: DataFrame) -> DataFrame:
        """Merge candidate edges from the tiles into the neighbour lists.

        A list that contains only links is saturated and may be missing more. Its capacity doubles
        until it is no longer saturated, so a discovered link is never dropped.
        """
        min_neighbours = self._descent.neighbours
        threshold = self._descent.threshold
        min_cosine = F.when(F.count("*") >= min_neighbours, F.min("cosine")).alias(
            "floor"
        )
        min_cosines = graph.groupBy(F.col("source").alias("vec_id")).agg(min_cosine)
        members = self._nodes.join(min_cosines, "vec_id", "left").fillna(
            -2.0, ["floor"]
        )
        candidate_edges = repartition_and_sort(
            tiles.join(members, "vec_id"), *cosines.TILE_KEY
        ).mapInArrow(
            partial(cosines.propose_edges, min_neighbours, threshold),
            cosines.EDGE_SCHEMA,
        )
        edges = (
            graph.withColumn("is_new", F.lit(False))
            .union(candidate_edges.withColumn("is_new", F.lit(True)))
            .groupBy("source", "target")
            .agg(F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new"))
        )
        rank_window = Window.partitionBy("source").orderBy(F.desc("cosine"), "target")
        link_count = F.count_if(self._is_link).over(rank_window)
        capacity = min_neighbours * F.pow(
            2, F.ceil(F.log2(F.greatest((link_count + 1) / min_neighbours, F.lit(1))))
        )
        within_capacity = F.row_number().over(rank_window) <= capacity
        return self._store(
            edges.withColumn("fits", within_capacity).filter("fits").drop("fits")
        )

    def _true_links(self) -> DataFrame:
        """Count ground-truth links for random batches of vectors until enough have a link."""
        sort_key = F.struct(F.xxhash64("vec_id").alias("lot"), "vec_id")
        ground_truth = self._nodes.sparkSession.range(0).selectExpr(
            "id AS source", "id AS `true`"
        )
        pending = self._nodes
        num_pending = self._size
        batch_size = self._descent.audit_size
        while num_pending > 0:
            queries = pending.orderBy(sort_key).limit(batch_size).toArrow()
            counts = self._nodes.mapInArrow(
                partial(cosines.count_true_links, queries, self._descent.threshold),
                "source long, true long",
            )
            totals = (
                ground_truth.union(counts)
                .groupBy("source")
                .agg(F.sum("true").alias("true"))
            )
            ground_truth = self._store(totals)
            if ground_truth.count() >= self._descent.audit_linked:
                break
            last_id = F.lit(queries["vec_id"][-1].as_py()).cast("long")
            cursor = F.struct(F.xxhash64(last_id).alias("lot"), last_id.alias("vec_id"))
            pending = self._nodes.filter(sort_key > cursor)
            num_pending = num_pending - batch_size
            batch_size = min(
                2 * batch_size, AUDIT_GROWTH_FACTOR * self._descent.audit_size
            )
        return ground_truth

    def _recall(self, graph: DataFrame, ground_truth: DataFrame) -> float | None:
        found_counts = graph.filter(self._is_link).groupBy("source").count()
        node_recall = F.least(F.coalesce("count", F.lit(0)) / F.col("true"), F.lit(1.0))
        return (
            ground_truth.join(found_counts, "source", "left")
            .agg(F.avg(node_recall))
            .first()[0]
        )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by `vec_id`, setting `vector` to null unless it is finite and non-zero."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = F.when(
        is_finite & F.exists("embedding", lambda x: x != 0), F.col("embedding")
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    return (
        rows.dropna(subset=["vec_id"])
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _build_vector_results(
    cleaned: DataFrame, nodes: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    pairs = links.select("source", "target")
    components = connected_components(pairs, store).withColumnRenamed("node", "vec_id")
    neighbour_counts = (
        pairs.union(pairs.select("target", "source"))
        .join(nodes.select(F.col("vec_id").alias("target"), "copies"), "target")
        .groupBy(F.col("source").alias("vec_id"))
        .agg(F.sum("copies").alias("partners"))
    )
    node_results = (
        nodes.join(neighbour_counts, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select(
            "vector",
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_skewed(cleaned, node_results, ["vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
