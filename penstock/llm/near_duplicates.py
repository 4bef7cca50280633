"""Near-duplicate detection: a self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Identical texts are deduplicated into one *node*, so any number of exact duplicates costs the same as one text.
2. Nodes are shuffled by their MinHash band hashes, and nodes in the same bucket are candidates. Candidate pairs
   are never materialized; instead each node gets a grouping key, ``home``, shared by most of its near duplicates.
   Boilerplate can fill a bucket with dissimilar texts, so oversized buckets are rebucketed by their nodes' rarest
   n-grams, which loses no matching pair.
3. In a skewed ``home`` group, every node is compared with the group's centroid. Those within half the maximum
   distance form its *core*. Jaccard distance satisfies the triangle inequality, so all nodes in a core are linked
   to each other, and a large group of near duplicates takes linear time.
4. Cores and the remaining nodes of each group are salted into *chunks* of bounded size. Chunks that share a
   bucket, unless they belong to the same core, are paired in a *tile*, which verifies its candidates against their
   full n-gram sets. Each pair belongs to one tile, however many bands it shares.
5. Tiles and cores emit one row per node, with its local link count and a node in the same connected component.
   Those rows are merged into clusters.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType

from penstock.llm.blocks import materialize_to_scratch
from penstock.llm.gram_sets import NgramSets
from penstock.llm.rare_grams import find_rarest_ngrams
from penstock.llm.texts import Texts, map_texts, text_or_empty, row_struct
from penstock.scaling.graphs import find_component_roots
from penstock.scaling.groups import repartition_across_cores
from penstock.scaling.joins import lookup_join
from penstock.schemas import LONG, schema_of

_SKETCH_SLICE_BYTES = 512 * 1024
_LINKS_SCHEMA = schema_of(node=LONG, link=LONG, n_links=LONG)
_CORES_SCHEMA = schema_of(node=LONG, home=LONG, copies=LONG)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if the Jaccard similarity of their ``words``-word n-gram sets is at least ``threshold``.

    A pair exactly at the threshold becomes a candidate with probability ``recall``; more similar pairs have a
    higher probability. At most ``max_hashes`` hash functions are used.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_hashes: int = 192

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                f"need words >= 1, a threshold in (0, 1] and a recall in (0, 1), got {self}"
            )

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows_per_band)``, using the longest bands within budget to minimize false positives."""
        for rows in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.threshold**rows
            if miss_prob ** (self.max_hashes // rows) <= 1 - self.recall:
                return (ceil(log(1 - self.recall, miss_prob)) if miss_prob else 1), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )


@dataclass(frozen=True)
class ChunkSize:
    """Upper limits on the average ``nodes`` and ``text_bytes`` per chunk. These settings do not affect the result.

    A bucket is oversized if it has more nodes than fit in ``per_bucket`` chunks. Beyond roughly that point,
    replicating each text to every chunk shuffles more bytes than counting its n-grams does.
    """

    nodes: int = 512
    text_bytes: int = 2 * 1024**2
    per_bucket: int = 8


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_size: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Return each row's ``doc_id``, its cluster's ``class_id`` and ``n_links``, the number of other rows it matches.

    A cluster is a connected component, identified by its smallest id; ``class_id`` is null only if all its ids
    are null. Identical texts and duplicate rows match each other. Matching is case-sensitive and ignores whitespace
    differences. A text shorter than one n-gram is treated as a single n-gram, so texts that are null or have no
    words form one cluster. Texts are never truncated. Other columns are ignored.
    """
    linked = _find_linked_texts(docs, similarity, chunk_size).select(
        "digest", "class_id", "n_links"
    )
    return lookup_join(
        docs.select("doc_id", _text_digest()), linked, ["digest"], "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_size: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Keep one row with the smallest id per ``cluster_near_duplicates`` cluster, preserving the input columns."""
    linked = _find_linked_texts(docs, similarity, chunk_size).select(
        "digest", "class_id", "leads"
    )
    rows = docs.select(row_struct(), "doc_id", _text_digest())
    singletons = lookup_join(rows, linked.select("digest"), ["digest"], "anti")
    canonical = lookup_join(
        rows,
        linked.filter("leads"),
        ["digest"],
        "semi",
        col("doc_id").eqNullSafe(col("class_id")),
    )
    return singletons.unionByName(canonical.dropDuplicates(["digest"])).select(
        "document.*"
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _find_linked_texts(
    docs: DataFrame, similarity: SimilarityConfig, chunk_size: ChunkSize
) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``class_id`` for texts with duplicates; ``leads`` flags canonical texts."""
    nodes = _build_nodes(docs, similarity)
    band_buckets = _find_shared_buckets(
        nodes.select("node", explode("buckets").alias("bucket"))
    )
    shared = _rebucket_oversized(docs, nodes, band_buckets, similarity, chunk_size)
    candidates = _find_candidates(docs, nodes, shared)
    cores = _find_cores(candidates, similarity, chunk_size)
    tiles = _repartition_and_group(
        _tile_members(candidates, shared, cores, chunk_size), "low", "high"
    )
    links = materialize_to_scratch(
        tiles.applyInArrow(
            lambda tile: _verify_candidates(tile, similarity), _LINKS_SCHEMA
        ).unionByName(_core_links(cores))
    )

    roots = find_component_roots(
        links.select(lit(0).alias("graph"), "node", col("link").alias("smaller"))
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    texts = (
        nodes.join(degrees, "node", "left")
        .join(roots, "node", "left")
        .select(
            "digest",
            "first_id",
            coalesce("smaller", "node").alias("component"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    linked = materialize_to_scratch(texts.filter(col("n_links") > 0))
    canonical_digest = min_by(
        "digest", struct(col("first_id").isNull(), "first_id", "digest")
    )
    clusters = linked.groupBy("component").agg(
        F.min("first_id").alias("class_id"), canonical_digest.alias("leader")
    )
    is_canonical = (col("digest") == col("leader")).alias("leads")
    return materialize_to_scratch(
        lookup_join(linked, clusters, ["component"]).select(
            "digest", "n_links", "class_id", is_canonical
        )
    )


def _build_nodes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text: its row count (``copies``), smallest id (``first_id``) and LSH ``buckets``."""
    bands, rows = similarity.banding()

    def compute_sketches(texts: Texts) -> list[np.ndarray | pa.Array]:
        hashes = NgramSets.of(texts, similarity.words).band_hashes(bands, rows)
        return [
            texts.sizes,
            pa.FixedSizeListArray.from_arrays(hashes.ravel(), bands).cast(
                pa.list_(pa.int64())
            ),
        ]

    sketch_schema = schema_of(size=LONG, buckets=ArrayType(LONG))
    sketches = map_texts(
        docs,
        ["doc_id", _text_digest()],
        compute_sketches,
        sketch_schema,
        _SKETCH_SLICE_BYTES,
    )
    by_text = sketches.groupBy("digest", *sketch_schema.names)
    distinct_texts = by_text.agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return materialize_to_scratch(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries in multi-node buckets, adding each bucket's smallest node (``first``) and size (``crowd``)."""
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("first"), count("*").alias("crowd")
    )
    return materialize_to_scratch(
        lookup_join(
            entries,
            materialize_to_scratch(buckets.filter(col("crowd") > 1)),
            ["bucket"],
        )
    )


def _rebucket_oversized(
    docs: DataFrame,
    nodes: DataFrame,
    shared: DataFrame,
    similarity: SimilarityConfig,
    chunk_size: ChunkSize,
) -> DataFrame:
    """If any bucket is oversized, rebucket the nodes of all buckets larger than a chunk by their rarest n-grams.

    Boilerplate that overfills a bucket in one band also inflates buckets in other bands with the same texts,
    though to a lesser degree.
    """
    if shared.filter(col("crowd") > chunk_size.per_bucket * chunk_size.nodes).isEmpty():
        return shared
    is_large = col("crowd") > chunk_size.nodes
    large_bucket_nodes = _with_text(
        shared.filter(is_large).select("node").distinct(), docs, nodes
    )
    rare_ngrams = materialize_to_scratch(
        find_rarest_ngrams(large_bucket_nodes, similarity.words, similarity.threshold)
    )
    return shared.filter(~is_large).unionByName(
        _find_shared_buckets(rare_ngrams.withColumnRenamed("gram", "bucket"))
    )


def _with_text(selected: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``text`` from one of each node's source documents. ``selected`` must have one row per node."""
    is_first = col("doc_id").eqNullSafe(col("first_id"))
    node_lookup = materialize_to_scratch(
        nodes.select("node", "digest", "first_id").join(selected, "node")
    )
    texts = lookup_join(
        docs.select("doc_id", "text", _text_digest()),
        node_lookup,
        ["digest"],
        condition=is_first,
    )
    return texts.select(*selected.columns, "text").dropDuplicates(["node"])


def _find_candidates(docs: DataFrame, nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with their ``text`` and ``home`` grouping key.

    ``home`` is the most common ``first`` value among a node's buckets, weighted by bucket size.
    """
    votes = shared.groupBy("node", "first").agg(F.sum("crowd").alias("votes"))
    home_keys = votes.groupBy("node").agg(
        max_by("first", struct("votes", "first")).alias("home")
    )
    return materialize_to_scratch(
        _with_text(home_keys, docs, nodes).join(
            nodes.select("node", "size", "copies", "buckets"), "node"
        )
    )


def _find_cores(
    candidates: DataFrame, similarity: SimilarityConfig, chunk_size: ChunkSize
) -> DataFrame:
    """Return the nodes of each skewed ``home`` group that are close to the group's centroid.

    The centroid is estimated from one chunk. Any n-gram set gives a valid core; a representative one just makes
    the core larger.
    """

    def compute_centroid(chunk: pa.Table) -> pa.Table:
        centroid = NgramSets.of(Texts.of(chunk["text"]), similarity.words).centre()
        return chunk.select(["home", "parts"])[:1].append_column(
            "centre", pa.array([centroid.tobytes()])
        )

    def filter_core_nodes(chunk: pa.Table, centroids: pa.Table) -> pa.Table:
        if not (len(chunk) and len(centroids)):
            return chunk.select(_CORES_SCHEMA.names)[:0]
        centroid = np.frombuffer(centroids["centre"][0].as_buffer(), np.uint64)
        jaccards = NgramSets.of(
            Texts.of(chunk["text"]), similarity.words
        ).jaccards_with(centroid)
        return chunk.select(_CORES_SCHEMA.names).filter(
            jaccards > (1 + similarity.threshold) / 2
        )

    skewed_keys = _find_skewed_keys(candidates, "home", chunk_size)
    chunks = lookup_join(candidates.drop("buckets"), skewed_keys, ["home"]).withColumn(
        "part", _assign_salt()
    )
    centroid_schema = schema_of(home=LONG, parts=LONG, centre=BinaryType())
    centroids = _repartition_and_group(
        chunks.filter(col("part") == 0), "home"
    ).applyInArrow(compute_centroid, centroid_schema)
    replicated = centroids.withColumn("part", _explode_salts())
    cogrouped = _repartition_and_group(chunks, "home", "part").cogroup(
        _repartition_and_group(replicated, "home", "part")
    )
    return materialize_to_scratch(
        cogrouped.applyInArrow(filter_core_nodes, _CORES_SCHEMA)
    )


def _core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("home").agg(
        F.min("node").alias("link"), F.sum("copies").alias("rows")
    )
    return lookup_join(cores, totals, ["home"]).select(
        "node", "link", (col("rows") - col("copies")).alias("n_links")
    )


def _tile_members(
    candidates: DataFrame, shared: DataFrame, cores: DataFrame, chunk_size: ChunkSize
) -> DataFrame:
    """Replicate each candidate to every tile where it may have a match, keyed by chunks ``low`` and ``high``.

    A ``group`` is either the core or the non-core nodes of a ``home`` key. Each node is paired with every chunk of
    the groups in its buckets, except its own core.
    """
    joined = candidates.select("node", "home", "size").join(
        cores.select("node", "copies"), "node", "left"
    )
    in_core = col("copies").isNotNull()
    groups = materialize_to_scratch(
        joined.select(
            "node",
            "size",
            in_core.alias("in_core"),
            xxhash64("home", in_core).alias("group"),
        )
    )
    skewed_keys = materialize_to_scratch(_find_skewed_keys(groups, "group", chunk_size))
    bucket_groups = materialize_to_scratch(
        shared.join(groups, "node")
        .select("bucket", col("group").alias("met"))
        .distinct()
    )
    candidate_groups = (
        lookup_join(shared, bucket_groups, ["bucket"]).select("node", "met").distinct()
    )

    salted = lookup_join(groups, skewed_keys, ["group"], "left").withColumn(
        "chunk", xxhash64("group", _assign_salt())
    )
    is_own_core = col("in_core") & (col("met") == col("group"))
    targets = (
        salted.join(candidate_groups, "node")
        .filter(~is_own_core)
        .select("node", "chunk", col("met").alias("group"))
    )
    replicated = (
        lookup_join(targets, skewed_keys, ["group"], "left")
        .join(candidates, "node")
        .withColumn("part", _explode_salts())
    )
    target_chunk = xxhash64("group", "part")
    tile_keys = [
        least("chunk", target_chunk).alias("low"),
        greatest("chunk", target_chunk).alias("high"),
    ]
    return replicated.select(*tile_keys, "chunk", "node", "copies", "buckets", "text")


def _find_skewed_keys(nodes: DataFrame, key: str, size: ChunkSize) -> DataFrame:
    """Return the ``key`` values whose nodes exceed one chunk, with the number of salts (``parts``) each needs."""
    chunks_needed = greatest(count("*") / size.nodes, F.sum("size") / size.text_bytes)
    return (
        nodes.groupBy(key)
        .agg(least(F.ceil(chunks_needed), count("*")).alias("parts"))
        .filter(col("parts") > 1)
    )


def _assign_salt() -> Column:
    return pmod(xxhash64("node"), coalesce("parts", lit(1)))


def _explode_salts() -> Column:
    return explode(sequence(lit(0), coalesce("parts", lit(1)) - 1))


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    return repartition_across_cores(rows, *keys).groupBy(*keys)


def _verify_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify candidate pairs between a tile's ``low`` and ``high`` chunks against the Jaccard threshold."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    low, high = (
        np.flatnonzero(pc.equal(tile["chunk"], tile[side]).to_numpy())
        for side in ("low", "high")
    )
    is_candidate = np.zeros((len(low), len(high)), bool)
    for buckets in pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(tile), -1).T:
        is_candidate |= buckets[low, None] == buckets[high]
    if tile["low"][0] == tile["high"][0]:
        is_candidate = np.triu(is_candidate, 1)

    jaccards = NgramSets.of(Texts.of(tile["text"]), similarity.words).jaccards(
        low, high
    )
    left, right = np.nonzero(is_candidate & (jaccards >= similarity.threshold))
    src = np.concatenate([low[left], high[right]])
    dst = np.concatenate([high[right], low[left]])
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, copies[dst])
    links = pa.table(
        [nodes, _local_connected_components(nodes, src, dst), n_links],
        names=_LINKS_SCHEMA.names,
    )
    return links.filter(n_links > 0)


def _local_connected_components(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in a tile with the smallest node in its component. Edges must be listed in both directions."""
    labels = nodes.copy()
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
    return labels
