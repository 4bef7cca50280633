"""Connected components and nearest-source search implemented as iterative joins.

Each iteration is written to the shared scratch folder, so losing an executor costs only part of one iteration.
Joins on a node or link can be skewed: a large component's edges all converge on one node, and one link may connect
any number of nodes. These joins use ``lookup_join``, which either avoids shuffling the edges or salts the hot keys.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from penstock.scaling.groups import apply_per_group
from penstock.scaling.joins import lookup_join
from penstock.schemas import INT, TEXT, schema_of
from penstock.session import materialize, new_scratch_folder

LINKS_IN_MEMORY = 200_000
HOPS_BEFORE_SPLITTING = 8

_BFS_RESULT_SCHEMA = schema_of(node=TEXT, hops=INT, source=TEXT)


def find_connected_components(links_df: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its ``component``.

    ``links_df`` has distinct rows of ``graph``, ``node`` and ``link``: within a graph, nodes that share a
    link are neighbours. Each link is expanded to a star centred on its smallest node rather than to all pairs.
    """
    centres_df = links_df.groupBy("graph", "link").agg(F.min("node").alias("smaller"))
    roots_df = find_component_roots(
        lookup_join(links_df, centres_df, ["graph", "link"])
    )
    nodes_df = links_df.select("graph", "node").distinct()
    return nodes_df.join(roots_df, ["graph", "node"], "left").select(
        "graph", "node", coalesce("smaller", "node").alias("component")
    )


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Reduce edges from ``node`` to ``smaller`` to one edge per node, pointing to its component's smallest node.

    The root itself has no output row. This is the alternating algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), whose iteration count grows logarithmically with path length.
    """
    non_loop_df = edges_df.filter(col("node") != col("smaller"))
    edges_df = materialize(
        non_loop_df.select(
            "graph", "node", "smaller", lit(True).alias("moved")
        ).distinct()
    )
    while not edges_df.filter("moved").isEmpty():
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df.drop("moved")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Large-star step: replace each edge's smaller endpoint with that endpoint's parent, if it has one."""
    parents_df = edges_df.groupBy("graph", "node").agg(F.min("smaller").alias("parent"))
    return lookup_join(
        edges_df,
        parents_df.withColumnRenamed("node", "smaller"),
        ["graph", "smaller"],
        "left",
    ).select(
        "graph",
        "node",
        coalesce("parent", "smaller").alias("smaller"),
        col("parent").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Small-star step: connect each node and its other smaller neighbours to its smallest neighbour."""
    parents_df = edges_df.groupBy("graph", "node").agg(F.min("smaller").alias("parent"))
    needs_rewiring = col("smaller") != col("parent")
    rewired_df = lookup_join(edges_df, parents_df, ["graph", "node"]).select(
        "graph",
        when(needs_rewiring, col("smaller")).otherwise(col("node")).alias("node"),
        col("parent").alias("smaller"),
        (needs_rewiring | col("moved")).alias("moved"),
    )
    return rewired_df.groupBy("graph", "node", "smaller").agg(
        bool_or("moved").alias("moved")
    )


def find_nearest_sources(links_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return each reachable node's nearest ``source`` and distance in ``hops``, breaking ties by smallest source.

    Runs a multi-source breadth-first search (BFS), one hop per iteration. After ``HOPS_BEFORE_SPLITTING``
    iterations only long paths remain: components that fit in memory are then finished in one task
    each, and only the large ones continue with the distributed search.
    """
    spark = links_df.sparkSession
    folder = new_scratch_folder(spark, "frontiers")
    initial_df = sources_df.select(
        "graph", "node", lit(0).alias("hops"), col("node").alias("source")
    ).distinct()

    def checkpoint(df: DataFrame, name: str) -> DataFrame:
        df.select(initial_df.columns).write.parquet((folder / name).uri)
        return spark.read.schema(initial_df.schema).parquet((folder / name).uri)

    def read_visited() -> DataFrame:
        return (
            spark.read.schema(initial_df.schema)
            .option("recursiveFileLookup", True)
            .parquet(folder.uri)
        )

    hops = 0
    previous_df = frontier_df = checkpoint(initial_df, "hop-0")
    while not frontier_df.isEmpty():
        if hops == HOPS_BEFORE_SPLITTING:
            expanded_df = read_visited().filter(col("hops") < hops)
            finished_df, links_df = _search_small_components(
                links_df.join(expanded_df, ["graph", "node"], "anti"), frontier_df, hops
            )
            checkpoint(finished_df, "chains")
        hops += 1
        previous_df, frontier_df = frontier_df, checkpoint(
            _expand_frontier(links_df, frontier_df, previous_df, hops), f"hop-{hops}"
        )
    return read_visited()


def _expand_frontier(
    links_df: DataFrame, frontier_df: DataFrame, previous_df: DataFrame, hops: int
) -> DataFrame:
    """Return the next BFS frontier. Links are undirected, so only the last two frontiers can be revisited."""
    active_links_df = (
        lookup_join(links_df, frontier_df, ["graph", "node"])
        .groupBy("graph", "link")
        .agg(F.min("source").alias("source"))
    )
    reached_df = (
        lookup_join(links_df, active_links_df, ["graph", "link"])
        .groupBy("graph", "node")
        .agg(F.min("source").alias("source"))
    )
    visited_df = frontier_df.union(previous_df)
    return reached_df.join(visited_df, ["graph", "node"], "anti").withColumn(
        "hops", lit(hops)
    )


def _search_small_components(
    links_df: DataFrame, frontier_df: DataFrame, hops: int
) -> tuple[DataFrame, DataFrame]:
    """Run BFS on the components that fit in memory; return the results and the remaining components' links."""
    links_df = materialize(links_df)
    labelled_df = materialize(
        links_df.join(find_connected_components(links_df), ["graph", "node"])
    )
    keys = ["graph", "component"]
    large_df = labelled_df.groupBy(*keys).count().filter(col("count") > LINKS_IN_MEMORY)
    small_df = lookup_join(labelled_df, large_df, keys, "anti").join(
        frontier_df.drop("hops"), ["graph", "node"], "left"
    )

    def run_bfs(
        node: np.ndarray, link: np.ndarray, source: np.ndarray
    ) -> dict[str, list]:
        return _bfs_in_memory(node, link, source, hops)

    return apply_per_group(small_df, keys, run_bfs, _BFS_RESULT_SCHEMA), materialize(
        lookup_join(labelled_df, large_df, keys, "semi").drop("component")
    )


def _bfs_in_memory(
    nodes: np.ndarray, links: np.ndarray, sources: np.ndarray, hops: int
) -> dict[str, list]:
    links_by_node = defaultdict(list)
    nodes_by_link = defaultdict(list)
    for node, link in zip(nodes, links):
        links_by_node[node].append(link)
        nodes_by_link[link].append(node)
    # The queue starts sorted by source and stays sorted within each BFS level, so ties go to the smallest source.
    seeds = sorted(
        {
            (source, node, hops)
            for node, source in zip(nodes, sources)
            if source is not None
        }
    )
    queue = list(seeds)
    visited = {node for _, node, _ in seeds}
    for source, node, distance in queue:
        for link in links_by_node[node]:
            unvisited = [
                neighbour
                for neighbour in nodes_by_link.pop(link, ())
                if neighbour not in visited
            ]
            visited.update(unvisited)
            queue.extend((source, neighbour, distance + 1) for neighbour in unvisited)
    discovered = queue[len(seeds) :]
    return {
        name: [row[i] for row in discovered]
        for i, name in enumerate(("source", "node", "hops"))
    }
