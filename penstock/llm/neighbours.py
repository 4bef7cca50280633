"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Each query block is paired with every vector block. Within a pair, products of int8 tiles give distances
between the quantised vectors, and the known quantisation errors give lower and upper bounds on the true
distances. Only pairs that these bounds cannot prune are rescored in double precision and pushed onto
each query's top-k heap. A true neighbour is never pruned, so recall is 1.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from penstock.llm.blocks import materialize_to_scratch
from penstock.scaling.groups import repartition_across_cores
from penstock.schemas import DOUBLE, INT, LONG, schema_of

_TILE_QUERIES = 128
_TILE_VECTORS = 2048
_MAX_BATCH_VALUES = 2**20
_MAX_BATCH_ROWS = 10_000

# Up to this many dimensions, an int8 dot product is exact in float32, which has fast matrix routines.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2
# Upper bound on the rounding error of a distance computed from dot products, relative to the vector's norm.
_ROUNDING_TOLERANCE = 1e-6

_CANDIDATE_SCHEMA = schema_of(query_id=LONG, score=DOUBLE, vec_id=LONG)
_RANKED_SCHEMA = schema_of(query_id=LONG, rank=INT, vec_id=LONG, score=DOUBLE)


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, block_values: int = 2**20
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the Euclidean
    distance in double precision, with ties broken by the smaller id. A query never matches its own id.
    Each block holds about ``block_values`` vector components.

    Rows are dropped if their id is null, or their vector is null, empty, all zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the vector that sorts first. Only vectors of the same
    dimension are compared. A query with fewer than ``k`` candidates gets all of them, which may be none.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    queries = materialize_to_scratch(_filter_valid_vectors(queries))
    vectors = materialize_to_scratch(_filter_valid_vectors(vectors))
    n_query_blocks = _block_count(queries, block_values)
    n_vector_blocks = _block_count(vectors, block_values)
    keys = ("dimensions", "query_block", "vector_block")
    query_blocks = queries.withColumns(
        {
            "query_block": _assign_block(n_query_blocks),
            "vector_block": _explode_blocks(n_vector_blocks),
        }
    )
    vector_blocks = vectors.withColumns(
        {
            "query_block": _explode_blocks(n_query_blocks),
            "vector_block": _assign_block(n_vector_blocks),
        }
    )
    block_pairs = (
        repartition_across_cores(query_blocks, *keys)
        .groupBy(*keys)
        .cogroup(repartition_across_cores(vector_blocks, *keys).groupBy(*keys))
    )
    candidates = block_pairs.applyInArrow(
        lambda left, right: _search_block(left, right, k), _CANDIDATE_SCHEMA
    )
    by_query = candidates.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(lambda batches: _merge_top_k(batches, k), _RANKED_SCHEMA)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid = typed.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    deduplicated = valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduplicated.withColumn("dimensions", size("embedding"))


def _block_count(df: DataFrame, block_values: int) -> int:
    return max(1, ceil((df.agg(F.sum("dimensions")).first()[0] or 0) / block_values))


def _assign_block(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_blocks(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


@dataclass(frozen=True)
class _QuantizedTile:
    """A tile of vectors quantised as ``codes * scale``, each within distance ``error`` of its ``exact`` value."""

    ids: np.ndarray
    exact: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    squared_length: np.ndarray
    error: np.ndarray

    @staticmethod
    def of(table: pa.Table) -> _QuantizedTile:
        exact = pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)
        scale = np.maximum(np.abs(exact).max(axis=1) / 127, np.finfo(float).tiny)
        codes = np.rint(exact / scale[:, None]).astype(np.int8)
        dequantized = codes * scale[:, None]
        squared_length = (dequantized**2).sum(axis=1)
        error = np.linalg.norm(
            exact - dequantized, axis=1
        ) + _ROUNDING_TOLERANCE * np.sqrt(squared_length)
        return _QuantizedTile(
            table["vec_id"].to_numpy(), exact, codes, scale, squared_length, error
        )

    def distance_bounds(self, other: _QuantizedTile) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the true pairwise distances, using the triangle inequality."""
        dtype = (
            np.float32 if self.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
        )
        dot_products = (
            self.codes.astype(dtype) @ other.codes.astype(dtype).T
        ) * np.outer(self.scale, other.scale)
        distances = np.sqrt(
            np.maximum(
                self.squared_length[:, None] + other.squared_length - 2 * dot_products,
                0,
            )
        )
        error = self.error[:, None] + other.error
        return distances - error, distances + error


def _build_tiles(table: pa.Table, tile_size: int) -> list[_QuantizedTile]:
    return [
        _QuantizedTile.of(table.slice(start, tile_size))
        for start in range(0, len(table), tile_size)
    ]


def _search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours within one pair of query and vector blocks."""
    vector_tiles = _build_tiles(vectors.sort_by("vec_id"), _TILE_VECTORS)
    candidates = []
    for tile in _build_tiles(queries, _TILE_QUERIES):
        for query_id, heap in zip(
            tile.ids.tolist(), _fill_heaps(tile, vector_tiles, k)
        ):
            candidates.extend(
                (query_id, -distance, ~vec_id) for distance, vec_id in heap
            )
    return pa.Table.from_batches([_to_record_batch(candidates, _CANDIDATE_SCHEMA)])


def _fill_heaps(
    queries: _QuantizedTile, vector_tiles: list[_QuantizedTile], k: int
) -> list[list[tuple[float, int]]]:
    """Build a top-k heap for each query, with the farthest neighbour at the root.

    Tiles are sorted by id, so a tie from a later tile never replaces an existing entry.
    """
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    for vectors in vector_tiles:
        kth_distances = np.array(
            [-heap[0][0] if len(heap) == k else np.nan for heap in heaps]
        )
        query_indices, vector_indices = _prune_candidates(
            queries, vectors, kth_distances, k
        )
        batch_size = max(1, _MAX_BATCH_VALUES // queries.codes.shape[1])
        for start in range(0, len(query_indices), batch_size):
            query_idx = query_indices[start : start + batch_size]
            vector_idx = vector_indices[start : start + batch_size]
            distances = np.sqrt(
                ((queries.exact[query_idx] - vectors.exact[vector_idx]) ** 2).sum(
                    axis=1
                )
            )
            is_closer = ~(distances >= kth_distances[query_idx])
            entries = zip(
                (-distances[is_closer]).tolist(),
                (~vectors.ids[vector_idx[is_closer]]).tolist(),
            )
            for query, entry in zip(query_idx[is_closer].tolist(), entries):
                push = heapq.heappush if len(heaps[query]) < k else heapq.heappushpop
                push(heaps[query], entry)
    return heaps


def _prune_candidates(
    queries: _QuantizedTile, vectors: _QuantizedTile, kth_distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs that could be in the top ``k``, given the query's heap and this tile's bounds."""
    lower, upper = queries.distance_bounds(vectors)
    is_self_match = queries.ids[:, None] == vectors.ids
    upper[is_self_match] = np.inf
    if len(vectors.ids) >= k:
        kth_distances = np.fmin(
            kth_distances, np.partition(upper, k - 1, axis=1)[:, k - 1]
        )
    return np.nonzero(~(is_self_match | (lower > kth_distances[:, None])))


def _merge_top_k(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Stream candidates from all blocks through a heap to get each query's top ``k``. Input must be sorted by query."""
    candidates = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    ranked = (
        (query_id, rank, vec_id, score)
        for _, query_candidates in groupby(candidates, itemgetter(0))
        for rank, (query_id, score, vec_id) in enumerate(
            heapq.nsmallest(k, query_candidates), 1
        )
    )
    while rows := list(islice(ranked, _MAX_BATCH_ROWS)):
        yield _to_record_batch(rows, _RANKED_SCHEMA)


def _to_record_batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(schema))],
        schema=to_arrow_schema(schema),
    )
