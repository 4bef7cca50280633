"""Sharded lookups of corpus-wide statistics for every word or byte, without exploding to one row each.

The corpus is stored as blocks of a few megabytes. Each block sends its distinct keys to the shards that
own them. A shard receives all requests for its keys, and its responses are joined back to the blocks.
Keys are shuffled as packed arrays, and responses preserve request order, so they can omit the keys.

The number of shards grows with the corpus. A key costs its shard one entry per block, however often it
occurs, and nothing is broadcast or collected. Blocks and responses are materialized in the shared scratch
directory, so rereading a block is deterministic, even after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import BinaryType, StructType

from penstock.llm.arrays import dense_rank_hashes, sizes_to_offsets, run_offsets
from penstock.llm.texts import ROW_BYTES, Texts, map_batches, iter_text_slices
from penstock.scaling.groups import get_partition_count
from penstock.schemas import LONG, schema_of
from penstock.session import materialize, settings

# Shards are processed in this many passes. Each pass frees its shuffle files, which reduces peak disk usage.
_SHUFFLE_PASSES = 2
# Maximum number of blocks or shards that one task processes sequentially.
_GROUPS_PER_TASK = 64

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(2 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_BLOCK_SCHEMA = schema_of(number=LONG, size=LONG, payload=BinaryType())
_RESPONSE_SCHEMA = schema_of(block=LONG, shard=LONG, answer=BinaryType())
_KEY_COUNT_DTYPES = {"key": np.dtype("<u8"), "count": np.dtype("<u4")}

ItemDtypes = dict[str, np.dtype]
RequestFn = Callable[..., tuple[np.ndarray, Sequence[np.ndarray]]]
ResponseFn = Callable[..., tuple[np.ndarray, np.ndarray]]


def materialize_to_scratch(
    rows: DataFrame, options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to the scratch directory and let Spark clean up the upstream shuffle files."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, options)


class Blocks:
    """A DataFrame with a ``text`` column, stored as compressed blocks. ``size`` approximates the rows' total bytes."""

    def __init__(self, docs: DataFrame, block_bytes: int) -> None:
        blocks_df = map_batches(
            docs, lambda batches: _serialize_blocks(batches, block_bytes), _BLOCK_SCHEMA
        )
        stored_df = materialize_to_scratch(
            blocks_df.withColumn("task", spark_partition_id()), _LARGE_ROW_WRITE_OPTIONS
        )
        totals = stored_df.agg(
            F.sum("size"), F.max("task") + 1, F.max("number") + 1
        ).first()
        self.size, num_tasks, blocks_per_task = (total or 0 for total in totals)
        self._table = stored_df.select(
            (col("task").cast("long") * blocks_per_task + col("number")).alias("block"),
            "payload",
        )
        self._numbers = num_tasks * blocks_per_task

    def map(
        self, func: Callable[..., pa.Table], schema: StructType, *responses: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each block's rows and that block's integer array from each of ``responses``."""
        return self._map_numbered(lambda _, *inputs: func(*inputs), schema, responses)

    def consult(
        self,
        ask: RequestFn,
        items: ItemDtypes,
        respond: ResponseFn,
        shard_bytes: int,
        *responses: DataFrame,
    ) -> DataFrame:
        """Send all blocks' requests to the shards (one per ``shard_bytes`` of corpus) and materialize the responses.

        ``ask`` takes the same arguments as the ``map`` callback. It returns sorted, uniformly distributed 64-bit
        routing keys and, for each dtype in ``items``, an array with one value per key. Items with equal routing keys
        go to the same ``respond`` call, which takes those arrays and returns a flat integer array and per-item offsets.
        """
        shards = self._shard_count(shard_bytes)
        shards_per_pass = ceil(shards / _SHUFFLE_PASSES)

        def run_pass(first_shard: int) -> DataFrame:
            by_shard = self._send(
                ask,
                items,
                shards,
                range(first_shard, first_shard + shards_per_pass),
                responses,
            )
            return materialize_to_scratch(
                by_shard.applyInArrow(
                    lambda requests: _answer_requests(requests, items, respond),
                    _RESPONSE_SCHEMA,
                ),
                _LARGE_ROW_WRITE_OPTIONS,
            )

        return reduce(
            DataFrame.union,
            [
                run_pass(first_shard)
                for first_shard in range(0, shards, shards_per_pass)
            ],
        )

    def count(
        self,
        extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        shard_bytes: int,
    ) -> DataFrame:
        """Count 64-bit fingerprints across all blocks. A block's counts are indexed by its keys' ``dense_rank_hashes``.

        ``extract_keys`` returns the keys to look up for a block and a mask of the occurrences to count.
        """
        return self.consult(
            lambda rows: _count_keys(*extract_keys(rows)),
            _KEY_COUNT_DTYPES,
            _add_up,
            shard_bytes,
        )

    def count_distinct(
        self, extract_keys: Callable[[pa.Table], np.ndarray], shard_bytes: int
    ) -> tuple[int, int]:
        """Return the total and distinct counts of 64-bit fingerprints across all blocks."""

        def build_requests(rows: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
            keys, counts = np.unique(extract_keys(rows), return_counts=True)
            return keys, [keys, counts]

        def aggregate_shard(requests: pa.Table) -> pa.Table:
            keys, counts = _decode_messages(requests, _KEY_COUNT_DTYPES)
            return pa.table(
                {
                    "keys": [int(counts.sum())],
                    "different": [len(run_offsets(np.sort(keys))) - 1],
                }
            )

        shards = self._shard_count(shard_bytes)
        by_shard = self._send(
            build_requests, _KEY_COUNT_DTYPES, shards, range(shards), ()
        )
        totals_df = by_shard.applyInArrow(
            aggregate_shard, schema_of(keys=LONG, different=LONG)
        )
        total_count, distinct_count = materialize_to_scratch(
            totals_df.agg(*(F.sum(name).alias(name) for name in totals_df.columns))
        ).first()
        return total_count or 0, distinct_count or 0

    def _shard_count(self, shard_bytes: int) -> int:
        return max(1, ceil(self.size / shard_bytes))

    def _send(
        self,
        ask: RequestFn,
        items: ItemDtypes,
        shards: int,
        served: range,
        responses: Sequence[DataFrame],
    ) -> GroupedData:
        request_schema = schema_of(
            block=LONG, shard=LONG, **dict.fromkeys(items, BinaryType())
        )
        requests_df = self._map_numbered(
            partial(_route_requests, ask, items, shards, served),
            request_schema,
            responses,
        )
        return _group_round_robin(requests_df, "shard", len(served))

    def _map_numbered(
        self,
        func: Callable[..., pa.Table],
        schema: StructType,
        responses: Sequence[DataFrame],
    ) -> DataFrame:
        lookup_ids = range(len(responses))

        def process_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, payload in zip(batch["block"], batch["payload"]):
                    yield from func(
                        block.as_py(), _deserialize_block(payload)
                    ).to_batches()

        def process_cogroup(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            block_responses = block_responses.sort_by("shard")
            buffers = [
                Texts.of(
                    block_responses["answer"].filter(
                        pc.equal(block_responses["topic"], lookup_id)
                    )
                ).data
                for lookup_id in lookup_ids
            ]
            rows = _deserialize_block(block["payload"][0])
            return func(
                block["block"][0].as_py(), rows, *(data.view("<i8") for data in buffers)
            )

        if not responses:
            return map_batches(self._table, process_batches, schema)
        tagged_df = reduce(
            DataFrame.union,
            [
                responses[lookup_id].withColumn("topic", lit(lookup_id))
                for lookup_id in lookup_ids
            ],
        )
        grouped_blocks, grouped_responses = (
            _group_round_robin(df, "block", self._numbers)
            for df in (self._table, tagged_df)
        )
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            process_cogroup, schema
        )


def _group_round_robin(rows: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Assign consecutive group IDs to partitions round-robin. Hash partitioning so few, large groups would cause skew."""
    num_partitions = max(
        1,
        min(num_groups, get_partition_count(rows.sparkSession)),
        ceil(num_groups / _GROUPS_PER_TASK),
    )
    return (
        rows.withColumn("task", (col(key) % num_partitions).cast("int"))
        .repartitionById(num_partitions, "task")
        .groupBy("task", key)
    )


def _serialize_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block_index, rows in enumerate(iter_text_slices(batches, block_bytes)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        size = pc.sum(
            pc.binary_length(rows["text"]), min_count=0
        ).as_py() + ROW_BYTES * len(rows)
        yield pa.record_batch(
            {
                "number": [block_index],
                "size": [size],
                "payload": [sink.getvalue().to_pybytes()],
            }
        )


def _deserialize_block(payload: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _route_requests(
    ask: RequestFn,
    items: ItemDtypes,
    shards: int,
    served: range,
    block: int,
    *inputs: object,
) -> pa.Table:
    """Range-partition a block's items by routing key and return one row per non-empty shard in ``served``."""
    routing_keys, columns = ask(*inputs)
    shard_ids = (
        ((routing_keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    ).astype(np.int64)
    start, stop = np.searchsorted(shard_ids, [served.start, served.stop])
    offsets = run_offsets(shard_ids[start:stop])
    packed = {
        name: _as_binary(column[start:stop], items[name], offsets)
        for name, column in zip(items, columns)
    }
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, block),
            "shard": shard_ids[start + offsets[:-1]],
            **packed,
        }
    )


def _as_binary(
    values: np.ndarray, kind: np.dtype, offsets: np.ndarray
) -> pa.BinaryArray:
    """Pack each segment as a binary value. Spark copies binary in bulk but converts arrays element by element."""
    data = values.astype(kind.base, copy=False).ravel().view(np.uint8)
    return Texts(data, kind.itemsize * offsets).to_arrow().cast(pa.binary())


def _decode_messages(messages: pa.Table, items: ItemDtypes) -> list[np.ndarray]:
    return [
        np.frombuffer(Texts.of(messages[name]).data, dtype)
        for name, dtype in items.items()
    ]


def _answer_requests(
    requests: pa.Table, items: ItemDtypes, respond: ResponseFn
) -> pa.Table:
    values, item_offsets = respond(*_decode_messages(requests, items))
    name, dtype = next(iter(items.items()))
    offsets = item_offsets[
        sizes_to_offsets(pc.binary_length(requests[name]).to_numpy() // dtype.itemsize)
    ]
    return requests.select(["block", "shard"]).append_column(
        "answer", _as_binary(values, np.dtype("<i8"), offsets)
    )


def _count_keys(
    keys: np.ndarray, is_counted: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    distinct_keys, counts = np.unique(keys, return_counts=True)
    excluded_keys, excluded_counts = np.unique(keys[~is_counted], return_counts=True)
    counts[np.searchsorted(distinct_keys, excluded_keys)] -= excluded_counts
    return distinct_keys, [distinct_keys, counts]


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ranks = dense_rank_hashes(keys)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, ranks, counts.astype(np.int64))
    return totals[ranks], np.arange(len(keys) + 1)
