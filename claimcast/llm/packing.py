"""Pack documents into fixed-length training sequences with best-fit-decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a sequence are split, and no tokens are dropped.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimcast.llm.columns import broadcast_model, clean_text, slice_by_size
from claimcast.llm.ragged import Ragged
from claimcast.llm.tokenizer import Tokenizer
from claimcast.sources.folders import published

SEQUENCE_SCHEMA = (
    "shard int, sequence_no bigint, n_tokens int, dtype string, input_ids binary,"
    " position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>, doc_nos array<bigint>,"
    " doc_offsets array<bigint>"
)
# Encoding uses about 20 times the input text size in memory.
_ENCODE_BATCH_SIZE = 2**21


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    pool_tokens: int = 2_000_000,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence, without a shuffle.

    Each document is terminated with the end-of-text id and split into segments of
    ``sequence_length`` tokens plus a remainder. Each partition is a ``shard`` and packs about
    ``pool_tokens`` tokens at a time, which bounds memory usage.

    ``input_ids`` and ``position_ids`` are binary-encoded arrays of ``sequence_length`` values of
    the NumPy ``dtype``. Positions restart at 0 in each segment. After ``n_tokens``, the sequence is
    padded with end-of-text ids at position 0. ``cu_seqlens`` holds the cumulative segment lengths,
    starting at 0. For each segment, ``doc_ids`` gives the document id, ``doc_nos`` the document's
    index in the shard, and ``doc_offsets`` the segment's token offset within the document.

    Every row is packed, including those with a null or duplicate id. A null or empty text yields
    only the end-of-text id. Segments of equal length are placed in input order. Empty input returns
    no rows, and other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError(f"A sequence holds at least one token, not {sequence_length}")
    broadcast_tokenizer = broadcast_model(documents.sparkSession, tokenizer)
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    pack_partition = partial(
        _pack_shard,
        broadcast_tokenizer,
        sequence_length,
        pool_tokens,
        to_arrow_schema(schema),
    )
    texts = documents.select(col("doc_id").cast("long"), clean_text().alias("text"))
    return texts.mapInArrow(pack_partition, schema)


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Atomically write packed sequences to a new Parquet directory and read them back."""
    with published(sequences.sparkSession, path) as staging_path:
        sequences.write.parquet(staging_path)
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def to_token_matrix(
    sequences: pa.Table | pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` of one or more sequences into a training matrix."""
    values = np.frombuffer(
        b"".join(sequences[column].to_pylist()), sequences["dtype"][0].as_py()
    )
    return values.reshape(len(sequences), -1)


class CapacitySegmentTree:
    """A max segment tree that indexes partially filled sequences by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences = defaultdict(list)

    def add(self, sequence_id: int, remaining: int) -> None:
        """Insert a sequence with the given remaining capacity."""
        self._sequences[remaining].append(sequence_id)
        self._set(remaining, remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence for ``size``.

        Returns its id and remaining capacity, or ``None`` if no sequence has enough capacity.
        """
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        if len(self._sequences[remaining]) == 1:
            self._set(remaining, 0)
        return self._sequences[remaining].pop(), remaining

    def _set(self, leaf_index: int, value: int) -> None:
        node = self._leaves + leaf_index
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> Ragged:
    """Pack items into sequences and return the item indices of each sequence.

    Items are placed largest first, each into the sequence it leaves with the least spare capacity.
    """
    capacity_tree = CapacitySegmentTree(capacity)
    sequences = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        sequence_id, remaining = capacity_tree.take(size) or (len(sequences), capacity)
        if sequence_id == len(sequences):
            sequences.append([])
        sequences[sequence_id].append(item)
        if remaining > size:
            capacity_tree.add(sequence_id, remaining - size)
    items = np.array([item for sequence in sequences for item in sequence], np.int64)
    return Ragged.from_lengths(items, [len(sequence) for sequence in sequences])


def _pack_shard(
    shared: Broadcast,
    length: int,
    pool_tokens: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_sequences = n_documents = 0
    for doc_ids, tokens in _iter_token_pools(shared, pool_tokens, batches):
        columns = _pack_pool(
            doc_ids, n_documents, tokens, length, shared.value.end_of_text
        )
        n_rows = len(columns["n_tokens"])
        columns["shard"] = [TaskContext.get().partitionId()] * n_rows
        columns["sequence_no"] = np.arange(n_sequences, n_sequences + n_rows)
        n_sequences = n_sequences + n_rows
        n_documents = n_documents + len(doc_ids)
        yield pa.RecordBatch.from_pydict(columns, schema)
        # Python workers are reused across tasks and would otherwise keep this memory allocated.
        pa.default_memory_pool().release_unused()


def _iter_token_pools(
    shared: Broadcast, pool_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield the ids and tokens of consecutive documents in pools of about ``pool_tokens``."""
    doc_ids, tokens, n_buffered_tokens = [], [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        for row_slice in slice_by_size(sizes, min(_ENCODE_BATCH_SIZE, 2 * pool_tokens)):
            encoded = shared.value.encode(batch["text"][row_slice])
            doc_ids.append(batch["doc_id"][row_slice])
            tokens.append(encoded.to_arrow())
            n_buffered_tokens += len(encoded.values) + len(encoded)
            if n_buffered_tokens >= pool_tokens:
                yield pa.concat_arrays(doc_ids), Ragged.from_arrow(
                    pa.concat_arrays(tokens)
                )
                doc_ids, tokens, n_buffered_tokens = [], [], 0
    if doc_ids:
        yield pa.concat_arrays(doc_ids), Ragged.from_arrow(pa.concat_arrays(tokens))


def _pack_pool(
    doc_ids: pa.Array, first_doc_no: int, tokens: Ragged, length: int, end_of_text: int
) -> dict:
    segment_indices = Ragged.ranges(tokens.lengths // length + 1)
    doc_indices = segment_indices.owners()
    offsets = segment_indices.values * length
    sizes = np.minimum(tokens.lengths[doc_indices] + 1 - offsets, length)
    packed = best_fit_decreasing(sizes, length)

    dtype = "<u2" if max(end_of_text, length - 1) < 2**16 else "<u4"
    input_ids = np.full((len(packed), length), end_of_text, dtype)
    position_ids = np.zeros_like(input_ids)
    positions = np.arange(length, dtype=dtype)
    segments = list(zip(doc_indices.tolist(), offsets.tolist(), sizes.tolist()))
    cu_seqlens = []
    for row, segment_ids in enumerate(packed):
        ends = [0]
        for doc_index, offset, size in (
            segments[segment_id] for segment_id in segment_ids
        ):
            segment_tokens = tokens[doc_index][offset : offset + size]
            input_ids[row, ends[-1] : ends[-1] + len(segment_tokens)] = segment_tokens
            position_ids[row, ends[-1] : ends[-1] + size] = positions[:size]
            ends.append(ends[-1] + size)
        cu_seqlens.append(ends)
    return {
        "n_tokens": [ends[-1] for ends in cu_seqlens],
        "dtype": [dtype] * len(packed),
        "input_ids": [row.tobytes() for row in input_ids],
        "position_ids": [row.tobytes() for row in position_ids],
        "cu_seqlens": cu_seqlens,
        "doc_ids": packed.holding(doc_ids.take(doc_indices[packed.values])).to_arrow(),
        "doc_nos": packed.holding(first_doc_no + doc_indices[packed.values]).to_arrow(),
        "doc_offsets": packed.holding(offsets[packed.values]).to_arrow(),
    }
