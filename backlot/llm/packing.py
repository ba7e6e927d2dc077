"""Pack documents into training sequences using bounded-space online best fit (Csirik and Johnson, 2001).

Each partition is tokenized and packed in a single pass, with no shuffle. This leaves a few underfilled sequences per
partition, which `repack_sequences` can consolidate.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from backlot.llm.rows import wrap_rows
from backlot.llm.tasks import Batches, map_batches
from backlot.llm.vocabularies import BroadcastVocabulary, load_tokenizer
from backlot.llm.words import (
    TOKEN_ID_DTYPE,
    RaggedArray,
    sizes_to_offsets,
    split_batches_by_size,
    split_words,
)
from backlot.operators.joins import semi_join, anti_join
from backlot.sources.scratch import write_counted, write_measured

MAX_SEQUENCE_TOKENS = 2048
MAX_OPEN_BINS = 4096

# A sequence is underfilled if its free fraction exceeds the threshold. Each task repacks about POOL_SEQUENCES of them.
UNDERFILL_THRESHOLD = 1 / 256
POOL_SEQUENCES = 4096

# Number of low bits in a sequence id that hold its index within the partition. The high bits hold the partition id.
_NUMBER_BITS = 33


class OpenBins:
    """A bounded set of open bins, indexed by free space. Bit ``n`` of a bitset is set if any bin has ``n`` free."""

    def __init__(self, capacity: int, max_open_bins: int) -> None:
        self._capacity = capacity
        self._limit = max_open_bins
        self._free_spaces = 0
        self._bins_with: defaultdict[int, list[int]] = defaultdict(list)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, and return the bin id and the item's offset in that bin.

        If no bin fits, open a new one, first closing the fullest bin if the open-bin limit has been reached.
        """
        if self._free_spaces >> length:
            bin_id, free_space = self._take_fullest(length)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take_fullest(0)
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > length:
            self._bins_with[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, min_free_space: int) -> tuple[int, int]:
        candidate_bits = self._free_spaces >> min_free_space
        free_space = (
            min_free_space + (candidate_bits & -candidate_bits).bit_length() - 1
        )
        bin_id = self._bins_with[free_space].pop()
        if not self._bins_with[free_space]:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bin_id, free_space


def _chunk_documents(
    doc_ids: pa.Array, tokens: RaggedArray, eos_id: int, capacity: int
) -> dict[str, pa.Array | np.ndarray]:
    """Append ``eos_id`` to each document and split it into chunks of at most ``capacity`` tokens."""
    token_ids = np.insert(tokens.values, tokens.bounds[1:], eos_id)
    doc_lengths = tokens.sizes() + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = np.arange(len(doc_index)) - sizes_to_offsets(chunk_counts)[doc_index]
    length = np.minimum(doc_lengths[doc_index] - chunk_index * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(
            (sizes_to_offsets(length) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        ),
        pa.py_buffer(token_ids),
    ]
    return {
        "doc_id": doc_ids.take(doc_index),
        "piece": chunk_index.astype(np.int32),
        "start": chunk_index * capacity,
        "length": length,
        "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
    }


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` and pack it into sequences of at most ``capacity`` tokens.

    Returns one ``(doc_id, piece, start, length, ids, sequence_id, offset)`` row per chunk. Every document ends with
    ``eos_id``, so null or empty text yields one token. Only documents longer than a sequence are split, into full
    chunks plus a remainder. ``ids`` holds little-endian uint32 token ids, ``start`` is the chunk's token offset in its
    document, and ``offset`` is its token offset in the sequence. Duplicate rows are packed separately, and a null
    ``doc_id`` is passed through. Other columns are ignored, and empty input gives empty output.

    Chunks in each batch are placed longest first, so the short ones fill the gaps. Rows are sorted within each
    partition beforehand, so a retried task produces the same sequences.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    tokenizer = BroadcastVocabulary(
        documents.sparkSession, tokenizer_path, load_tokenizer
    )

    def pack_partition(batches: Batches) -> Batches:
        bins = OpenBins(capacity, open_bins)
        for batch in split_batches_by_size(batches):
            chunks = _chunk_documents(
                batch["doc_id"],
                tokenizer.get()(split_words(batch["text"])),
                eos_id,
                capacity,
            )
            longest_first = np.argsort(-chunks["length"], kind="stable")
            placements = np.empty((len(longest_first), 2), np.int64)
            placements[longest_first] = [
                bins.place(length)
                for length in chunks["length"][longest_first].tolist()
            ]
            base_id = batch["partition"][0].as_py() << _NUMBER_BITS
            yield pa.record_batch(
                {
                    **chunks,
                    "sequence_id": base_id + placements[:, 0],
                    "offset": placements[:, 1],
                }
            )

    sorted_docs = documents.select("doc_id", "text").sortWithinPartitions(
        xxhash64("doc_id"), "text"
    )
    columns = "piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
    schema = f"doc_id {sorted_docs.schema['doc_id'].dataType.simpleString()}, {columns}"
    return map_batches(
        sorted_docs.withColumn("partition", spark_partition_id()),
        pack_partition,
        schema,
    )


def _repack_pieces(chunks: pa.Table, bins: OpenBins, base_id: int) -> pa.Table:
    """Repack chunks longest first, keeping their original placement unless this reduces the sequence count."""
    chunks = chunks.sort_by(
        [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
    )
    bin_ids, offsets = np.array(
        list(map(bins.place, chunks["length"].to_pylist())), np.int64
    ).T
    if bin_ids.max() + 1 >= len(chunks["sequence_id"].unique()):
        return chunks
    placements = {"sequence_id": base_id + bin_ids, "offset": offsets}
    return pa.table(
        {name: placements.get(name, chunks[name]) for name in chunks.column_names}
    )


def repack_sequences(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Pool and repack the underfilled sequences from all partitions of the `pack_documents` output.

    Only ``sequence_id`` and ``offset`` change, and the sequence count never increases. The only other required column
    is ``length``; all other columns are passed through, including nulls. Empty input gives empty output.

    This saves up to about one sequence per partition, so it is worthwhile for a corpus of many small files. It writes
    one full copy of the chunks; drop or hash ``ids`` first if only the layout is needed.
    """
    partition_id = shiftright("sequence_id", _NUMBER_BITS)
    chunks, partition_range = write_measured(
        chunks, first=F.min(partition_id), last=F.max(partition_id)
    )
    if partition_range["first"] == partition_range["last"]:
        return chunks
    free_space = (capacity - F.sum("length")).alias("free")
    underfilled, num_underfilled = write_counted(
        chunks.groupBy("sequence_id")
        .agg(free_space)
        .where(col("free") > UNDERFILL_THRESHOLD * capacity)
    )
    if num_underfilled < 2:
        return chunks

    def repack_pool(pool: pa.Table) -> pa.Table:
        base_id = (
            partition_range["last"] + 1 + pool["pool"][0].as_py()
        ) << _NUMBER_BITS
        return _repack_pieces(
            pa.Table.from_struct_array(pool["row"]),
            OpenBins(capacity, open_bins),
            base_id,
        )

    pool_id = pmod(
        xxhash64("sequence_id"), lit(math.ceil(num_underfilled / POOL_SEQUENCES))
    )
    pools = wrap_rows(
        semi_join(chunks, underfilled, "sequence_id"), pool=pool_id
    ).groupBy("pool")
    return anti_join(chunks, underfilled, "sequence_id").unionByName(
        pools.applyInArrow(repack_pool, chunks.schema)
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into ``(sequence_id, ids, doc_ids, offsets)``, where ``offsets`` marks document boundaries."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
