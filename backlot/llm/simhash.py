"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

import re
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if
from pyspark.sql.types import LongType, StructType

from backlot.llm.expressions import null_to_empty
from backlot.llm.gray_index import find_hamming_edges
from backlot.llm.links import min_per_component
from backlot.llm.rows import document_key, unwrap_rows, wrap_rows
from backlot.llm.tasks import Batches, map_batches
from backlot.operators.columns import named, project
from backlot.operators.joins import count_by, semi_join, anti_join, lookup
from backlot.sources.scratch import write_counted, write_measured

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Long texts are split into words chunk by chunk, and their shingle hashes are aggregated in batches.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")
_SHINGLE_BATCH_SIZE = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer, with each bit set if a majority of the shingles' XXH64 hashes set it."""
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_shingle = list(islice(words, shingle_words))
    streams = tee(chain(first_shingle, words), len(first_shingle))
    shingles = zip(
        *(islice(stream, start, None) for start, stream in enumerate(streams)),
        strict=False,
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(hash_batch)
    return int(np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0])


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = pa.array(
                [
                    _compute_simhash(text.as_py(), shingle_words)
                    for text in batch["text"]
                ],
                pa.int64(),
            )
            yield pa.record_batch([batch["key"], fingerprints], names=["key", "node"])

    texts_df = project(
        documents, key=document_key("text"), text=null_to_empty("text").cast("binary")
    )
    return map_batches(
        texts_df,
        fingerprint_batches,
        StructType([texts_df.schema["key"]]).add("node", LongType()),
    )


def _group_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, node)`` per document, and a summary with one row per distinct fingerprint (``node``).

    The summary holds the document count (``rows``), minimum key (``first``) and cluster minimum key (``group_first``).
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints_df, _ = write_counted(_fingerprint_documents(documents, shingle_words))
    nodes_df, _ = write_counted(
        fingerprints_df.groupBy("node").agg(*named(first=F.min("key"), rows=count("*")))
    )
    component_min_df = min_per_component(
        nodes_df, find_hamming_edges(nodes_df, max_distance)
    )
    return fingerprints_df, lookup(nodes_df, component_min_df, "node").withColumn(
        "group_first", coalesce("group_first", "first")
    )


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size forms one shingle;
    null or blank text has fingerprint 0. Documents are linked if the Hamming distance between their 64-bit fingerprints
    is at most ``max_distance``. ``component_id`` is the smallest ``doc_id`` in the connected component, and is null
    only if all its IDs are null. Duplicate rows are preserved. Fingerprints are deduplicated before the search, so
    exact copies add no search cost. Long texts are not truncated. Other columns are ignored, and empty input returns
    no rows.
    """
    clustered_df = lookup(
        *_group_by_fingerprint(documents, shingle_words, max_distance), "node"
    )
    return project(
        clustered_df,
        doc_id="key.doc_id",
        fingerprint="node",
        component_id="group_first.doc_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each `cluster_by_simhash` cluster, preserving all columns.

    Exactly one row per cluster is kept, even with duplicate rows or null or duplicate IDs; ties are broken by a hash of
    the text. Empty input returns no rows.

    The keys to drop or deduplicate are derived from the fingerprints alone. If Spark can broadcast that key list, only
    the text of duplicate rows is shuffled; otherwise it falls back to a shuffle join.
    """
    fingerprints_df, clusters_df = _group_by_fingerprint(
        documents, shingle_words, max_distance
    )
    members_df = lookup(
        fingerprints_df,
        clusters_df.where("rows > 1 OR first != group_first").drop("rows"),
        "node",
        "inner",
    )
    key_counts_df = count_by(
        project(members_df, "key", stays=col("key") == col("group_first")),
        ["key", "stays"],
        "rows",
    )
    duplicate_keys_df, metrics = write_measured(
        key_counts_df.where("rows > 1 OR NOT stays"), repeated=count_if("stays")
    )

    keyed_df = wrap_rows(documents, key=document_key("text"))
    deduplicated_df = anti_join(keyed_df, duplicate_keys_df, "key")
    if metrics["repeated"]:
        retained_keys_df, _ = write_counted(duplicate_keys_df.where("stays"))
        deduplicated_df = deduplicated_df.unionByName(
            semi_join(keyed_df, retained_keys_df, "key").dropDuplicates(["key"])
        )
    return unwrap_rows(deduplicated_df)
