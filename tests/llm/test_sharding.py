"""Test that shards are contiguous, gap-free and balanced by size, and that the written files contain every text."""

import random
import zlib
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from backlot.llm.jobs import document_shards
from backlot.llm.sharding import assign_shards, text_bytes, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, create_df, generate_text
from tests.support import collect_multiset, get_physical_plan, collect_records, stored


def reference_shards(rows, num_shards):
    total_size = sum(size for *_, size in rows)
    assignments = Counter()
    next_slot = Counter()
    start = 0
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows = list(group_rows)
        end = start + sum(size for *_, size in group_rows)
        shard = (start + end) * num_shards // (2 * total_size)
        start = end
        for row in group_rows:
            assignments[*row, shard, next_slot[shard]] += 1
            next_slot[shard] += 1
    return assignments


@pytest.mark.parametrize(("count", "shards"), [(3000, 8), (3000, 100), (3, 8), (50, 1)])
def test_matches_running_sum_reference_with_skewed_group(spark, count, shards):
    rng = random.Random(count)
    rows = [
        (rng.randrange(700) if i % 3 else 350, i, int(rng.paretovariate(2) * 20))
        for i in range(count)
    ]
    rows.append(rows[1])
    input_df = create_df(spark, "group bigint, key bigint, size bigint", rows)
    sharded_df = assign_shards(input_df, shards, col("size"), col("key"), col("group"))
    assert get_physical_plan(sharded_df).count("Exchange") <= 1
    assert collect_multiset(sharded_df) == reference_shards(rows, shards)


def test_duplicate_texts_are_assigned_to_same_shard(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id % 200, 30)) for doc_id in range(600)] + [
        (600, None),
        (601, ""),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assignments = collect_multiset(
        document_shards(spark, str(tmp_path), shards=50).select("text_crc32", "shard")
    )
    assert len(assignments) == 201 and len({shard for _, shard in assignments}) == 50


@pytest.mark.parametrize(
    "longest",
    ["short", "larger than a share " * 20_000],
    ids=["even", "one giant text"],
)
def test_shard_files_contain_all_texts_in_slot_order(spark, sample, tmp_path, longest):
    rows = [(row["doc_id"], row["text"]) for row in stored(sample, "documents")]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (None, "no id"),
        (9100, longest),
        rows[0],
    ]
    documents(spark, rows).withColumn("Shard", lit("mine")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    manifest = collect_records(
        document_shards(spark, str(tmp_path), f"{tmp_path}/shards")
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in manifest
    ) == Counter((doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded)
    sizes = [row["size"] for row in manifest]
    for shard in range(8):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        assert abs(
            sum(row["size"] for row in manifest if row["shard"] == shard)
            - sum(sizes) / 8
        ) <= max(sizes)


def test_failed_write_leaves_no_output_and_can_be_retried(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, enumerate(EDGE_CASE_TEXTS)),
        2,
        text_bytes("text"),
        col("doc_id"),
    )
    with pytest.raises(Exception, match="lost"):
        write_shards(
            sharded_df.withColumn("lang", raise_error("lost").cast("string")),
            f"{tmp_path}/shards",
        )
    assert not (tmp_path / "shards").exists()
    assert collect_multiset(
        write_shards(sharded_df, f"{tmp_path}/shards").select("doc_id", "text")
    ) == Counter(enumerate(EDGE_CASE_TEXTS))
    with pytest.raises(FileExistsError):
        write_shards(sharded_df, f"{tmp_path}/shards")


def test_handles_empty_input(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, []), 8, text_bytes("text"), col("doc_id")
    )
    assert write_shards(sharded_df, f"{tmp_path}/shards").isEmpty()
