"""Test SimHash clustering against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import array, col, explode, shiftrightunsigned, xxhash64

from backlot.llm import gray_index
from backlot.llm.jobs import simhash_duplicates
from backlot.llm.simhash import drop_near_duplicates, cluster_by_simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    get_component_min_ids,
    split_words,
)
from tests.support import collect_multiset, get_physical_plan, collect_rows, stored


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def brute_force_clusters(ids, fingerprints, max_distance=3):
    codes = np.array(fingerprints, np.uint64)
    return get_component_min_ids(
        ids,
        [
            np.flatnonzero(np.bitwise_count(codes ^ code) <= max_distance)
            for code in codes
        ],
    )


def test_gray_rank_inverts_gray_code(spark):
    ranks_df = spark.range(-40, 40).select(
        explode(array("id", xxhash64("id"))).alias("rank")
    )
    gray_code = col("rank").bitwiseXOR(shiftrightunsigned("rank", 1))
    assert ranks_df.where(gray_index.gray_rank(gray_code) != col("rank")).isEmpty()


def test_leading_band_count_grows_with_table_size():
    assert [
        gray_index.leading_bands(size, 3) for size in (1, 10**7, 10**9, 10**12)
    ] == [1, 1, 2, 3]
    assert (
        gray_index.leading_bands(10**12, 0) == gray_index.leading_bands(10**12, 63) == 1
    )


@pytest.mark.parametrize(
    ("distance", "leading"), [(0, 1), (3, 1), (4, 1), (3, 2), (3, 3)]
)
def test_multilevel_index_matches_brute_force_clusters(
    spark, monkeypatch, distance, leading
):
    monkeypatch.setattr(gray_index, "leading_bands", lambda *_: leading)
    monkeypatch.setattr(gray_index, "PAGE_ROWS", 37)
    monkeypatch.setattr(gray_index, "FANOUT_ABOVE_PAGES", 4)
    rng = random.Random(distance)
    codes = [0, 2**63, 2**64 - 1, *[rng.getrandbits(64) for _ in range(500)]]
    for i in range(1500):
        base_code = codes[3] if i % 2 else rng.choice(codes)
        codes.append(
            base_code
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 7)))
        )
    codes = sorted(set(codes))
    signed_codes = np.array(codes, np.uint64).view(np.int64).tolist()
    index_by_code = {code: i for i, code in enumerate(signed_codes)}
    neighbours = [[] for _ in codes]
    for src, dst in collect_rows(
        gray_index.find_hamming_edges(
            create_df(spark, "node bigint", zip(signed_codes)), distance
        )
    ):
        neighbours[index_by_code[src]].append(index_by_code[dst])
        neighbours[index_by_code[dst]].append(index_by_code[src])
    assert get_component_min_ids(codes, neighbours) == brute_force_clusters(
        codes, codes, distance
    )


def test_job_matches_reference_with_edge_cases_and_near_duplicates(
    spark, sample, tmp_path
):
    long_text = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        long_text + " more",
        long_text.upper(),
        *[generate_text(2, 60)] * 100,
    ]
    rows = [(row["doc_id"], row["text"]) for row in stored(sample, "documents")]
    rows += [*enumerate(texts, 5000), (5003, "one")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    expected = list(
        zip(
            ids,
            map("{:016x}".format, fingerprints),
            brute_force_clusters(ids, fingerprints),
            strict=True,
        )
    )
    assert collect_multiset(simhash_duplicates(spark, str(tmp_path))) == Counter(
        expected
    )
    assert {
        cluster_id for doc_id, _, cluster_id in expected if doc_id in (5008, 5009, 5010)
    } == {5008}


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 80) for seed in range(4))
    rows = [
        (2, a),
        (1, a),
        (1, a),
        (None, a),
        (None, b),
        (None, b),
        (3, c),
        (3, d),
        (9, None),
        (8, ""),
    ]
    input_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_multiset(deduped_df.select("doc_id", "text", "key")) == Counter(
        (doc_id, text, "mine")
        for doc_id, text in [(1, a), (None, b), (3, c), (3, d), (8, "")]
    )


def test_deduplication_gives_same_result_with_broadcast_and_shuffle_joins(
    spark, tmp_path
):
    rows = [(doc_id, generate_text(doc_id % 7, 80)) for doc_id in range(40)] + [
        (None, generate_text(0, 80)),
        (None, generate_text(9, 80)),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/given")
    input_df = spark.read.parquet(f"{tmp_path}/given")
    expected = Counter(zip([*range(7), None]))
    deduped_df = drop_near_duplicates(input_df)
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
    assert collect_multiset(deduped_df.select("doc_id")) == expected

    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(conf_key)
    spark.conf.set(conf_key, -1)
    try:
        shuffled_df = deduped_df.select("doc_id")
        assert "hashpartitioning" in get_physical_plan(shuffled_df)
        assert collect_multiset(shuffled_df) == expected
    finally:
        spark.conf.set(conf_key, original_threshold)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    assert cluster_by_simhash(documents(spark, [])).isEmpty()
