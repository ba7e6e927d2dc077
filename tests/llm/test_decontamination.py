"""Test index-based matching against a brute-force sliding-window search. All benchmark items are synthetic."""

import random
import re
from collections import Counter

import pytest

from backlot.llm.decontamination import (
    find_benchmark_matches,
    measure_contamination,
    drop_contaminated,
)
from backlot.llm.jobs import document_contamination, leaked_passages
from backlot.llm.postings import PositionalIndex
from backlot.operators import keys
from backlot.session import with_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    diff_against_sql,
    documents,
    create_df,
    generate_text,
)
from tests.support import collect_multiset, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string, terms string"
QUESTION = "Which of these five rivers flows through more capitals than any other?"


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_matches(text, items, width, slop):
    words, matches = terms(text), set()
    for item_id, item_text in items:
        for offset in range(max(len(terms(item_text)) - width, 0) + 1):
            window = terms(item_text)[offset : offset + width]
            for start in (
                pos for pos, word in enumerate(words) if [word] == window[:1]
            ):
                for num_inserted, end in enumerate(
                    range(start + len(window), start + len(window) + slop + 1)
                ):
                    span_iter = iter(words[start:end])
                    if all(word in span_iter for word in window):
                        matches.add(
                            (
                                "" if item_id is None else str(item_id),
                                start,
                                end,
                                num_inserted,
                            )
                        )
                        break
    return matches


def reference_contamination(text, matches):
    exact_ids = {item_id for item_id, *_, num_inserted in matches if not num_inserted}
    hit_positions = {
        pos
        for _, start, end, num_inserted in matches
        if not num_inserted
        for pos in range(start, end)
    }
    near_ids = {item_id for item_id, *_ in matches} - exact_ids
    return (
        len(terms(text)),
        len(hit_positions),
        tuple(sorted(exact_ids)),
        tuple(sorted(near_ids)),
        bool(hit_positions),
    )


def assert_matches_reference_search(spark, rows, items, width, slop):
    index = PositionalIndex.build(documents(spark, rows))
    benchmark_df = create_df(spark, ITEMS_SCHEMA, items)
    expected = [
        (doc_id, text, reference_matches(text, items, width, slop))
        for doc_id, text in rows
    ]
    assert collect_multiset(
        find_benchmark_matches(index, benchmark_df, width, slop)
    ) == Counter(
        (doc_id, *match) for doc_id, _, matches in expected for match in matches
    )
    assert collect_multiset(
        measure_contamination(index, benchmark_df, width, slop)
    ) == Counter(
        (doc_id, *reference_contamination(text, matches))
        for doc_id, text, matches in expected
    )
    assert {match[-1] for *_, matches in expected for match in matches} == set(
        range(slop + 1)
    )


def test_matches_reference_on_edge_cases_and_injected_passages(spark):
    passage = generate_text(1, 40).split()
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:20])),
        (3, QUESTION),
        (3, "ÉCOLE d'été"),
    ]
    items += [
        (None, "TWO words"),
        (4, None),
        (5, " ?! "),
        (6, "la " * 30),
        (7, "words found nowhere"),
        items[0],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "école d'été",
        "École_D été",
        "la " * 9,
        "la " * 3000,
        QUESTION.upper().replace(" ", "\n* "),
    ]
    texts += [
        " ".join(passage[3:12]),
        " ".join(passage[7:17]),
        " ".join([*passage[:8], "put", "in", *passage[8:15]]),
    ]
    texts += [QUESTION.replace("five", word) for word in ("5", "five long")]
    texts += [f"{generate_text(2, 60_000)} {' '.join(passage)} {QUESTION}"]
    rows = [*enumerate(texts), (None, QUESTION), (None, "clean"), (8, texts[8])]
    assert_matches_reference_search(spark, rows, items, 10, 2)


@pytest.mark.parametrize("slop", [0, 3])
def test_matches_reference_on_small_vocabulary_with_broadcast_disabled(
    spark, monkeypatch, slop
):
    monkeypatch.setattr(keys, "BROADCAST_KEY_BYTES", 0)
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(slop)

    def generate_rows(count, max_words):
        texts = (
            " ".join(rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(0, max_words)))
            for _ in range(count)
        )
        return list(enumerate(texts))

    assert_matches_reference_search(
        session, generate_rows(80, 50), generate_rows(25, 9), 5, slop
    )


def test_drop_contaminated_filters_rows_with_duplicate_ids_independently(spark):
    reworded = QUESTION.replace("five", "five long")
    input_df = documents(
        spark,
        [
            (1, QUESTION),
            (1, "clean"),
            (None, QUESTION),
            (None, None),
            *[(2, reworded)] * 2,
        ],
    )
    clean_df = drop_contaminated(
        input_df, create_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    )
    assert clean_df.columns == input_df.columns
    assert collect_multiset(clean_df.select("doc_id", "text")) == {
        (1, "clean"): 1,
        (None, None): 1,
        (2, reworded): 2,
    }


def test_document_contamination_matches_equivalent_sql(spark, sample):
    assert diff_against_sql(spark, document_contamination, sample) == ""


def test_saved_index_is_reused_across_benchmarks_and_rejects_different_corpus(
    spark, sample, tmp_path, plans
):
    documents(spark, [(1, f"Quiz: {QUESTION}"), (2, "a short answer")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for item, expected in [
        ("Quiz, which?", (1, "0", 0, 2, 0)),
        ("a answer", (2, "0", 0, 3, 1)),
    ]:
        create_df(spark, ITEMS_SCHEMA, [(0, item)]).write.mode("overwrite").parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        assert collect_rows(
            leaked_passages(spark, str(tmp_path), f"{tmp_path}/index")
        ) == [expected]
    (build_plan,) = [
        plan
        for plan in plans
        if "doc_id#" in plan and "text#" in plan and "FileScan" in plan
    ]
    assert "Exchange" not in build_plan
    with pytest.raises(ValueError, match="input was 2 rows"):
        leaked_passages(spark, sample, f"{tmp_path}/index")


def test_handles_empty_corpus_and_empty_benchmark(spark):
    empty_index, single_doc_index = (
        PositionalIndex.build(documents(spark, rows))
        for rows in ([], [(1, "two words")])
    )
    assert measure_contamination(
        empty_index, create_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    ).isEmpty()
    assert collect_rows(
        measure_contamination(single_doc_index, create_df(spark, ITEMS_SCHEMA, []))
    ) == [(1, 2, 0, (), (), False)]
