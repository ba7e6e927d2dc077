"""Test that fill-in-the-middle output matches a pure-Python reference and is always reversible."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import coalesce, col, lit

from backlot.llm import infilling as module
from backlot.llm.infilling import InfillingConfig, fill_in_middle, restored
from backlot.llm.jobs import infilling_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    diff_against_sql,
    documents,
    generate_text,
)
from tests.support import collect_multiset, get_physical_plan

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}


def reference_infilling(doc_id, text, config):
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hashes = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in config.marks.values())
        or hashes[2] % 100 >= config.percent
    ):
        return text, "plain", len(units), None, None
    start, end = sorted(hash_value % (len(units) + 1) for hash_value in hashes[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    )
    context = [config.prefix_mark + prefix, config.suffix_mark + suffix]
    form = "spm" if hashes[3] % 100 < config.spm_percent else "psm"
    output = (
        "".join(context if form == "psm" else context[::-1])
        + config.middle_mark
        + middle
    )
    return output, form, len(units), len(prefix), len(middle)


@pytest.mark.parametrize(
    "policy",
    [
        InfillingConfig(),
        InfillingConfig("word", 100, 50, seed=7),
        InfillingConfig("line", middle_mark="<|gap|>"),
    ],
    ids=str,
)
def test_edge_case_texts_match_reference_and_round_trip(spark, monkeypatch, policy):
    monkeypatch.setattr(module, "PORTION_UNITS", 997)
    rng = random.Random(0)
    fragments = [*"<<PSM>> \n\té😀", "é", "\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a <M> b",
        "<P",
        "S>",
        "<|gap|>",
        "😀\n" * 100_000,
        generate_text(0, 700_000),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)
    ]
    rows = [*enumerate(texts, -5), (3, "twice"), (3, "twice"), (None, "without an id")]
    input_df = documents(spark, rows).withColumns(
        {"Form": lit("mine"), "original": coalesce("text", lit(""))}
    )
    result_df = fill_in_middle(input_df, policy)
    added_columns = ["text", "form", "n_units", "prefix_chars", "middle_chars"]
    assert (
        result_df.columns
        == [name for name in input_df.columns if name not in ("text", "Form")]
        + added_columns
    )
    is_restored = restored(col("text"), col("form"), policy) == col("original")
    expected = Counter(
        (doc_id, *reference_infilling(doc_id, text or "", policy), "mine", True)
        for doc_id, text in rows
    )
    assert (
        collect_multiset(result_df.select("doc_id", *added_columns, "row", is_restored))
        == expected
    )
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert "Exchange" not in get_physical_plan(result_df)


def test_infilling_digests_match_equivalent_sql(spark, sample):
    assert diff_against_sql(spark, infilling_digests, sample) == ""


@pytest.mark.parametrize(
    "fields",
    [
        {"unit": "page"},
        {"middle_mark": ""},
        {"middle_mark": "P"},
        {"prefix_mark": "##"},
    ],
)
def test_rejects_invalid_or_irreversible_config(fields):
    with pytest.raises(ValueError, match="must"):
        InfillingConfig(**fields)


def test_handles_empty_input_and_null_or_empty_texts(spark):
    assert fill_in_middle(documents(spark, [])).isEmpty()
    result_df = fill_in_middle(documents(spark, [(1, None), (2, "")]))
    assert collect_multiset(result_df.select("text", "form", "n_units")) == {
        ("", "plain", 0): 2
    }
