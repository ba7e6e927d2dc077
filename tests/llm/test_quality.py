"""Tests quality metrics against reference implementations, and filter decisions against labels the rules do not use."""

import base64
import math
import random
import string
from collections import Counter
from pathlib import Path
from statistics import mean, quantiles

import pytest
import sentencepiece
import tiktoken

from backlot.llm import settings, words
from backlot.llm.jobs import document_quality
from backlot.llm.quality import (
    ANY_SCRIPT_LIMITS,
    COUNT_COLUMNS,
    LATIN_LIMITS,
    METRIC_COLUMNS,
    QualityBounds,
    evaluate_quality,
    filter_by_quality,
)
from backlot.llm.vocabularies import RANK_FILE_PATTERN, vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import (
    collect_multiset,
    collect_records,
    collect_rows,
    get_sample_folder,
    stored,
)


@pytest.fixture(scope="module")
def vocabularies():
    return [vocabulary_path(name) for name in settings.FERTILITY_VOCABULARIES]


def reference_counts(text):
    doc_words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(doc_words[i : i + 3]) for i in range(len(doc_words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(doc_words),
        sum(map(len, doc_words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def reference_entropy(token_ids):
    windows = [token_ids[: start + 64][-64:] for start in range(0, len(token_ids), 64)]
    entropies = [
        -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )
        for window in windows
    ]
    return (
        mean(entropies) / math.log2(len(windows[0]))
        if len(token_ids) > 1
        else len(token_ids)
    )


def reference_passes_filter(row, bounds):
    chars_per_token, fallback_rate, entropy = (row[name] for name in METRIC_COLUMNS)
    is_within_bounds = (
        bounds[0] <= chars_per_token <= bounds[1]
        and fallback_rate <= bounds[2]
        and entropy >= bounds[3]
    )
    return (
        is_within_bounds
        and not row["base_failed"]
        and 2 * sum(map(str.isalpha, row["text"])) >= row["word_chars"]
    )


def reference_group_band(group, limits):
    bounds = []
    for name, min_margin in zip(METRIC_COLUMNS, [None, 0.1, 0.06], strict=True):
        values = [math.floor(row[name] * 1000 + 0.5 + 1e-9) / 1000 for row in group]
        q1, median, q3 = (
            quantiles(values, method="inclusive") if values[1:] else values * 3
        )
        margin = max(4 * (q3 - q1) / 1.349, min_margin or 0.2 * median)
        bounds += [median - margin, median + margin]
    return (
        max(bounds[0], limits[0]),
        min(bounds[1], limits[1]),
        min(bounds[3], limits[2]),
        max(bounds[4], limits[3]),
    )


def reference_band(script, lang, rows):
    bounds = limits = LATIN_LIMITS if script == "latin" else ANY_SCRIPT_LIMITS
    distinct_rows = {
        (row["text"], row["lang"] or ""): row for row in rows if row["script"] == script
    }.values()
    valid_rows = [row for row in distinct_rows if reference_passes_filter(row, limits)]
    rows_with_lang = [row for row in valid_rows if row["lang"]]
    for group in filter(
        None,
        [
            valid_rows,
            rows_with_lang,
            [row for row in rows_with_lang if row["lang"] == lang],
        ],
    ):
        pairs = zip(reference_group_band(group, limits), bounds, strict=True)
        bounds = [
            (len(group) * group_bound + 5 * prior_bound) / (len(group) + 5)
            for group_bound, prior_bound in pairs
        ]
    return bounds


def test_counts_and_metrics_match_reference_on_edge_case_rows(
    spark, sample, vocabularies, monkeypatch
):
    monkeypatch.setattr(words, "BATCH_BYTES", 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c\na b c\n\n\n \n \na b c\r",
        "a a a a",
        "x y",
        "z x y",
        "z <#*$%&|>",
        generate_text(0, 50_000),
    ]
    texts += [generate_text(1, 3000).replace(" ", ""), "é😀" * 2000]
    texts += [
        "".join(random.Random(seed).choices("a1.\xa0\xa0\u3000\x1c\x85", k=12))
        for seed in range(100)
    ]
    texts += [row["text"] for row in stored(sample, "documents")]
    lines = map(bytes.split, Path(vocabularies[0]).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "plain", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    model = sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    records = collect_records(
        evaluate_quality(
            documents(spark, [*enumerate(texts), (3, "one")]), *vocabularies
        )
    )
    assert len(records) == len(texts) + 1
    for row in records:
        doc_words, counts = split_words(texts[row["doc_id"]]), reference_counts(
            texts[row["doc_id"]]
        )
        token_ids = encoding.encode_ordinary("".join(f" {word}" for word in doc_words))
        piece_ids = model.encode(" ".join(doc_words))
        fertility = (counts[0] + counts[1]) / max(len(token_ids), 1), sum(
            map(model.is_byte, piece_ids)
        ) / max(len(piece_ids), 1)
        assert [row[name] for name in COUNT_COLUMNS] == counts
        assert [row[name] for name in METRIC_COLUMNS] == pytest.approx(
            [*fertility, reference_entropy(token_ids)]
        )
        assert row["base_failed"] == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row["base_failed"] and row["kept"])


def test_each_metric_rejects_outliers_and_duplicates_do_not_skew_bounds(
    spark, vocabularies
):
    rng = random.Random(0)
    to_cyrillic = str.maketrans("abcdefghilmnoprstuvw", "абцдефгхилмнопрстувш")
    # Synthetic, deliberately corrupted texts.
    bad_text_by_reason = {
        "short_tokens": " ".join(rng.randbytes(6).hex() for _ in range(90)),
        "byte_fallback": " ".join(
            word + chr(rng.randint(0x1F700, 0x1F770))
            for word in generate_text(1, 90).split()
        ),
        "low_entropy": " | ".join(generate_text(2, 90).split()),
    }
    rows = [(seed, generate_text(seed, 120), "en") for seed in range(40)]
    rows += [
        (100 + seed, generate_text(seed, 120).translate(to_cyrillic), "ru")
        for seed in range(40)
    ]
    rows += [
        (200, generate_text(200, 120), None),
        (201, generate_text(201, 120).translate(to_cyrillic), "en"),
    ]
    rows += [(202, bad_text_by_reason["short_tokens"], "xx")]
    rows += [
        (
            203,
            " ".join(chr(0xAC00 + 37 * i) + chr(0xAC00 + 91 * i) for i in range(90)),
            "ko",
        )
    ]
    rows += [
        (300 + i, text, "en") for i, text in enumerate(bad_text_by_reason.values())
    ]
    rows += [(300, bad_text_by_reason["short_tokens"], "en")] * 200
    evaluated_df = evaluate_quality(documents(spark, rows), *vocabularies)
    reasons = dict(
        collect_rows(evaluated_df.where("NOT kept").select("doc_id", "reason"))
    )
    assert reasons == {202: "short_tokens", **dict(enumerate(bad_text_by_reason, 300))}


@pytest.mark.parametrize("dump_count", [3, 45])
def test_evaluates_non_alphabetic_texts_and_rare_scripts(
    spark, vocabularies, dump_count
):
    rng = random.Random(0)
    # Synthetic numeric dumps and runs of a single letter.
    numeric_dumps = [
        " ".join(str(rng.randrange(10**6)) for _ in range(90))
        for _ in range(dump_count)
    ]
    bad_cases = [
        (text, "en", "few_letters")
        for text in [*numeric_dumps, f"λ {numeric_dumps[0]}"]
    ]
    bad_cases += [
        (numeric_dumps[0], "xx", "few_letters"),
        (" ".join("λ" * size for size in range(5, 95)), "el", "low_entropy"),
    ]
    to_georgian = str.maketrans(
        "abcdefghijklmnopqrstuvwxyz", "აბცდეფგჰიჯკლმნოპქრსტუვწხყზ"
    )
    rows = [(seed, generate_text(seed, 120), "en") for seed in range(40)]
    rows += [(40, generate_text(40, 120).lower().translate(to_georgian), "ka")]
    rows += [
        (doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(bad_cases, 100)
    ]
    evaluated_df = evaluate_quality(documents(spark, rows), *vocabularies)
    reasons = dict(
        collect_rows(evaluated_df.where("NOT kept").select("doc_id", "reason"))
    )
    assert reasons == {
        doc_id: reason for doc_id, (*_, reason) in enumerate(bad_cases, 100)
    }


def test_bounds_and_filter_decisions_match_reference(spark, sample, vocabularies):
    to_greek = str.maketrans("abcdefghilmnoprstuvw", "αβκδεφγηιλμνοπρστυψω")
    input_rows = [(row["text"], row["lang"]) for row in stored(sample, "documents")]
    input_rows += [
        (generate_text(seed, 100), lang)
        for seed, lang in enumerate([None] * 9 + ["", "one", "two", "two"])
    ]
    input_rows += [
        (generate_text(seed, 100).translate(to_greek), lang)
        for seed, lang in enumerate(["el"] * 7 + [None, "en"])
    ]
    evaluated_df = evaluate_quality(
        documents(spark, [(doc_id, *row) for doc_id, row in enumerate(input_rows * 2)]),
        *vocabularies,
    )
    rows = [
        row | dict(zip(("text", "lang"), (input_rows * 2)[row["doc_id"]], strict=True))
        for row in collect_records(evaluated_df)
    ]
    bounds_by_group = {
        group: reference_band(*group, rows)
        for group in {(row["script"], row["lang"]) for row in rows}
    }
    for row in rows:
        bounds = bounds_by_group[row["script"], row["lang"]]
        assert [row[field] for field in QualityBounds._fields] == pytest.approx(bounds)
        assert row["kept"] == reference_passes_filter(row, bounds)
    assert any(
        reference_passes_filter(row, LATIN_LIMITS) and not row["kept"] for row in rows
    )


@pytest.mark.parametrize("count", [1, 29, 30, 3000])
def test_rejects_low_quality_texts_regardless_of_language_group_size(
    spark, vocabularies, count
):
    rng = random.Random(count)
    # Synthetic, deliberately low-quality texts.
    generators = {
        "hex": lambda: " ".join(rng.randbytes(6).hex() for _ in range(60)),
        "bytes": lambda: rng.randbytes(60).hex(" "),
        "numbers": lambda: " ".join(str(rng.randrange(100)) for _ in range(60)),
        "letters": lambda: " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(60)
        ),
        "menu": lambda: " | ".join(generate_text(rng.random(), 90).split()),
    }
    bad_rows = [
        (generate(), lang)
        for kind, generate in generators.items()
        for lang in (kind, None)
        for _ in range(count)
    ]
    # Two-letter prefixes pass the fixed limits, so only bounds fitted on language-tagged texts can reject them.
    prefix_lists = (
        [word[:2] for word in generate_text(seed, 30).split()] for seed in range(count)
    )
    bad_rows += [
        (" ".join([*prefixes, *string.ascii_letters]), None)
        for prefixes in prefix_lists
    ]
    rows = [(seed, generate_text(seed, 120), "en") for seed in range(300)] + [
        (-1, *row) for row in bad_rows
    ]
    filtered_df = (
        evaluate_quality(documents(spark, rows), *vocabularies)
        .where("kept")
        .select("doc_id")
    )
    assert sorted(collect_rows(filtered_df)) == [(doc_id,) for doc_id in range(300)]


def test_small_corpus_falls_back_to_fixed_limits(spark, vocabularies):
    # Synthetic, deliberately corrupted text.
    corrupted_text = " ".join(
        word + chr(0x1F700 + i) for i, word in enumerate(generate_text(1, 90).split())
    )
    evaluated_df = evaluate_quality(
        documents(spark, [(0, generate_text(0, 120)), (1, corrupted_text)]),
        *vocabularies,
    )
    assert dict(collect_rows(evaluated_df.select("doc_id", "reason"))) == {
        0: None,
        1: "byte_fallback",
    }


def test_filter_decisions_agree_with_labels(spark):
    folder = get_sample_folder("sf0.01")
    results_by_id = {
        row["doc_id"]: row for row in collect_records(document_quality(spark, folder))
    }
    labeled_results = [
        (label["quality"], results_by_id[label["doc_id"]])
        for label in stored(folder, "labels")
    ]
    assert (
        mean(
            row["kept"]
            for is_good, row in labeled_results
            if is_good and not row["base_failed"]
        )
        >= 0.995
    )
    assert (
        mean(
            row["kept"]
            for is_good, row in labeled_results
            if not is_good and not row["base_failed"]
        )
        <= 0.05
    )


def test_rejects_labeled_low_quality_texts_in_their_own_language_group(
    spark, vocabularies
):
    folder = get_sample_folder("sf0.1")
    bad_ids = {
        label["doc_id"] for label in stored(folder, "labels") if not label["quality"]
    }
    bad_rows = [
        (row["doc_id"], row["text"], "xx")
        for row in stored(folder, "documents")
        if row["doc_id"] in bad_ids
    ]
    records = collect_records(
        evaluate_quality(documents(spark, bad_rows), *vocabularies).where(
            "NOT base_failed"
        )
    )
    assert mean(row["kept"] for row in records) <= 0.05


def test_filter_evaluates_rows_with_duplicate_or_null_ids_separately(
    spark, vocabularies
):
    good_text = generate_text(1, 80)
    oversized_rows = [(2, "x" * 2_000_000), (3, "\xa0" * 2_000_000)]
    input_df = documents(
        spark,
        [
            (1, good_text),
            (1, good_text),
            (1, "short"),
            (None, good_text),
            (None, None),
            *oversized_rows,
        ],
    )
    filtered_df = filter_by_quality(input_df, *vocabularies)
    assert filtered_df.columns == input_df.columns
    assert collect_multiset(filtered_df.select("doc_id", "text", "row")) == {
        (1, good_text, "mine"): 2,
        (None, good_text, "mine"): 1,
    }


def test_handles_empty_input(spark, vocabularies):
    assert evaluate_quality(documents(spark, []), *vocabularies).isEmpty()
