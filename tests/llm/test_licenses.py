"""Tests that license notices are detected at any position and classified correctly, without false positives."""

import math
import random
import re
from itertools import combinations, pairwise

import pytest

from backlot.llm.jobs import document_licenses
from backlot.llm.licenses import scan_licenses
from backlot.llm.notices import NOTICES, TERMS_BY_LICENSE, LicenseNotice
from backlot.llm.patience import align, longest_increasing_subsequence
from backlot.llm.wording import words_of
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_physical_plan, collect_records, get_sample_folder, stored

SPDX_TAG = "SPDX-License-Identifier:"
STANDARD_NOTICES = {
    notice.license: notice for notice in NOTICES if len(notice.wording.split()) > 20
}


def classify_licenses(spark, texts):
    records = collect_records(scan_licenses(documents(spark, enumerate(texts))))
    return {
        list(texts)[row["doc_id"]]: row["license"] and (row["license"], row["terms"])
        for row in records
    }


def scan(spark, texts, notices=NOTICES):
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), notices)
    matches_by_id = {
        row["doc_id"]: row["matches"] for row in collect_records(scanned_df)
    }
    return [
        [
            (
                match["license"],
                round(match["coverage"], 2),
                text[match["start"] : match["end"]],
            )
            for match in matches_by_id[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def wording(notice):
    return notice.wording.replace("{", "").replace("}", "").rstrip(".:")


def generate_filler_words(seed, length):
    return [f"z{word}" for word in generate_text(seed, length).split()]


def plain_scan(words):
    """Return the best standard notice match by brute force over all passages bounded by filler words, of any length."""
    is_filler = [True, *[word.startswith("z") for word in words], True]
    boundaries = [i for i, pair in enumerate(pairwise(is_filler)) if pair[0] != pair[1]]
    candidates = []
    for notice in STANDARD_NOTICES.values():
        template, brace_matches = words_of(notice.wording), re.finditer(
            "{(.*?)}", notice.wording
        )
        key_phrases = [
            (len(words_of(notice.wording[: brace_match.start()])), brace_match[1])
            for brace_match in brace_matches
        ]
        for start, end in (
            combinations(boundaries, 2)
            if 2 * len({*template} & {*words}) > len({*template})
            else []
        ):
            alignment = {
                template_pos: start + text_pos
                for text_pos, template_pos in align(words[start:end], template)
            }
            has_key_phrases = all(
                words[alignment.get(template_pos, -1) :][: len(words_of(phrase))]
                == words_of(phrase)
                for template_pos, phrase in key_phrases
            )
            if has_key_phrases and len(alignment) >= 0.8 * len(template):
                gap_penalty = sum(
                    math.log10(min(next_pos - prev_pos, 1000))
                    for prev_pos, next_pos in pairwise(alignment.values())
                )
                passage = " ".join(
                    words[min(alignment.values()) : max(alignment.values()) + 1]
                )
                match = (
                    notice.license,
                    round(len(alignment) / len(template), 2),
                    passage,
                )
                candidates.append(
                    (2 * len(alignment) - len(template) - gap_penalty, match)
                )
    return max(candidates)[1] if candidates else None


def test_longest_increasing_subsequence_length_matches_reference():
    for seed in range(200):
        values, lengths = random.Random(seed).sample(range(40), seed % 30), []
        for value in values:
            lengths.append(
                1
                + max(
                    (
                        n
                        for other, n in zip(values, lengths, strict=False)
                        if other < value
                    ),
                    default=0,
                )
            )
        subsequence = longest_increasing_subsequence(list(enumerate(values)))
        assert len(subsequence) == max(lengths, default=0)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(subsequence))


def test_align_pairs_equal_words_in_order():
    for seed in range(500):
        rng = random.Random(seed)
        text, template = (
            rng.choices(range(14), k=rng.randint(0, 25)) for _ in range(2)
        )
        alignment = align(text, template)
        assert all(
            text[text_pos] == template[template_pos]
            for text_pos, template_pos in alignment
        )
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(alignment))


def test_align_matches_repeated_word_when_unique_within_gap():
    assert align("A-x-B-x-C", "AxBxC") == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]
    assert align("DEABC", "ABCDE") == [(2, 0), (3, 1), (4, 2)]


def test_detects_every_notice_embedded_in_text(spark):
    texts = [
        f"😀 {generate_text(i, 200)}\n{wording(notice)}.\n{generate_text(-i, 200)}"
        for i, notice in enumerate(NOTICES)
    ]
    assert scan(spark, texts) == [
        [(notice.license, 1.0, wording(notice))] for notice in NOTICES
    ]


def test_handles_edited_repeated_and_misleading_notices(spark):
    mit_grant = " ".join(
        wording(
            max(
                (n for n in NOTICES if n.license == "MIT"), key=lambda n: len(n.wording)
            )
        ).split()
    )
    edited_grant = (
        mit_grant.upper()
        .replace("MERGE, ", "")
        .replace("ANY PERSON", "EVERY\n * SINGLE PERSON")
    )
    mit_line = "Licensed under the MIT License"
    reserved_line = "All rights reserved"
    cases = {
        **{text: [] for text in EDGE_CASE_TEXTS},
        edited_grant: [("MIT", 0.97, edited_grant)],
        f"{mit_line}. " * 3: [("MIT", 1.0, mit_line)] * 3,
        f"{generate_text(1, 100_000)} {mit_line}": [("MIT", 1.0, mit_line)],
        f"{reserved_line}. {mit_line}": [
            ("MIT", 1.0, mit_line),
            ("LicenseRef-All-Rights-Reserved", 1.0, reserved_line),
        ],
        "// SPDX-License-Identifier: GPL-2.0-or-later": [
            ("GPL-2.0", 1.0, f"{SPDX_TAG} GPL-2.0-or-later")
        ],
        "// SPDX-License-Identifier: Acme-2.0": [],
        "Licensed under the Acme License": [],
        "Licensed under CC BY 3.0": [],
        " ".join(
            random.Random(0).sample(mit_grant.split(), len(mit_grant.split()))
        ): [],
    }
    assert scan(spark, list(cases)) == list(cases.values())


def test_detects_verbose_one_line_declarations(spark):
    verbose_mit, verbose_isc = (
        f"Licensed under the terms and conditions of the {name} License"
        for name in ("MIT", "ISC")
    )
    mit_line = "Licensed under the MIT License"
    cases = {
        verbose_mit: [("MIT", 1.0, verbose_mit)],
        f"{generate_text(1, 200)} {verbose_isc}. {generate_text(2, 200)}": [
            ("ISC", 1.0, verbose_isc)
        ],
        f"{verbose_mit}. " * 3: [("MIT", 1.0, verbose_mit)] * 3,
        f"{verbose_isc}. {mit_line}": [
            ("MIT", 1.0, mit_line),
            ("ISC", 1.0, verbose_isc),
        ],
        "All powers and rights not named here are reserved to the members": [],
    }
    assert scan(spark, list(cases)) == list(cases.values())


def test_matches_full_standard_notice_regardless_of_insertion_length(spark):
    grant_words = wording(STANDARD_NOTICES["MIT"]).split()
    insertions = [generate_text(size, size) for size in (45, 60, 5000, 200_000)]
    insertions += [
        "a copy of the manual is sent to any person free of charge. " * 40,
        "the page is not free " * 900,
    ]
    texts = [
        " ".join([*grant_words[:pos], insertion, *grant_words[pos:]])
        for insertion in insertions
        for pos in (3, 30, 60)
    ]
    texts.append(
        " ".join(
            f"{word} {' '.join(generate_filler_words(i, 4))}"
            for i, word in enumerate(grant_words[:-1])
        )
        + " conditions"
    )
    assert scan(spark, texts) == [[("MIT", 1.0, text)] for text in texts]
    assert scan(spark, [f"{texts[4]}. {texts[7]}"]) == [
        [("MIT", 1.0, texts[4]), ("MIT", 1.0, texts[7])]
    ]


def test_scan_of_edited_notices_matches_brute_force_reference(spark):
    word_lists = []
    for seed in range(300):
        rng = random.Random(seed)
        words = words_of(rng.choice([*STANDARD_NOTICES.values()]).wording)
        for pos in sorted(
            rng.sample(range(len(words)), rng.randint(1, 4)), reverse=True
        ):
            words[pos : pos + rng.choice([0, 1, 4])] = generate_filler_words(
                seed + pos, rng.choice([1, 2, 70, 400])
            )
        word_lists.append(
            [
                *generate_filler_words(seed, 50),
                *words,
                *generate_filler_words(-seed, 50),
            ]
        )
    expected = list(map(plain_scan, word_lists))
    actual = scan(
        spark, [" ".join(words) for words in word_lists], [*STANDARD_NOTICES.values()]
    )
    assert actual == [[match] if match else [] for match in expected]
    assert 30 < expected.count(None) < 150


def test_classifies_restricted_negated_and_variant_declarations(spark):
    cc_template = (
        "Licensed under a Creative Commons Attribution{} 4.0 International License"
    )
    mit = ("MIT", "permissive")
    gpl = ("GPL-3.0", "copyleft")
    cc_by_nc = ("CC-BY-NC-4.0", "non_commercial")
    cases = {
        cc_template.format(""): ("CC-BY-4.0", "permissive"),
        cc_template.format("-Non-Commercial"): cc_by_nc,
        cc_template.format("-NoDerivs"): ("CC-BY-ND-4.0", "no_derivatives"),
        cc_template.format("-No Derivative Works"): ("CC-BY-ND-4.0", "no_derivatives"),
        cc_template.format("-Share Alike"): ("CC-BY-SA-4.0", "copyleft"),
        cc_template.format(" Non Commercial Share-Alike"): (
            "CC-BY-NC-SA-4.0",
            "non_commercial",
        ),
        cc_template.format("-ND"): None,
        cc_template.format("-NonCommercial").replace("4.0", "3.0"): (
            "LicenseRef-Non-Commercial",
            "non_commercial",
        ),
        "Licensed under the MIT License for non-commercial use only": (
            "LicenseRef-Non-Commercial",
            "non_commercial",
        ),
        "This file is not licensed under the MIT License": None,
        "This file isn't\nlicensed under the MIT License": None,
        "None of this code is available under the terms of the MIT License": None,
        "Licensed under our own terms and not the MIT License": None,
        "Not all rights reserved": None,
        "Like it or not, this is licensed under the MIT licence": mit,
        "She studied under the famous MIT professor before getting her pilot license": None,
        "They are licensed to fly. Under the bridge lay the MIT license": None,
        "Released under MIT supervision, without a license, MIT says": None,
        "Licensed under the Apache License, Version 1.1, see section 2": None,
        "Licensed under the GNU General Public License v3.0": gpl,
        "distributed under GPLv3": gpl,
        "License: CC BY-NC 4.0": cc_by_nc,
        '{"license": "MIT"}': mit,
        "License: our own\nRequires: Apache 2.0": None,
        "All rights reserved. Licensed under MIT.": mit,
        "Licensed under the MIT License and the GNU General Public License, version 3": gpl,
        "The code is licensed under the MIT License. The data is licensed under CC BY-NC 4.0.": cc_by_nc,
        wording(STANDARD_NOTICES["MIT"]).replace("is hereby", "is NOT hereby"): None,
    }
    assert classify_licenses(spark, cases) == cases


def test_parses_full_spdx_expression(spark):
    cases = {
        **{spdx: (spdx, terms) for spdx, terms in TERMS_BY_LICENSE.items()},
        "MIT AND GPL-3.0": ("MIT AND GPL-3.0", "copyleft"),
        "GPL-2.0+ or mit */": ("GPL-2.0 OR MIT", "permissive"),
        "MIT OR ISC AND CC-BY-NC-4.0": ("MIT OR ISC AND CC-BY-NC-4.0", "permissive"),
        "( MIT OR ISC ) AND CC-BY-NC-4.0)": (
            "(MIT OR ISC) AND CC-BY-NC-4.0",
            "non_commercial",
        ),
        "MIT AND (Acme-1.0 OR (GPL-3.0-only": (
            "MIT AND (Acme-1.0 OR (GPL-3.0))",
            "copyleft",
        ),
        "GPL-2.0 WITH Classpath-exception-2.0 -->": (
            "GPL-2.0 WITH Classpath-exception-2.0",
            "copyleft",
        ),
        "MIT AND LicenseRef-Acme": ("MIT AND LicenseRef-Acme", "unknown"),
        "MIT and so on": ("MIT", "permissive"),
        "MIT\nAND GPL-3.0": ("MIT", "permissive"),
        "(" * 5000 + "MIT": ("(" * 5000 + "MIT" + ")" * 5000, "permissive"),
        "": None,
    }
    cases = {
        f"# {SPDX_TAG} {expression}": expected for expression, expected in cases.items()
    }
    assert classify_licenses(spark, cases) == cases


def test_rejects_notice_without_key_phrase(spark):
    with pytest.raises(ValueError, match="braces"):
        scan_licenses(
            documents(spark, []),
            [LicenseNotice("Acme", "permissive", "do as you please")],
        )


def test_job_detects_exactly_the_licenses_in_sample(spark):
    license_by_phrase = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    folder = get_sample_folder("sf0.01")
    result_df = document_licenses(spark, folder)
    text_by_id = {row["doc_id"]: row["text"] for row in stored(folder, "documents")}
    expected = {
        doc_id: {
            license_by_phrase[phrase] for phrase in license_by_phrase if phrase in text
        }
        for doc_id, text in text_by_id.items()
    }
    assert {
        row["doc_id"]: {match["license"] for match in row["matches"]}
        for row in collect_records(result_df)
    } == expected
    assert set().union(*expected.values()) == set(license_by_phrase.values())
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_duplicate_rows_and_empty_input(spark):
    records = collect_records(
        scan_licenses(documents(spark, [(None, "All rights reserved")] * 2))
    )
    assert [(row["doc_id"], row["terms"]) for row in records] == [
        (None, "proprietary")
    ] * 2
    assert scan_licenses(documents(spark, [])).isEmpty()
