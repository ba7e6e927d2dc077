"""Detect license notices in full texts using patience alignment, in a single pass with no shuffle.

The bag-of-words overlap between a text and a template is an upper bound on alignment coverage. A vectorized prefilter
uses this to discard nearly all texts in a batch with no false negatives. The remaining candidates are aligned as
described in `backlot.llm.templates`.
"""

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_position, col, get, lit, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from backlot.llm.notices import (
    NOTICES,
    PROPRIETARY,
    RESTRICTING_WORDS,
    SPDX_TAG,
    LICENSE_TERMS,
    LicenseNotice,
)
from backlot.llm.patience import Pair
from backlot.llm.spdx import parse_expression
from backlot.llm.tasks import Batches, map_batches
from backlot.llm.templates import OTHER_WORD_CODE, NoticeTemplate
from backlot.llm.wording import NEGATIONS, TokenizedText, words_of
from backlot.llm.words import (
    RaggedArray,
    WordEncoder,
    id_bytes,
    split_batches_by_size,
    split_words,
)

MIN_COVERAGE = 0.8


class _LicenseScanner:
    """Matches texts against notice templates using an integer-coded vocabulary and a template-word count matrix."""

    def __init__(self, notices: Sequence[LicenseNotice], min_coverage: float) -> None:
        vocabulary = NEGATIONS.union(
            RESTRICTING_WORDS, *(words_of(notice.wording) for notice in notices)
        )
        self._code_of = {
            word: code
            for code, word in enumerate(sorted(vocabulary), OTHER_WORD_CODE + 1)
        }
        self._size = len(vocabulary) + 1
        self._templates = [
            NoticeTemplate.of(notice, self._code_of, min_coverage) for notice in notices
        ]
        self._counts = np.array(
            [
                np.bincount(template.codes, minlength=self._size)
                for template in self._templates
            ]
        )
        self._is_key = np.zeros(self._counts.shape, np.float32)
        for key_mask, template in zip(self._is_key, self._templates, strict=True):
            key_mask[
                [template.codes[position] for key in template.keys for position in key]
            ] = 1

    def encode(self, chunks: list[str]) -> Iterator[bytes]:
        """Encode the words in each whitespace-delimited chunk as vocabulary codes."""
        return (
            id_bytes(
                [self._code_of.get(word, OTHER_WORD_CODE) for word in words_of(chunk)]
            )
            for chunk in chunks
        )

    def scan(self, texts: pa.Array, codes: RaggedArray) -> list[list[dict]]:
        """Return the license matches for each text."""
        in_vocab_positions = np.flatnonzero(codes.values)
        flat_indices = (
            np.searchsorted(codes.bounds, in_vocab_positions, side="right") - 1
        ) * self._size + codes.values[in_vocab_positions]
        word_counts = np.bincount(
            flat_indices, minlength=len(texts) * self._size
        ).reshape(len(texts), self._size)
        candidates: dict[int, list[NoticeTemplate]] = {}
        for text_idx, template_idx in np.argwhere(
            (word_counts == 0) @ self._is_key.T == 0
        ).tolist():
            if (
                np.minimum(word_counts[text_idx], self._counts[template_idx]).sum()
                >= self._templates[template_idx].fewest_words
            ):
                candidates.setdefault(text_idx, []).append(
                    self._templates[template_idx]
                )
        return [
            (
                _find_matches(
                    TokenizedText(texts[text_idx].as_py()),
                    codes.of(text_idx).copy(),
                    candidates[text_idx],
                )
                if text_idx in candidates
                else []
            )
            for text_idx in range(len(texts))
        ]


def _build_match_record(
    template: NoticeTemplate, alignment: list[Pair], tokenized: TokenizedText
) -> dict | None:
    """Build a match's output record. An SPDX tag resolves to the expression after it, or to None if there is none."""
    notice = template.notice
    start = tokenized.spans[alignment[0][0]][0]
    end = tokenized.spans[alignment[-1][0]][1]
    record = {
        "coverage": len(alignment) / len(template.codes),
        "start": start,
        "end": end,
    }
    if notice != SPDX_TAG:
        return record | {"license": notice.license, "terms": notice.terms}
    expression = parse_expression(tokenized.text, end)
    return expression and record | expression._asdict()


def _find_matches(
    tokenized: TokenizedText, codes: np.ndarray, templates: list[NoticeTemplate]
) -> list[dict]:
    """Greedily select matches in descending score order, masking matched words in ``codes`` in place.

    Each template enters the priority queue with an upper bound on its score and is aligned only when popped. If a
    better match consumes words it needed, it is requeued for realignment at the end. A declaration's lead-in is not
    masked, because it may introduce a second license.
    """
    queue = sorted(
        (-len(template.codes), True, template_idx, [])
        for template_idx, template in enumerate(templates)
    )
    records, requeued = [], set()
    while queue:
        _, needs_alignment, template_idx, alignment = heapq.heappop(queue)
        template = templates[template_idx]
        if needs_alignment:
            requeued.discard(template_idx)
            for candidate in template.matches(codes, tokenized):
                heapq.heappush(
                    queue, (-template.score(candidate), False, template_idx, candidate)
                )
        elif codes[[text_pos for text_pos, _ in alignment]].all():
            codes[
                [
                    text_pos
                    for text_pos, template_pos in alignment
                    if template_pos >= template.notice.lead_in_words
                ]
            ] = OTHER_WORD_CODE
            records.append(_build_match_record(template, alignment, tokenized))
        elif template_idx not in requeued:
            requeued.add(template_idx)
            heapq.heappush(queue, (math.inf, True, template_idx, []))
    return list(filter(None, records))


def _select_governing_match(matches: Column) -> Column:
    """Return the first match with the strictest terms.

    Caller-defined terms rank as the strictest. Any license grant takes precedence over a proprietary notice.
    """

    def permissiveness_rank(match: Column) -> Column:
        return array_position(
            lit([*reversed(LICENSE_TERMS), PROPRIETARY]), match["terms"]
        )

    def select_stricter(acc: Column, match: Column) -> Column:
        return when(
            permissiveness_rank(match) < permissiveness_rank(acc), match
        ).otherwise(acc)

    return aggregate(matches, get(matches, 0), select_stricter)


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``(doc_id, license, terms, coverage, matches)`` for each ``(doc_id, text)`` row.

    ``matches`` holds ``(license, terms, coverage, start, end)`` for every notice and SPDX expression found. The other
    columns come from the match with the strictest terms; "All rights reserved" is used only if nothing else matches.
    ``coverage`` is the fraction of template words that align, at least ``min_coverage``; case, punctuation and line
    breaks are ignored. Positions are zero-based code point offsets with an exclusive end.

    Long texts are not truncated. A standard notice may contain any number of inserted words, while a one-line
    declaration must fall within a single sentence. A notice is ignored if it is negated or if an inserted word, such as
    "Non-Commercial", restricts its license. If several templates match the same passage, the highest
    `NoticeTemplate.score` wins, with ties broken by list order.

    A text that is null or contains no notice has no matches and a null license. Duplicate rows and null ``doc_id``
    values are preserved. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    scanner = _LicenseScanner([*notices, SPDX_TAG], min_coverage)
    matches_type = ArrayType(
        StructType.fromDDL(
            "license string, terms string, coverage double, start int, end int"
        )
    )
    matches_arrow_type = to_arrow_type(matches_type)

    def scan_batches(batches: Batches) -> Batches:
        encoder = WordEncoder(scanner.encode)
        for batch in split_batches_by_size(batches):
            words = split_words(batch["text"])
            matches = pa.array(
                scanner.scan(words.texts, encoder(words)), matches_arrow_type
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    texts = documents.select("doc_id", "text")
    scanned = map_batches(
        texts,
        scan_batches,
        StructType([texts.schema["doc_id"]]).add("matches", matches_type),
    )
    with_governing_match = scanned.withColumn(
        "governing", _select_governing_match(col("matches"))
    )
    return with_governing_match.select(
        "doc_id",
        "governing.license",
        "governing.terms",
        "governing.coverage",
        "matches",
    )
