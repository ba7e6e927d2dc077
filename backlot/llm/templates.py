"""Align a license template with a text of any length.

Few words are unique in a long text, or in one that contains a notice twice. However, every match contains the
template's key phrases, so each occurrence of the rarest one serves as an anchor. The alignment is extended from it in
both directions, across any number of inserted words, up to the adjacent anchors. Standard notices are also aligned
with the full text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from backlot.llm.notices import RESTRICTING_WORDS, LicenseNotice
from backlot.llm.patience import Pair, align, extend_alignment
from backlot.llm.wording import NEGATIONS, TokenizedText, words_of

# Code shared by all out-of-vocabulary words, i.e. those not in any template.
OTHER_WORD_CODE = 0

# Insertions of up to this many words can change a standard notice's meaning. Longer ones are treated as unrelated
# text, such as a page header.
_QUALIFIER_WORDS = 3

# Cap on the gap length used for scoring, so that no gap penalty outweighs two aligned words.
_FAR_OFF = 1000


def _find_occurrences(codes: np.ndarray, phrase: list[int]) -> list[int]:
    starts = np.flatnonzero(codes[: max(len(codes) - len(phrase) + 1, 0)] == phrase[0])
    for offset, code in enumerate(phrase):
        starts = starts[codes[starts + offset] == code]
    return starts.tolist()


def _collapse_unknown_runs(
    codes: np.ndarray, template: list[int]
) -> tuple[list[int], list[int]]:
    """Collapse each run of non-template words to its first word. Return the remaining codes and their positions."""
    in_template = np.isin(codes, template)
    positions = np.flatnonzero(in_template | np.append(True, in_template)[:-1])
    return codes[positions].tolist(), positions.tolist()


def _align_side(
    codes: np.ndarray, template: list[int], max_missing: int
) -> list[list[Pair]]:
    """Return the candidate alignments for one side of an anchor, with positions counted outward from it."""
    if codes[: len(template)].tolist() == template:
        return [list(enumerate(range(len(template))))]
    words, positions = _collapse_unknown_runs(codes, template)
    alignments = extend_alignment(words, template, len(template) - max_missing)
    return [[(positions[i], j) for i, j in pairs] for pairs in alignments]


class NoticeTemplate(NamedTuple):
    """A notice encoded as word codes, with its key phrase positions and the codes of words that contradict it."""

    notice: LicenseNotice
    codes: list[int]
    keys: list[range]
    fewest_words: int
    excluding: frozenset[int]

    @classmethod
    def of(
        cls, notice: LicenseNotice, vocabulary: Mapping[str, int], min_coverage: float
    ) -> NoticeTemplate:
        """Compile a notice. ``vocabulary`` must cover its words and all restricting and negation words."""
        words, key_spans = [], []
        for i, segment in enumerate(map(words_of, re.split("[{}]", notice.wording))):
            key_spans += (
                [range(len(words), len(words) + len(segment))]
                if i % 2 and segment
                else []
            )
            words += segment
        if not key_spans or key_spans[-1].stop <= notice.lead_in_words:
            raise ValueError(
                f"the notice of {notice.license} needs words in braces that tell it apart"
            )
        excluded_codes = frozenset(
            vocabulary[word] for word in NEGATIONS | RESTRICTING_WORDS.difference(words)
        )
        min_words = math.ceil(round(min_coverage * len(words), 9))
        return cls(
            notice,
            [vocabulary[word] for word in words],
            key_spans,
            min_words,
            excluded_codes,
        )

    def is_match(self, pairs: list[Pair]) -> bool:
        """Return whether an alignment covers enough words and matches every key phrase contiguously."""
        offsets = {
            template_pos: text_pos - template_pos for text_pos, template_pos in pairs
        }
        key_offsets = (
            {offsets.get(template_pos) for template_pos in key} for key in self.keys
        )
        return len(pairs) >= self.fewest_words and all(
            len(found) == 1 and None not in found for found in key_offsets
        )

    def score(self, pairs: list[Pair]) -> float:
        """Score an alignment as aligned words minus missing words minus the log10 of each capped gap length.

        A passage of the notice therefore counts at any distance, while a distant single word is treated as noise.
        """
        gap_penalty = math.fsum(
            math.log10(min(curr - prev, _FAR_OFF))
            for (prev, _), (curr, _) in pairwise(pairs)
        )
        return len(pairs) - (len(self.codes) - len(pairs)) - gap_penalty

    def matches(
        self, codes: np.ndarray, tokenized: TokenizedText
    ) -> Iterator[list[Pair]]:
        """Yield the best alignment per anchor and the full-text alignment, if they match and are not contradicted."""
        occurrences = [
            (_find_occurrences(codes, self.codes[key.start : key.stop]), key.start)
            for key in self.keys
        ]
        anchors, key_start = min(occurrences, key=lambda item: len(item[0]))
        for prev_anchor, anchor, next_anchor in zip(
            [-1, *anchors], anchors, [*anchors[1:], len(codes)], strict=False
        ):
            start, end = (
                tokenized.sentence_around(anchor)
                if self.notice.is_declaration
                else (0, len(codes))
            )
            best = self._around(
                codes,
                max(start, prev_anchor + 1),
                anchor,
                min(end, next_anchor),
                key_start,
            )
            if best and not self._is_contradicted(best, codes, tokenized):
                yield best
        if anchors and not self.notice.is_declaration:
            words, positions = _collapse_unknown_runs(codes, self.codes)
            full_alignment = [(positions[i], j) for i, j in align(words, self.codes)]
            if self.is_match(full_alignment) and not self._is_contradicted(
                full_alignment, codes, tokenized
            ):
                yield full_alignment

    def _around(
        self, codes: np.ndarray, start: int, anchor: int, end: int, key_start: int
    ) -> list[Pair]:
        """Return the best match in ``[start, end)`` that aligns template position ``key_start`` with the anchor."""
        max_missing = len(self.codes) - self.fewest_words
        lefts = _align_side(
            codes[start:anchor][::-1], self.codes[:key_start][::-1], max_missing
        )
        rights = (
            _align_side(
                codes[anchor + 1 : end], self.codes[key_start + 1 :], max_missing
            )
            if lefts
            else []
        )
        candidates = (
            [(anchor - 1 - i, key_start - 1 - j) for i, j in reversed(left)]
            + [(anchor, key_start)]
            + [(anchor + 1 + i, key_start + 1 + j) for i, j in right]
            for left, right in product(lefts, rights)
        )
        return max(filter(self.is_match, candidates), key=self.score, default=[])

    def _is_contradicted(
        self, pairs: list[Pair], codes: np.ndarray, tokenized: TokenizedText
    ) -> bool:
        insertions = [
            codes[prev + 1 : curr]
            for (prev, _), (curr, _) in pairwise(pairs)
            if curr > prev + 1
        ]
        qualifiers = (
            words
            for words in insertions
            if self.notice.is_declaration or len(words) <= _QUALIFIER_WORDS
        )
        is_qualified = any(
            self.excluding.intersection(words.tolist()) for words in qualifiers
        )
        return is_qualified or tokenized.is_negated(
            pairs[0][0], self.notice.is_declaration
        )
