"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs whose second element is strictly increasing, using patience sorting."""
    pile_tops: list[Pair] = []
    predecessors: dict[Pair, Pair | None] = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _unique_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text, template) positions of matching words, increasing in both sequences.

    Words that occur exactly once on each side are candidate anchors, and their longest increasing subsequence is kept.
    Each anchor is extended over adjacent matching words. The gaps between anchors are then aligned the same way, since
    more words are unique within a smaller range.
    """
    aligned: list[Pair] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_start, text_end, template_start, template_end = gaps.pop()
        while (
            0 < template_start < template_end
            and text_start < text_end
            and text[text_start] == template[template_start]
        ):
            aligned.append((text_start, template_start))
            text_start = text_start + 1
            template_start = template_start + 1
        while (
            template_start < template_end < len(template)
            and text_start < text_end
            and text[text_end - 1] == template[template_end - 1]
        ):
            text_end = text_end - 1
            template_end = template_end - 1
            aligned.append((text_end, template_end))
        if text_start == text_end or template_start == template_end:
            continue
        text_positions, template_positions = _unique_positions(
            text, text_start, text_end
        ), _unique_positions(template, template_start, template_end)
        candidates = [
            (pos, template_positions[word])
            for word, pos in text_positions.items()
            if word in template_positions
        ]
        if anchors := longest_increasing_subsequence(candidates):
            aligned += anchors
            gap_bounds = pairwise(
                [
                    (text_start - 1, template_start - 1),
                    *anchors,
                    (text_end, template_end),
                ]
            )
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in gap_bounds
            ]
    return sorted(aligned)


def _iter_new_phrase_ends(
    text: Sequence[Hashable], template: Sequence[Hashable], min_matches: int
) -> Iterator[int]:
    """Yield the lengths of text prefixes that end in a new longest matching run for some template position.

    Prefixes that share fewer than ``min_matches`` words with the template, ignoring order, are skipped.
    """
    positions_by_word = defaultdict(list)
    unmatched_counts = Counter(template)
    for pos, word in enumerate(template):
        positions_by_word[word].append(pos)
    longest_runs, run_lengths, num_shared = [0] * len(template), {}, 0
    for end, word in enumerate(text, 1):
        run_lengths = {
            pos: run_lengths.get(pos - 1, 0) + 1
            for pos in positions_by_word.get(word, ())
        }
        if run_lengths and unmatched_counts[word]:
            unmatched_counts[word], num_shared = (
                unmatched_counts[word] - 1,
                num_shared + 1,
            )
        if improved_positions := [
            pos
            for pos, run_length in run_lengths.items()
            if run_length > longest_runs[pos]
        ]:
            pos = max(improved_positions, key=run_lengths.get)
            longest_runs[pos] = run_lengths[pos]
            if num_shared >= min_matches and (
                end == len(text) or text[end : end + 1] != template[pos + 1 : pos + 2]
            ):
                yield end


def extend_alignment(
    text: Sequence[Hashable], template: Sequence[Hashable], min_matches: int = 0
) -> Iterator[list[Pair]]:
    """Yield alignments of at least ``min_matches`` words that extend an anchor just before both sequences.

    The end of the template match in the text is unknown, and any word past it could make an anchor ambiguous. Every
    prefix that ends in a newly matched template phrase is therefore aligned, regardless of its length. The number of
    such prefixes is bounded by the template, not by the text.
    """
    anchor = object()
    if min_matches <= 0:
        yield []
    for end in _iter_new_phrase_ends(text, template, min_matches):
        pairs = align([anchor, *text[:end]], [anchor, *template])[1:]
        if len(pairs) >= min_matches:
            yield [(text_pos - 1, template_pos - 1) for text_pos, template_pos in pairs]
