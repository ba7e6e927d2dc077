"""Tokenize text for license notice matching: normalized spellings, word spans, sentence boundaries and negation."""

import re
from bisect import bisect_left, bisect_right
from functools import cached_property

# Matches a run of letters, a version number, or the field name "License:", whose colon counts as a word.
_TOKEN_PATTERN = re.compile(r"""(?i:licen[cs]e)["'*]*[:=]|[^\W\d_]+|\d+(?:\.\d+)*""")

# Maps variants to canonical spellings. Compounds are split so that hyphenated, spaced and joined forms all match.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licences": "license",
    "licenses": "license",
    "licenced": "licensed",
    "v": "version",
    "agplv": "agpl version",
    "gplv": "gpl version",
    "lgplv": "lgpl version",
    "noncommercial": "non commercial",
    "noderivatives": "no derivatives",
    "noderivs": "no derivatives",
    "derivative": "derivatives",
    "derivs": "derivatives",
    "sharealike": "share alike",
}

NEGATIONS = frozenset(
    "aren cannot isn neither never no none nor not nothing wasn".split()
)

# A negation applies to at most this many following words in its clause.
_NEGATION_WINDOW = 6

# Matches terminal punctuation (unless a number follows, as in "v. 2.0"), a blank line, or the start of a new field.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?]["')\]]*+\s++(?!\d)|\n[ \t\r]*+\n|\n(?=[ \t]*+[\w-]++: )"""
)


def words_of(text: str) -> list[str]:
    """Split text into lowercase, canonically spelled words without punctuation. ``2.0`` is normalized to ``2``."""
    return [
        word
        for token in _TOKEN_PATTERN.findall(text)
        for word in _normalize_token(token.lower())
    ]


def _normalize_token(token: str) -> list[str]:
    return (
        ["license", ":"]
        if token[-1] in ":="
        else _CANONICAL_SPELLINGS.get(token, token).removesuffix(".0").split()
    )


class TokenizedText:
    """A text with lazily computed spans and sentence boundaries for the words that `words_of` returns."""

    def __init__(self, text: str) -> None:
        self.text = text

    @cached_property
    def spans(self) -> list[tuple[int, int]]:
        """The start and end code point offsets of each word. All parts of a compound share the compound's span."""
        return [
            token.span()
            for token in _TOKEN_PATTERN.finditer(self.text)
            for _ in _normalize_token(token[0].lower())
        ]

    @cached_property
    def _sentence_starts(self) -> list[int]:
        boundaries = (
            bisect_left(self.spans, (match.end(),))
            for match in _SENTENCE_END_PATTERN.finditer(self.text)
        )
        return [0, *boundaries, len(self.spans)]

    def sentence_around(self, word_idx: int) -> tuple[int, int]:
        """Return the start and exclusive end word indices of the sentence containing a word."""
        next_sentence = bisect_right(self._sentence_starts, word_idx)
        return (
            self._sentence_starts[next_sentence - 1],
            self._sentence_starts[next_sentence],
        )

    def is_negated(self, word_idx: int, check_clause: bool) -> bool:
        """Return whether a negation directly precedes a word on the same line.

        With ``check_clause``, also search the preceding few words of its clause. A title-case word likely starts its
        clause, so the wider search is skipped for it.
        """
        start, end = self.spans[word_idx]
        use_clause_window = check_clause and not self.text[start:end].istitle()
        window, line_break = (
            (_NEGATION_WINDOW, "\n\n") if use_clause_window else (1, "\n")
        )
        preceding_text = self.text[self.spans[max(word_idx - window, 0)][0] : start]
        return not NEGATIONS.isdisjoint(
            words_of(re.split(f"[.!?,;:)]|{line_break}", preceding_text)[-1])
        )
