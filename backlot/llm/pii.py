"""Detect and redact PII and secrets using native Spark expressions, with no shuffle.

A regex finds candidate spans, a validator confirms them, and context words raise or lower their score. The patterns
use possessive quantifiers and lookbehinds to keep Java's regex engine linear and avoid stack overflows on long runs.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from backlot.llm.expressions import extract_spans, let, null_to_empty, prefix_scan
from backlot.operators.columns import named

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.25

# Context words suggesting that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Country codes by IBAN length, from the public IBAN registry.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY DO HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}

_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    values = transform(split(reverse(digits), ""), luhn_value)
    return aggregate(values, lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN without spaces has valid ISO 7064 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: when(F.length(digits).between(12, 19), passes_luhn(digits)),
    )


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _looks_random(match: Column) -> Column:
    """Check whether a string has many distinct characters and more digit/case transitions than ordinary words."""
    transitions = regexp_count(
        match, lit("[0-9](?=[A-Za-z])|[a-z](?=[0-9A-Z])|[A-Z](?=[0-9])")
    )
    return (size(array_distinct(split(match, ""))) >= 8) & (
        6 * transitions >= F.length(match)
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    ``needs`` is a cheap prefilter regex that must match any text in which ``pattern`` matches. ``confirm`` validates a
    match, with null treated as false. ``score`` is the base score of a validated match, and ``context`` lists the
    words that boost it.
    """

    kind: str
    needs: str
    pattern: str
    confirm: Callable[[Column], Column] = field(repr=False)
    score: float
    context: Sequence[str]


_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
    "telephone",
)

# These base scores are high enough that matches are reported regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: match.isNotNull(),
        0.9,
        ("contact", "correo", "courriel", "email", "mail"),
    ),
    Recognizer(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.8,
        ("client", "host", "ip", "server"),
    ),
    Recognizer(
        "card",
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        0.8,
        ("amex", "card", "carte", "credit", "karte", "mastercard", "tarjeta", "visa"),
    ),
    Recognizer(
        "phone",
        r"\+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        0.8,
        _PHONE_CONTEXT_WORDS,
    ),
)

_SECRET_CONTEXT_WORDS = (
    "auth",
    "authorization",
    "bearer",
    "credentials?",
    "(?:access|api|auth|client)?(?:key|secret|token)",
)

# Java matches an explicit character list much faster than ranges, and this class is tested at every letter.
_KEY_CHARACTER = f"[{string.ascii_letters}{string.digits}+/_-]"

# Keys with a known marker are reported anywhere. Other random strings may just be checksums and need a context word.
SECRET_RECOGNIZERS = (
    Recognizer(
        "secret",
        "[0-9]",
        f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{20,}}+={{0,2}}",
        _looks_random,
        0.4,
        (*_SECRET_CONTEXT_WORDS, "password"),
    ),
    Recognizer(
        "access_key",
        "[_IJ](?<=_|A[KS]I|eyJ)",
        r"(?<![\w-])(?:A[KS]IA[A-Z0-9]{16}\b|(?:gh[opsru]|[rs]k_live)_\w{20,}+|eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++)",
        lambda match: ~match.rlike(r"(.)\1{11}"),
        0.8,
        _SECRET_CONTEXT_WORDS,
    ),
    Recognizer(
        "private_key",
        "-----BEGIN ",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----(?:[^-]++|-(?!----))++-----END [A-Z ]{0,12}PRIVATE KEY-----",
        lambda match: match.rlike("[A-Za-z0-9+/]{40}"),
        1.0,
        (),
    ),
    Recognizer(
        "password",
        "=",
        r"""(?<=[="' ])(?<=(?i:password|passwd|pwd) {0,3}= {0,3}["']?)[^\s"'&;=][^\s"'&;]*+""",
        lambda match: ~match.rlike(r"^(?:[$<{%*]|(?i:none|null)$)|[(\[]"),
        0.8,
        ("login", "user", "username"),
    ),
)

# IBANs have a strong checksum; the other number formats are so common that they need a context word to be reported.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        "[0-9]",
        "(?=[A-Z]{2}[0-9]{2})(?<![A-Za-z0-9])(?:"
        + "|".join(
            f"(?:{countries.replace(' ', '|')})(?: ?[A-Z0-9]){{{length - 2}}}"
            for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
        )
        + ")(?![A-Za-z0-9])",
        lambda match: passes_mod_97(replace(match, lit(" "))),
        0.8,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        "social_security",
        "[0-9]",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        0.3,
        ("social security", "ssn"),
    ),
    Recognizer(
        "social_insurance",
        "[0-9]",
        r"(?<![0-9-])[0-9]{3}[ -][0-9]{3}[ -][0-9]{3}(?![ -]?[0-9])",
        lambda match: passes_luhn(_extract_digits(match)),
        0.3,
        ("assurance sociale", "social insurance"),
    ),
    Recognizer(
        "local_phone",
        "[0-9]",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    *SECRET_RECOGNIZERS,
)


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    return (
        lower(text)
        .rlike(rf"(?<!\p{{L}})(?:{'|'.join(words) or '(?!)'})(?!\p{{L}})")
        .cast("int")
    )


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    """Find the spans for one recognizer, deriving offsets from the cumulative lengths of matches and gaps."""

    def locate_valid_matches(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(
                matches, lambda match, index: F.length(gaps[index]) + F.length(match)
            ),
            add,
        )
        candidates = zip_with(
            matches, ends, lambda match, end: struct(*named(match=match, end=end))
        )
        return F.filter(
            candidates, lambda candidate: recognizer.confirm(candidate["match"])
        )

    def get_context_bounds(candidate: Column) -> Column:
        start = greatest(
            candidate["end"] - F.length(candidate["match"]) - CONTEXT_CHARS, lit(0)
        )
        return struct(*named(start=start, end=candidate["end"] + CONTEXT_CHARS))

    def score_match(candidate: Column, snippet: Column) -> Column:
        context = replace(snippet, candidate["match"], lit(" "))
        has_positive = _contains_any_word(context, recognizer.context)
        has_negative = _contains_any_word(context, NEGATIVE_CONTEXT_WORDS)
        score = F.round(
            least(
                recognizer.score
                + POSITIVE_CONTEXT_BONUS * has_positive
                - NEGATIVE_CONTEXT_PENALTY * has_negative,
                lit(1.0),
            ),
            2,
        )
        start = candidate["end"] - F.length(candidate["match"])
        kind = lit(recognizer.kind)
        return struct(
            *named(
                start=start,
                rank=lit(rank),
                end=candidate["end"],
                kind=kind,
                score=score,
            )
        )

    def score_and_filter(valid_matches: Column) -> Column:
        spans = zip_with(
            valid_matches,
            extract_spans(text, transform(valid_matches, get_context_bounds)),
            score_match,
        )
        return when(
            size(valid_matches) > 0,
            F.filter(spans, lambda span: span["score"] >= min_score),
        )

    def build_spans(matches: Column) -> Column:
        valid_matches = let(
            split(text, recognizer.pattern),
            lambda gaps: locate_valid_matches(matches, gaps),
        )
        return when(size(matches) > 0, let(valid_matches, score_and_filter))

    raw_matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return coalesce(
        when(text.rlike(recognizer.needs), let(raw_matches, build_spans)),
        array().cast(_SPANS_TYPE),
    )


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of ``(kind, start, end, score)`` spans, sorted by start and then by recognizer order.

    Offsets are zero-based code points, with ``end`` exclusive. Matches of the same kind are leftmost and
    non-overlapping; a match that fails validation is dropped without retrying its substrings. Spans of different kinds
    may overlap. Null or empty text has no spans, and text is scanned in full regardless of length.
    """
    spans_by_kind = [
        _find_recognizer_spans(null_to_empty(text), recognizer, rank, min_score)
        for rank, recognizer in enumerate(recognizers)
    ]
    fields = ("kind", "start", "end", "score")
    sorted_spans = sort_array(concat(*spans_by_kind))
    return transform(
        sorted_spans, lambda span: struct(*[span[name].alias(name) for name in fields])
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans are merged under the first span's tag."""

    def replace_spans(bound_spans: Column, running_max_ends: Column) -> Column:
        starts = concat(array(lit(0)), running_max_ends)
        ends = concat(bound_spans["start"], array(F.length(text)))
        unredacted_ranges = zip_with(
            starts,
            ends,
            lambda start, end: struct(*named(start=start, end=greatest(start, end))),
        )

        def build_tag(span: Column, index: Column) -> Column:
            starts_new_group = span["start"] >= coalesce(
                get(running_max_ends, index - 1), lit(0)
            )
            return when(
                starts_new_group, concat(lit("["), upper(span["kind"]), lit("]"))
            )

        segments = zip_with(
            extract_spans(text, unredacted_ranges),
            transform(bound_spans, build_tag),
            lambda a, b: concat_ws("", a, b),
        )
        return array_join(segments, "")

    def apply_redaction(bound_spans: Column) -> Column:
        redacted_text = let(
            prefix_scan(bound_spans["end"], greatest),
            lambda running_max_ends: replace_spans(bound_spans, running_max_ends),
        )
        return when(size(bound_spans) > 0, redacted_text).otherwise(text)

    return let(spans, apply_redaction)


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the result of `find_pii_spans` on each row's ``text``.

    An existing ``spans`` column is overwritten. Duplicate rows and all other columns, including nulls, are preserved.
    Empty input gives empty output.
    """
    return documents.withColumn(
        "spans", find_pii_spans(col("text"), recognizers, min_score)
    )


def redact_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Redact PII from each row's full ``text``, regardless of length, using `redact_spans`.

    Null text and text without PII are unchanged. Duplicate rows and all other columns are preserved, and empty input
    gives empty output.
    """
    text = col("text")
    return documents.withColumn(
        "text", redact_spans(text, find_pii_spans(text, recognizers, min_score))
    )
