"""Quality filtering based on tokenizer fertility.

Public vocabularies are trained on ordinary prose, so low-quality text tokenizes differently: symbol runs and random
strings yield short tokens, mojibake falls back to raw bytes, and menus or keyword lists repeat the same few tokens.
Fixed per-script limits apply to every document. Typical values within them vary by language, so the limits are
tightened with bounds fitted around the corpus medians, which carry more weight as the sample size grows.
"""

import sys
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache, partial, reduce
from itertools import groupby
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    percentile,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from backlot.llm.expressions import null_to_empty
from backlot.llm.tasks import Batches, map_batches
from backlot.llm.vocabularies import BroadcastVocabulary, load_byte_ranks, load_pieces
from backlot.llm.words import (
    RaggedArray,
    WordBatch,
    sizes_to_offsets,
    split_batches_by_size,
    split_words,
)
from backlot.operators.columns import named, project
from backlot.operators.joins import lookup
from backlot.sources.scratch import write_counted

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 3
ENTROPY_WINDOW_TOKENS = 64

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_COLUMNS = ("chars_per_token", "fallback_share", "token_entropy")

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


class QualityBounds(NamedTuple):
    """Lower and upper bounds on a document's quality metrics."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_fallback_share: float
    least_token_entropy: float

    def literal(self) -> Column:
        """Return the bounds as a literal struct column."""
        return struct(
            *named(
                **{name: lit(float(value)) for name, value in self._asdict().items()}
            )
        )


# Every vocabulary covers Latin letters, but valid prose in other scripts may tokenize entirely to raw bytes.
LATIN_LIMITS = QualityBounds(2.0, 8.0, 0.25, 0.8)
ANY_SCRIPT_LIMITS = QualityBounds(0.25, 8.0, 1.0, 0.4)


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, per-script limits, and the parameters for fitting bounds within those limits.

    A group's bounds extend ``deviations`` robust standard deviations from its median, but at least the margin, so a
    low-variance corpus does not reject harmless variation. The characters-per-token margin is a fraction of the median.
    The bounds are then shrunk towards those of the parent group, a prior weighted as ``prior_texts`` documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_letter_share: float = 0.5
    script_limits: Mapping[str, QualityBounds] = field(
        default_factory=lambda: {"latin": LATIN_LIMITS}
    )
    other_limits: QualityBounds = ANY_SCRIPT_LIMITS
    deviations: float = 4.0
    chars_per_token_margin: float = 0.2
    fallback_share_margin: float = 0.1
    token_entropy_margin: float = 0.06
    prior_texts: float = 5.0


def _get_script(character: str) -> str:
    """Return the first word of the Unicode name of a letter or mark (e.g. a vowel sign), otherwise an empty string."""
    is_letter = unicodedata.category(character)[0] in "LM"
    return (
        unicodedata.name(character, "").partition(" ")[0].lower() if is_letter else ""
    )


@cache
def _build_script_ranges() -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the script names and a run-length encoding (script IDs, run lengths) of every code point's script."""
    scripts = map(_get_script, map(chr, range(sys.maxunicode + 1)))
    runs = [(script, sum(1 for _ in run)) for script, run in groupby(scripts)]
    names, script_ids = np.unique([script for script, _ in runs], return_inverse=True)
    return names, script_ids.astype(np.uint16), [length for _, length in runs]


def _detect_main_script(text: str, script_by_code_point: np.ndarray) -> tuple[int, int]:
    """Return the ID of the script with the most letters, and the total letter count."""
    letter_counts = np.bincount(
        script_by_code_point[np.frombuffer(text.encode("utf-32-le"), "<u4")],
        minlength=1,
    )
    letter_counts[0] = 0
    return letter_counts.argmax(), letter_counts.sum()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count, per document, the words covered by n-grams that occur more than once in that document."""
    codes = words.codes.values
    doc_indices = words.codes.owners()
    last_offset = REPEAT_WINDOW_WORDS - 1
    starts = np.flatnonzero(doc_indices[:-last_offset] == doc_indices[last_offset:])
    ngram_ids = doc_indices[starts]
    for offset in range(REPEAT_WINDOW_WORDS):
        ngram_ids = pd.factorize(
            ngram_ids * len(words.distinct) + codes[starts + offset]
        )[0]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None]
        + np.arange(REPEAT_WINDOW_WORDS)
    ] = True
    return words.codes.totals(is_repeated)


def _counts(words: WordBatch) -> list[np.ndarray]:
    symbol_counts = reduce(
        add,
        (pc.count_substring(words.distinct, symbol).to_numpy() for symbol in SYMBOLS),
    )
    return [
        words.codes.sizes(),
        words.codes.totals(
            pc.utf8_length(words.distinct).to_numpy()[words.codes.values]
        ),
        words.codes.totals(symbol_counts[words.codes.values]),
        np.array(
            [
                _count_duplicate_lines(text)
                for text in words.texts.cast(pa.large_binary()).to_pylist()
            ]
        ),
        _count_repeated_words(words),
    ]


def _mean_window_entropy(tokens: RaggedArray) -> np.ndarray:
    """Return the mean entropy of the token windows covering each document, normalized by the maximum possible.

    Entropy over a whole document would mostly reflect its length.
    """
    width = ENTROPY_WINDOW_TOKENS
    sizes = tokens.sizes()
    window_counts = -(-sizes // width)
    doc_indices = np.repeat(np.arange(len(sizes)), window_counts)
    window_sizes = np.minimum(sizes[doc_indices], width)
    starts = np.minimum(
        (np.arange(len(doc_indices)) - sizes_to_offsets(window_counts)[doc_indices])
        * width,
        sizes[doc_indices] - window_sizes,
    )
    offsets = np.arange(width, dtype=np.int32)
    windows = tokens.values.view(np.int32).take(
        (tokens.bounds[doc_indices] + starts)[:, None] + offsets, mode="clip"
    )
    # Pad short documents with unique negative IDs, which contribute nothing to the sum below.
    windows = np.sort(np.where(offsets < window_sizes[:, None], windows, -1 - offsets))
    run_starts = np.flatnonzero(np.diff(windows, prepend=np.int32(-1 - width)))
    run_lengths = np.diff(run_starts, append=windows.size)
    redundant_bits = np.bincount(
        run_starts // width, run_lengths * np.log2(run_lengths), len(doc_indices)
    )
    entropy = 1 - redundant_bits / np.maximum(window_sizes * np.log2(window_sizes), 1)
    return np.bincount(doc_indices, entropy, len(sizes)) / np.maximum(window_counts, 1)


def _compute_metrics(
    documents: DataFrame, byte_ranks_path: str, pieces_path: str, with_text: bool
) -> DataFrame:
    """Return each document's ``digest``, language, main script, counts and metrics, with other columns in ``rest``."""
    byte_ranks = BroadcastVocabulary(
        documents.sparkSession,
        byte_ranks_path,
        partial(load_byte_ranks, cache_share=0.5),
    )
    pieces = BroadcastVocabulary(
        documents.sparkSession, pieces_path, partial(load_pieces, cache_share=0.5)
    )
    script_names, run_script_ids, run_lengths = _build_script_ranges()
    passthrough_columns = (
        ["rest", "digest", "lang", "text"] if with_text else ["rest", "digest", "lang"]
    )

    def compute_batch_metrics(batches: Batches) -> Batches:
        script_by_code_point = np.repeat(run_script_ids, run_lengths)
        for batch in split_batches_by_size(batches):
            words = split_words(batch["text"])
            counts = dict(zip(COUNT_COLUMNS, _counts(words), strict=True))
            encode_pieces, is_fallback = pieces.get()
            bpe_tokens = byte_ranks.get()(words)
            piece_tokens = encode_pieces(words)
            script_stats = [
                _detect_main_script(text, script_by_code_point)
                for text in words.texts.to_pylist()
            ]
            main_script_ids, letter_counts = (
                np.array(script_stats, np.int64).reshape(-1, 2).T
            )
            columns = {
                **{name: batch[name] for name in passthrough_columns},
                "script": script_names[main_script_ids],
                "n_letters": letter_counts,
                **counts,
                "chars_per_token": (counts["word_chars"] + counts["n_words"])
                / np.maximum(bpe_tokens.sizes(), 1),
                "fallback_share": piece_tokens.totals(is_fallback[piece_tokens.values])
                / np.maximum(piece_tokens.sizes(), 1),
                "token_entropy": _mean_window_entropy(bpe_tokens),
            }
            yield pa.record_batch(columns)

    other_columns = struct("*").dropFields("text")
    texts_df = project(
        documents,
        "text",
        rest=other_columns,
        digest=xxhash64("text"),
        lang=null_to_empty("lang"),
    )
    count_fields = [f"{name} bigint" for name in ("n_letters", *COUNT_COLUMNS)]
    added_fields = [
        "script string",
        *count_fields,
        *[f"{name} double" for name in METRIC_COLUMNS],
    ]
    schema = StructType(
        [
            *texts_df.select(passthrough_columns).schema,
            *StructType.fromDDL(", ".join(added_fields)),
        ]
    )
    return map_batches(texts_df, compute_batch_metrics, schema)


def _script_limits(rules: QualityRules) -> Column:
    """Return the fixed `QualityBounds` for a document's script as a struct column."""
    script_cases = [
        when(col("script") == script, limits.literal())
        for script, limits in rules.script_limits.items()
    ]
    return coalesce(*script_cases, rules.other_limits.literal())


def _rejection_reason(bounds: Column, rules: QualityRules) -> Column:
    """Return the first rule a document fails under the given bounds, or null if it passes them all."""
    return (
        when(col("n_words") < rules.min_words, "too_short")
        .when(col("base_failed"), "repetitive")
        .when(col("fallback_share") > bounds["most_fallback_share"], "byte_fallback")
        .when(col("chars_per_token") < bounds["least_chars_per_token"], "short_tokens")
        .when(col("chars_per_token") > bounds["most_chars_per_token"], "long_tokens")
        .when(col("token_entropy") < bounds["least_token_entropy"], "low_entropy")
        .when(
            col("n_letters") < rules.min_letter_share * col("word_chars"), "few_letters"
        )
    )


def _fit_group_bounds(metrics_df: DataFrame, rules: QualityRules) -> list[DataFrame]:
    """Return each group's size (``texts``) and fitted bounds (``own``), one DataFrame per level, coarsest first.

    The levels are script, script restricted to documents with a language, and script plus language. Documents are
    filtered to the fixed limits and deduplicated first, so neither junk nor duplicates can skew the bounds. Quartiles
    are exact over the rounded values, for which each task shuffles only a histogram.
    """

    def compute_bound(metric: str, sign: int, margin: Column | float) -> Column:
        q1, median, q3 = (col(metric)[index] for index in range(3))
        return median + sign * greatest(
            rules.deviations * (q3 - q1) / _IQR_PER_STDDEV, lit(margin)
        )

    valid_df = metrics_df.where(isnull(_rejection_reason(_script_limits(rules), rules)))
    distinct_df = project(
        valid_df,
        "digest",
        "script",
        "lang",
        *METRIC_COLUMNS,
        has_lang=col("lang") != "",
    ).distinct()
    group_keys = ["script", "has_lang", "lang"]
    quartiles = [
        percentile(F.round(metric, 3), [0.25, 0.5, 0.75]).alias(metric)
        for metric in METRIC_COLUMNS
    ]
    group_stats_df = distinct_df.groupingSets(
        [group_keys[:1], group_keys[:2], group_keys], *group_keys
    ).agg(count("*").alias("texts"), *quartiles)
    token_length_margin = rules.chars_per_token_margin * col("chars_per_token")[1]
    bound_columns = named(
        least_chars_per_token=compute_bound("chars_per_token", -1, token_length_margin),
        most_chars_per_token=compute_bound("chars_per_token", 1, token_length_margin),
        most_fallback_share=compute_bound(
            "fallback_share", 1, rules.fallback_share_margin
        ),
        least_token_entropy=compute_bound(
            "token_entropy", -1, rules.token_entropy_margin
        ),
    )
    bounds_df, _ = write_counted(
        project(group_stats_df, *group_keys, "texts", own=struct(*bound_columns))
    )
    return [
        bounds_df.where("has_lang IS NULL").drop("has_lang", "lang"),
        bounds_df.where("has_lang AND lang IS NULL").drop("has_lang", "lang"),
        bounds_df.where("has_lang AND lang IS NOT NULL").drop("has_lang"),
    ]


def _with_bounds(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add a ``band`` column: the script's fixed limits, blended with the fitted bounds of each group level in turn."""
    limits = _script_limits(rules)
    weight = col("texts") / (col("texts") + rules.prior_texts)

    def blend_bound(bound_name: str) -> Column:
        clamped = (greatest if bound_name.startswith("least") else least)(
            col("own")[bound_name], limits[bound_name]
        )
        prior = col("band")[bound_name]
        return coalesce(prior + weight * (clamped - prior), prior).alias(bound_name)

    result_df = metrics_df.withColumn("band", limits)
    for group_bounds_df in _fit_group_bounds(metrics_df, rules):
        joined_df = lookup(
            result_df, group_bounds_df, group_bounds_df.drop("texts", "own").columns
        )
        result_df = joined_df.withColumn(
            "band", struct(*map(blend_bound, QualityBounds._fields))
        ).drop("texts", "own")
    return result_df


def _apply_quality_rules(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    word_count = col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    metrics_df, _ = write_counted(metrics_df.withColumn("base_failed", base_failed))
    evaluated_df = _with_bounds(metrics_df, rules).withColumn(
        "reason", _rejection_reason(col("band"), rules)
    )
    return evaluated_df.withColumn("kept", isnull("reason"))


def evaluate_quality(
    documents: DataFrame,
    byte_ranks_path: str,
    pieces_path: str,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics for each ``(doc_id, text, lang)`` row, with a ``kept`` flag and a rejection ``reason``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by repeated trigrams. ``base_failed`` flags documents that are too short or too repetitive.

    ``chars_per_token`` and ``token_entropy`` use the byte-level rank file; ``fallback_share`` is the fraction of
    SentencePiece tokens that are raw bytes. These must fall within the document's `QualityBounds`, which are also
    returned and never exceed the fixed limits of its main ``script``. Most characters must also be letters. The same
    formula applies to groups of any size: a rare language stays close to its script's bounds, and a rare script stays
    close to its fixed limits.

    Null text has no words and is rejected. Very long texts and words are not truncated. Documents with a null or empty
    language are often junk, so they use the bounds of the same script's documents that have a language instead of their
    own. Duplicate rows are all returned with the same result, and a null ``doc_id`` is passed through. Other columns
    are ignored, and empty input returns no rows.
    """
    metrics_df = _compute_metrics(
        documents.select("doc_id", "text", "lang"),
        byte_ranks_path,
        pieces_path,
        with_text=False,
    )
    status_columns = ["base_failed", "kept", "reason"]
    return _apply_quality_rules(metrics_df, rules).select(
        "rest.doc_id",
        *COUNT_COLUMNS,
        *status_columns,
        "script",
        *METRIC_COLUMNS,
        "band.*",
    )


def filter_by_quality(
    documents: DataFrame,
    byte_ranks_path: str,
    pieces_path: str,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns.

    Rows are materialized with their metrics in shared scratch storage while the bounds are fitted, so text is never
    joined back or shuffled. Each row is evaluated on its own full text, however long. Empty input returns no rows.
    """
    passed_df = _apply_quality_rules(
        _compute_metrics(documents, byte_ranks_path, pieces_path, with_text=True), rules
    ).where("kept")
    return passed_df.select(
        [
            name if name == "text" else col("rest")[name].alias(name)
            for name in documents.columns
        ]
    )
