"""Filter pages by URL using only DataFrame operations.

Matching rules take precedence, and two character n-gram models classify all other URLs. The models are cross-fitted by
site: a URL is scored by models trained on no examples from its host, so they rely on its spelling rather than a
memorized label.
"""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    endswith,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    split,
    startswith,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from backlot.functions.arrays import array_literal
from backlot.llm.expressions import null_to_empty
from backlot.llm.markov import calibrate_thresholds, count_ngrams, score_texts
from backlot.llm.rows import unwrap_rows, wrap_rows
from backlot.operators.columns import project
from backlot.operators.joins import lookup
from backlot.sources.scratch import write_counted

ALLOW, BLOCK = "allow", "block"

MODEL_ORDER = 5
FALSE_POSITIVE_COST = 4.0
NUM_FOLDS = 5

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SITE_PATTERN = r"^(?:(?:www|m)\.)?([^/?#:]*)"
_RULE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("rule", "host", "path", "verdict")]
)


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest rule matching ``host`` and ``path``, breaking ties by the longer host."""
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    parsed_rules = []
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        parsed_rules.append(
            {
                "rule": rule,
                "host": f".{host.lower()}",
                "path": slash + path,
                "verdict": verdict,
            }
        )
    parsed_rules.sort(
        key=lambda entry: (len(entry["rule"]), len(entry["host"])), reverse=True
    )

    def matches_url(rule: Column) -> Column:
        return endswith(concat(lit("."), "host"), rule["host"]) & startswith(
            "path", rule["path"]
        )

    return get(F.filter(array_literal(parsed_rules, _RULE_SCHEMA), matches_url), 0)


def _normalize_url(url: Column | str) -> Column:
    """Normalize a URL for the models: strip the scheme, lowercase it and replace every digit with 0."""
    return translate(
        lower(regexp_replace(null_to_empty(url), "(?s)^.*?://", "")),
        "123456789",
        "0" * 9,
    )


def _predict_verdicts(
    urls: DataFrame, order: int, false_positive_cost: float
) -> DataFrame:
    """Return ``(text, score, is_blocked)`` for each distinct text in ``(text, is_rejected)``, labeled or not.

    Texts are deduplicated, and count as rejected if any of their rows is. A site is a host together with its
    ``www`` and mobile variants and all its ports; each site is assigned to a single fold.
    """
    texts = urls.groupBy("text").agg(F.max("is_rejected").alias("is_rejected"))
    site = xxhash64(regexp_extract("text", _SITE_PATTERN, 1))
    id_cols = {
        "text_id": monotonically_increasing_id(),
        "site": site,
        "fold": pmod(site, NUM_FOLDS).cast("int"),
    }
    texts, _ = write_counted(texts.withColumns(id_cols))
    counts = count_ngrams(texts.dropna(subset="is_rejected"), order, NUM_FOLDS)
    scored, _ = write_counted(texts.join(score_texts(texts, counts, order), "text_id"))
    thresholds = array_literal(
        calibrate_thresholds(
            scored.dropna(subset="is_rejected"), NUM_FOLDS, false_positive_cost
        ),
        DoubleType(),
    )
    return project(
        scored, "text", "score", is_blocked=col("score") >= thresholds[col("fold")]
    )


def label_by_host_words(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Build weak ``(url, verdict)`` training labels for unlabeled pages: block if a word in the host is a keyword.

    All other pages are labeled as allowed. Training on rules alone would teach the models to block anything that the
    rules do not explicitly allow.
    """
    host_words = split(
        lower(regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, 1)),
        "[^a-z]+",
    )
    return project(
        pages,
        "url",
        verdict=when(arrays_overlap(host_words, lit([*keywords])), BLOCK).otherwise(
            ALLOW
        ),
    )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    examples: DataFrame | None = None,
    order: int = MODEL_ORDER,
    false_positive_cost: float = FALSE_POSITIVE_COST,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matching ``rule``, a ``verdict`` and a ``score``.

    ``rules`` maps a host and path prefix, such as ``example.org/en/``, to allow or block. A rule matches that host and
    its subdomains if the path starts with the prefix, and the longest match wins. Any other URL is blocked if its
    ``score`` reaches a calibrated threshold; see `backlot.llm.markov`. The models and threshold are trained on the
    other hosts in ``examples``, a table of ``(url, verdict)`` that defaults to the URLs matched by a rule. Unless the
    training data has both verdicts, the models block nothing. To guarantee that a known host is blocked, add a rule.

    A URL that is null or lacks ``://`` gets an empty host and path. All rows are returned, including duplicates, and
    input columns with the same name as an added column are replaced. Long URLs are scored without truncation, and an
    empty input gives an empty result.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    with_rules = wrap_rows(
        pages, host=host, path=path, text=_normalize_url("url")
    ).withColumn("best", _longest_matching_rule(rules))

    examples = (
        with_rules.select("row.url", "best.verdict") if examples is None else examples
    )
    labeled = project(
        examples, text=_normalize_url("url"), is_rejected=col("verdict") == BLOCK
    )
    urls = labeled.unionByName(with_rules.select("text"), allowMissingColumns=True)
    classified = lookup(
        with_rules, _predict_verdicts(urls, order, false_positive_cost), "text"
    )
    verdict = coalesce("best.verdict", when(col("is_blocked"), BLOCK), lit(ALLOW))
    classified = classified.withColumns({"rule": col("best.rule"), "verdict": verdict})
    return unwrap_rows(classified, ["host", "path", "rule", "verdict", "score"])
