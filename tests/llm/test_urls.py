"""Test URL rule matching, scoring against a reference model, and classification of unseen synthetic URLs."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise
from statistics import fmean

import pytest
import xxhash
from pyspark.sql.functions import col, isnotnull, lit, when

from backlot.llm.jobs import url_verdicts
from backlot.llm.markov import calibrate_thresholds, count_ngrams, score_texts
from backlot.llm.settings import BLOCKED_HOST_WORDS, URL_RULES
from backlot.llm.urls import classify_urls
from tests.llm.support import create_df
from tests.support import (
    collect_multiset,
    collect_records,
    collect_rows,
    get_sample_folder,
    stored,
)


def extract_ngrams(text, order):
    padded = "\x02" * order + text + "\x03"
    return [padded[i : i + order + 1] for i in range(len(text) + 1)]


def fit_reference_model(examples, order):
    """Fit a Witten-Bell model on ``(site, text)`` pairs and return a function giving a text's mean log-likelihood."""
    counts_by_context = defaultdict(Counter)
    for _, ngram in {
        (site, ngram)
        for site, text in examples
        for ngram in extract_ngrams(text, order)
    }:
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def estimate_probability(ngram):
        estimate = 1 / 256
        for counts in filter(
            None,
            (counts_by_context.get(ngram[start:-1]) for start in range(order, -1, -1)),
        ):
            estimate = (counts[ngram[-1]] + len(counts) * estimate) / (
                counts.total() + len(counts)
            )
        return estimate

    return lambda text: fmean(
        math.log(estimate_probability(ngram)) for ngram in extract_ngrams(text, order)
    )


def reference_threshold(labelled_scores):
    bins = sorted({math.floor(score * 100) for score, _ in labelled_scores})
    scores_by_class = [
        [score for score, is_rejected in labelled_scores if is_rejected == label]
        for label in (True, False)
    ]

    def compute_gain(threshold):
        tpr, fpr = (
            Fraction(sum(score >= threshold for score in scores), len(scores))
            for scores in scores_by_class
        )
        return tpr - 4 * fpr

    best = max(
        ((low + high + 1) / 200 for low, high in pairwise(bins)),
        key=lambda midpoint: (compute_gain(midpoint), midpoint),
    )
    return best if compute_gain(best) > 0 else math.inf


def reference_predictions(labels):
    """Return the out-of-fold ``(score, is_blocked)`` prediction for each labelled URL."""
    text_by_url = {
        url: re.sub("[0-9]", "0", url.partition("://")[2].lower()) for url in labels
    }
    text_labels = {text_by_url[url]: is_rejected for url, is_rejected in labels.items()}
    sites = {
        text: re.sub(r"^(www|m)\.", "", re.split("[/?#:]", text)[0])
        for text in text_labels
    }
    folds = {
        text: int.from_bytes(xxhash.xxh64_digest(sites[text].encode(), 42), signed=True)
        % 5
        for text in text_labels
    }
    scores, thresholds = {}, {}
    for test_fold in range(5):
        train = [
            (sites[text], text) for text in text_labels if folds[text] != test_fold
        ]
        rejected_model, accepted_model = (
            fit_reference_model(
                [pair for pair in train if text_labels[pair[1]] == label], 5
            )
            for label in (True, False)
        )
        scores |= {
            text: rejected_model(text) - accepted_model(text)
            for text in text_labels
            if folds[text] == test_fold
        }
    for test_fold in range(5):
        thresholds[test_fold] = reference_threshold(
            [
                (scores[text], text_labels[text])
                for text in text_labels
                if folds[text] != test_fold
            ]
        )
    return {
        url: (scores[text], scores[text] >= thresholds[folds[text]])
        for url, text in text_by_url.items()
    }


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.NET/en/X?q=/de/#top": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, None),
        "http://net/": ("net", "/", "net/", "block"),
        "http://magnet/": ("magnet", "/", None, None),
        "http://example.com/de/#://org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
        "x?y://É.org/fr/😀\nz": ("É.org", "/fr/😀\nz", "org/fr/", "allow"),
        "a://b/" + "c" * 200_000: ("b", "/" + "c" * 200_000, None, None),
        **dict.fromkeys(["example.net/en/", "", None], ("", "", None, None)),
    }
    pages_df = create_df(spark, "url string", [(url,) for url in cases] * 2)
    classified_df = classify_urls(
        pages_df.withColumns({name: lit("mine") for name in ("text", "best", "Host")}),
        URL_RULES,
    )
    assert classified_df.columns == [
        "url",
        "text",
        "best",
        "host",
        "path",
        "rule",
        "verdict",
        "score",
    ]
    is_valid = (
        col("verdict").isin("allow", "block")
        & isnotnull("score")
        & (col("text") == "mine")
    )
    actual_df = classified_df.select(
        "url", "host", "path", "rule", when(isnotnull("rule"), col("verdict")), is_valid
    )
    assert collect_multiset(actual_df) == {
        (url, *expected, True): 2 for url, expected in cases.items()
    }


def test_scores_match_reference_witten_bell_model(spark):
    accepted = ["news.org/a", "news.org/b😀", "wiki.org/"]
    rejected = ["win.biz/$$", "win.org/a", ""]
    texts = ["news.biz/a", "😀😀", "", "win.biz/$$"]
    examples = [
        (text[:4], 1, text, text in rejected) for text in accepted + rejected
    ] + [("own", 0, "news.biz", True)]
    counts_df = count_ngrams(
        create_df(
            spark, "site string, fold int, text string, is_rejected boolean", examples
        ),
        3,
        2,
    )
    texts_df = create_df(
        spark, "text_id bigint, text string", enumerate(texts)
    ).withColumn("fold", lit(0))
    rejected_model, accepted_model = (
        fit_reference_model([(text[:4], text) for text in corpus], 3)
        for corpus in (rejected, accepted)
    )
    expected = [rejected_model(text) - accepted_model(text) for text in texts]
    assert dict(collect_rows(score_texts(texts_df, counts_df, 3))) == pytest.approx(
        dict(enumerate(expected)), abs=1e-5
    )


def test_threshold_is_calibrated_on_other_folds_with_false_positive_cost(spark):
    rows = [(3.0, True), (2.0, False), (1.0, True), *[(-1.0, False)] * 3]
    scored_df = create_df(spark, "score double, is_rejected boolean", rows).withColumn(
        "fold", lit(1)
    )
    assert [
        calibrate_thresholds(scored_df, 2, 1),
        calibrate_thresholds(scored_df, 2, 4),
    ] == [[0.005, None], [2.505, None]]
    assert calibrate_thresholds(scored_df.where("is_rejected"), 2, 1) == [None, None]


def test_classifies_urls_on_unseen_hosts_by_character_ngrams(spark):
    rng = random.Random(0)
    vocabulary = {
        "allow": "library science history garden museum weather recipes travel school music".split(),
        "block": "casino jackpot pills cheap bonus free winner bets click prize".split(),
    }

    def generate_example(verdict):
        return (
            "https://{}-{}.example/{}/{}".format(
                *rng.choices(vocabulary[verdict], k=4)
            ),
            verdict,
        )

    examples = [
        generate_example(verdict) for verdict in ["allow"] * 150 + ["block"] * 80
    ]
    train_hosts = {url.split("/")[2] for url, _ in examples}
    unseen_pages = [
        page
        for page in map(generate_example, ["allow", "block"] * 500)
        if page[0].split("/")[2] not in train_hosts
    ]
    pages_df = create_df(spark, "url string, truth string", unseen_pages)
    classified_df = classify_urls(
        pages_df, {}, create_df(spark, "url string, verdict string", examples)
    )
    confusion_matrix = collect_multiset(classified_df.select("truth", "verdict"))
    assert (
        confusion_matrix["allow", "block"] == 0
        and confusion_matrix["allow", "allow"] > 50
    )
    assert confusion_matrix["block", "block"] > 9 * confusion_matrix["block", "allow"]


def test_job_matches_reference_cross_fit_and_blocks_unseen_spam_hosts(spark):
    folder = get_sample_folder("sf0.1")
    urls = {page["page_id"]: page["url"] for page in stored(folder, "pages")}
    labels = {
        url: bool({*re.split("[^a-z]+", url.split("/")[2])} & {*BLOCKED_HOST_WORDS})
        for url in urls.values()
    }
    expected = reference_predictions(labels)
    confusion_matrix = Counter()
    for row in collect_records(url_verdicts(spark, folder).where("rule IS NULL")):
        score, is_blocked = expected[urls[row["page_id"]]]
        assert (
            row["score"] == pytest.approx(score, abs=1e-5)
            and (row["verdict"] == "block") == is_blocked
        )
        confusion_matrix[labels[urls[row["page_id"]]], row["verdict"]] += 1
    assert confusion_matrix[True, "block"] > 9 * confusion_matrix[True, "allow"]
    assert confusion_matrix[False, "allow"] > 99 * confusion_matrix[False, "block"]


def test_host_label_does_not_leak_into_its_own_scores(spark):
    base_examples = [
        (f"https://site{word}.org/{word}", ["allow", "block"][i % 2])
        for i, word in enumerate("abcdefghijkl")
    ]
    pages_df = create_df(
        spark, "url string", [("https://odd.org/a",), ("http://www.ODD.org:80/b",)]
    )
    training_sets = [
        [*base_examples, ("https://odd.org/a", verdict)]
        for verdict in ("allow", "block")
    ]
    classified_dfs = [
        classify_urls(
            pages_df, {}, create_df(spark, "url string, verdict string", examples)
        )
        for examples in training_sets
    ]
    assert collect_multiset(
        classified_dfs[0].select("url", "score")
    ) == collect_multiset(classified_dfs[1].select("url", "score"))


def test_handles_empty_input(spark):
    assert classify_urls(create_df(spark, "url string", []), URL_RULES).isEmpty()
