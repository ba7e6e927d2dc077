"""Tests token budgets against hand-computed trees, and document sampling against a sequential read of each leaf."""

import random
from collections import ChainMap, Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from backlot.llm.mixing import MixtureConfig, allocate_leaf_budgets, mix_sources
from tests.llm.support import documents, create_df, split_words
from tests.support import collect_multiset, collect_rows

LEAVES_SCHEMA = "domain string, lang string, source string, tokens bigint"


def reference_budgets(leaf_sizes, mixture, budget, depth=0):
    """Allocate a budget by weight, iteratively redistributing the remainder to children still below capacity."""
    if depth == 3:
        return dict.fromkeys(leaf_sizes, int(budget + Fraction(1, 2)))
    weights = (mixture.domain_weights, mixture.lang_weights, mixture.source_weights)[
        depth
    ]
    children = defaultdict(dict)
    for leaf, tokens in leaf_sizes.items():
        children[leaf[depth]][leaf] = tokens
    allocated = dict.fromkeys(children, Fraction(0))
    capacity = {
        name: sum(child_sizes.values()) * mixture.max_epochs
        for name, child_sizes in children.items()
    }
    while (remaining := budget - sum(allocated.values())) and (
        unsaturated := [name for name in allocated if allocated[name] < capacity[name]]
    ):
        tokens_per_weight = remaining / sum(
            weights.get(name, 1) for name in unsaturated
        )
        allocated |= {
            name: min(
                allocated[name] + tokens_per_weight * weights.get(name, 1),
                Fraction(capacity[name]),
            )
            for name in unsaturated
        }
    return dict(
        ChainMap(
            *[
                reference_budgets(children[name], mixture, allocated[name], depth + 1)
                for name in children
            ]
        )
    )


@pytest.mark.parametrize("share", [0.1, 0.9, 1.9])
def test_budgets_for_random_tree_match_reference(spark, share):
    rng = random.Random(share)
    leaf_sizes = {
        tuple(rng.choices("abcde", k=3)): int(rng.paretovariate(0.7) * 50)
        for _ in range(70)
    }
    mixture = MixtureConfig(
        {},
        *({name: rng.randint(1, 9) for name in "abcd"} for _ in range(3)),
        max_epochs=2,
    )
    total = int(share * sum(leaf_sizes.values()))
    budgets_df = allocate_leaf_budgets(
        create_df(
            spark, LEAVES_SCHEMA, [(*leaf, size) for leaf, size in leaf_sizes.items()]
        ),
        mixture,
        total,
    )
    actual = {
        row[:3]: row[3]
        for row in collect_rows(budgets_df.select("domain", "lang", "source", "budget"))
    }
    assert actual == pytest.approx(reference_budgets(leaf_sizes, mixture, total), abs=1)


@pytest.mark.parametrize(
    ("sizes", "total", "expected"),
    [
        ((900, 900, 900, 900), 400, (50, 100, 150, 100)),
        ((10, 900, 900, 900), 400, (20, 130, 150, 100)),
        ((10, 20, 900, 900), 400, (20, 40, 240, 100)),
        ((10, 20, 30, 900), 400, (20, 40, 60, 280)),
        ((10, 20, 30, 40), 400, (20, 40, 60, 80)),
    ],
    ids=["plenty", "short source", "short language", "short domain", "short corpus"],
)
def test_redistributes_unused_budget_within_nearest_ancestor(
    spark, sizes, total, expected
):
    leaves = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", "de", "c"),
        ("books", "en", "d"),
        ("web", "de", "zero"),
    ]
    leaves_df = create_df(
        spark,
        LEAVES_SCHEMA,
        [(*leaf, size) for leaf, size in zip(leaves, [*sizes, 900], strict=True)],
    )
    mixture = MixtureConfig(
        domain_weights={"web": 3}, source_weights={"b": 2, "zero": 0}, max_epochs=2
    )
    budgets = dict(
        collect_rows(
            allocate_leaf_budgets(leaves_df, mixture, total).select("source", "budget")
        )
    )
    assert budgets == dict(zip("abcd", expected, strict=True))


def test_samples_each_leaf_in_seeded_epoch_order_until_budget_is_exhausted(spark):
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            "w " * rng.randint(0, 40),
            rng.choice(["en", "en", "de", None]),
            source,
        )
        for doc_id, source in enumerate(
            rng.choices(["hot", "small", "other", None], [20, 1, 4, 2], k=900)
        )
    ]
    rows += [
        rows[0],
        (None, "no id", "en", "hot"),
        (None, None, "en", "hot"),
        (901, "w " * 3000, "de", "other"),
    ]
    mixture = MixtureConfig(
        {"hot": "web", "small": "web"}, {"web": 2}, {"en": 2}, max_epochs=3, seed=5
    )
    tokens_by_leaf = defaultdict(lambda: defaultdict(list))
    for doc_id, text, lang, source in rows:
        leaf = (
            mixture.domain_of.get(source, "unknown"),
            lang or "unknown",
            source or "unknown",
        )
        tokens_by_leaf[leaf][doc_id].append(len(split_words(text)) + 1)
    leaf_sizes = {
        leaf: sum(map(sum, tokens_by_id.values()))
        for leaf, tokens_by_id in tokens_by_leaf.items()
    }

    input_df = documents(spark, rows).withColumn("Epoch", lit("mine"))
    epoch_hashes = dict(
        collect_rows(
            input_df.selectExpr(
                "doc_id", "transform(array(0L, 1L, 2L), n -> xxhash64(5, n, doc_id))"
            )
        )
    )
    expected = Counter()
    for leaf, budget in reference_budgets(
        leaf_sizes, mixture, sum(leaf_sizes.values())
    ).items():
        tokens_by_id = tokens_by_leaf[leaf]
        for epoch, _, doc_id in sorted(
            (epoch, epoch_hashes[doc_id][epoch], doc_id)
            for doc_id in tokens_by_id
            for epoch in range(3)
        ):
            if 2 * budget < sum(tokens_by_id[doc_id]):
                break
            budget -= sum(tokens_by_id[doc_id])
            expected[doc_id, leaf[0], epoch, "mine"] += len(tokens_by_id[doc_id])

    mixed_df = mix_sources(input_df.repartition(5), mixture)
    assert mixed_df.columns == [*input_df.columns[:-1], "domain", "epoch"]
    assert (
        collect_multiset(mixed_df.select("doc_id", "domain", "epoch", "tokens"))
        == expected
    )
    assert {epoch for _, _, epoch, _ in expected} == {0, 1, 2}


def test_sample_matches_source_weights_and_varies_with_seed(spark):
    input_df = documents(
        spark,
        [
            (doc_id, "a b c", "en", "common" if doc_id % 4 else "rare")
            for doc_id in range(800)
        ],
    )
    mixture = MixtureConfig(source_weights={"rare": 3}, total_tokens=800)
    mixed_dfs = [mix_sources(input_df, replace(mixture, seed=seed)) for seed in (1, 2)]
    first_sample, second_sample = (
        collect_rows(mixed_df.select("source", "doc_id")) for mixed_df in mixed_dfs
    )
    assert Counter(source for source, _ in first_sample) == {"rare": 150, "common": 50}
    assert set(first_sample) != set(second_sample)


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), MixtureConfig()).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(lang_weights={"en": -1})
