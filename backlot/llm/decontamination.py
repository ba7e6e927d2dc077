"""Benchmark decontamination: find documents containing benchmark passages by phrase search on a `PositionalIndex`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from backlot.llm.expressions import null_to_empty
from backlot.llm.postings import PositionalIndex, extract_terms
from backlot.llm.rows import document_key, unwrap_rows, wrap_rows
from backlot.operators.columns import named, project
from backlot.operators.joins import (
    count_by,
    join_many_to_many,
    semi_join,
    anti_join,
    lookup,
)
from backlot.sources.scratch import write_counted

WINDOW_WORDS = 10
SLOP = 2


def _build_benchmark_windows(
    benchmark_df: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct word windows (n-grams) as ``(phrase, terms)``, and the distinct ``(phrase, item)`` pairs.

    Windows are deduplicated so that each is searched for only once, even if several items share it.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items_df = project(
        benchmark_df,
        item=null_to_empty(col("item_id").cast("string")),
        words=extract_terms("text"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, window_words))
    windows_df, _ = write_counted(
        project(items_df, "item", terms=explode(ngrams))
        .where("size(terms) > 0")
        .distinct()
    )
    phrases_df, _ = write_counted(
        windows_df.select("terms")
        .distinct()
        .withColumn("phrase", monotonically_increasing_id())
    )
    return (
        phrases_df,
        write_counted(
            lookup(windows_df, phrases_df, "terms", "inner").select("phrase", "item")
        )[0],
    )


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Return ``(doc_id, item, start, end, inserted)`` for each passage that matches a window of a benchmark item.

    Items are ``(item_id, text)`` rows. A window is ``window_words`` consecutive words of an item, or the whole item if
    it is shorter but not empty. It matches where its words appear in order with at most ``slop`` other words
    ``inserted``; zero insertions is an exact match. Positions are zero-based word offsets with an exclusive end.

    ``item`` is ``item_id`` cast to string (empty for null), and rows with the same id form one item. Null text has no
    words. Texts are never truncated, and empty input on either side returns no rows.
    """
    phrases_df, phrase_items_df = _build_benchmark_windows(benchmark_df, window_words)
    matches_df = (
        join_many_to_many(index.find(phrases_df, slop), phrase_items_df, "phrase")
        .drop("phrase")
        .distinct()
    )
    return lookup(matches_df, index.documents(), "doc").select(
        "key.doc_id", "item", "start", "end", "inserted"
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, items, near_items, contaminated)`` for each indexed document.

    ``n_hit`` counts the words covered by exact matches (see `find_benchmark_matches`), and ``items`` is the sorted list
    of items matched exactly. Any exact match marks the document as ``contaminated``. ``near_items`` lists the items
    that match only with inserted words.

    Every indexed row is returned, including duplicates and rows with a null ``doc_id`` or no words. Other benchmark
    columns are ignored, and an empty benchmark marks no documents as contaminated.
    """
    phrases_df, phrase_items_df = _build_benchmark_windows(benchmark_df, window_words)
    matches_df, _ = write_counted(
        index.find(phrases_df, slop).withColumn("is_exact", col("inserted") == 0)
    )
    hit_words_df = project(
        matches_df.where("is_exact"),
        "doc",
        position=explode(sequence("start", col("end") - 1)),
    )

    any_exact = bool_or("is_exact").alias("is_exact")
    item_matches_df = join_many_to_many(
        matches_df.groupBy("doc", "phrase").agg(any_exact), phrase_items_df, "phrase"
    )
    conditions = {"items": col("is_exact"), "near_items": ~col("is_exact")}
    item_lists = {
        name: sort_array(collect_list(when(condition, col("item"))))
        for name, condition in conditions.items()
    }
    items_df = (
        item_matches_df.groupBy("doc", "item")
        .agg(any_exact)
        .groupBy("doc")
        .agg(*named(**item_lists))
    )

    match_stats_df = items_df.join(
        count_by(hit_words_df.distinct(), "doc", "n_hit"), "doc", "left"
    )
    return project(
        index.documents().join(match_stats_df, "doc", "left"),
        "key.doc_id",
        n_words=col("n_words").cast("long"),
        n_hit=zeroifnull("n_hit"),
        **{name: coalesce(name, array()) for name in conditions},
        contaminated=isnotnull("n_hit"),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the ``(doc_id, text)`` rows that match the benchmark (see `find_benchmark_matches`), keeping all columns.

    Each row is checked against its own full text, even if ids are null or shared, so duplicate rows are kept or dropped
    together. Rows with null or empty text are kept, and empty input returns no rows.
    """
    index = PositionalIndex.build(documents_df)
    matched_df = (
        index.find(_build_benchmark_windows(benchmark_df, window_words)[0], slop)
        .select("doc")
        .distinct()
    )
    contaminated_keys_df, _ = write_counted(
        semi_join(index.documents(), matched_df, "doc").select("key").distinct()
    )
    return unwrap_rows(
        anti_join(
            wrap_rows(documents_df, key=document_key("text")),
            contaminated_keys_df,
            "key",
        )
    )
