"""Positional inverted index and phrase search, implemented with DataFrame operations only.

The index is a Parquet table of ``(term, doc, position)`` postings. Each task indexes its own documents as one segment
sorted by term, so the build needs no shuffle and a frequent term's posting list is spread across all segments.

A search first intersects the posting lists of a phrase's two rarest terms, adjusting each position by the term's offset
in the phrase. The longer posting lists of the other terms are joined only for the remaining candidate documents.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from backlot.llm.expressions import null_to_empty
from backlot.llm.rows import document_key
from backlot.operators.columns import named, project
from backlot.operators.joins import count_by, lookup
from backlot.operators.keys import KeySet
from backlot.operators.nesting import collect_sorted_list
from backlot.sources.scratch import new_scratch_path, write_counted
from backlot.sources.snapshots import staged

# Any non-alphanumeric ASCII character is a delimiter. Java matches an explicit list ten times faster than ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Words are never empty, so the empty term is a safe end-of-document sentinel. Its posting stores the document key.
_END_MARKER = ""

_POSTING_COLUMNS = ["doc", "position", "term"]


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(_WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is equivalent only for ASCII words."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(translated)


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into index terms by splitting on non-alphanumeric ASCII characters and lowercasing A-Z."""
    return transform(_extract_words(text), _normalize_term)


def _materialize_with_stats(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame so Spark has accurate size statistics when deciding whether to broadcast it."""
    return write_counted(df)[0]


def _expand_expected_positions(
    anchors: DataFrame, word: Column, slop: int
) -> DataFrame:
    """Add a phrase word's ``term`` and explode to one row per ``position`` allowed by the anchor and the slop."""
    distance = word["offset"] - col("anchor_offset")
    exact_position = col("anchor") + distance
    positions = sequence(
        exact_position, exact_position + slop * signum(distance).cast("int")
    )
    return anchors.withColumns({"term": word["term"], "position": explode(positions)})


def _earliest_phrase_end(
    matches: Column, start: Column, phrase_length: Column
) -> Column:
    """Greedily match the phrase against sorted ``(offset, position)`` pairs; return its end, or null if incomplete."""

    def make_state(matched_count: Column, end: Column) -> Column:
        return struct(*named(words=matched_count, end=end))

    def advance(acc: Column, match: Column) -> Column:
        is_next = (match["offset"] == acc["words"]) & (match["position"] >= acc["end"])
        return when(
            is_next, make_state(acc["words"] + 1, match["position"] + 1)
        ).otherwise(acc)

    return aggregate(
        matches,
        make_state(lit(0), start),
        advance,
        lambda acc: when(acc["words"] == phrase_length, acc["end"]),
    )


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings of a corpus. Build the index once and reuse it to search for any number of benchmarks."""

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, folder: str | None = None) -> PositionalIndex:
        """Index the terms (see `extract_terms`) of each ``(doc_id, text)`` row and publish the index to a new folder.

        Each row is indexed as a separate document, even if it is a duplicate, has a null ``doc_id`` or has no words.
        """
        spark = documents.sparkSession
        folder = folder or new_scratch_path(spark, "index")
        words = array_append(_extract_words("text"), _END_MARKER)
        tokenized_df = project(
            documents,
            doc=monotonically_increasing_id(),
            key=document_key("text"),
            words=words,
        )
        postings = project(
            tokenized_df.select(
                "doc", "key", posexplode("words").alias("position", "word")
            ),
            term=_normalize_term(col("word")),
            doc="doc",
            position="position",
            key=when(col("word") == _END_MARKER, col("key")),
        )
        # Spark uses radix sort for a single numeric key, which is several times faster than comparing the terms.
        segments = postings.sortWithinPartitions(F.hash("term").bitwiseAND(0x7FFFFFFF))
        with staged(spark, folder) as staging_path:
            segments.write.parquet(staging_path)
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PositionalIndex:
        """Load an index previously published by `build`."""
        return cls(spark.read.parquet(folder))

    def documents(self) -> DataFrame:
        """Return ``(doc, key, n_words)``: the internal ID, `document_key` and word count of each document."""
        return project(
            self.postings.where(col("term") == _END_MARKER),
            "doc",
            "key",
            n_words="position",
        )

    def lists(self, terms: DataFrame) -> DataFrame:
        """Return the posting lists for the values in the ``term`` column of ``terms``."""
        return KeySet.of(terms, "term").found_in(self.postings.drop("key"))

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``(phrase, doc, start, end, inserted)`` for every occurrence of the given phrases.

        ``phrases`` has an ID column ``phrase`` and an array column ``terms``. Terms must occur in order, with at most
        ``slop`` other words ``inserted`` among them; a slop of 0 is an exact match. Positions are zero-based word
        offsets, ``end`` is exclusive, and each start is reported with its earliest end. Empty phrases never match.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        query_plans = self._rarest_first(phrases)
        anchors = self._intersect_rarest(query_plans, slop)
        words_df = lookup(anchors, query_plans, "phrase").withColumns(
            {"size": size("words"), "word": explode("words")}
        )
        expected_df = _expand_expected_positions(
            words_df.drop("words"), col("word"), slop
        )
        candidate_index = PositionalIndex(
            KeySet.of(anchors, "doc").found_in(self.postings)
        )
        # The collected list is bounded: each anchor has at most ``slop + 1`` positions per phrase word.
        matches_df = (
            expected_df.join(
                candidate_index.lists(query_plans.select(inline("words"))),
                _POSTING_COLUMNS,
                "left_semi",
            )
            .groupBy("phrase", "doc", "anchor", "size")
            .agg(
                sort_array(collect_list(struct("word.offset", "position"))).alias(
                    "found"
                )
            )
        )
        starts_df = matches_df.withColumn(
            "start",
            explode(F.filter("found", lambda match: match["offset"] == 0)["position"]),
        )
        ends_df = starts_df.groupBy("phrase", "doc", "start", "size").agg(
            F.min(_earliest_phrase_end(col("found"), col("start"), col("size"))).alias(
                "end"
            )
        )
        spans_df = project(
            ends_df,
            "phrase",
            "doc",
            "start",
            "end",
            inserted=col("end") - col("start") - col("size"),
        )
        return spans_df.where(col("inserted") <= slop)

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's ``words`` as ``(offset, term)``, rarest first. Drop phrases with an unindexed term."""
        words_df = phrases.select(
            "phrase",
            size("terms").alias("size"),
            posexplode("terms").alias("offset", "term"),
        )
        frequencies_df = lookup(
            words_df,
            count_by(self.lists(words_df), "term", "frequency"),
            "term",
            "inner",
        )
        sorted_words = collect_sorted_list(
            struct("offset", "term"), ["frequency"]
        ).alias("words")
        return _materialize_with_stats(
            frequencies_df.groupBy("phrase", "size")
            .agg(sorted_words)
            .where("size(words) = size")
            .drop("size")
        )

    def _intersect_rarest(self, query_plans: DataFrame, slop: int) -> DataFrame:
        """Return the ``anchor`` positions of each phrase's rarest term where the second rarest is at a valid offset."""
        rarest = col("words")[0]
        second_rarest = coalesce(get("words", 1), rarest)
        term_pairs = _materialize_with_stats(
            project(
                query_plans,
                "phrase",
                term=rarest["term"],
                anchor_offset=rarest["offset"],
                second=second_rarest,
            )
        )
        anchors = lookup(
            self.lists(term_pairs).withColumnRenamed("position", "anchor"),
            term_pairs,
            "term",
            "inner",
        )
        expected_df = _expand_expected_positions(anchors, col("second"), slop)
        matched_df = expected_df.join(
            self.lists(term_pairs.select("second.term")), _POSTING_COLUMNS, "left_semi"
        )
        return _materialize_with_stats(
            matched_df.select("phrase", "doc", "anchor", "anchor_offset").distinct()
        )
