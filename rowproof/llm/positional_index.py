"""A positional inverted index with phrase and proximity search, implemented in pure Spark SQL.

A word is a run of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased. Its *term* is its
64-bit hash. Every word is indexed. The index is partitioned by document and sorted by term within each partition, so
building it needs no shuffle or vocabulary, and high-frequency terms are spread across all partitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from rowproof.llm.documents import text_or_empty, select_texts
from rowproof.operators.joins import lookup_join, measured
from rowproof.sources.scratch import stage

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Every document ends with a sentinel posting, which stores the document id and whose position is the word count.
_END_WORD, _END_TERM = "", -1


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _SEPARATORS), "")


def _ascii_lower(word: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster, but is only safe for pure ASCII words."""
    is_ascii = length(word) == octet_length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def tokenize_words(text: str | Column) -> Column:
    """Tokenize a text the same way the index does. Null yields an empty array."""
    return transform(_split_words(text_or_empty(text)), _ascii_lower)


@dataclass(frozen=True)
class PositionalIndex:
    """An index whose ``postings`` hold the ``term``, document number (``row``) and ``position`` of each occurrence."""

    postings: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PositionalIndex:
        return cls(spark.read.parquet(f"{folder}/postings"))

    @property
    def documents(self) -> DataFrame:
        """Each document's ``row``, ``doc_id`` and ``n_words``. Sorting by term enables Parquet page skipping."""
        sentinels = self.postings.where(col("term") == _END_TERM)
        return sentinels.select(
            "row", "doc_id", col("position").cast("bigint").alias("n_words")
        )


def build_index(
    docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text"
) -> PositionalIndex:
    """Build the index in a new folder. Each row is indexed as a separate document, even if ids are duplicated."""
    tokens = (
        select_texts(docs, id_column, text_column)
        .withColumn("row", monotonically_increasing_id())
        .select(
            "doc_id",
            "row",
            posexplode(concat(_split_words(col("text")), array(lit(_END_WORD)))),
        )
    )
    is_sentinel = col("col") == _END_WORD
    postings = tokens.select(
        when(is_sentinel, _END_TERM)
        .otherwise(xxhash64(_ascii_lower(col("col"))))
        .alias("term"),
        "row",
        col("pos").alias("position"),
        when(is_sentinel, col("doc_id")).alias("doc_id"),
    )
    postings.sortWithinPartitions("term").write.parquet(f"{folder}/postings")
    return PositionalIndex.open(docs.sparkSession, folder)


def _build_phrase_plans(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each phrase's ``slots``, rarest term first. Phrases with a word missing from the index are dropped."""
    words = phrases.select(
        "phrase",
        size("words").alias("length"),
        posexplode("words").alias("offset", "word"),
    )
    terms = words.withColumn("term", xxhash64("word"))
    occurrences = lookup_join(
        postings.select("term"), terms.select("term").distinct(), ["term"], "left_semi"
    )
    frequencies = occurrences.groupBy("term").agg(count("*").alias("frequency"))
    terms_by_phrase = lookup_join(terms, frequencies, ["term"], "inner").groupBy(
        "phrase", "length"
    )
    plans = terms_by_phrase.agg(
        sort_array(collect_list(struct("frequency", "offset", "term"))).alias("slots")
    )
    return plans.where(size("slots") == col("length"))


def _match_in_order(hits: Column, first_hit: Column) -> Column:
    """Greedily match each word after ``first_hit`` at its earliest later position, and return the last hit matched."""

    def advance(acc: Column, hit: Column) -> Column:
        is_next = (hit["offset"] == acc["offset"] + 1) & (
            hit["position"] > acc["position"]
        )
        return when(is_next, hit).otherwise(acc)

    return aggregate(hits, first_hit, advance)


def find_phrases(
    index: PositionalIndex, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find all occurrences of each phrase, given as a ``phrase`` id and an array of ``words``.

    A match has the words in order, at distinct positions, with at most ``slop`` other words in between.
    Returns ``phrase``, ``row``, and for each ``first`` position the earliest ``last`` and its ``extra_words``.

    Candidate start positions are the postings of a phrase's rarest term minus that term's offset, intersected with
    those of the second rarest. Posting lists of common terms are fetched only for the few remaining candidates, and
    only within their documents. The join keys include document and position, so frequent terms cannot cause skew.
    """
    postings = index.postings.select("term", "row", "position")
    plans = measured(_build_phrase_plans(phrases, postings))

    def build_probes(starts: DataFrame) -> DataFrame:
        """Return the positions at which each ``slot`` of a candidate start may match."""
        expected = col("start") + col("slot.offset")
        position = (
            explode(sequence(expected - slop, expected + slop)) if slop else expected
        )
        return starts.select(
            "phrase",
            "length",
            "row",
            "start",
            "slot.offset",
            "slot.term",
            position.alias("position"),
        )

    second_rarest = coalesce(get("slots", 1), get("slots", 0))
    rare_slots = plans.table.select(
        "phrase", "length", get("slots", 0).alias("rarest"), second_rarest.alias("slot")
    )
    rare_terms = rare_slots.select(
        explode(array("rarest.term", "slot.term")).alias("term")
    ).distinct()
    rare_postings = stage(
        lookup_join(postings, rare_terms, ["term"], "left_semi"), "rare-postings"
    )
    anchors = lookup_join(
        rare_postings,
        rare_slots.withColumn("term", col("rarest.term")),
        ["term"],
        "inner",
    )
    starts = anchors.withColumn("start", col("position") - col("rarest.offset"))
    candidates = build_probes(starts).join(
        rare_postings.hint("merge"), ["row", "position", "term"], "left_semi"
    )
    starts = plans.joined_to(
        measured(candidates.select("phrase", "row", "start").distinct()).table,
        ["phrase"],
        "inner",
    )

    lookup_keys = starts.select("row", explode("slots.term").alias("term")).distinct()
    posting_lists = lookup_join(
        postings, lookup_keys, ["row", "term"], "left_semi"
    ).hint("merge")
    hits = build_probes(starts.withColumn("slot", explode("slots"))).join(
        posting_lists, ["row", "position", "term"]
    )
    sorted_hits = sort_array(collect_list(struct("offset", "position"))).alias("fills")
    hits_by_start = hits.groupBy("phrase", "length", "row", "start").agg(sorted_hits)
    first_hits = hits_by_start.withColumn(
        "begin", explode(F.filter("fills", lambda hit: hit["offset"] == 0))
    )
    full_matches = first_hits.withColumn(
        "end", _match_in_order(col("fills"), col("begin"))
    ).where("end.offset = length - 1")
    spans = full_matches.groupBy(
        "phrase", "length", "row", col("begin.position").alias("first")
    )
    shortest_spans = spans.agg(F.min("end.position").alias("last"))
    matches = shortest_spans.selectExpr(
        "phrase", "row", "first", "last", "last - first + 1 - length AS extra_words"
    )
    return matches.where(col("extra_words") <= slop)
