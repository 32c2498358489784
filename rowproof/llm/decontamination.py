"""Detect benchmark passages in a training corpus using a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from rowproof.llm.documents import text_or_empty, exclude_ids
from rowproof.llm.positional_index import (
    PositionalIndex,
    build_index,
    find_phrases,
    tokenize_words,
)
from rowproof.operators.joins import SizedTable, measured
from rowproof.sources.scratch import stage, create_temp_folder


def build_benchmark_windows(
    benchmark: DataFrame,
    window_size: int = 10,
    id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each item's distinct sliding windows as ``item_id`` (a string) and ``words``.

    An item shorter than ``window_size`` yields one window, and an item with no words yields none. A null id becomes
    an empty string.
    """
    items = benchmark.select(
        text_or_empty(id_column).alias("item_id"),
        tokenize_words(text_column).alias("all"),
    )
    starts = sequence(lit(1), greatest(size("all") - window_size + 1, lit(1)))
    windows = explode(
        transform(starts, lambda start: F.slice("all", start, window_size))
    )
    return (
        items.select("item_id", windows.alias("words"))
        .where(size("words") > 0)
        .distinct()
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent occurrences into spans per document. There are at most a few occurrences per word."""
    window_spec = Window.partitionBy("row").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = coalesce(col("first") > max_previous_end + 1, lit(True)).cast("int")
    flagged = (
        occurrences.select("row", "first", "last")
        .distinct()
        .withColumn("opens", is_span_start)
    )
    spans = flagged.withColumn("span", F.sum("opens").over(window_spec)).groupBy(
        "row", "span"
    )
    spans = spans.agg(F.min("first").alias("start"), (F.max("last") + 1).alias("end"))
    return spans.groupBy("row").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("n_hit"),
    )


def _aggregate_hits(occurrences: DataFrame, phrase_items: SizedTable) -> DataFrame:
    items = phrase_items.joined_to(
        occurrences.select("row", "phrase").distinct(), ["phrase"], "inner"
    ).groupBy("row")
    hits = _merge_spans(occurrences).join(
        items.agg(sort_array(collect_set("item_id")).alias("item_ids")), "row"
    )
    return hits.select("row", struct("n_hit", "spans", "item_ids"))


def search_windows(
    index: PositionalIndex, windows: DataFrame, slack: int = 0
) -> DataFrame:
    """Like ``find_contamination``, but search an existing index, which can be reused across benchmarks."""
    phrases = measured(
        windows.select("words")
        .distinct()
        .withColumn("phrase", monotonically_increasing_id())
    )
    occurrences = stage(find_phrases(index, phrases.table, slack), "occurrences")
    phrase_items = measured(
        phrases.joined_to(windows, ["words"], "inner").select("phrase", "item_id")
    )
    doc_hits = index.documents.join(
        _aggregate_hits(occurrences, phrase_items).toDF("row", "near"), "row", "left"
    )
    if slack:
        doc_hits = doc_hits.join(
            _aggregate_hits(occurrences.where("extra_words = 0"), phrase_items).toDF(
                "row", "exact"
            ),
            "row",
            "left",
        )
    exact_hits = col("exact" if slack else "near")
    return doc_hits.select(
        "doc_id",
        "n_words",
        coalesce(exact_hits["n_hit"], lit(0)).alias("n_hit"),
        *[
            coalesce(exact_hits[name], array()).alias(name)
            for name in ("spans", "item_ids")
        ],
        coalesce("near.n_hit", lit(0)).alias("n_near_hit"),
        *[
            coalesce(f"near.{name}", array()).alias(f"near_{name}")
            for name in ("spans", "item_ids")
        ],
        col("near").isNotNull().alias("contaminated"),
    )


def find_contamination(
    docs: DataFrame,
    windows: DataFrame,
    slack: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For each row, find the words covered by an occurrence of a window from ``build_benchmark_windows``.

    Returns ``doc_id``, ``n_words`` and, for exact matches, ``n_hit``, the ``spans`` of matched words (``end`` exclusive)
    and the sorted ``item_ids``. ``n_near_hit``, ``near_spans`` and ``near_item_ids`` also include matches with up to
    ``slack`` inserted words, and any match flags the row as ``contaminated``. A null text has no words, rows that share
    an id are evaluated independently, and an empty benchmark flags no rows.
    """
    index = build_index(
        docs,
        create_temp_folder(docs.sparkSession, "positional-index"),
        id_column,
        text_column,
    )
    return search_windows(index, measured(windows).table, slack)


def drop_contaminated(
    docs: DataFrame,
    windows: DataFrame,
    slack: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop contaminated rows and any rows that share an id with them, preserving all columns."""
    contamination = find_contamination(docs, windows, slack, id_column, text_column)
    return exclude_ids(docs, id_column, contamination.where("contaminated"))
