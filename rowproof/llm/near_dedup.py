"""Near copies: documents linked, directly or through others, by the Jaccard similarity of their word shingles.

1. One pass gives each document a SetSketch and a digest of its set. Equal sets become one node.
2. Nodes that agree in a band of registers share a bucket. Each is paired only with its bucket's hub, so a bucket
   gives as many pairs as it has members. The joint estimate discards pairs that are clearly too far apart, and
   the rest are verified on their full sets. That connects almost every group.
3. A bucket whose members are still in several components may hide a link that no hub showed. Exact prefix,
   length and position filters clear the members that cannot have one, such as pages that only share a template.
   The remainder is compared exactly, block against block. No link is lost to the size of a bucket.

A pair at a similarity of 0.75 shares no bucket with a chance of 5 in a million, and one at 0.8 with 5 in 10^8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from rowproof.llm import set_sketch
from rowproof.llm.batches import iter_chunks, lengths_to_offsets, returning_memory
from rowproof.llm.documents import select_texts, exclude_ids
from rowproof.llm.shingles import compute_intersection_sizes, build_shingle_sets
from rowproof.operators.components import connected_components
from rowproof.operators.joins import SizedTable, lookup_join, measured, salted_join
from rowproof.sources.scratch import checkpoint, trigger_context_cleanup, stage

_BANDS = set_sketch.NUM_REGISTERS // set_sketch.REGISTERS_PER_BAND
# A pair is verified unless its best estimate is e^14 times likelier than the threshold: over five deviations.
_LOG_LIKELIHOOD_MARGIN = 14.0
# Of the hubs of its crowded buckets, a node first tries the likeliest few. Step 3 covers the others.
_HUBS_TRIED = 4
# In sizing blocks, a set counts as this many shingles at least, which bounds the number of sets in one.
_LEAST_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``shingle_words`` words are linked if 100 * intersection >= ``percent`` * union."""

    shingle_words: int = 5
    percent: int = 75
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not 75 <= self.percent <= 100:
            raise ValueError(
                "The bands are laid out for a similarity of 75 to 100 percent."
            )

    def links(self, shared, left_size, right_size):
        """Works on columns and on NumPy arrays alike."""
        return 100 * shared >= self.percent * (left_size + right_size - shared)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values.view(np.int64).reshape(-1)
    )


def _with_source_key(texts: DataFrame) -> DataFrame:
    """Adds the key by which a row's text is found again, even if its id is null or repeated."""
    return texts.withColumn(
        "origin", struct("doc_id", xxhash64("text").alias("text_hash"))
    )


def _compute_sketches(texts: DataFrame, width: int) -> DataFrame:
    @returning_memory
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in iter_chunks(batches, limit=1024 * 1024):
            sets = build_shingle_sets(part["text"], width)
            sizes = np.array([len(members) for members in sets])
            registers = set_sketch.sketch(
                np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets)
            )
            yield pa.record_batch(
                {
                    "origin": part["origin"],
                    "size": sizes,
                    "digest": pa.array(
                        [xxhash.xxh3_128_digest(members) for members in sets],
                        pa.binary(),
                    ),
                    "bands": _to_list_array(registers, np.full(len(sets), _BANDS)),
                }
            )

    schema = "origin struct<doc_id: bigint, text_hash: bigint>, size bigint, digest binary, bands array<bigint>"
    described = texts.select("origin", "text").mapInArrow(describe, schema)
    return stage(
        described.withColumn("node", monotonically_increasing_id()), "sketches"
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Each ``node`` in each ``bucket`` that it shares, with the bucket's size and a hub drawn at random."""
    banded = nodes.select("node", posexplode("bands")).select(
        "node", xxhash64("pos", "col").alias("bucket")
    )
    hub = min_by("node", xxhash64("node", "bucket")).alias("hub")
    shared = (
        banded.groupBy("bucket")
        .agg(hub, count("*").alias("members"))
        .where(col("members") > 1)
    )
    return stage(lookup_join(banded, shared, ["bucket"], "inner"), "buckets")


def _join_node_columns(pairs: DataFrame, nodes: DataFrame, *names: str) -> DataFrame:
    """Adds columns of both nodes of each pair, with the suffixes ``_a`` and ``_b``. Only hubs ``b`` can be hot."""

    def side(end: str) -> DataFrame:
        return nodes.select(
            col("node").alias(end),
            *(col(name).alias(f"{name}_{end}") for name in names),
        )

    return salted_join(pairs, side("b"), ["b"], "inner").join(side("a"), "a")


def _find_candidate_pairs(
    members: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    @returning_memory
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = [
                batch[name].flatten().to_numpy().view("<u2")
                for name in ("bands_a", "bands_b")
            ]
            sketches = [
                values.reshape(len(batch), set_sketch.NUM_REGISTERS)
                for values in registers
            ]
            joint = set_sketch.JointEstimator(
                *sketches, batch["size_a"].to_numpy(), batch["size_b"].to_numpy()
            )
            best = joint.most_likely()
            doubt = joint.log_likelihood(best) - joint.log_likelihood(
                np.maximum(best, percent / 100)
            )
            possible = (doubt <= _LOG_LIKELIHOOD_MARGIN) & (
                joint.upper_bound >= percent / 100 - 1e-9
            )
            yield batch.select(["a", "b", "crowded"]).append_column(
                "estimate", pa.array(best)
            ).filter(possible)

    crowded = col("members") > 2
    # A pair that is alone in a bucket is written in one direction only.
    spokes = members.where(col("node") != col("hub")).select(
        when(crowded, col("node")).otherwise(greatest("node", "hub")).alias("a"),
        when(crowded, col("hub")).otherwise(least("node", "hub")).alias("b"),
        crowded.alias("crowded"),
    )
    pairs = spokes.groupBy("a", "b").agg(bool_and("crowded").alias("crowded"))
    estimated = _join_node_columns(pairs, nodes, "size", "bands").mapInArrow(
        estimate, "a bigint, b bigint, crowded boolean, estimate double"
    )
    place = row_number().over(Window.partitionBy("a").orderBy(desc("estimate"), "b"))
    ranked = estimated.withColumn("place", place)
    return ranked.where(~col("crowded") | (col("place") <= _HUBS_TRIED)).select(
        "a", "b"
    )


def _load_shingle_sets(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The ``shingles`` of the wanted nodes, from a second scan of the texts."""

    @returning_memory
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in iter_chunks(batches):
            sets = build_shingle_sets(part["text"], width)
            sizes = np.array([len(members) for members in sets])
            yield pa.record_batch(
                {
                    "node": part["node"],
                    "size": sizes,
                    "shingles": _to_list_array(np.concatenate(sets), sizes),
                }
            )

    found = (
        lookup_join(texts, wanted.select("origin", "node"), ["origin"], "inner")
        .select("node", "text")
        .distinct()
    )
    return stage(
        found.mapInArrow(shingle, "node bigint, size bigint, shingles array<bigint>"),
        "shingles",
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """The members of those buckets that span more than one component."""
    split = members.groupBy("bucket").agg(
        F.min("root").alias("first"), F.max("root").alias("last")
    )
    return lookup_join(
        members,
        split.where(col("first") < col("last")).drop("last"),
        ["bucket"],
        "inner",
    )


def _with_roots(rows: DataFrame, roots: SizedTable) -> DataFrame:
    return roots.joined_to(rows, ["node"]).withColumn("root", coalesce("root", "node"))


def _apply_prefix_filter(
    members: DataFrame, sets: DataFrame, percent: int
) -> SizedTable:
    """Of the members of split buckets, those that may still link with another component (Xiao et al., WWW 2008).

    With shingles ordered by rarity, two sets share no more than either has from their first common one on. That
    bounds the size of a partner for each shingle of a set, and leaves none for the shingles of a mere template.
    """
    suspects = lookup_join(
        sets, members.select("node", "root").distinct(), ["node"], "inner"
    )
    shingles = suspects.select(
        "node", "root", "size", explode("shingles").alias("shingle")
    )
    spans_components = (F.min("root") < F.max("root")).alias("foreign")
    counted = shingles.groupBy("shingle").agg(
        spans_components, count("*").alias("holders")
    )
    foreign = lookup_join(
        shingles, counted.where("foreign").drop("foreign"), ["shingle"], "inner"
    )

    remaining = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "shingle"))
        .cast("bigint")
    )
    partner = expr(f"({100 + percent} * remaining) DIV {percent} - size").alias(
        "largest_partner"
    )
    prefixes = foreign.withColumn("remaining", remaining).where(
        100 * col("remaining") >= percent * col("size")
    )
    prefixes = stage(
        prefixes.select("node", "root", "size", "shingle", partner), "prefixes"
    )
    meetings = prefixes.groupBy("shingle").agg(
        spans_components,
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest_welcome"),
    )
    met = lookup_join(
        prefixes,
        meetings.where("foreign AND smallest <= largest_welcome"),
        ["shingle"],
        "inner",
    )
    possible = met.where("smallest <= largest_partner AND size <= largest_welcome")
    return measured(possible.select("node", "root", "size").distinct())


def _assign_block_pairs(crowd: DataFrame, block_shingles: int) -> DataFrame:
    """Deals each ``family`` into blocks, and sends each node to the pairs of blocks in which it is compared.

    The family's largest component has blocks of its own, after the others, and these never meet each other: a
    huge group with a few outsiders takes work in proportion to its size.
    """
    weights = crowd.groupBy("family", "root").agg(
        F.sum(greatest("size", lit(_LEAST_WEIGHT))).alias("weight")
    )
    families = weights.groupBy("family").agg(
        max_by("root", struct("weight", "root")).alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("outer"),
        ceil(F.max("weight") / block_shingles).alias("inner"),
    )
    inside = col("root") == col("main")
    outer = col("outer")
    inner = col("inner")
    draw = xxhash64("node")
    placed = lookup_join(crowd, families.where(outer > 0), ["family"], "inner").select(
        "family",
        "node",
        "root",
        when(inside, outer + pmod(draw, inner))
        .otherwise(pmod(draw, outer))
        .alias("block"),
        explode(
            sequence(lit(0), when(inside, outer).otherwise(outer + inner) - 1)
        ).alias("other"),
    )
    return placed.withColumn(
        "tile", struct("family", least("block", "other"), greatest("block", "other"))
    )


def _hidden_links(
    members: DataFrame,
    undecided: SizedTable,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Edges between components, from an exact comparison of all undecided nodes that buckets connect."""

    def compare(tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_numpy()
        left, right = (
            tile.filter(blocks == block).combine_chunks().to_batches()[0]
            for block in (blocks.min(), blocks.max())
        )
        shared = compute_intersection_sizes(left["shingles"], right["shingles"])
        linked = similarity.links(
            shared, left["size"].to_numpy()[:, None], right["size"].to_numpy()
        )
        return _spanning_edges(
            left["root"].to_numpy(), right["root"].to_numpy(), linked
        )

    open_members = checkpoint(
        _filter_multi_component_buckets(
            undecided.joined_to(members.select("bucket", "node"), ["node"], "inner")
        )
    )
    families = connected_components(
        open_members.select(col("root").alias("a"), col("first").alias("b"))
    )
    crowd = open_members.select("node", "root", "size").distinct()
    crowd = checkpoint(
        lookup_join(crowd, families.toDF("root", "family"), ["root"], "inner")
    )
    tiled = (
        _assign_block_pairs(crowd, similarity.block_shingles)
        .select("tile", "block", "node", "root")
        .join(sets, "node")
    )
    return tiled.groupBy("tile").applyInArrow(compare, "a bigint, b bigint")


def _spanning_edges(
    left: np.ndarray, right: np.ndarray, linked: np.ndarray
) -> pa.Table:
    """At most one edge per component, connecting the same components as all the linked pairs do."""
    roots, numbers = np.unique(np.concatenate([left, right]), return_inverse=True)
    rows, columns = np.nonzero(linked)
    a = numbers[rows]
    b = numbers[len(left) + columns]
    parent = np.arange(len(roots))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    moved = parent != np.arange(len(roots))
    return pa.table({"a": roots[moved], "b": roots[parent[moved]]})


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    shared = size(array_intersect("shingles_a", "shingles_b")).cast("bigint")
    compared = _join_node_columns(pairs, sets, "size", "shingles").select(
        "a", "b", "size_a", "size_b", shared.alias("shared")
    )
    return checkpoint(compared).where(
        similarity.links(col("shared"), col("size_a"), col("size_b"))
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> SizedTable:
    """The ``root`` of each ``node`` that has a link."""

    def finished[Stored](result: Stored) -> Stored:
        trigger_context_cleanup(texts.sparkSession)
        return result

    members = _get_bucket_members(nodes)
    crowded = members.where(col("members") > 2).select("bucket", "node")
    pairs = finished(
        checkpoint(_find_candidate_pairs(members, nodes, similarity.percent))
    )
    needed = (
        pairs.select(explode(array("a", "b")).alias("node"))
        .union(crowded.select("node"))
        .distinct()
    )
    sets = _load_shingle_sets(
        texts,
        nodes.select("origin", "node").join(needed, "node"),
        similarity.shingle_words,
    )
    edges = finished(_verify_candidate_pairs(pairs, sets, similarity))
    roots = finished(measured(connected_components(edges)))

    suspects = checkpoint(_filter_multi_component_buckets(_with_roots(crowded, roots)))
    undecided = finished(_apply_prefix_filter(suspects, sets, similarity.percent))
    if not undecided.rows:
        return roots
    hidden = finished(checkpoint(_hidden_links(suspects, undecided, sets, similarity)))
    merged = connected_components(hidden).toDF("root", "merged")
    lone = merged.select(col("root").alias("node"), "root").join(
        roots.table.select("node"), "node", "left_anti"
    )
    known = roots.table.unionByName(lone)
    relabelled = lookup_join(known, merged, ["root"]).select(
        "node", coalesce("merged", "root").alias("root")
    )
    return finished(measured(relabelled))


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by links) and ``kept``.

    A text without words, or null, is linked with nothing, not even with its like. Null ids are never the smallest
    unless a component has no other. Repeated rows are linked to each other, and all rows with the component's id
    are kept. Shingles are compared by 64-bit hashes and whole sets by 128-bit ones.
    """
    texts = _with_source_key(select_texts(docs, id_column, text_column))
    sketches = _compute_sketches(texts, similarity.shingle_words)
    groups = sketches.where(col("size") > 0).groupBy("digest")
    copies = measured(
        groups.agg(
            F.min("node").alias("node"),
            F.min("origin.doc_id").alias("first_id"),
            count("*").alias("rows"),
        )
        .where(col("rows") > 1)
        .select("digest", col("node").alias("stand_in"), "first_id")
    )
    rows = copies.joined_to(sketches, ["digest"])
    nodes = rows.where(
        (col("size") > 0) & (coalesce("stand_in", "node") == col("node"))
    )
    nodes = nodes.withColumn("first_id", coalesce("first_id", "origin.doc_id"))
    nodes = stage(nodes.select("node", "origin", "first_id", "size", "bands"), "nodes")

    roots = _find_components(texts, nodes, similarity)
    linked = roots.joined_to(nodes.select("node", "first_id"), ["node"], "inner")
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    labels = lookup_join(roots.table, firsts, ["root"], "inner").select(
        "node", "linked_id"
    )
    narrow = rows.select(
        "origin.doc_id", "size", "first_id", coalesce("stand_in", "node").alias("node")
    )
    component_id = coalesce("linked_id", "first_id", "doc_id")
    return lookup_join(narrow, labels, ["node"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows, with all their columns, whose id is that of a component. Rows that share an id stay or go together."""
    verdicts = find_near_duplicates(docs, similarity, id_column, text_column)
    dropped = (
        verdicts.groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"))
        .where(~col("kept"))
    )
    return exclude_ids(docs, id_column, dropped)
