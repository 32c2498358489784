"""Exact deduplication in pure Spark SQL, using an extendible hash index and byte-for-byte verification.

Each text is keyed by its hash. A row whose key occurs once in the index is unique, so its text is never stored or
compared. The remaining rows are shuffled to the task that owns their key's bucket, where hash collisions are resolved
by chaining. Identical texts are combined map-side first, so a huge duplicate group reaches that task as a few rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from rowproof.functions.names import column
from rowproof.llm.documents import text_or_empty
from rowproof.llm.hash_index import (
    KEY_BITS,
    MAX_DEPTH,
    build_hash_index,
    write_by_bucket,
)
from rowproof.operators.joins import measured, salted_join
from rowproof.sources.scratch import stage, create_temp_folder


@dataclass(frozen=True)
class IndexLayout:
    """Hash index settings: maximum keys per bucket, number of hash bits used, and maximum directory depth.

    These settings never affect the result. The defaults support over 250 billion distinct texts.
    """

    bucket_capacity: int = 65_536
    key_bits: int = KEY_BITS
    max_depth: int = MAX_DEPTH

    def key(self, text: Column) -> Column:
        return shiftleft(
            shiftrightunsigned(xxhash64(text), 64 - self.key_bits),
            KEY_BITS - self.key_bits,
        )


def mark_duplicates(
    docs: DataFrame,
    layout: IndexLayout = IndexLayout(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row as a ``doc`` struct, with ``keep_id``, ``group_size`` and ``kept`` columns.

    Texts are compared without normalization, and null is treated as an empty string. Each duplicate group keeps exactly
    one row, the one with the largest id, even if that id is repeated. Null ids sort lowest.
    """
    text = text_or_empty(col("doc")[text_column])
    keyed = docs.select(
        struct("*").alias("doc"), column(id_column).alias("id")
    ).withColumn("key", layout.key(text))
    folder = create_temp_folder(docs.sparkSession, "hash-index")
    index = build_hash_index(keyed, folder, layout.bucket_capacity, layout.max_depth)
    duplicate_keys = measured(index.entries.where(col("rows") > 1).select("key"))

    unique_rows = duplicate_keys.joined_to(keyed, ["key"], "left_anti").select(
        "doc",
        col("id").alias("keep_id"),
        lit(1).cast("bigint").alias("group_size"),
        lit(True).alias("kept"),
    )
    candidates = index.route(duplicate_keys.joined_to(keyed, ["key"], "left_semi"))
    candidates = stage(
        candidates.withColumn("row", monotonically_increasing_id()), "suspects"
    )
    candidates = candidates.withColumn("bytes", text.cast("binary"))

    distinct_texts = candidates.groupBy("bucket", "key", "bytes").agg(
        F.max(struct("id", "row")).alias("keeper"), count("*").alias("group_size")
    )
    chain_position = row_number().over(
        Window.partitionBy("bucket", "key").orderBy("bytes")
    )
    chains = write_by_bucket(
        distinct_texts.repartition("bucket").withColumn("link", chain_position),
        f"{index.folder}/chains",
    )

    # Join each candidate to its key's collision chain and keep the entry with identical bytes.
    joined = salted_join(
        candidates,
        chains.drop("bucket").withColumnRenamed("bytes", "stored"),
        ["key"],
        "inner",
    )
    verified_rows = joined.where(col("bytes") == col("stored")).select(
        "doc",
        col("keeper.id").alias("keep_id"),
        "group_size",
        (col("row") == col("keeper.row")).alias("kept"),
    )
    return unique_rows.unionByName(verified_rows)


def drop_exact_duplicates(
    docs: DataFrame,
    layout: IndexLayout = IndexLayout(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``mark_duplicates`` flags as ``kept``, preserving all columns."""
    return (
        mark_duplicates(docs, layout, id_column, text_column)
        .where("kept")
        .select("doc.*")
    )
