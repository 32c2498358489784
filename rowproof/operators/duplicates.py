"""Report duplicate keys that fail a uniqueness rule, and cluster duplicate records across multiple match keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    nullif,
    posexplode,
    struct,
    when,
    xxhash64,
)

from rowproof.functions.names import column
from rowproof.functions.text import ascii_lower, phone_key
from rowproof.operators.components import connected_components
from rowproof.operators.joins import lookup_join
from rowproof.sources.scratch import stage

# Dummy addresses entered when no email is available. They do not identify a person, so they are never matched on.
PLACEHOLDER_EMAILS = ("none@example.com",)


def duplicate_key_report(
    df: DataFrame,
    key_col: str,
    content_cols: Sequence[str],
    row_id_col: str,
    timestamp_col: str,
) -> DataFrame:
    """Return one row per duplicate key, including null, with a conflict flag and its first and last row ids.

    A first pass over only the key hashes filters out rows that cannot be duplicates. Among the rest, exact
    duplicates are combined map-side, and grouping by content spreads a hot key's distinct records across tasks.
    """
    hashed_df = df.withColumn("_hash", xxhash64(column(key_col)))
    duplicate_hashes_df = (
        hashed_df.groupBy("_hash").count().where(col("count") > 1).drop("count")
    )
    sort_key = struct(
        column(timestamp_col).alias("moment"), column(row_id_col).alias("row_id")
    )
    candidates_df = lookup_join(hashed_df, duplicate_hashes_df, ["_hash"], "left_semi")
    distinct_records_df = candidates_df.groupBy(
        *map(column, dict.fromkeys([key_col, *content_cols]))
    ).agg(
        count("*").alias("_copies"),
        F.min(sort_key).alias("_first"),
        F.max(sort_key).alias("_last"),
    )
    key_stats_df = distinct_records_df.groupBy(column(key_col)).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("distinct_records"),
        (count("*") > 1).alias("conflicting"),
        F.min("_first")["row_id"].alias("first_row_id"),
        F.max("_last")["row_id"].alias("last_row_id"),
    )
    return key_stats_df.where(col("row_count") > 1)


def contact_match_keys(
    customer_id_col: str, email_col: str, phone_col: str
) -> list[Column]:
    """Return the match keys for contact records: customer id, non-placeholder email address and phone number."""
    email_key = when(column(email_col).contains("@"), ascii_lower(column(email_col)))
    for placeholder in PLACEHOLDER_EMAILS:
        email_key = nullif(email_key, lit(placeholder))
    return [
        nullif(column(customer_id_col), lit("")),
        email_key,
        phone_key(column(phone_col)),
    ]


def find_duplicate_clusters(
    df: DataFrame, row_id_col: str, match_keys: Sequence[Column]
) -> DataFrame:
    """Assign each row to a cluster of rows connected transitively by equal, non-null match keys.

    ``cluster_id`` is the smallest row id in the cluster. A value shared by n rows connects n - 1 of them to the
    one with the smallest id, which avoids generating all pairs. A value unique to one row produces no edges.
    """
    staged_df = stage(
        df.select(column(row_id_col).alias("a"), array(*match_keys).alias("links")),
        "links",
    )
    keys_df = staged_df.select("a", posexplode("links").alias("kind", "link")).dropna()
    shared_keys_df = keys_df.groupBy("kind", "link").agg(
        F.min("a").alias("b"), count("*").alias("rows")
    )
    shared_keys_df = shared_keys_df.where(col("rows") > 1).drop("rows")
    edges_df = lookup_join(keys_df, shared_keys_df, ["kind", "link"], "inner").select(
        "a", "b"
    )

    components_df = connected_components(edges_df)
    clusters_df = components_df.groupBy("root").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    nodes_df = staged_df.select(col("a").alias("node"))
    return nodes_df.join(
        lookup_join(components_df, clusters_df, ["root"]), "node", "left"
    ).select(
        col("node").alias(row_id_col),
        coalesce("cluster_id", "node").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
