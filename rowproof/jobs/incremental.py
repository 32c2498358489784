"""Incremental jobs that process one delivery at a time without rereading earlier deliveries.

Each delivery is published as one release, labelled with its name. This makes merges idempotent: a repeated delivery
is merged once, an interrupted run resumes at the first unpublished one, and a failed merge leaves the tables unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit

from rowproof.concurrency import run_concurrently
from rowproof.functions.names import column, make_unique_name
from rowproof.functions.numbers import truncate_to_month
from rowproof.operators.audit import (
    violated_rules,
    violates_any,
    with_violation_columns,
)
from rowproof.operators.drift import get_distinct_months
from rowproof.operators.joins import measured
from rowproof.operators.profile import null_ratio
from rowproof.operators.reshape import latest_per_key, unpivot_columns, union_all
from rowproof.operators.value_store import StoreLayout, ValueStore, with_value_hash
from rowproof.plans.rules import Rule
from rowproof.plans.validation import validate_rules
from rowproof.sources.outputs import CompactedTable, OutputFolder
from rowproof.sources.scratch import stage
from rowproof.sources.tables import create_local_df

_HISTORY_SCHEMA = "delivery string, column_name string, row_count bigint, null_count bigint, distinct_count bigint, new_values bigint"


class Delivery(NamedTuple):
    name: str
    rows: DataFrame


def split_into_monthly_deliveries(
    df: DataFrame, timestamp_col: str, undated_first: bool = False
) -> list[Delivery]:
    """Split a table into one delivery per calendar month, in order, each named after the month's first day.

    The data is staged once, partitioned by month, so each delivery reads only its own rows. Rows with a null
    ``timestamp_col`` are dropped, or assigned to the first delivery if ``undated_first`` is set.
    """
    month_col = make_unique_name(df.columns, "month")
    staged_df = stage(
        df.withColumn(month_col, truncate_to_month(column(timestamp_col))),
        "deliveries",
        partition_by=[month_col],
    )
    months = get_distinct_months(staged_df, month_col)
    delivery_month = (
        coalesce(month_col, lit(months[0]))
        if undated_first and months
        else col(month_col)
    )
    return [
        Delivery(
            month.isoformat(), staged_df.where(delivery_month == month).drop(month_col)
        )
        for month in months
    ]


def get_pending_deliveries(
    output: OutputFolder, deliveries: Iterable[Delivery]
) -> Iterable[Delivery]:
    return (
        delivery for delivery in deliveries if not output.is_published(delivery.name)
    )


def quality_states_table(key: str, order_by: Sequence[str]) -> CompactedTable:
    """Return the state table maintained by ``merge_quality_states``. Call ``read`` on it for the current contents."""

    def merge_states(states_df: DataFrame) -> DataFrame:
        aggs = F.sum("versions").alias("versions"), bool_or("ever_flagged").alias(
            "ever_flagged"
        )
        return latest_per_key(states_df, [key], order_by, *aggs)

    return CompactedTable("states", merge_states)


def merge_quality_states(
    output: OutputFolder,
    deliveries: Iterable[Delivery],
    rules: Sequence[Rule],
    key: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Audit each delivery and upsert it into ``quality_states_table``, which has one row per non-null ``key``.

    Each state row holds the ``order_by`` columns and ``violated_rules`` of the key's latest record, its number of
    ``versions``, and whether it was ``ever_flagged``. Deliveries may arrive in any order. Rows with a null key
    are appended to ``set_aside``. A delivery writes only its own keys, and reads stored state only when it
    triggers compaction, which happens once every twenty deliveries.
    """
    state_table = quality_states_table(key, order_by)
    for name, df in get_pending_deliveries(output, deliveries):
        validate_rules(df, rules)
        updates_df = with_violation_columns(
            df.where(column(key).isNotNull()), rules
        ).select(
            column(key),
            *map(column, order_by),
            violated_rules(rules).alias("violated_rules"),
            lit(1).cast("bigint").alias("versions"),
            violates_any(rules).alias("ever_flagged"),
        )
        with output.publish(name) as release:
            run_concurrently(
                output.spark,
                partial(
                    state_table.add, output, release, state_table.merge(updates_df)
                ),
                partial(release.write, "set_aside", df.where(column(key).isNull())),
            )
    return state_table.read(output)


def update_running_profile(
    output: OutputFolder,
    deliveries: Iterable[Delivery],
    columns: Sequence[str],
    layout: StoreLayout = StoreLayout(),
) -> DataFrame:
    """Add each delivery to an exact running profile and return its ``history``, one row per delivery and column.

    The state is a ``ValueStore`` of all values seen, compared as strings. Each delivery reads only the parts of the
    store that may contain its values, and inserts only the new ones.
    """
    count_cols = ["row_count", "null_count", "distinct_count", "new_values"]
    for name, df in get_pending_deliveries(output, deliveries):
        store = ValueStore(output, layout)
        new_values = measured(
            with_value_hash(unpivot_columns(df, columns, "string").distinct())
        )
        count_dfs = [null_ratio(df, columns)]
        if output.releases:
            new_values = measured(store.unseen(new_values))
            count_dfs.append(output.current("history").drop("new_values"))
        count_dfs.append(
            new_values.table.selectExpr(
                "column_name", "1L AS distinct_count", "1L AS new_values"
            )
        )
        totals_df = (
            union_all(count_dfs)
            .groupBy("column_name")
            .agg(*[F.sum(c).alias(c) for c in count_cols])
        )
        history_df = totals_df.fillna(0).select(
            lit(name).alias("delivery"), "column_name", *count_cols
        )
        with output.publish(name) as release:
            run_concurrently(
                output.spark,
                partial(store.add, release, new_values),
                partial(release.write, "history", history_df),
            )
    return (
        output.appended("history")
        if output.releases
        else create_local_df(output.spark, [], _HISTORY_SCHEMA)
    )
