"""Force the code paths for large or skewed data on small inputs and compare them with brute-force results."""

from __future__ import annotations

import math
import random
from itertools import combinations, zip_longest

import pytest
from pyspark.sql.functions import (
    ceil,
    collect_list,
    lit,
    sort_array,
    spark_partition_id,
)

from rowproof.operators import histograms, joins, quantiles
from rowproof.operators.clipping import sigma_clip_columns
from rowproof.operators.components import connected_components
from rowproof.operators.keys import (
    discover_keys,
    estimated_counts,
    encode_repeated_values,
    count_duplicates_per_set,
)
from rowproof.operators.sketches import approx_profile
from tests.support import (
    assert_same_rows,
    reference_sigma_clip,
    create_df,
    physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _generate_distributions() -> dict[str, list[float]]:
    rng = random.Random(1)
    return {
        "single": [4.0],
        "ties": [1.0] * 300 + [2.0] * 2 + [3.0] * 300,
        "signs": [rng.gauss(0, 1) for _ in range(501)] + [0.0, -0.0] * 40,
        "magnitudes": [
            rng.choice((-1, 1)) * 10.0 ** rng.uniform(-320, 300) for _ in range(500)
        ],
        "narrow": [1.7e9 + rng.random() for _ in range(502)],
        "adjacent": [1.0 + step * 2**-52 for step in range(403)],
    }


def _reference_quantile(values: list[float], fraction: float) -> float:
    position = fraction * (len(values) - 1)
    lower = sorted(values)[math.floor(position)]
    upper = sorted(values)[math.ceil(position)]
    return lower + position % 1 * (upper - lower)


@pytest.mark.parametrize("small_cell_rows", [0, quantiles.SMALL_CELL_ROWS])
def test_quantiles_are_exact_at_every_level(
    spark, monkeypatch, no_broadcasts, small_cell_rows
):
    monkeypatch.setattr(quantiles, "SMALL_CELL_ROWS", small_cell_rows)
    groups = _generate_distributions()
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan, math.inf]
    ]
    df = create_df(spark, "name string, value double", *rows, (None, 1.0))
    rank_values = quantiles.values_at_ranks(
        df, ["name"], lambda n: [lit(1), ceil(n / 3), n]
    )
    expected = {
        name: [sorted(v)[0], sorted(v)[math.ceil(len(v) / 3) - 1], max(v)]
        for name, v in groups.items()
    }
    assert dict(rank_values.select("name", "picked").collect()) == expected
    quartiles = quantiles.exact_quantiles(df, ["name"], q1=0.25, q3=0.75)
    assert set(collect_sorted_rows(quartiles)) == {
        (k, len(v), _reference_quantile(v, 0.25), _reference_quantile(v, 0.75))
        for k, v in groups.items()
    }


@pytest.mark.parametrize("parts", [2, histograms.PARTS_PER_CELL])
def test_column_quantiles_are_exact_at_any_refinement_depth(spark, monkeypatch, parts):
    monkeypatch.setattr(histograms, "PARTS_PER_CELL", parts)
    columns = _generate_distributions() | {"nothing": [math.nan]}
    df = create_df(
        spark,
        ", ".join(f"{name} double" for name in columns),
        *zip_longest(*columns.values()),
    )
    actual = histograms.column_quantiles(df, list(columns), (0, 0.25, 0.5, 1))
    assert actual.pop("nothing") == (None,) * 4
    for name, values in actual.items():
        assert values == tuple(
            _reference_quantile(columns[name], fraction)
            for fraction in (0, 0.25, 0.5, 1)
        )


def test_sigma_clipping_is_exact_when_bounds_fall_inside_cells(spark):
    rng = random.Random(2)
    columns = {
        "heavy": [rng.paretovariate(1.2) for _ in range(3000)],
        "narrow": [1e6 + rng.gauss(0, 1) ** 3 for _ in range(3000)],
        "ladder": [0.1] * 2960 + [3.0**step for step in range(40)],
    }
    df = create_df(
        spark, "heavy double, narrow double, ladder double", *zip(*columns.values())
    ).repartition(3)
    actual = {
        name: stats for name, *stats in sigma_clip_columns(df, list(columns)).collect()
    }
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            list(reference_sigma_clip(values)), rel=1e-8
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    df = spark.range(6000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 7, nullif(id % 900, id % 2)) AS key"
    )
    lookup_df = spark.range(0, 900, 7).selectExpr("id AS key", "-id AS payload")
    assert collect_sorted_rows(
        joins.lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_spreads_hot_key_across_partitions(spark, no_broadcasts, hot_key):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id + 10) AS key"
    )
    joined = joins.salted_join(df, spark.range(40_000).toDF("key"), ["key"])
    partition_counts = (
        joined.where(f"key <=> {hot_key}").groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_counts.collect()) < 10_000


def test_only_hot_keys_are_salted(spark):
    df = spark.range(200_000, numPartitions=4).selectExpr(
        "id % 50 AS even", "IF(id % 3 = 0, 7, id) AS skewed"
    )
    assert joins.find_hot_keys(df, ["even"]) == []
    assert joins.find_hot_keys(df, ["skewed"]) == [
        spark.sql("SELECT xxhash64(7L)").first()[0]
    ]
    assert "_salt" not in physical_plan(
        joins.salted_join(df, spark.range(50).toDF("even"), ["even"])
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, joins.MAX_BROADCAST_BYTES])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1200), 200)
    components = [list(range(200)), shuffled, list(range(5000, 5400)), [-2, -1]]
    edges = [edge for chain in components[:2] for edge in zip(chain, chain[1:])]
    edges += [(5399, leaf) for leaf in components[2]] + [(-1, -2), (-2, -1)]
    actual = connected_components(create_df(spark, "a bigint, b bigint", *edges))
    members = actual.groupBy("root").agg(sort_array(collect_list("node")))
    assert sorted(nodes for _, nodes in members.collect()) == sorted(
        map(sorted, components)
    )


@pytest.mark.parametrize(
    "estimate",
    [
        estimated_counts,
        lambda df, sets: dict.fromkeys(sets, 0),
        lambda df, sets: dict.fromkeys(sets, 10**9),
    ],
    ids=["sketched", "far_too_low", "far_too_high"],
)
def test_discovered_keys_do_not_depend_on_cardinality_estimates(spark, estimate):
    rng, names = random.Random(4), "abcde"
    rows = [
        tuple(rng.choice([None, *range(size)]) for size in (3, 12, 30, 200, 900))
        for _ in range(300)
    ]
    duplicate_counts = {
        key: len(rows) - len({tuple(row[i] for i in key) for row in rows})
        for size in range(1, 6)
        for key in combinations(range(5), size)
    }
    valid_keys = [
        key for key, count in duplicate_counts.items() if count / len(rows) <= 0.05
    ]
    minimal_keys = [
        key
        for key in valid_keys
        if not any(set(other) < set(key) for other in valid_keys)
    ]
    actual = discover_keys(
        create_df(spark, ", ".join(f"{name} int" for name in names), *rows),
        names,
        estimate=estimate,
    )
    expected = [
        (",".join(names[i] for i in key), duplicate_counts[key]) for key in minimal_keys
    ]
    assert_same_rows(
        collect_sorted_rows(actual, "target_columns", "failure_count"), expected
    )


def test_duplicate_counts_use_only_encoded_repeated_values(spark):
    df = create_df(
        spark,
        "a string, b string",
        ("x", None),
        ("x", None),
        ("x", "lone"),
        ("alone", "single"),
    )
    encoded_df = encode_repeated_values(df)
    assert (
        encoded_df.dtypes == [("code0", "bigint"), ("code1", "bigint")]
        and encoded_df.count() == 3
    )
    assert collect_sorted_rows(
        count_duplicates_per_set(encoded_df, [frozenset([0]), frozenset([0, 1])])
    ) == [(0, 2), (1, 1)]


def test_estimates_do_not_depend_on_partitioning(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) AS many", "string(id % 900) AS few"
    )
    first, second = (
        collect_sorted_rows(approx_profile(df.repartition(num_partitions)))
        for num_partitions in (1, 7)
    )
    assert first == second
    assert [row[3] for row in first] == pytest.approx([900, 200_000], rel=0.02)
