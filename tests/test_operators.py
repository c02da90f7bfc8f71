"""Test generic operators against brute-force implementations on random data with key skew."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.brute_force import pairwise_auc
from tests.support import assert_same_rows, get_physical_plan, rows
from vitalstrata.concurrency import run_concurrently
from vitalstrata.operators.asof import join_latest_reading
from vitalstrata.operators.auc import roc_auc
from vitalstrata.operators.frames import literal_table, row_counts
from vitalstrata.operators.lookup import join_lookup
from vitalstrata.operators.numbering import number_rows

KEYS = ["hot"] * 6 + ["a", "b", "c", "d", None]


def test_row_numbers_are_dense_and_independent_of_partitioning(spark):
    keys_df = spark.range(50_000).select(col("id").cast("string").alias("key"))
    numbered_rows = rows(number_rows(keys_df, "key", "n", after=7))
    assert sorted(row_number for row_number, _ in numbered_rows) == list(
        range(8, 50_008)
    )
    assert (
        rows(number_rows(keys_df.repartition(7), "key", "n", after=7)) == numbered_rows
    )
    assert number_rows(keys_df.limit(0), "key", "n").count() == 0


def test_clustered_row_numbers_are_contiguous_except_for_hot_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "512")
    events_df = session.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 4000) AS person"
    )
    numbered_df = number_rows(events_df, "id", "n", cluster_by="person")
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 60_001))
    gaps_df = numbered_df.groupBy("person").agg(
        (F.max("n") - F.min("n") + 1 - count("*")).alias("gaps")
    )
    assert rows(gaps_df.filter("gaps > 0"), "person") == [(-1,)]


def test_asof_join_matches_brute_force(spark):
    rng, days = random.Random(1), [None, *range(25)]
    events = [(event_id, rng.choice(KEYS), rng.choice(days)) for event_id in range(400)]
    daily_values = {
        (rng.choice(KEYS), rng.choice(days)): rng.choice([None, 1.0, 2.0, 3.0])
        for _ in range(60)
    }
    readings = [(*key_and_day, value) for key_and_day, value in daily_values.items()]

    def get_latest_reading(event_key, event_day):
        valid = [reading for reading in readings if None not in (*reading, event_day)]
        return max(
            (
                (day, value)
                for key, day, value in valid
                if key == event_key and day <= event_day
            ),
            default=(None, None),
        )

    joined_df = join_latest_reading(
        literal_table(spark, events, "id int, key string, day int"),
        literal_table(spark, readings, "key string, taken int, value double"),
        "key",
        "day",
        "taken",
        "value",
    )
    assert_same_rows(
        joined_df.collect(),
        [(*event, *get_latest_reading(*event[1:])) for event in events],
    )


def test_auc_matches_pairwise_reference_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "13")
    rng = random.Random(2)
    scores = [
        rng.choice([0.0, -0.0, round(rng.gauss(0, 2), 1), rng.random()])
        for _ in range(900)
    ]
    records = [
        (rng.choice(KEYS[:-1]), score + rng.gauss(0, 2) > 1, score) for score in scores
    ] + [("one", True, 1.0)]

    expected = []
    for key in {row[0] for row in records}:
        _, labels, group_scores = zip(
            *(row for row in records if row[0] == key), strict=True
        )
        expected.append(
            (
                key,
                sum(labels),
                len(labels) - sum(labels),
                pairwise_auc(labels, group_scores),
            )
        )
    df = literal_table(session, records, "key string, actual boolean, score double")
    assert_same_rows(roc_auc(df, ["key"]).collect(), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_lookup_join_result_is_independent_of_broadcast_threshold(
    spark, broadcast_bytes
):
    rng = random.Random(3)
    lookup = {"hot": 1, "a": 2, "c": 3, "unused": 4}
    facts = [(rng.choice([*KEYS, None]), row_id) for row_id in range(300)]
    joined_df = join_lookup(
        literal_table(spark, facts, "key string, id int"),
        literal_table(spark, lookup.items(), "key string, found int"),
        "key",
        broadcast_bytes,
        hot_keys=2,
    )
    assert_same_rows(
        joined_df.collect(), [(key, row_id, lookup.get(key)) for key, row_id in facts]
    )
    assert ("Union" in get_physical_plan(joined_df)) == (broadcast_bytes == 0)


def test_row_counts_list_empty_dataframes_last(spark):
    dfs = {
        "none": spark.range(0),
        "b": spark.range(2),
        "a": spark.range(2),
        "most": spark.range(5),
    }
    assert list(map(tuple, row_counts(dfs, "t", "n").collect())) == [
        ("most", 5),
        ("a", 2),
        ("b", 2),
        ("none", 0),
    ]


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_assert_same_rows_detects_mismatches():
    for other in (
        [("a", 1.0)],
        [("a", 1.0), ("a", 1.001)],
        [("a", 1.0), ("a", None)],
        [("a", 1.0), ("b", 1.0)],
    ):
        with pytest.raises(AssertionError):
            assert_same_rows([("a", 1.0), ("a", 1.0)], other)
