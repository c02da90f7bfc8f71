"""Test data builders and pure-Python reference implementations for the corpus operator tests."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vitalstrata.operators.frames import literal_table

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row word bits hashed digest group document node component score label length piece ids offset shard key "
    "words start count address rule verdict turn a.b `c"
).split()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        literal_table(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        )
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, nulls last."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def generate_prose(seed: int, num_words: int) -> str:
    """Generate synthetic sentences from random pseudowords."""
    rng = random.Random(seed)
    syllables = "ta ken or mi lus an the ro ve sha é pol".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        token + "." * (i % 9 == 8) for i, token in enumerate(tokens)
    ).capitalize()


def generate_corrupted_text(seed: int, num_words: int) -> str:
    """Generate deliberately corrupted text by uppercasing synthetic prose and inserting symbols."""
    return generate_prose(seed, num_words).upper().replace(" ", "$$$ ")


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python(df: DataFrame) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
