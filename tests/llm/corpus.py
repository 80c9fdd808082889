"""Synthetic documents for testing the corpus operators."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "id key size row new start count block rank score share position _slice".split()
)


def words(count: int, seed: int, vocabulary: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def apply_random_edits(tokens: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of the tokens with random substitutions, deletions or insertions applied."""
    rng, result = random.Random(seed), list(tokens)
    for i in range(num_edits):
        pos = rng.randrange(len(result))
        new_token = f"e{seed}x{i}"
        result[pos : pos + 1] = rng.choice([[new_token], [], [new_token, result[pos]]])
    return result


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("mine")))


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_colliding_columns(spark.createDataFrame(table).repartition(partitions))


def label_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
