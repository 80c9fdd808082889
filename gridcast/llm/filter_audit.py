"""Audit what each document filter removes under every filter order, using sorted posting lists.

The documents remaining after a step depend only on the *set* of filters applied. For each part and
id range, the ids failing each filter form a sorted list. The lists of each filter subset are
merged, and their union is subtracted from three populations: all, good and toxic ids. Tasks emit
only counts. The metrics for every order are then derived from the aggregated counts by
subtraction, without rescanning the documents.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridcast.llm.arrays import to_record_batch, find_runs
from gridcast.llm.expressions import let, null_to_empty
from gridcast.llm.grouping import deduplicate_by_key, with_group_aggregates
from gridcast.llm.id_lists import difference, union
from gridcast.llm.workspace import materialize, scratch_tables

# Output size grows factorially: six filters already have 720 permutations.
MAX_FILTERS = 6
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Populations tracked by the audit: all documents, those labelled good and those labelled toxic.
_POPULATIONS = ("docs", "good", "toxic")
_PASS_COUNT_SCHEMA = pa.schema(
    {
        "part": pa.string(),
        "applied": pa.int32(),
        **dict.fromkeys(_POPULATIONS, pa.int64()),
    }
)


def quality_filters(text: Column) -> dict[str, Column]:
    """Return the failure condition of each quality filter, treating null text as empty.

    A: too short, B: repetitive, C: excessive uppercase, D: contains markup characters.
    """
    text = null_to_empty(text)
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return {
        "A": F.size(words) < 200,
        "B": let(
            words, lambda tokens: 2 * F.size(F.array_distinct(tokens)) < F.size(tokens)
        ),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 3 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def _evaluate_filters(
    docs: DataFrame, filters: Sequence[Column], part: str
) -> DataFrame:
    """Return each document's part, text digest and failed-filter bitmask, dropping the text."""
    bits = [
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(filters)
    ]
    return docs.where(docs["doc_id"].isNotNull()).select(
        docs["doc_id"].cast("long").alias("doc_id"),
        null_to_empty(docs[part].cast("string")).alias("part"),
        F.unhex(F.sha2(null_to_empty(docs["text"]), 256)).alias("digest"),
        sum(bits, F.lit(0)).alias("failed"),
    )


def _flag_duplicates(results: DataFrame, bit: int) -> DataFrame:
    with_min_id = with_group_aggregates(
        results, ["digest"], "doc_id", first=(F.min, "doc_id")
    )
    duplicate_flag = F.when(F.col("first") < F.col("doc_id"), 1 << bit).otherwise(0)
    return with_min_id.withColumn("failed", F.col("failed") + duplicate_flag)


def _with_labels(results: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality").cast("int") == 1).alias("good"),
        F.bool_or(F.col("toxic").cast("int") == 1).alias("toxic"),
    )
    doc_results = results.select("doc_id", "part", "failed")
    return doc_results.join(doc_labels, "doc_id", "left").fillna(
        False, ["good", "toxic"]
    )


def _count_passing_docs(results: DataFrame, num_filters: int) -> DataFrame:
    """Count each population's passing documents per part and ``applied`` filter bitmask."""

    def count_range(rows: pa.RecordBatch) -> Iterator[tuple]:
        ids = rows["doc_id"]
        failed = rows["failed"].to_numpy()
        failing = [
            ids.filter(failed >> bit & 1 == 1).to_pylist() for bit in range(num_filters)
        ]
        labelled = [ids.filter(rows[name]).to_pylist() for name in ("good", "toxic")]
        populations = [ids.to_pylist(), *labelled]
        for applied in range(1 << num_filters):
            removed = union(
                [id_list for bit, id_list in enumerate(failing) if applied >> bit & 1]
            )
            counts = [
                len(difference(population, removed)) for population in populations
            ]
            yield rows["part"][0].as_py(), applied, *counts

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part_runs = find_runs(batch["part"].dictionary_encode().indices.to_numpy())
            for start, length in zip(*part_runs):
                yield to_record_batch(
                    count_range(batch.slice(start, length)), _PASS_COUNT_SCHEMA
                )

    # After sorting, each Arrow batch covers an id range, regardless of part size or id sparsity.
    return (
        results.repartitionByRange("part", "doc_id")
        .sortWithinPartitions("part", "doc_id")
        .mapInArrow(count_partition, from_arrow_schema(_PASS_COUNT_SCHEMA))
        .groupBy("part", "applied")
        .agg(*[F.sum(name).alias(name) for name in _POPULATIONS])
    )


def _compute_step_metrics(pass_counts: DataFrame, letters: str) -> DataFrame:
    """Derive per-step metrics for every filter order from each filter subset's pass counts."""

    def to_bitmask(subset: Column) -> Column:
        bits = [
            F.when(subset.contains(ch), 1 << i).otherwise(0)
            for i, ch in enumerate(letters)
        ]
        return sum(bits, F.lit(0))

    order = F.col("filter_order")
    step = F.col("step")
    counts = F.col("left")
    letter = order.substr(step, F.lit(1))
    step_mask = to_bitmask(letter)
    full_mask = (1 << len(letters)) - 1
    before = counts[to_bitmask(F.left(order, step - 1))]
    after = counts[to_bitmask(F.left(order, step))]
    removed = before["docs"] - after["docs"]
    subset_counts = F.sort_array(
        F.collect_list(F.struct("applied", *_POPULATIONS))
    ).alias("left")
    orders = F.split(F.lit(" ".join(map("".join, permutations(letters)))), " ")
    return (
        pass_counts.groupBy("part")
        .agg(subset_counts)
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
        .select(
            "part",
            order,
            step,
            after["docs"].alias("kept"),
            removed.alias("removed"),
            (counts[0]["docs"] - counts[step_mask]["docs"] - removed).alias(
                "redundant"
            ),
            (counts[full_mask - step_mask]["docs"] - counts[full_mask]["docs"]).alias(
                "unique_fails"
            ),
            (before["good"] - after["good"]).alias("good_lost"),
            (before["toxic"] - after["toxic"]).alias("toxic_lost"),
        )
        .withColumn(
            "shapley", F.sum("removed").over(Window.partitionBy("part", letter))
        )
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    copies: str | None = None,
    part: str = "lang",
) -> DataFrame:
    """Return one row per ``part`` value, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps a single-letter name to its failure condition. ``copies`` is the letter of an
    optional exact-duplicate filter, which fails a document if any lower id has the same text.

    Output metrics:

    - ``kept``: documents remaining after the step.
    - ``removed``: documents removed by the step.
    - ``redundant``: documents that fail the step's filter but were already removed.
    - ``unique_fails``: documents that fail only this filter.
    - ``good_lost``: removed documents with a ``quality`` of 1 in ``labels``.
    - ``toxic_lost``: removed documents marked ``toxic`` in ``labels``.
    - ``shapley``: the filter's removals summed over all orders.

    A null text or part is treated as empty, a null condition as a pass, and a missing or null
    label as 0. Texts are read once and never truncated or shuffled. Rows with a null id are
    dropped, and duplicate ids keep only the row with the greatest text digest. An id has a label
    if any of its rows in ``labels`` does. Other columns are ignored, and empty input returns no
    rows.
    """
    letters = [*filters, *([copies] if copies else [])]
    if not all(len(letter) == 1 and letter.isalpha() for letter in letters):
        raise ValueError("Each filter is named by one letter.")
    if not 0 < len(letters) == len(set(letters)) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes from 1 to {MAX_FILTERS} filters with different letters."
        )
    with scratch_tables(docs.sparkSession) as store:
        results = store(_evaluate_filters(docs, list(filters.values()), part))
        results = deduplicate_by_key(results, by=["digest", "part", "failed"])
        if copies:
            results = _flag_duplicates(results, len(filters))
        pass_counts = _count_passing_docs(
            store(_with_labels(results, labels)), len(letters)
        )
        return _compute_step_metrics(
            materialize(pass_counts, "filter-survivors"), "".join(letters)
        )
