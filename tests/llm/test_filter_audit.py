"""Test galloping merges against set operations, and the audit against all filter permutations."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.llm import queries, queries_sql
from gridcast.llm.filter_audit import audit_filters
from gridcast.llm.id_lists import difference, union
from tests.helpers import assert_same_rows, append_table_file, run_sql, values
from tests.llm.corpus import documents, generate_text

ID_SETS = st.sets(st.integers(-40, 40))


class CountingList(list):
    looks = 0

    def __getitem__(self, index):
        self.looks += 1
        return super().__getitem__(index)


@settings(deadline=None, database=None)
@given(st.lists(ID_SETS, max_size=5), ID_SETS)
def test_merges_match_set_operations(id_sets, ids):
    merged = union([sorted(id_set) for id_set in id_sets])
    assert merged == sorted(set().union(*id_sets))
    assert difference(sorted(ids), merged) == sorted(ids.difference(merged))


def test_galloping_merge_limits_lookups_in_long_list():
    long_list = CountingList(range(0, 200_000, 2))
    short_list = [7, 100_000, 150_001]
    assert len(union([long_list, short_list])) == 100_002
    assert len(difference(long_list, short_list)) == 99_999 and difference(
        short_list, long_list
    ) == [7, 150_001]
    assert long_list.looks < 400


def test_filter_interactions_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.FILTER_INTERACTIONS)
    assert_same_rows(queries.filter_interactions(spark, sample_dir), expected)


def test_edge_cases_across_id_ranges_match_reference_sql(spark, tmp_path):
    vocab = [f"w{i}" for i in range(200)]
    boundary_cases = [vocab, vocab[:199], vocab[:100] * 2, vocab[:100] * 2 + ["w0"]]
    texts = [
        None,
        "",
        " \t",
        *map("\v".join, boundary_cases),
        "ABC" + "é" * 97,
        "ABC" + "é" * 96,
    ]
    texts += [f"{generate_text(60_000, 1)} |", *[generate_text(250, 2)] * 20, *texts]
    ids = [(-7) ** (i % 5) * (i + 1) * 10**13 + i for i in range(len(texts))]
    columns = {
        "doc_id": ids,
        "text": texts,
        "lang": [["en", "en", None, ""][n % 4] for n in ids],
    }
    colliding_columns = dict.fromkeys(
        ["part", "failed", "digest", "toxic", "first"], ["mine"] * len(ids)
    )
    append_table_file(tmp_path, "documents", pa.table(columns | colliding_columns))
    label_columns = {"quality": [1, 0, None] * 10, "toxic": [None, 1] * 15}
    append_table_file(
        tmp_path, "labels", pa.table({"doc_id": [*ids[:29], 5], **label_columns})
    )

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    expected = run_sql(tmp_path, queries_sql.FILTER_INTERACTIONS)
    assert len(expected) == 2 * 600
    assert_same_rows(queries.filter_interactions(session, tmp_path), expected)


def test_custom_filters_with_duplicate_and_null_ids(spark):
    docs_df = documents(
        spark, [(1, "ab"), (1, "ab"), (2, "ab"), (3, "b"), (4, None), (None, "a")]
    )
    label_rows = [(2, 1, 0), (2, 0, 0), (None, 1, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    audit_df = audit_filters(
        docs_df, labels_df, {"x": F.col("text").contains("a")}, "c", part="key"
    )
    metric_cols = "kept removed redundant unique_fails good_lost shapley"
    assert values(audit_df, f"part filter_order step {metric_cols}") == [
        ("mine", "cx", 1, 3, 1, 0, 0, 1, 1),
        ("mine", "cx", 2, 2, 1, 1, 1, 0, 3),
        ("mine", "xc", 1, 2, 2, 0, 1, 1, 3),
        ("mine", "xc", 2, 2, 0, 1, 0, 0, 1),
    ]


@pytest.mark.parametrize(
    ("letters", "copies"), [([], None), (["a"], "a"), (["ab"], None)]
)
def test_filters_require_unique_single_letter_keys(spark, letters, copies):
    docs_df = documents(spark, [])
    with pytest.raises(ValueError, match="letter"):
        audit_filters(docs_df, docs_df, dict.fromkeys(letters, F.lit(True)), copies)
