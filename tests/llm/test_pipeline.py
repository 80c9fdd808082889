"""Test the pipeline on a synthetic corpus with known cases, and every query on empty tables."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from gridcast.llm import queries
from gridcast.llm.workspace import materialize
from tests.helpers import append_table_file, sample, values
from tests.llm.corpus import COLLIDING_COLUMNS, generate_text

# Fake card number for testing.
CARD = "4111 1111 1111 1111"


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        append_table_file(data_dir, name, sample(tiny_dir, name)[:0])
    return data_dir


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    toxic_ids = set(range(0, 200, 5))
    texts = {n: generate_text(80, n) + " blorp" * (n in toxic_ids) for n in range(200)}
    texts |= {
        200: texts[1] + " more",
        201: generate_text(80, 5),
        202: f"{generate_text(50, 202)} {generate_text(30, 999)}",
    }
    texts |= {
        203: f"pay {CARD} now",
        204: None,
        205: "",
        206: generate_text(50_000, 206),
        None: "no id",
    }
    rows = [*texts.items(), (2, texts[2])]
    columns = {
        "doc_id": [doc_id for doc_id, _ in rows],
        "text": [text for _, text in rows],
        "source": [["hot", "hot", "other", None][n % 4] for n in range(len(rows))],
        "n_chars": [None if text is None else len(text) for _, text in rows],
        **dict.fromkeys(COLLIDING_COLUMNS, ["mine"] * len(rows)),
    }
    append_table_file(tmp_path, "documents", pa.table(columns))
    append_table_file(
        tmp_path,
        "labels",
        pa.table(
            {"doc_id": range(150), "toxic": [int(n in toxic_ids) for n in range(150)]}
        ),
    )
    append_table_file(
        tmp_path,
        "benchmark",
        pa.table({"item_id": [1], "text": [generate_text(30, 999)]}),
    )

    docs_df, dropped_by_stage = (
        queries.read_corpus_table(spark, tmp_path, "documents"),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, str(tmp_path)), name
        )
        assert docs_df.dtypes == input_df.dtypes
        dropped_counts = Counter(values(input_df, "doc_id")) - Counter(
            values(docs_df, "doc_id")
        )
        dropped_by_stage.append({doc_id for (doc_id,) in dropped_counts})
    assert dropped_by_stage == [toxic_ids, {2, 200}, {202}, set()]
    assert [
        doc_id
        for doc_id, text in values(docs_df, "doc_id text")
        if text != texts[doc_id]
    ] == [203]

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert [row.position for row in mixed_rows] == list(range(docs_df.count()))
    for (_, weight), count in Counter(
        (row.source, row.target_weight) for row in mixed_rows
    ).items():
        assert abs(count - weight * len(mixed_rows)) < 4


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.secret_report,
        queries.repeated_passages,
        queries.embedding_duplicates,
        queries.near_duplicates,
        queries.archive_pages,
        queries.pseudonymous_documents,
        queries.source_mix,
        queries.benchmark_leaks,
        queries.token_counts,
        queries.document_fingerprints,
        queries.filter_interactions,
        queries.source_divergence,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, str(empty_dir)).collect() == []
