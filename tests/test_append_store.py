"""Tests for appends, compaction and crash recovery in the live timing tracker's store."""

from pathlib import Path

import pytest

from gridcast.sources import append_store
from gridcast.sources.append_store import AppendStore
from gridcast.sources.manifest import listed_files
from gridcast.streaming import feed, feed_sql
from gridcast.streaming.timing_store import compact_timing_store, open_timing_store
from tests.helpers import assert_same_rows, append_table_file, run_sql, sample, values
from tests.test_streaming import ONE_FILE_PER_BATCH


def make_store(spark, store_dir):
    return AppendStore(
        spark, str(store_dir), "name string, id bigint, noise string", ["name"], ["id"]
    )


def make_rows(spark, start, end, name_expr="string(id % 3)"):
    ids_df = spark.range(start, end, 1, 1)
    return ids_df.selectExpr(f"{name_expr} AS name", "id", "md5(string(id)) AS noise")


def list_parquet_files(directory):
    return sorted(Path(directory).rglob("*.parquet"))


def test_batch_appends_are_idempotent_and_file_count_stays_bounded(spark, tmp_path):
    store = make_store(spark, tmp_path)
    max_file_count = 0
    assert store.read().isEmpty() and not store.compact()
    for batch_id in range(10):
        for _ in range(2):
            store.append_batch(
                make_rows(spark, 10 * batch_id, 10 * batch_id + 10),
                batch_id,
                compact_every=3,
            )
        max_file_count = max(max_file_count, len(list_parquet_files(tmp_path)))
    assert_same_rows(store.read(), make_rows(spark, 0, 100))
    assert max_file_count <= 2 * 3 and len(listed_files(store.manifest())) == 1
    assert store.leftovers() == []


def test_compaction_splits_only_oversized_tables(spark, tmp_path):
    store = make_store(spark, tmp_path)
    target_file_bytes = 100_000
    input_df = make_rows(spark, 0, 24_000, "IF(id % 3 = 0, 'hot', string(id % 40))")
    for batch_id in range(8):
        store.append(input_df.filter(f"id div 3000 = {batch_id}"))
    assert store.compact(target_file_bytes)

    file_counts = dict(values(store.manifest().groupBy("name").count(), "name count"))
    assert 2 < file_counts.pop("hot") < 8 and set(file_counts.values()) == {1}
    assert values(store.manifest(), "file_bytes")[-1][0] < 1.5 * target_file_bytes
    assert len(store.read(name="7").inputFiles()) == 1
    assert_same_rows(store.read(), input_df)
    compacted_files = list_parquet_files(tmp_path)
    assert (
        not store.compact(target_file_bytes)
        and list_parquet_files(tmp_path) == compacted_files
    )
    assert store.leftovers() == []


def test_compaction_limits_rows_per_shared_file_for_compressible_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(append_store, "SHARED_FILE_ROWS", 1000)
    store = make_store(spark, tmp_path)
    input_df = make_rows(spark, 0, 6000, "IF(id % 3 = 0, 'hot', string(id % 40))")
    for batch_id in range(3):
        store.append(input_df.filter(f"id div 2000 = {batch_id}"))
    assert store.compact()

    assert store.manifest().count() == 41
    rows_per_shared_file = values(
        store.manifest().filter("name != 'hot'").groupBy("file").sum(), "sum(rows)"
    )
    assert len(rows_per_shared_file) >= 4 and max(rows_per_shared_file) <= (1100,)
    assert_same_rows(store.read(), input_df)
    assert not store.compact()


@pytest.mark.parametrize("is_complete", [False, True])
def test_interrupted_compaction_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, is_complete
):
    store = make_store(spark, tmp_path)
    original_write = append_store.write_committed
    for batch_id in range(2):
        store.append_batch(
            make_rows(spark, 10 * batch_id, 10 * batch_id + 10), batch_id
        )

    def interrupt_manifest_write(manifest_df, path):
        original_write(manifest_df, path)
        if not is_complete:
            Path(path, "_SUCCESS").unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(append_store, "write_committed", interrupt_manifest_write)
        store.compact()

    files_before_restart = list_parquet_files(tmp_path)
    restarted_store = make_store(spark, tmp_path)
    assert_same_rows(restarted_store.read(), make_rows(spark, 0, 20))
    assert restarted_store.compact() != is_complete
    assert len(restarted_store.read().inputFiles()) == 1
    for batch_id in (1, 2):
        restarted_store.append_batch(
            make_rows(spark, 10 * batch_id, 10 * batch_id + 10), batch_id
        )
    assert_same_rows(restarted_store.read(), make_rows(spark, 0, 30))
    assert set(files_before_restart) < set(list_parquet_files(tmp_path))
    assert len(restarted_store.leftovers()) == (2 if is_complete else 3)


def test_tracker_resumes_after_compaction(spark, tiny_dir, tmp_path):
    polls = sample(tiny_dir, "timing_polls")
    data_dir = tmp_path / "data"
    for chunk in (polls[::3], polls[1::3]):
        append_table_file(data_dir, "timing_polls", chunk)
    timing_df = feed.track_live_timing(
        spark, data_dir, schedule=ONE_FILE_PER_BATCH, output=tmp_path
    )
    total_records = timing_df.count()

    report = compact_timing_store(spark, tmp_path).toPandas()
    assert report.records.sum() == total_records
    assert report.files_before.max() == 2 and set(report.files_after) == {1}
    series_id, target, record_count = report[["series_id", "target", "records"]].values[
        0
    ]
    assert (
        open_timing_store(spark, tmp_path)
        .read(series_id=series_id, target=target)
        .count()
        == record_count
    )

    append_table_file(data_dir, "timing_polls", polls)
    timing_df = feed.track_live_timing(spark, data_dir, output=tmp_path)
    assert_same_rows(timing_df, run_sql(tiny_dir, feed_sql.TRACK_LIVE_TIMING))
