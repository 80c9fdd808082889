"""Tests for the task and driver overhead of each pass over the training blocks."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from gridcast.ml import fitting, trees
from gridcast.ml.blocks import Blocks, training_blocks
from gridcast.ml.boosting import Boosting, quantize


@pytest.fixture
def received(monkeypatch):
    """Record the pickled size in bytes of each RDD.collect() result returned to the driver."""
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(self):
        result = original_collect(self)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


@pytest.mark.parametrize(("cells", "sums_sent"), [(2_000, 4), (40_000, 0.5)])
def test_partial_sums_are_packed_and_large_sums_reduced_before_collect(
    spark, received, cells, sums_sent
):
    rng = np.random.default_rng(0)
    shape = 8, cells
    partial_sums = np.stack(
        [quantize(rng.normal(size=shape)), rng.poisson(9, shape)], axis=1
    )
    source_blocks = Blocks(
        spark.sparkContext.parallelize(list(partial_sums), len(partial_sums))
    )
    mapped_blocks = source_blocks.changed(lambda block: block)
    for blocks in (source_blocks, mapped_blocks):
        np.testing.assert_array_equal(blocks.total(list), partial_sums.sum(axis=0))
        blocks.release()
    assert received[-1] < sums_sent * partial_sums[0].nbytes


def test_gbt_bytes_collected_per_pass_do_not_scale_with_row_count(spark, received):
    columns = {name: F.rand(seed) for seed, name in enumerate("abcy")}

    def measure_bytes_per_pass(num_rows):
        received.clear()
        train_df = spark.range(num_rows).withColumns(columns)
        fitting.fit_gbt(train_df, list("abc"), "y", Boosting(rounds=4), ["id"])
        _value_counts_size, *pass_sizes = received
        return sum(pass_sizes) / len(pass_sizes)

    assert measure_bytes_per_pass(150_000) < 1.5 * measure_bytes_per_pass(15_000)


@pytest.mark.parametrize("levels", range(7))
def test_binned_routing_matches_float_routing(levels):
    rng = np.random.default_rng(levels)
    bins = rng.integers(256, size=(5, 300), dtype=np.uint8)
    split_features, thresholds = (
        rng.integers(limit, size=(3, 63)) for limit in (5, 256)
    )
    expected = trees.route_rows(bins.astype(float), split_features, thresholds, levels)
    np.testing.assert_array_equal(
        trees._route_bytes(bins, split_features, thresholds, levels), expected
    )


def test_long_fit_switches_to_collecting_one_sum_per_pass(spark, received, monkeypatch):
    partial_sums = np.random.default_rng(0).normal(size=(6, 1, 1_000))
    monkeypatch.setattr(
        "gridcast.ml.blocks._FIT_BYTES", 2 * partial_sums.nbytes, raising=False
    )
    source_blocks = Blocks(
        spark.sparkContext.parallelize(list(partial_sums), len(partial_sums))
    )
    mapped_blocks = source_blocks.changed(lambda block: block)
    for blocks in [source_blocks] * 4 + [mapped_blocks]:
        np.testing.assert_array_equal(blocks.total(list), sum(partial_sums))
    source_blocks.release()
    mapped_blocks.release()
    assert received[1] > 5 * partial_sums[0].nbytes
    assert received[-1] < 1.2 * partial_sums[0].nbytes


def test_training_blocks_are_checkpointed_to_truncate_lineage(spark):
    train_df = spark.range(100).withColumns({"a": F.rand(0), "y": F.rand(1)})
    with training_blocks(train_df, ["a"], ["y"], ["id"]) as blocks:
        assert blocks.total(lambda block: [len(block.labels)]) == [100]
        lineage = blocks._blocks.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert "Shuffled" not in lineage


def test_many_partial_sums_of_unknown_size_are_reduced_before_collect(spark, received):
    partial_sums = np.random.default_rng(0).normal(size=(6, 1, 40_000))
    blocks = Blocks(
        spark.sparkContext.parallelize(list(partial_sums), len(partial_sums))
    )
    np.testing.assert_array_equal(blocks.total(list), sum(partial_sums))
    blocks.release()
    assert received[0] < 1.2 * partial_sums[0].nbytes


def test_minibatch_bytes_collected_do_not_scale_with_row_count(spark, received):
    columns = {name: F.rand(seed) for seed, name in enumerate("abcy")}
    fit_kwargs = {
        "label": "y",
        "settings": replace(fitting.MINIBATCH_MLP_UPDATE_PARAMS, epochs=1),
        "key": ["id"],
    }

    def measure_collected_bytes(num_rows):
        received.clear()
        train_df = spark.range(num_rows).withColumns(columns)
        fitting.update_mlp(
            fitting.fit_mlp(train_df, list("abc"), **fit_kwargs), train_df, **fit_kwargs
        )
        return sum(received)

    assert measure_collected_bytes(150_000) < 1.2 * measure_collected_bytes(15_000)
