"""Convert fitted trees to an MLlib model that scores in the JVM and loads in any Spark application.

MLlib has no constructor for externally trained trees, so conversion uses its persistence format.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.ml.trees import Trees
from gridcast.session import scratch_folder, run_concurrently


def _build_nodes_df(spark: SparkSession, trees: Trees) -> DataFrame:
    """Build one row per node with level-order IDs. The first tree's leaves include the base score."""
    leaves = trees.leaf + np.eye(trees.size, 1) * trees.base
    num_splits = trees.threshold.shape[1]
    columns = {
        **dict(
            zip(["tree", "id"], np.indices((trees.size, 2 * num_splits + 1), np.int32))
        ),
        "feature": np.pad(
            trees.split_feature.astype(np.int32), ((0, 0), (0, num_splits + 1))
        ),
        "number": np.hstack([trees.threshold, leaves]),
    }
    flat_df = spark.createDataFrame(
        pa.table({name: arr.ravel() for name, arr in columns.items()})
    )
    node_expr = f"""named_struct(
        'id', id,
        'prediction', IF(id < {num_splits}, 0D, number),
        'impurity', 0D,
        'impurityStats', array(0D, 0D, 0D),
        'rawCount', 0L,
        'gain', 0D,
        'leftChild', IF(id < {num_splits}, 2 * id + 1, -1),
        'rightChild', IF(id < {num_splits}, 2 * id + 2, -1),
        'split', named_struct(
            'featureIndex', feature,
            'leftCategoriesOrThreshold', array(number),
            'numCategories', -1))"""
    return flat_df.coalesce(1).select(
        F.col("tree").alias("treeID"), F.expr(node_expr).alias("nodeData")
    )


def _metadata(spark: SparkSession, model_class: str, **extra_metadata: object) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.regression.{model_class}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": "gridcast_trees",
            "paramMap": {},
            "defaultParamMap": {},
            **extra_metadata,
        }
    )


def export_trees(spark: SparkSession, trees: Trees, path: str) -> None:
    """Write the trees to a new directory readable by ``GBTRegressionModel.load``."""
    sizes = {"numFeatures": len(trees.features), "numTrees": trees.size}
    metadata = _metadata(
        spark, "GBTRegressionModel", paramMap={"impurity": "variance"}, **sizes
    )
    metadata_df = spark.range(0, 1, 1, 1).select(F.lit(metadata))
    trees_metadata_df = spark.range(0, trees.size, 1, 1).select(
        F.col("id").cast("int").alias("treeID"),
        F.lit(_metadata(spark, "DecisionTreeRegressionModel")).alias("metadata"),
        F.lit(1.0).alias("weights"),
    )
    run_concurrently(
        spark,
        lambda: metadata_df.write.text(f"{path}/metadata"),
        lambda: trees_metadata_df.write.parquet(f"{path}/treesMetadata"),
        lambda: _build_nodes_df(spark, trees).write.parquet(f"{path}/data"),
    )


def as_mllib_model(spark: SparkSession, trees: Trees) -> GBTRegressionModel:
    """Convert the trees to an equivalent MLlib model that scores vectors of ``trees.features``."""
    with scratch_folder(spark) as scratch:
        path = scratch.claim("trees")
        export_trees(spark, trees, path)
        return GBTRegressionModel.read().session(spark).load(path)
