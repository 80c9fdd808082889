"""Persist models as Parquet, including their feature order and scaling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridcast.ml.network import NETWORK_SCHEMA, Network
from gridcast.ml.scaling import SCALING_SCHEMA, Scaling
from gridcast.ml.scoring import Model
from gridcast.ml.trees import TREES_SCHEMA, Trees
from gridcast.sources.folders import (
    list_committed_versions,
    create_empty_table,
    get_next_version,
    write_committed,
)

# Model names used in the model store and the ledger.
TREE, NET = "tree", "net"

_MODELS_SCHEMA = f"name string, trees {TREES_SCHEMA}, network {NETWORK_SCHEMA}"


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def records_to_df(spark: SparkSession, records: Sequence[dict], ddl: str) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as models or curve points."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, ddl_to_arrow_schema(ddl))
    ).coalesce(1)


def save_models(spark: SparkSession, path: str, models: Mapping[str, Model]) -> None:
    """Atomically save the named models to the new directory ``path``."""
    records = [
        {
            "name": name,
            "trees" if isinstance(model, Trees) else "network": model.to_record(),
        }
        for name, model in models.items()
    ]
    write_committed(records_to_df(spark, records, _MODELS_SCHEMA), path)


def load_models(spark: SparkSession, path: str) -> dict[str, Model]:
    """Load the models written by :func:`save_models`, keyed by name."""

    def deserialize(record: dict) -> Model:
        if record["trees"]:
            return Trees.from_record(record["trees"])
        return Network.from_record(record["network"])

    rows = spark.read.schema(_MODELS_SCHEMA).parquet(path).collect()
    return {row["name"]: deserialize(row.asDict(recursive=True)) for row in rows}


def save_scaling(spark: SparkSession, folder: str, scaling: Scaling) -> None:
    """Save a new version of scaling parameters that are not yet tied to a network."""
    scaling_df = records_to_df(
        spark, [{"scaling": scaling._asdict()}], f"scaling {SCALING_SCHEMA}"
    )
    write_committed(scaling_df, f"{folder}/version-{get_next_version(spark, folder)}")


def load_scaling(spark: SparkSession, folder: str) -> Scaling:
    """Load the latest scaling parameters written by :func:`save_scaling`."""
    latest = max(list_committed_versions(spark, folder, "version"))
    return Scaling(*spark.read.parquet(f"{folder}/version-{latest}").first()["scaling"])


@dataclass(frozen=True)
class ModelStore:
    """Versioned storage for a set of models. Saving never modifies an existing version."""

    spark: SparkSession
    folder: str

    def latest_version(self) -> int:
        """Return the latest committed version number, or 0 if the store is empty."""
        return max(
            list_committed_versions(self.spark, self.folder, "version"), default=0
        )

    def load(self, version: int | None = None) -> dict[str, Model]:
        """Load a version's models (the latest by default), or ``{}`` if the store is empty."""
        version = version or self.latest_version()
        return (
            load_models(self.spark, f"{self.folder}/version-{version}")
            if version
            else {}
        )

    def save(
        self, models: Mapping[str, Model], attachment: DataFrame | None = None
    ) -> int:
        """Save the models as a new version and return its number.

        ``attachment`` is a table stored with the version, such as a record of its training data.
        It is written first, so the version is never committed without it.
        """
        version = get_next_version(self.spark, self.folder)
        if attachment is not None:
            write_committed(attachment, f"{self.folder}/attachment-{version}")
        save_models(self.spark, f"{self.folder}/version-{version}", models)
        return version

    def attachments(self, min_version: int, schema: StructType | str) -> DataFrame:
        """Read the attachments of all committed versions from ``min_version`` onward."""
        committed = set(list_committed_versions(self.spark, self.folder, "version"))
        attached = committed.intersection(
            list_committed_versions(self.spark, self.folder, "attachment")
        )
        paths = [
            f"{self.folder}/attachment-{version}"
            for version in attached
            if version >= min_version
        ]
        if not paths:
            return create_empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)
