"""Build a training mix from raw documents: filter, deduplicate, decontaminate, pseudonymise, mix.

    spark-submit --conf spark.checkpoint.dir=SHARED --conf spark.gridcast.pseudonyms.secret=KEY \\
        corpus_pipeline.py DATA OUT

Each stage consumes the full output of the previous one and processes texts without truncation.
Documents with null or empty text get no special treatment and are normally kept. Duplicate rows are
kept or dropped together, except that the near-duplicate stage keeps only one. Empty input gives
empty output. Extra columns pass through, but the last stage overwrites those ``mix_sources`` adds.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontamination import drop_contaminated
from gridcast.llm.jaccard import drop_near_duplicates
from gridcast.llm.mixing import mix_sources
from gridcast.llm.pseudonyms import pseudonymize_text
from gridcast.llm.queries import (
    PSEUDONYM_KEY_CONF,
    get_pseudonym_key,
    read_corpus_table,
    train_toxicity_model,
)
from gridcast.llm.toxicity import drop_toxic
from gridcast.llm.workspace import materialize, scratch_tables
from gridcast.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, with one row per id."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII) with pseudonyms and recompute ``n_chars``."""
    pseudonymized = docs.withColumn(
        "text", pseudonymize_text(docs["text"], get_pseudonym_key(spark))
    )
    return pseudonymized.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, in training order, preserving the row count."""
    return mix_sources(docs).filter("in_mix").orderBy("position")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pseudonyms", replace_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materialising each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (name, last_stage) = STAGES
    with scratch_tables(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the mix")
    arguments = parser.parse_args()
    session = build_session()
    if not session.conf.get(PSEUDONYM_KEY_CONF, None):
        parser.error(f"Set {PSEUDONYM_KEY_CONF}, or anybody could undo the pseudonyms.")
    run(session, arguments.data_dir).orderBy("position").write.parquet(arguments.output)
