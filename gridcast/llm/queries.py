"""Entry points that run each corpus operator on the full tables in a data directory."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.archive_reader import locate_records, read_records, resolve_revisits
from gridcast.llm.archive_writer import write_packages
from gridcast.llm.decontamination import find_contamination
from gridcast.llm.divergence import audit_sources
from gridcast.llm.filter_audit import audit_filters, quality_filters
from gridcast.llm.jaccard import jaccard_components
from gridcast.llm.mixing import mix_sources
from gridcast.llm.passages import find_passages
from gridcast.llm.pseudonyms import pseudonymize
from gridcast.llm.secret_scan import DETECTION_RULES, find_secrets
from gridcast.llm.syncmers import with_fingerprints
from gridcast.llm.token_counts import count_tokens
from gridcast.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from gridcast.llm.vector_dedup import cosine_components
from gridcast.llm.workspace import materialize
from gridcast.session import resolve_output_folder

log = logging.getLogger(__name__)

PSEUDONYM_KEY_CONF = "spark.gridcast.pseudonyms.secret"
PUBLIC_DEMO_KEY = "public key for trial runs"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set reserved for model evaluation."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key set in ``PSEUDONYM_KEY_CONF``, or warn and use the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anybody can undo these pseudonyms.", PSEUDONYM_KEY_CONF
        )
    return key or PUBLIC_DEMO_KEY


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and ``held_out`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = train_toxicity_model(docs, data_dir).score(F.col("text")).alias("score")
    scored = docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's strong findings (counts by kind and a digest) and all ``spans``.

    Spans are formatted as ``kind:start:end``, sorted by start then rule order, and comma-separated.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    rank = F.array_position(
        F.lit([rule.name for rule in DETECTION_RULES]), F.col("kind")
    )
    label = F.concat_ws(":", "kind", "start", "end").alias("label")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", rank, "kind", "strong", label))
    )
    findings_by_doc = (
        find_secrets(docs).groupBy("doc_id").agg(sorted_spans.alias("found"))
    )
    findings = F.coalesce("found", F.array())

    def count_findings(kind: str) -> Column:
        return F.size(F.filter(findings, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    strong_findings = F.filter(findings, lambda span: span["strong"])
    return (
        docs.select("doc_id")
        .join(findings_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *[
                count_findings(rule.name).alias(f"n_{rule.name}")
                for rule in DETECTION_RULES
                if rule.strong
            ],
            F.sha2(F.array_join(strong_findings["label"], ","), 256).alias(
                "base_sha256"
            ),
            F.array_join(findings["label"], ",").alias("spans"),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that duplicate a passage in an earlier document."""
    return find_passages(read_corpus_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label links and component at a cosine threshold of 0.93."""
    return cosine_components(read_corpus_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles, with a threshold of 0.75."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the pages under ``output``, then read back each page's record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    packages = write_packages(pages, resolve_output_folder(spark, "archives", output))
    records = materialize(
        read_records(locate_records(packages)).drop("payload"), "archive-records"
    )
    return resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and count the replacements."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pseudonymize(docs.select("doc_id", "text"), get_pseudonym_key(spark))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document positions in a mix that weights sources by the square root of their size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document with the benchmark items it contains, verbatim or paraphrased."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte count, token count and ``over_limit`` flag.

    The tokenizer defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's syncmer ``anchors`` and ``fingerprint``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_fingerprints(docs).select("doc_id", "anchors", "fingerprint")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals per language for all orderings of four quality filters and exact dedup."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(docs, labels, quality_filters(docs["text"]), copies="E")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergence and the top ten overused terms per language and source."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))
