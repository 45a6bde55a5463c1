"""The corpus operators over the tables of a data folder, with production parameters.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm import (
    decontaminate,
    html_extract,
    language_id,
    license_scan,
    packing,
    paragraph_dedup,
    phrases,
    quality_classifier,
    quality_rules,
    secret_scan,
    source_divergence,
)
from civicpulse.session import new_run_dir
from civicpulse.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of passages that repeat across documents, all but one of each marked for removal."""
    return paragraph_dedup.repeated_passages(read(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and templates in every document."""
    return license_scan.license_report(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontaminate.benchmark_overlaps(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    return quality_rules.judge_quality(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_extract.extract_text(read(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.tokenize_pieces(read(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the basic kinds and all spans."""
    ledger = secret_scan.open_ledger(spark, new_run_dir(spark, "secret-ledger"))
    found = secret_scan.find_secrets(read(spark, data_dir, "documents"), ledger)
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in secret_scan.BASE_KINDS]
    return found.select("row.doc_id", *counts, F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("spans")).alias("spans"))


def trained_classifier(spark: SparkSession, data_dir: str) -> quality_classifier.QualityModel:
    """Quality model from the documents and good labels outside fold 0."""
    training = quality_classifier.fold(F.col("doc_id")) != 0
    good = read(spark, data_dir, "labels").where(training & (F.col("quality") == 1))
    return quality_classifier.train(read(spark, data_dir, "documents").where(training), good)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; fold 0 is held out from training."""
    scored = quality_classifier.score_documents(
        read(spark, data_dir, "documents").select("doc_id", "text"), trained_classifier(spark, data_dir))
    return scored.select("doc_id", (quality_classifier.fold(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; fold 2 is held out from training."""
    docs = read(spark, data_dir, "documents")
    held_out = language_id.fold(F.col("doc_id")) == 2
    found = language_id.identify(docs.select("doc_id", "text"), language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest two- and three-word phrases of every language."""
    return phrases.top_phrases(read(spark, data_dir, "documents"))


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the wording of each source differs from other sources, and the terms it prefers."""
    return source_divergence.source_divergence(read(spark, data_dir, "documents"))
