"""The operators applied to whole landed tables: jobs of ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, importance, languages, licenses, mixing, near_texts, near_vectors, phrases, quality
from tidemark.llm import repeated_lines, repeated_strings, top_products, warc
from tidemark.llm.vectors import is_usable
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and tags of every document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the weighted mix of sources takes from every document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_texts(read_table(spark, tables_dir, "documents"), vocabulary, decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.learn_languages(docs.where(~held_out))
    found = languages.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def page_captures(spark: SparkSession, tables_dir: str, captured_at: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archive every page, read the archives back and list the captures in index order."""
    folder = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder, captured_at)
    captures = warc.read_captures(spark, folder)
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings within each label."""
    return near_vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector, in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(F.lit(64.0) * x.cast("double")).cast("double"))
    finite = is_usable(F.col("embedding"))
    vectors = read_table(spark, tables_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return top_products.top_products(vectors, vectors.where("id % 20 = 0"), k=20)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 percent or more."""
    return near_texts.near_texts(read_table(spark, tables_dir, "documents"), near_texts.Similarity(width=4, percent=85))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the sentences and lines that stand earlier, and where they stood."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_lines.remove_repeats(docs).select("doc_id", F.size("removed_spans").alias("n_removed"), "removed_spans", "text")


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document because 100-byte strings around them start earlier."""
    found = repeated_strings.remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled documents that are not held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality.learn_quality(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth drawn by it."""
    return importance.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
