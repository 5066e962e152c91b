"""Turn a folder's documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``. All but the last keep the columns of ``documents``.
A document without an id is never matched with another and passes the filtering stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, languages, mixing, near_texts, repeated_lines
from tidemark.llm.tables import written
from tidemark.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less those whose id is in the one column of ``ids``."""
    return docs.join(ids, docs["doc_id"] == ids[ids.columns[0]], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in known languages, also those that mix several; texts without letters go."""
    found = languages.identify_languages(docs, languages.learn_languages(docs))
    rejected = found.where(F.col("lang_pred") == languages.UNDETERMINED)
    return _without(docs, rejected.select(F.col("doc_id").alias("rejected")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = near_texts.near_texts(docs)
    return _without(docs, groups.where("component_id <> doc_id").select(F.col("doc_id").alias("copy")))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without sentences and lines that stand in an earlier one; those left blank go."""
    cleaned = repeated_lines.remove_repeats(docs)
    shorter = F.size("removed_spans") > 0
    kept = cleaned.where(~shorter | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.when(shorter, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weighted mix takes them: not at all, or up to three times as rows.

    Where the mix ends inside a document, the whole document is taken if more than half of it is.
    """
    taken = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id"))
    times = taken.agg(F.round(F.sum("taken") / F.nullif(F.sum("size"), F.lit(0))).cast("int").alias("times")).where("times > 0")
    joined = docs.join(times, docs["doc_id"].eqNullSafe(times["taken_id"]))
    return joined.withColumn("times", F.explode(F.array_repeat(F.lit(0), times["times"]))).select(*[docs[c] for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token count and ids of every text, with the vocabulary in the folder ``TOKENIZER_DIR``."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate documents", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_by_source),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; the encoded mix."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
