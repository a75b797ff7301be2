"""Corpus operators applied to the ``documents`` table of a folder.

Each function takes the session and the folder and returns one row per
document, or per piece of one, with digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import exact_dedup, language_id, language_model, line_dedup, mixing, near_dedup, packing, quality, simhash, toxicity

HELD_OUT_FOLD = 2


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _fold(folds: int = 4) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _held_out() -> Column:
    return F.coalesce(_fold() == HELD_OUT_FOLD, F.lit(False))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's group of near duplicates: doc_id, group_id, kept."""
    return near_dedup.near_groups(documents(spark, tables))


def fingerprint_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group it leads to."""
    return simhash.fingerprint_groups(documents(spark, tables))


def quality_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's counts, distances from its language and verdict."""
    return quality.quality_verdicts(documents(spark, tables))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Each piece's place in the training sequences, with a checksum of its token ids."""
    packed = packing.pack_documents(documents(spark, tables), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the runs of lines that repeat earlier ones."""
    return line_dedup.drop_repeated_lines(documents(spark, tables))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's log-probability; a tenth of the documents is held out from learning."""
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    return language_model.score_texts(documents(spark, tables), ~held_out).withColumn("held_out", held_out)


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mixing.taken_words(documents(spark, tables))


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's group of equal texts."""
    return exact_dedup.copy_groups(documents(spark, tables))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents is held out from learning."""
    found = language_id.predict_languages(documents(spark, tables), ~_held_out())
    return found.withColumn("held_out", _held_out())


def learned_toxicity(spark: SparkSession, tables: str) -> toxicity.Grammar:
    """The toxicity grammar learned from the folder's labels, but for the documents held out."""
    return toxicity.learn_grammar(documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"), ~_held_out())


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's toxicity, and whether it reaches 0.3."""
    score = toxicity.toxicity_of("text", learned_toxicity(spark, tables))
    scored = documents(spark, tables).select("doc_id", _held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
