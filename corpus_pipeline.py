"""Turns raw documents into packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) that returns a DataFrame. What it returns is written as Parquet and
read again as the next stage's documents, so a failed run resumes at a stage's end. All but the last
return the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.exact_copies import drop_copies
from tidemark.llm.language import UNKNOWN, fit_languages, has_letters, predict_languages
from tidemark.llm.near_copies import drop_near_copies
from tidemark.llm.packing import pack_texts
from tidemark.llm.personal_data import fit_classifier, redact_personal_data
from tidemark.session import job_folder
from tidemark.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are in no language, those without letters, and labels the others that lack a `lang`."""
    net = fit_languages(docs)
    if net is None:
        return docs.where(has_letters(F.col("text")))
    judged = predict_languages(docs.withColumn("_text", F.col("text")), net, text_col="_text", keep=docs.columns)
    return judged.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of each group of near copies."""
    return drop_near_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind; the character counts follow."""
    clean = redact_personal_data(docs, fit_classifier(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences for training."""
    return pack_texts(docs)


STAGES = [
    ("language", known_language),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs, out = read_table(spark, folder, "documents"), job_folder(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
