"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. Its result is written as Parquet in the shared folder and
read again, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import documents
from courtline.llm.decontaminate import with_overlap
from courtline.llm.language_id import UNKNOWN, fit_languages, identify
from courtline.llm.order_minhash import keep_one_of_each
from courtline.llm.packing import pack
from courtline.llm.personal_data import redact
from courtline.plans.storage import materialize
from courtline.session import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language (no text or no letter) and name the language where it is missing."""
    found = docs.withColumn("_found", identify(spark, docs, fit_languages(docs)))
    kept = found.where(F.col("_found.lang_pred") != UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of exact or near copies."""
    return keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return with_overlap(docs, spark.read.parquet(table_path(data_dir, "benchmark")), "_overlap").where("_overlap.n_hit = 0").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    redacted = redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and cut them into sequences; one row for each piece."""
    return pack(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("languages", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", drop_benchmark_text),
    ("personal_data", redact_personal_data),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed sequences."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
