"""Prepare a document corpus for training: filter, de-duplicate, decontaminate, redact, pack.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns; the last returns the packed pieces.  ``folder`` holds the
``benchmark`` table.  Between stages the documents are written as Parquet to
the shared folder, so a lost executor costs one stage's tasks at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontamination, ngram_join, packing, quality_rules, secret_scan
from tickwise.llm.tables import stored

TOKENIZER = "word_bpe_49k.json"


def _measured(docs: DataFrame) -> DataFrame:
    """Correct the length of texts that a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the current rule policy rejects."""
    return quality_rules.filter_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones."""
    groups = ngram_join.similar_groups(docs)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _measured(decontamination.remove_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return _measured(secret_scan.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences, sources mixed by their share."""
    return packing.pack_documents(docs, TOKENIZER)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
