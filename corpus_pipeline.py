"""From delivered documents to training sequences, in five stages.

Documents that break the quality rules go; of each group of near duplicates one stays;
passages that occurred earlier are cut out; secrets are blanked; and what is left is
tokenized and packed into sequences. Every stage works on all that the one before it kept,
and its result is stored before the next one starts, so a failed run repeats one stage.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")     # the folder that holds documents.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqaudit.llm import near_duplicates, packing, quality, repeats, secrets
from dqaudit.sources.storage import new_run_dir, store

#: The quality policy in force, and the similarity in per cent from which documents are duplicates.
POLICY, SIMILARITY = 2, 80


def _recount(docs: DataFrame) -> DataFrame:
    """Bring the length column in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy."""
    return quality.keep_good(docs, POLICY)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest ``doc_id``."""
    return near_duplicates.keep_one_of_each(docs, SIMILARITY)


def passage_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occurred earlier in the corpus out of the texts."""
    return _recount(repeats.drop_repeats(docs))


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return _recount(secrets.redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and lay them out in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_dedup),
    ("repeated passages", passage_dedup),
    ("secrets", secret_scan),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
