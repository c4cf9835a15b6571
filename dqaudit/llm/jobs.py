"""One job per operator over a table folder, with production parameters.

Each function takes the session and the folder that holds the tables, runs its operator
over the whole table and returns counts and digests of what it produced, one row per
document, piece, page or result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqaudit.llm import bpe, hard_negatives, main_text, near_duplicates, packing, pii, quality, repeats, secrets, token_files, top_k, toxicity, whitening
from dqaudit.llm.vectors import is_sound, scaled
from dqaudit.sources.storage import new_run_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles agree to 85% and name the one to keep."""
    groups = near_duplicates.near_duplicate_groups(_documents(spark, data_dir), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes and more that occurred earlier in the corpus."""
    cut = repeats.remove_repeats(_documents(spark, data_dir))
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth vector."""
    return top_k.top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0, k=10)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4,096 tokens."""
    pieces = packing.pack_documents(_documents(spark, data_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels is held out to judge the scores by."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    scores = toxicity.score_toxicity(_documents(spark, data_dir), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def encode_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary, decode it again and give digests of both."""
    return bpe.digest_documents(_documents(spark, data_dir))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document, evaluate each quality rule once and apply the current policy."""
    entries = quality.ledger(quality.measure(_documents(spark, data_dir)))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~quality.passes(1)).alias("base_failed"), quality.passes(2).alias("kept"), "failures"
    )


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials, keys and other secrets in every document."""
    return secrets.scan_secrets(_documents(spark, data_dir))


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email and IP addresses, card and phone numbers and further identifiers in every document."""
    found = pii.find_personal_data(_documents(spark, data_dir))
    both = F.concat_ws(",", F.nullif("base", F.lit("")), F.nullif("further", F.lit("")))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), both.alias("spans"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    found = main_text.extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and read them back."""
    folder = f"{new_run_dir(spark, 'tokens')}/files"
    token_files.write_tokens(_documents(spark, data_dir), folder)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, with one label in seven off by one as label noise."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 50 == 0)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 32 strongest components, uncorrelated and of unit variance."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").filter(is_sound(F.col("embedding")))
    return whitening.whiten(vectors, F.transform(scaled(F.col("embedding"), 64), lambda x: x + 1_000_000))
