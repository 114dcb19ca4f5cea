"""Queries over a data folder: each applies one operator to its whole table.

Every function takes the session and the folder that holds the tables, and
returns the operator's result for all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import exact, fingerprints, html_text, language_model, mixing, near_duplicates, packing, quality, repeated_passages, token_files, web_archives
from fleetpulse.llm.tokens import ids_crc32, tokenizer_file
from fleetpulse.session import fresh_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: the document that stays for its text, and whether it is this one."""
    marked = exact.mark_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per piece of a document: its place in a sequence of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files, read them back, and locate and check each document."""
    path = fresh_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_file(), end_id=2)
    read = token_files.read_token_files(spark, path).withColumn("ids_crc32", ids_crc32("ids")).drop("ids")
    return token_files.with_starts(read).select("doc_id", "start", F.col("n_tokens").cast("long"), "ids_crc32")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its size in words, its source's target, and the words the mix takes."""
    use = F.col("uses")[0]
    return mixing.mix(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", use["source_size"].alias("source_size"), use["target"].alias("target"), "taken"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its quality score, learned from four fifths of the labels."""
    docs, labels = (_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.learn_quality(docs, labels.where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.BORDER).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: log10 probability under a class-based model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    scored = language_model.score_texts(docs, "learn").withColumn("held_out", ~F.col("learn"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: what is left when passages that repeat earlier text are removed."""
    left = repeated_passages.remove_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), F.size("copies").alias("n_copies"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its class of near-duplicates, and whether it is the one that stays."""
    return near_duplicates.mark_near_duplicates(_table(spark, data_dir, "documents"))


def order_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its fingerprint, that of an edited copy, and how alike they are."""
    compared = fingerprints.compare_with_edits(_table(spark, data_dir, "documents"))
    texts = [fingerprints.as_text(F.col(c)).alias(c) for c in ("fingerprint", "edited_fingerprint")]
    return compared.select("doc_id", "n_chars", "edited_sha256", *texts, "near_edited", "near_next")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per web page: its address and its visible text, as laid out."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages to archives, find them again by their addresses, and describe each record read."""
    pages, path = _table(spark, data_dir, "pages"), fresh_run_dir(spark, "web-archives")
    web_archives.write_index(web_archives.write_archives(pages, f"{path}/archives"), f"{path}/index")
    read = web_archives.read_captures(web_archives.find_captures(pages, f"{path}/index"), with_payload=False)
    ids = [F.col(c).cast(pages.schema["page_id"].dataType).alias(c) for c in ("page_id", "refers_to")]
    return read.select(ids[0], "payload_bytes", "payload_digest", "record_type", ids[1], "url")
