"""Text jobs over a folder of tables: ``job(spark, tables_dir)`` returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardlens.llm import byte_bpe, decontamination, exact_dedup, html_text, importance, jaccard_join, language_id, minhash, quality, repeated_bytes, repeated_passages


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model trained on two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"))
    model = language_id.train(docs.where("not held_out"))
    return language_id.predict(docs.select("doc_id", "text", "held_out"), model).drop("text")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(read(spark, tables_dir, "documents"), byte_bpe.rank_file())


def graded_ratings(labels: DataFrame) -> DataFrame:
    """Number of good verdicts on each rated document: it is well written, and it is not toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is selected: more likely than not of the top grade."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, graded_ratings(read(spark, tables_dir, "labels")))
    return quality.score(docs, model).drop("text").withColumn("selected", F.col("p_top") >= 0.5)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(read(spark, tables_dir, "pages").select("page_id", "url", "html"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the copy that stays."""
    return exact_dedup.duplicate_groups(read(spark, tables_dir, "documents"), hash_unique=True)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside ten-word windows of benchmark items, and which items those are."""
    hits = decontamination.benchmark_hits(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when later copies of 100-byte strings are removed."""
    return repeated_bytes.remove_repeats(read(spark, tables_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when 50-word passages of earlier documents are removed."""
    return repeated_passages.remove_passages(read(spark, tables_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document under links of 0.9 Jaccard similarity over three-word shingles."""
    return jaccard_join.similar_groups(read(spark, tables_dir, "documents"), width=3, percent=90)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight and score of every document, and the rank of the quarter drawn for its likeness to benchmark items."""
    return importance.draw(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document under links of 0.8 Jaccard similarity over four-word shingles, and whether it stays."""
    return minhash.near_copies(read(spark, tables_dir, "documents"), width=4, percent=80)
