"""From raw documents to token ids in five stages.

Each stage takes (spark, docs, tables_dir) and works on what the one before it
kept. All but the last return the columns of ``documents``; the last adds
``token_ids``. ``run`` writes the result of every stage before the next reads
it, so a lost executor costs no more than its part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.functions.lineage import as_table
from cardlens.llm import byte_bpe, decontamination, exact_dedup, jaccard_join, quality
from cardlens.llm.jobs import graded_ratings, read


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are more likely than not of the top grade: well written and not toxic."""
    model = quality.train(docs, graded_ratings(read(spark, tables_dir, "labels")))
    return quality.score(docs, model).where("p_top >= 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 over five-word shingles."""
    return jaccard_join.drop_similar(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents without a ten-word window of a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return byte_bpe.encode(docs, byte_bpe.rank_file())


STAGES = [
    ("quality", select_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that every stage keeps."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = as_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
