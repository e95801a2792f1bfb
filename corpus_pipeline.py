"""From raw documents to a balanced, sharded training corpus.

Each stage works on all rows that the stage before it kept. Stages take (spark, docs, tables
folder) and return a DataFrame, which is written as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ensemble_engine.llm.decontamination import without_benchmark_passages
from ensemble_engine.llm.jaccard_join import without_near_duplicates
from ensemble_engine.llm.line_rules import cleaned
from ensemble_engine.llm.mixing import mixed
from ensemble_engine.llm.shared_files import fixed
from ensemble_engine.llm.sharding import balanced_shards, with_passage_links
from ensemble_engine.tables import read_table

#: Part of all tokens that mixing keeps.
KEPT_SHARE = 0.8
SHARDS = 40


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove menus, notices and other bad lines; documents that fail the rules go."""
    return cleaned(docs, length_column="n_chars")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return without_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that large sources, languages and topics give way to small ones."""
    return mixed(docs, kept_share=KEPT_SHARE).where("sampled").select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size. Documents that share long
    passages go to one shard."""
    return balanced_shards(with_passage_links(docs), SHARDS).select("doc_id", "size", "shard", "slot")


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = fixed(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
