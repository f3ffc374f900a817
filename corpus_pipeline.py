"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

The data directory contains `documents`, `labels` and `benchmark` as Parquet. Each stage consumes the full
output of the previous stage and is materialized in the shared checkpoint directory before the next starts.
See each operator's docstring for how it handles nulls, duplicate rows and extra columns.

    spark-submit corpus_pipeline.py DATA_FOLDER NEW_SHARD_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from perilune.llm.decontamination import drop_contaminated
from perilune.llm.mixing import assign_cyclic_weights, mix_sources
from perilune.llm.near_dedup import drop_near_duplicates
from perilune.llm.quality import drop_low_quality
from perilune.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, read_corpus_table
from perilune.llm.sharding import assign_shards, write_shards
from perilune.llm.staging import settle
from perilune.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, as it is or with other numbers, names or units."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, using the input word count as the budget. A row appears up to three times."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), position=None)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (`shard`, `slot`) pair to every row, including duplicates."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the training mix: the `documents` columns plus `shard` and `slot`."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder")
    parser.add_argument("shard_folder")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.data_folder), arguments.shard_folder)
