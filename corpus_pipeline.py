"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result to the shared folder and reads it again, so a stage can be
repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.llm.decontamination import drop_contaminated
from orderhouse.llm.mixing import mix_sources
from orderhouse.llm.near_duplicates import drop_near_duplicates
from orderhouse.llm.quality import drop_low_quality
from orderhouse.llm.stored import stored
from orderhouse.llm.token_files import tokenize
from orderhouse.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_untested_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken as often as the target weights of their sources ask."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's ids stand in the new token files."""
    return tokenize(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_untested_text),
    ("source mixing", even_out_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
