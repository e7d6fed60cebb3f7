"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage is written as Parquet to the shared workspace and read back as the next stage's input.
All stages except the last return rows of ``documents`` unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from feedtide.llm.mixing import apply_mix, plan_mix
from feedtide.llm.near_duplicates import drop_near_duplicates
from feedtide.llm.packing import pack_documents
from feedtide.llm.quality import QualityModel
from feedtide.llm.queries import MIXTURE, PACKING
from feedtide.llm.subwords import SubwordTokenizer
from feedtide.llm.tables import read_table
from feedtide.workspace import create_scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents failing the quality rules, including null or empty texts. Keep duplicates."""
    return QualityModel.fit(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Null counts as its own source."""
    return apply_mix(docs, plan_mix(docs, **MIXTURE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all chunks of every row into sequences, including each copy of an upsampled document."""
    return pack_documents(docs, SubwordTokenizer(spark), **PACKING)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents`` table. Empty input produces empty output."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
