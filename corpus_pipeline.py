"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
four filter stages preserve the input schema. See the underlying operators for how they handle
nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import decontamination, language, near_duplicates, packing, toxicity
from footfall.llm.queries import END_ID, WORD_TOKENIZER
from footfall.llm.tables import read
from footfall.llm.tokenizing import tokenizer_path
from footfall.sources.scratch import materialize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous compression-based language prediction."""
    return language.drop_unidentified(docs, language.fit_languages(docs))


def keep_inoffensive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents it predicts are toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read(spark, sf_dir, "labels"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with 80% five-word shingle overlap, keeping the first per group."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4096-token sequences, with one row per document chunk."""
    return packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER), END_ID)


STAGES = [
    ("language_id", keep_clear_languages),
    ("toxicity", keep_inoffensive),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
