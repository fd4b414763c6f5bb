"""Queries that run each corpus operator on a data directory's tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    sharding,
    token_files,
    toxicity,
)
from footfall.llm.ngrams.corpus import encode
from footfall.llm.ngrams.model import NgramModel
from footfall.llm.tables import in_fold, read
from footfall.llm.tokenizing import tokenizer_path
from footfall.sources.scratch import create_scratch_folder

SHARDS = 24
END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one third of the documents from training."""
    docs = read(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by row count, keeping duplicate texts adjacent."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return sharding.assign_shards(docs, SHARDS, key="text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out one third of the labels from training."""
    docs = read(spark, data_dir)
    held_out = in_fold(1, 3)
    model = toxicity.fit_toxicity(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain most of a benchmark item, in any order, and identify the item."""
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read(spark, data_dir), benchmark)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece with a checksum."""
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.pack_documents(read(spark, data_dir), tokenizer, END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their four-word shingles, keeping the first per group."""
    config = near_duplicates.SimilarityConfig(words=4, percent=80)
    return near_duplicates.group_near_duplicates(read(spark, data_dir), config).drop(
        "n_rows"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every document with a trigram model, holding out one tenth from training."""
    held_out = in_fold(0, 10)
    corpus = encode(read(spark, data_dir), trains=~held_out)
    scores = NgramModel.fit(
        corpus, output_dir or create_scratch_folder(spark).location
    ).score(corpus)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as encoded token ids, then read back each document's offset and checksum."""
    output_path = output_dir or create_scratch_folder(spark).location
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(read(spark, data_dir), output_path, tokenizer, END_ID)
    tokenized_docs = token_files.read_token_files(spark, output_path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
