"""Compression-based language identification.

Each language has a zstandard raw-content dictionary made by concatenating its most frequent words.
A text is compressed with every dictionary and assigned the language that gives the smallest output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.batches import split_text_batches
from footfall.llm.frames import long_array, limit_arrow_batch_size

UNDETERMINED = "und"

# Compress in chunks, or a long text would mostly match itself instead of the dictionary.
_CHUNK_BYTES = 2048
# Zstandard stores a chunk raw unless compression saves enough, so unpadded short texts would tie.
_PADDING = b" " * 64
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 3,
    "hash_log": 16,
    "chain_log": 16,
    "window_log": 18,
}
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "margin": pa.float64(),
        "accepted": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, ordered by descending language frequency."""

    dictionaries: dict[str, bytes]

    def guess(self, text: Column, min_margin: float = 0.01) -> Column:
        """Predict the language of the full text.

        Returns a struct of ``lang_pred``, ``score``, ``margin`` and ``accepted``. ``margin`` is the
        fraction of bytes saved relative to the second-best language, and the prediction is accepted
        if it is at least ``min_margin``. ``score`` is the best language's normalized probability,
        where each extra byte halves a language's odds.

        Ties go to the more frequent language, with margin 0; a single-language model always has
        margin 1. If the text is null or has no letters, or the model has no languages, the
        prediction is "und" with score 0 and is not accepted.
        """

        @F.arrow_udf("lang_pred string, score double, margin double, accepted boolean")
        def guess_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = [
                _build_compressor(content) for content in self.dictionaries.values()
            ]
            for batch in split_text_batches(
                pa.record_batch({"text": texts}) for texts in batches
            ):
                predictions = [
                    (
                        self._choose(
                            [
                                _compressed_size(compressor, text)
                                for compressor in compressors
                            ],
                            min_margin,
                        )
                        if text and compressors
                        else (UNDETERMINED, 0.0, 0.0, False)
                    )
                    for text in _normalize_texts(batch["text"])
                ]
                yield pa.array(predictions, _PREDICTION_TYPE)

        limit_arrow_batch_size(SparkSession.active())
        return guess_language(text.cast("string"))

    def _choose(
        self, sizes: list[int], min_margin: float
    ) -> tuple[str, float, float, bool]:
        best_size, *other_sizes = sorted(sizes)
        margin = 1 - best_size / other_sizes[0] if other_sizes else 1.0
        score = 1 / sum(2.0 ** (best_size - size) for size in sizes)
        return (
            list(self.dictionaries)[sizes.index(best_size)],
            score,
            margin,
            margin >= min_margin,
        )


def fit_languages(
    docs: DataFrame,
    sample_size: int = 1000,
    dictionary_words: int = 8000,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of up to ``sample_size`` documents per language.

    Documents are sampled by a hash of ``doc_id`` and are not truncated. Each dictionary holds the
    words with the highest document frequency, with ties broken alphabetically. Rows with a null
    ``lang`` or no letters are ignored, and texts are deduplicated. More than ``max_languages``
    labels raises ``ValueError``, which bounds the data collected and sent to executors.
    """
    labelled_df = docs.select("doc_id", "text", F.col("lang").cast("string")).dropna(
        subset="lang"
    )
    lang_counts_df = (
        labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    lang_counts = dict(lang_counts_df.take(max_languages + 1))
    if len(lang_counts) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")

    # Prefilter to about twice the sample size so that no task sorts all of a language's rows.
    labelled_df = labelled_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    )
    labels = F.lit(list(lang_counts)).cast("array<string>")
    doc_count = F.map_from_arrays(labels, long_array(lang_counts.values()))[
        F.col("lang")
    ]
    candidates = labelled_df.filter(F.col("draw") * doc_count < 2 * sample_size).select(
        "lang", "draw"
    )
    sample_keys = _top_n_per_language(candidates, sample_size, "draw")
    # Split long runs of letters to tokenize scripts that do not use spaces.
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]{1,24}"), 0)
    word_counts = (
        labelled_df.join(F.broadcast(sample_keys), ["lang", "draw"], "left_semi")
        .select("lang", "text")
        .distinct()
        .select("lang", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    top_words = _top_n_per_language(
        word_counts, dictionary_words, F.desc("count"), "word"
    )
    # Put the most frequent words last, where a match costs the fewest bits.
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")), asc=False)[
        "word"
    ]
    contents = dict(
        top_words.groupBy("lang").agg(F.array_join(sorted_words, " ")).collect()
    )
    return LanguageModel(
        {
            lang: f" {contents[lang]} ".encode()
            for lang in lang_counts
            if lang in contents
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.01
) -> DataFrame:
    """Return ``doc_id`` and the ``LanguageModel.guess`` fields for each row, keeping duplicates."""
    prediction = model.guess(F.col("text"), min_margin)
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.01
) -> DataFrame:
    """Filter to rows with an accepted language prediction, preserving all columns."""
    return docs.filter(model.guess(F.col("text"), min_margin)["accepted"])


def _top_n_per_language(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def _normalize_texts(texts: pa.Array) -> list[bytes | None]:
    """Normalize to the dictionary format of lowercase, space-separated words; None if no letters."""
    words = pc.replace_substring_regex(
        pc.utf8_lower(texts), r" ?[^\pL\pM ][^\pL\pM]*", " "
    )
    words = pc.binary_join_element_wise("", words, " ")
    has_letter = pc.match_substring_regex(texts, r"\pL")
    return pc.if_else(has_letter, words, None).cast("binary").to_pylist()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    chunks = (
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    )
    return sum(len(compressor.compress(chunk + _PADDING)) for chunk in chunks)
