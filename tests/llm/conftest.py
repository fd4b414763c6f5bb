"""Shared document and tokenizer fixtures for the corpus tests."""

from collections.abc import Callable, Sequence
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from footfall.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from footfall.llm.tokenizing import tokenizer_path
from tests.llm.samples import CLASHING_COLUMNS


@pytest.fixture
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a document factory that adds ``CLASHING_COLUMNS`` and defaults to sequential ids."""

    def build(
        texts: Sequence[str | None],
        ids: Sequence[int | None] | None = None,
        **overrides: list
    ):
        columns = {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
        extra_columns = (
            dict.fromkeys(CLASHING_COLUMNS, ["extra"] * len(texts)) | overrides
        )
        columns |= {
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(2)

    return build


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str, str | None], list[int]]:
    """Return a reference encoder that passes the whole text to the tokenizers library."""
    load_tokenizer = cache(Tokenizer.from_file)
    return (
        lambda path, text: load_tokenizer(path)
        .encode(text or "", add_special_tokens=False)
        .ids
    )
