"""Read and write a corpus as binary files of Huffman-coded token ids, sorted by ``doc_id``.

Token files are stored under ``ids/``. A Parquet table under ``manifest/`` records each file's name
(``file``), ``first_doc_id``, ``n_ids`` and ``start``, the total number of ids in preceding files.
File names sort in document order. All files share one Huffman code, built from corpus-wide token
counts, and each file is self-contained. See ``TokenFile`` for the layout.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.batches import (
    SLICE_BYTES,
    binary_array,
    lengths_to_offsets,
    slice_by_size,
    split_text_batches,
)
from footfall.llm.files import load_arrays, save_arrays, resolve_executor_uri
from footfall.llm.frames import running_totals, prepare_text_input
from footfall.llm.huffman import HuffmanCode, code_lengths
from footfall.llm.packets import pack_columns, unpack_columns
from footfall.llm.tokenizing import load_encoder
from footfall.sources.filesystem import exists
from footfall.sources.scratch import materialize, materialized

_MANIFEST_SCHEMA = "file string, first_doc_id long, n_ids long, start long"
_STAGED_FILE_SCHEMA = pa.schema(
    {"place": pa.int64()}
    | dict.fromkeys(["doc_ids", "lengths", "counts"], pa.list_(pa.int64()))
    | {"ids": pa.list_(pa.binary())}
)
_READ_BATCH_TOKENS = 2 << 20


class TokenFile(NamedTuple):
    """The arrays that make up a token file, in storage order."""

    code_lengths: np.ndarray
    block_size: np.ndarray
    doc_ids: np.ndarray
    doc_id_is_null: np.ndarray
    doc_bounds: np.ndarray
    checkpoints: np.ndarray
    data: np.ndarray

    @classmethod
    def open(cls, folder: str, name: str) -> "TokenFile":
        """Open a token file listed in the manifest of ``folder``."""
        return cls(*load_arrays(f"{folder}/ids", name))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, decoding only the blocks that contain them."""
        block_size = self.block_size.item()
        checkpoints = self.checkpoints[start // block_size : -(-end // block_size)]
        decoded = HuffmanCode(self.code_lengths).decode(
            self.data, checkpoints, block_size
        )
        return decoded[start % block_size :][: end - start]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    max_code_bits: int = 18,
    block_size: int = 512,
    ids_per_file: int = 8 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write to a folder with no existing token files.

    Null text is treated as empty and produces only ``end_id``. Every row is written: null
    ``doc_id`` values sort first, and ties are broken by text hash. Empty input produces an empty
    manifest. A document is never split across files, regardless of its length.
    """
    if exists(docs.sparkSession, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        prepare_text_input(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenized = sorted_docs.withColumn(
        "place", F.monotonically_increasing_id()
    ).mapInArrow(
        partial(_tokenize, tokenizer, end_id, ids_per_file),
        from_arrow_schema(_STAGED_FILE_SCHEMA),
    )
    with materialized(tokenized) as staged_files:
        token_counts = staged_files.select("counts").mapInArrow(
            _sum_token_counts, "id long, count long"
        )
        ids, totals = map(
            np.asarray, token_counts.groupBy("id").sum("count").toArrow().columns
        )
        lengths = code_lengths(np.bincount(ids, totals), max_code_bits)
        write_partition = partial(
            _write_files,
            resolve_executor_uri(docs.sparkSession, folder),
            lengths,
            block_size,
        )
        output_schema = "file string, first_doc_id long, n_ids long"
        files = materialize(
            staged_files.drop("counts").mapInArrow(write_partition, output_schema)
        )
    manifest = running_totals(files, ["file"], start=F.col("n_ids"))
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files = manifest.repartition(max(1, manifest.count()))
    output_schema = "doc_id long, start long, n_tokens long, ids binary"
    return files.mapInArrow(
        partial(_read_files, resolve_executor_uri(spark, folder)), output_schema
    )


def _tokenize(
    tokenizer: str, end_id: int, ids_per_file: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stage one row per output file, lightly compressing ids until the Huffman code is built."""
    chunks = split_text_batches(batches, min(ids_per_file, SLICE_BYTES))
    while chunk := next(chunks, None):
        encoder = load_encoder(tokenizer)
        first_row_id = chunk["place"][0].as_py()
        doc_ids = []
        doc_lengths = []
        packets = []
        token_counts = np.zeros(max(encoder.vocabulary_size, end_id + 1), np.int64)
        while chunk:
            ids, offsets = encoder.encode(chunk["text"], end_id)
            doc_ids += chunk["doc_id"].to_pylist()
            doc_lengths += np.diff(offsets).tolist()
            token_counts += np.bincount(ids, minlength=len(token_counts))
            packets.append(pack_columns([ids]))
            chunk = next(chunks, None) if token_counts.sum() < ids_per_file else None
        yield pa.record_batch(
            [[first_row_id], [doc_ids], [doc_lengths], [token_counts], [packets]],
            _STAGED_FILE_SCHEMA,
        )


def _sum_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum token counts over a partition's staged files, yielding one row per observed token id."""
    file_counts = (
        counts.values.to_numpy() for batch in batches for counts in batch["counts"]
    )
    totals = sum(file_counts, np.zeros(1, np.int64))
    yield pa.record_batch({"id": np.flatnonzero(totals), "count": totals[totals > 0]})


def _write_files(
    folder: str, lengths: np.ndarray, block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    code = HuffmanCode(lengths)
    for staged_file in (row for batch in batches for row in batch.to_struct_array()):
        ids = np.concatenate(
            [
                unpack_columns(packet.as_buffer(), "<u4")[0]
                for packet in staged_file["ids"]
            ]
        )
        data, checkpoints = code.encode(ids, block_size)
        doc_ids = staged_file["doc_ids"].values
        token_file = TokenFile(
            lengths,
            np.array([block_size]),
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            lengths_to_offsets(staged_file["lengths"].values.to_numpy()),
            checkpoints,
            data,
        )
        file_name = f"{staged_file['place'].as_py():016x}.bin"
        save_arrays(f"{folder}/ids", file_name, token_file)
        yield pa.record_batch(
            {"file": [file_name], "first_doc_id": doc_ids[:1], "n_ids": [len(ids)]}
        )


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        token_file = TokenFile.open(folder, entry["file"])
        for doc_slice in slice_by_size(
            np.diff(token_file.doc_bounds), _READ_BATCH_TOKENS
        ):
            offsets = token_file.doc_bounds[doc_slice.start : doc_slice.stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        token_file.doc_ids[doc_slice],
                        mask=token_file.doc_id_is_null[doc_slice],
                    ),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(
                        token_file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )
