"""Store a tokenised corpus as bit-packed binary files that give training jobs random access.

A token directory contains:

- `shards/*.bin`: blocks of whole documents, in ascending doc_id order. Token ids use the minimum bit width for the
  vocabulary (see `bit_packing`), and each block is byte-aligned.
- `index`: a Parquet table with one row per block: its `shard`, its byte `offset` in that shard, the `bits` per id,
  the corpus-wide `start` offset of its `n_ids` ids, and its documents' `doc_ids` and `lengths`.

Each task attempt writes a uniquely named shard. The index is written last and references only shards from
successful attempts, so a lost executor leaves at worst an orphaned file. Shards are accessed through PyArrow,
so the directory may be on a shared disk, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from cursus.llm.batches import as_list_array, iter_texts, encode_by_piece, split_batch
from cursus.llm.bit_packing import required_bit_width, pack, unpack
from cursus.operators.running import with_running_totals
from cursus.sources import filesystem
from cursus.sources.scratch import job_scope, stage

DOCUMENTS_PER_SHARD = 20_000
BLOCKS_PER_READER = 64

_WRITE_RESULT_SCHEMA = "shard string, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>"
_SPACING_PROBE = " Two  words,\tone line\r\nand it's 42 . "


@dataclass(frozen=True)
class TextEncoder:
    """A serialised `tokenizers` tokenizer and its end-of-document token id.

    Set `by_word` if the tokenizer discards whitespace and encodes each word independently. Each distinct word in a
    shard is then encoded only once, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    bits: int
    by_word: bool

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> TextEncoder:
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        expected_ids = tokenizer.encode(_SPACING_PROBE, add_special_tokens=False).ids
        if (
            by_word
            and _encode_words(tokenizer, _SPACING_PROBE.split()).flatten().to_pylist()
            != expected_ids
        ):
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        return cls(
            tokenizer.to_str(),
            end_id,
            required_bit_width(max(end_id, *tokenizer.get_vocab().values())),
            by_word,
        )

    def blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the doc_ids, token counts and flattened token ids for each block of about 1 MB of text."""
        for chunk, ids in self._encode(Tokenizer.from_str(self.definition), batches):
            lengths = ids.value_lengths().to_numpy().astype(np.int64)
            yield chunk["doc_id"], lengths + 1, np.insert(
                ids.flatten().to_numpy(), lengths.cumsum(), self.end_id
            )

    def _encode(self, tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]):
        if self.by_word:
            yield from encode_by_piece(
                batches, pc.ascii_split_whitespace, partial(_encode_words, tokenizer)
            )
            return
        for chunk in (
            chunk
            for batch in batches
            for chunk in split_batch(batch, pc.binary_length(batch["text"]))
        ):
            ids = [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in iter_texts(chunk["text"])
            ]
            yield chunk, pa.array(ids, pa.list_(pa.int32()))


def write_token_files(
    documents_df: DataFrame,
    token_dir: str,
    encoder: TextEncoder,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> None:
    """Tokenise every document without truncation and write the result to `token_dir`, which must not exist yet.

    A null or empty text is encoded as just the end-of-document id. Null doc_ids sort first, rows with the same doc_id
    are all written, ordered by text, and other columns are ignored. Empty input produces an empty index.
    """
    spark = documents_df.sparkSession
    if filesystem.exists(spark, token_dir):
        raise FileExistsError(f"{token_dir} exists already")
    shards_uri = _shards_uri(spark, token_dir)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        offset = 0
        fs, path = FileSystem.from_uri(shards_uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{shard_name}") as file:
            for doc_ids, lengths, ids in encoder.blocks(chain([first_batch], batches)):
                list_columns = {
                    "doc_ids": as_list_array(doc_ids, [len(lengths)]),
                    "lengths": as_list_array(lengths, [len(lengths)]),
                }
                yield pa.record_batch(
                    {
                        "shard": [shard_name],
                        "offset": [offset],
                        "n_ids": [len(ids)],
                        **list_columns,
                    }
                )
                offset += file.write(pack(ids, encoder.bits))

    df = documents_df.selectExpr("CAST(doc_id AS bigint)", "text")
    num_shards = max(
        math.ceil(df.count() / documents_per_shard),
        spark.sparkContext.defaultParallelism,
    )
    sorted_df = df.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with job_scope(spark):
        write_results_df = stage(
            sorted_df.mapInArrow(write_shard, _WRITE_RESULT_SCHEMA)
        )
        blocks_df = with_running_totals(
            write_results_df, [], ["shard", "offset"], end="n_ids"
        )
        index_df = blocks_df.withColumns(
            {"bits": lit(encoder.bits), "start": col("end") - col("n_ids")}
        )
        index_df.drop("end").write.parquet(f"{token_dir}/index")


def read_token_files(
    spark: SparkSession, token_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Return each document's `doc_id`, corpus `start` offset, `n_tokens` and `ids`, including the end-of-document id.

    `ids` is an array or, with `as_bytes`, a buffer of little-endian uint32 values suitable for `numpy.frombuffer`.
    """
    shards_uri = _shards_uri(spark, token_dir)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            ids, lengths = _read_ids(shards_uri, block, 0, block["n_ids"]), np.array(
                block["lengths"]
            )
            starts = lengths.cumsum() - lengths
            if as_bytes:
                ids_per_doc = pa.array(
                    [token_ids.tobytes() for token_ids in np.split(ids, starts[1:])],
                    pa.binary(),
                )
            else:
                ids_per_doc = as_list_array(ids.astype(np.int32), lengths)
            columns = {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + starts,
            }
            yield pa.record_batch(columns | {"n_tokens": lengths, "ids": ids_per_doc})

    index_df = spark.read.parquet(f"{token_dir}/index")
    num_partitions = max(
        index_df.count() // BLOCKS_PER_READER, spark.sparkContext.defaultParallelism
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return index_df.repartition(num_partitions).mapInArrow(read_blocks, schema)


def read_range(
    spark: SparkSession, token_dir: str, start: int, count: int
) -> np.ndarray:
    """Return up to `count` token ids from corpus offset `start`, reading only the required byte ranges."""
    end = start + count
    shards_uri = _shards_uri(spark, token_dir)
    chunks = [np.empty(0, "<u4")]
    index_df = spark.read.parquet(f"{token_dir}/index").drop("doc_ids", "lengths")
    overlapping_df = index_df.filter(
        (col("start") < end) & (col("start") + col("n_ids") > start)
    )
    for block in sorted(overlapping_df.collect(), key=lambda row: row["start"]):
        local_start = max(start - block["start"], 0)
        local_end = min(end - block["start"], block["n_ids"])
        chunks.append(
            _read_ids(shards_uri, block, local_start, local_end - local_start)
        )
    return np.concatenate(chunks)


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    lengths = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
    return as_list_array(np.array(encoding.ids, np.int32), lengths)


def _read_ids(shards_uri: str, block: dict, local_start: int, count: int) -> np.ndarray:
    skip_bytes, skip_bits = divmod(local_start * block["bits"], 8)
    fs, path = FileSystem.from_uri(shards_uri)
    with fs.open_input_file(f"{path}/{block['shard']}") as file:
        num_bytes = (skip_bits + count * block["bits"] + 7) // 8
        data = file.read_at(num_bytes, block["offset"] + skip_bytes)
    if len(data) < num_bytes:
        raise EOFError(f"{block['shard']} is shorter than its index says")
    return unpack(data, block["bits"], count, skip_bits)


def _shards_uri(spark: SparkSession, token_dir: str) -> str:
    return filesystem.to_arrow_uri(
        filesystem.qualify_path(spark, f"{token_dir}/shards")
    )
