"""Byte-level byte-pair encoding (BPE) and decoding with a published vocabulary of token ranks.

A regex splits the text into pre-tokens. Those that are a single vocabulary token are resolved by a minimal perfect
hash. The others start as a linked list of bytes, and a heap is used to repeatedly merge the lowest-ranked adjacent
pair, leftmost first, so even a very long pre-token takes only O(n log n) time.

No shuffle is needed, and only the vocabulary is sent to the tasks.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cursus.llm.batches import as_list_array, encode_by_piece, split_batch
from cursus.llm.perfect_hash import PerfectHash
from cursus.llm.pre_tokens import PreTokenizer

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1


class Vocabulary:
    """A BPE vocabulary in which each token's rank is its id. All 256 single bytes must be tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = PreTokenizer(pattern)
        self.byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self.whole_tokens = PerfectHash(list(ranks))
        self.slots = sorted(
            ranks.items(), key=lambda entry: self.whole_tokens.slot(entry[0])
        )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        # merges[left][right] is the id of the merged token. The last entry stays empty for _NO_TOKEN lookups.
        self.merges: list[dict[int, int]] = [{} for _ in range(len(self.tokens) + 1)]
        for token, rank in ranks.items():
            for split_pos in range(1, len(token)):
                if token[:split_pos] in ranks and token[split_pos:] in ranks:
                    self.merges[ranks[token[:split_pos]]][
                        ranks[token[split_pos:]]
                    ] = rank

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        ids, lengths = array("i"), []
        for piece in map(str.encode, pieces):
            token, rank = self.slots[self.whole_tokens.slot(piece)]
            piece_ids = [rank] if token == piece else self._merge(piece)
            ids.fromlist(piece_ids)
            lengths.append(len(piece_ids))
        return as_list_array(np.asarray(ids, np.int32), lengths)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes (empty for a null list). Raise on an unknown or null id."""
        tokens = self.tokens.take(id_lists.flatten())
        if tokens.null_count:
            raise IndexError("A token id is null or not in the vocabulary")
        return pc.binary_join(
            as_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
        )

    def _merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges, indexing tokens by start offset. Heap entries are `rank << 32 | pos` and may be stale."""
        merges, size = self.merges, len(piece)
        ids = [*map(self.byte_ids.__getitem__, piece), _NO_TOKEN]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            rank << 32 | pos
            for pos in range(size - 1)
            if (rank := merges[ids[pos]].get(ids[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            merged_id, left = entry >> 32, entry & 0xFFFFFFFF
            right = next_pos[left]
            if merges[ids[left]].get(ids[right]) != merged_id:
                continue
            ids[left], ids[right] = merged_id, _NO_TOKEN
            before, after = prev_pos[left], next_pos[right]
            next_pos[left], prev_pos[after] = after, left
            if (rank := merges[ids[before]].get(merged_id)) is not None:
                heappush(heap, rank << 32 | before)
            if (rank := merges[merged_id].get(ids[after])) is not None:
                heappush(heap, rank << 32 | left)
        return [token for token in ids if token != _NO_TOKEN]


def encode(
    documents: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, plus the `decoded` bytes if `with_decoded`.

    Null and empty texts produce no ids. There are no special tokens: their strings are encoded as ordinary text.
    Duplicate rows and rows with a null `doc_id` are preserved, and other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids in encode_by_piece(
            batches, vocabulary.split, vocabulary.encode_pieces
        ):
            columns = {"doc_id": chunk["doc_id"], "ids": ids}
            yield pa.record_batch(
                columns | ({"decoded": vocabulary.decode(ids)} if with_decoded else {})
            )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return documents.selectExpr("CAST(doc_id AS bigint)", "text").mapInArrow(
        encode_batches, schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id` and the `decoded` bytes of its `ids`, which may end mid-character.

    Null `ids` decode to empty bytes. An out-of-vocabulary id fails the job.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, batch["ids"].value_lengths()):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": vocabulary.decode(chunk["ids"]),
                    }
                )

    return encoded.selectExpr("CAST(doc_id AS bigint)", "ids").mapInArrow(
        decode_batches, "doc_id bigint, decoded binary"
    )
