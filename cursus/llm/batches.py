"""Helpers for processing Arrow record batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
CACHE_BYTES = 64 << 20
PIECES_PER_CALL = 500


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Iterate over the texts as Python strings, replacing nulls with empty strings."""
    return (text.as_py() or "" for text in texts)


def as_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert lists of `width` numbers to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), width)


def as_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int64), pa.int32()), values
    )


def split_batch(
    batch: pa.RecordBatch, sizes: pa.Array, target_size: int = SLICE_BYTES
) -> list[pa.RecordBatch]:
    """Split a batch into row slices whose summed `sizes` exceed `target_size` by at most one row."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    )
    return [batch[start:end] for start, end in zip(starts, [*starts[1:], len(sizes)])]


def encode_by_piece(
    batches: Iterable[pa.RecordBatch],
    split: Callable[[pa.Array], pa.ListArray],
    encode: Callable[[list[str]], pa.ListArray],
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield batch slices with the token ids of each `text`, obtained by concatenating the ids of its pieces.

    Words repeat, so results are cached per task and `encode` is called only on cache misses. When the cache exceeds
    `CACHE_BYTES`, the newer half is evicted, since the older half includes the frequent pieces.
    """
    cached_pieces, cached_ids = pa.array([], pa.string()), pa.array(
        [], pa.list_(pa.int32())
    )
    for batch in batches:
        chunks = split_batch(batch, pc.binary_length(batch["text"]))
        cached_pieces, indices, nb_pieces = _dictionary_encode_pieces(
            cached_pieces, [split(chunk["text"].fill_null("")) for chunk in chunks]
        )
        cache_misses = (
            cached_pieces[offset : offset + PIECES_PER_CALL]
            for offset in range(len(cached_ids), len(cached_pieces), PIECES_PER_CALL)
        )
        cached_ids = pa.concat_arrays(
            [
                cached_ids,
                *(encode(np.asarray(pieces).tolist()) for pieces in cache_misses),
            ]
        )
        for chunk, counts in zip(chunks, nb_pieces):
            piece_ids = cached_ids.take(indices[: counts.sum()].combine_chunks())
            indices = indices[counts.sum() :]
            text_ends = piece_ids.offsets.to_numpy()[np.cumsum(counts)]
            yield chunk, as_list_array(
                piece_ids.flatten(), np.diff(text_ends, prepend=0)
            )
        while cached_pieces.nbytes + cached_ids.nbytes > CACHE_BYTES:
            cached_pieces, cached_ids = (
                cached_pieces[: len(cached_pieces) // 2],
                cached_ids[: len(cached_pieces) // 2],
            )
        # The worker is reused after this task, and Arrow's pool would retain the memory of the batch's hash table.
        pa.default_memory_pool().release_unused()


def _dictionary_encode_pieces(
    cached_pieces: pa.Array, piece_lists: list[pa.ListArray]
) -> tuple[pa.Array, pa.ChunkedArray, list[np.ndarray]]:
    """Return the dictionary (cached pieces, then new ones), each piece's index in it, and the piece count per text."""
    encoded = pa.chunked_array(
        [cached_pieces, *(pieces.flatten().cast(pa.string()) for pieces in piece_lists)]
    ).dictionary_encode()
    indices = pa.chunked_array([chunk.indices for chunk in encoded.chunks], pa.int32())[
        len(cached_pieces) :
    ]
    dictionary = encoded.chunks[-1].dictionary if encoded.num_chunks else cached_pieces
    return (
        dictionary,
        indices,
        [pieces.value_lengths().to_numpy() for pieces in piece_lists],
    )
