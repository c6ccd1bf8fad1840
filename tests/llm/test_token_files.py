"""Test packed token files against the `tokenizers` library and verify round trips."""

import zlib
from itertools import accumulate, chain

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from cursus.llm import queries, token_files
from cursus.llm.bit_packing import required_bit_width, pack, unpack
from cursus.llm.corpus import get_vocabulary_path
from tests.llm.corpora import make_documents_df
from tests.support.tables import assert_same_rows


@pytest.mark.usefixtures("many_tasks")
def test_shards_match_reference_tokenizer_in_document_order(
    spark, corpus, documents, tmp_path
):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(queries.WORD_TOKENIZER)))
    rows = sorted(
        documents,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"], row["text"]),
    )
    ids_per_doc = [
        np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        for row in rows
    ]
    expected = [
        dict(
            doc_id=row["doc_id"],
            start=start,
            n_tokens=len(token_ids),
            ids_crc32=zlib.crc32(token_ids),
        )
        for row, token_ids, start in zip(
            rows, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    ]
    output_dir = tmp_path / "tokens é 100%"
    assert_same_rows(
        queries.pack_token_ids(spark, corpus, output=str(output_dir)), expected
    )
    shards = sorted(output_dir.glob("shards/*.bin"))
    assert len(shards) == spark.sparkContext.defaultParallelism
    assert (
        b"".join(shard.read_bytes() for shard in shards)
        == np.concatenate(ids_per_doc).astype("<u2").tobytes()
    )


def test_small_vocabulary_uses_minimal_bit_width_and_supports_range_reads(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    tokenizer = Tokenizer(
        models.WordLevel({f"w{i}": i for i in range(20)}, unk_token="w0")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "small.json"))
    encoder = token_files.TextEncoder.from_file(tmp_path / "small.json", end_id=20)
    output_dir = str(tmp_path / "tokens")
    ids_per_doc = [[i * j % 20 for j in range(i % 13)] for i in range(60)]
    docs_df = make_documents_df(
        spark,
        [
            " ".join(f"w{token_id}" for token_id in token_ids)
            for token_ids in ids_per_doc
        ],
    )
    token_files.write_token_files(docs_df, output_dir, encoder)
    (tmp_path / "tokens" / "shards" / "00000000-of-a-lost-executor.bin").write_bytes(
        b"\xff" * 9
    )

    assert encoder.bits == 5
    assert [
        row.ids
        for row in sorted(token_files.read_token_files(spark, output_dir).collect())
    ] == [[*token_ids, 20] for token_ids in ids_per_doc]
    token_stream = list(
        chain.from_iterable([*token_ids, 20] for token_ids in ids_per_doc)
    )
    for start, count in [(0, 1), (33, 150), (len(token_stream) - 3, 10), (5, 0)]:
        assert (
            token_files.read_range(spark, output_dir, start, count).tolist()
            == token_stream[start : start + count]
        )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs_df, output_dir, encoder)


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        token_files.TextEncoder.from_file(
            get_vocabulary_path("byte_bpe_50k.json"), end_id=0, by_word=True
        )


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_round_trips_at_every_bit_width(bits):
    token_ids = np.r_[
        0, 2**bits - 1, np.random.default_rng(bits).integers(2**bits, size=99)
    ]
    packed = pack(token_ids, bits)
    assert required_bit_width(2**bits - 1) == bits and len(packed) == -(
        -len(token_ids) * bits // 8
    )
    assert int.from_bytes(packed, "little") == sum(
        int(token_id) << bits * i for i, token_id in enumerate(token_ids)
    )
    assert (
        unpack(packed, bits, 94, skip_bits=7 * bits).tolist() == token_ids[7:].tolist()
    )
    with pytest.raises(ValueError, match="does not fit"):
        pack(token_ids + 1, bits)
