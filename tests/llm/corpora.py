"""Builders for small test corpora. All texts, addresses and numbers are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row size key spans ids block fingerprint score text_hash masked vector node taken _key a.b".split()

_EXTRA_COLUMN_TYPES = dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
SCHEMAS = {
    "documents": dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    ),
    "labels": dict(doc_id=pa.int64(), quality=pa.int32()),
    "embeddings": dict(vec_id=pa.int64(), embedding=pa.list_(pa.float32())),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "Two WORDS",
    "12 34 %%% 56",
    "ÉCOLE İstanbul ΟΔΟΣ straße e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "no\xa0break em\x1cunit\x85next \x00 nul",
    "\N{BYTE ORDER MARK}🙂🙃 日本語のテキスト 👩‍🔬",
    "it's  they'LL\n\n\n  <|endoftext|> <|ENDOFTEXT|>   ",
    "x" * 70_000,
    " ".join(f"w{i % 977}" for i in range(70_000)),
]


def make_document(doc_id, text, lang=None, source="s") -> dict:
    return dict(
        doc_id=doc_id,
        text=text,
        lang=lang,
        source=source,
        n_chars=None if text is None else len(text),
    )


def make_edge_case_documents() -> list[dict]:
    """Return edge-case texts with widely spaced IDs, a duplicate row, two texts sharing an ID, and a null-ID row."""
    rows = [
        make_document((i - 3) * 2**58 + 777, text, source=[None, "É"][i % 2])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_id_rows = [make_document(5000, "the very same row twice")] * 2 + [
        make_document(5001, "one id"),
        make_document(5001, "two texts"),
    ]
    return [
        *rows,
        *duplicate_id_rows,
        make_document(None, "nobody gave this text an id"),
    ]


def write_corpus(corpus_dir: Path, **tables: list[dict]) -> str:
    """Write each table as three Parquet files, adding `CONFLICTING_COLUMNS`. Omitted tables are written empty."""
    for table_name, column_types in SCHEMAS.items():
        rows = [
            dict.fromkeys(CONFLICTING_COLUMNS, "extra") | row
            for row in tables.get(table_name, [])
        ]
        (corpus_dir / f"{table_name}.parquet").mkdir(parents=True)
        for part in range(3):
            table = pa.Table.from_pylist(
                rows[part::3], pa.schema(column_types | _EXTRA_COLUMN_TYPES)
            )
            pq.write_table(
                table, corpus_dir / f"{table_name}.parquet" / f"{part}.parquet"
            )
    return str(corpus_dir)


def make_documents_df(spark, texts):
    """Create a DataFrame of `texts` with sequential document IDs starting at 0."""
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    )
