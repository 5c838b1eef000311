"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import struct
import zlib
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from reelfit.llm.encoding import default_tokenizer_path
from reelfit.sources.tables import create_local_df, table_path

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row_key row score label value learn words found size length piece start shard position serial fingerprint node "
    "held_out n_items n_words copy_no trusted origin n_ratings _salt _row_key"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ne ri so mul en or ith ba ke du lo"
) -> str:
    """Generate sentences of random pseudo-words. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "two WORDS"),
    (6, "Straße ÉTÉ é 世界 \U0001f3ac a b   x y \x00 \x1c"),
    (7, "12345 #*$ %&|<> !!!"),
    (8, "x" * 70_000),
    (9, generate_text(9, 40_000)),
    (10, "again " * 300),
    (11, "same line\n\nsame line\r\nsame line\n \n \n"),
    (12, "it's  \n\n<|endoftext|> we'll.. go,\n\n  on é.\n"),
    *[(13, generate_text(13, 60))] * 4,
    (13, generate_text(14, 60)),
    (None, generate_text(15, 60)),
    (None, generate_text(16, 60)),
    (None, None),
    (-(2**63), generate_text(17, 30)),
    (2**63 - 1, generate_text(17, 30)),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition documents DataFrame, with extra columns that collide with internal column names."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("clash")))


def create_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``label`` columns."""
    return create_local_df(spark, rows, "doc_id bigint, label int")


def to_text_array(*texts: str) -> pa.Array:
    """Convert texts to the Arrow array type that Spark tasks receive."""
    return pa.array(texts, pa.large_string())


def write_corpus(
    output_dir: Path, rows: Sequence[Document], benchmark: Sequence[Document] = ()
) -> str:
    """Write the documents, labels and benchmark tables. Language and labels are set for most rows, otherwise null."""
    ids, texts = (
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate((pa.int64(), pa.string()))
    )
    lang = pa.array([("aa", "aa", None)[i % 3] for i in range(len(rows))], pa.string())
    label = pa.array([(1, None, 1, 1)[i % 4] for i in range(len(rows))], pa.int32())
    items = pa.Table.from_pylist(
        [{"item_id": item_id, "text": text} for item_id, text in benchmark],
        pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    )
    tables = {
        "documents": pa.table(
            {
                "doc_id": ids,
                "text": texts,
                "lang": lang,
                **dict.fromkeys(COLLIDING_COLUMN_NAMES, lang),
            }
        ),
        "labels": pa.table(
            {
                "doc_id": ids,
                "quality": label,
                "toxic": label,
                "text": lang,
                "label": lang,
            }
        ),
        "benchmark": items.append_column("doc_id", items["item_id"]),
    }
    for name, table in tables.items():
        pq.write_table(table, table_path(str(output_dir), name))
    return str(output_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            table_path(data_dir, name), columns=list(columns)
        ).to_pylist()
    ]


def is_held_out(doc_id: int | None, n_folds: int, fold: int) -> bool | None:
    """Return whether ``doc_id`` hashes to the given fold, or None for a null id."""
    return (
        None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds == fold
    )


def token_ids(text: str | None, eos_id: int) -> list[int]:
    """Encode the whole text directly with the tokenizer and append ``eos_id``."""
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, eos_id]


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())
