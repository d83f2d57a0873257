"""Helpers for building small document tables. All text is synthetic test data."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import create_small_df

Document = tuple[int | None, str | None]

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc variant place cut matches number count start length rank score Kept n_words N_TOKENS fingerprint "
    "token_ids cleaned_text label a.b"
).split()
# Two texts that collide under Spark's 32-bit hash.
HASH_COLLISION_TEXTS = "page 0005724", "page 0303329"


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences that mix synthetic words with English stop words, three sentences per line."""
    rng = Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sé",
        "vor",
        "ni",
        "pa",
        "dul",
        "ß",
        "om",
    ]
    parts = []
    for position in range(1, num_words + 1):
        is_stop_word = rng.random() < 0.3
        word = (
            rng.choice(["the", "of", "a", "and", "is"])
            if is_stop_word
            else "".join(rng.choices(syllables, k=3))
        )
        parts.append(
            word
            + (".\n" if position % 30 == 0 else ". " if position % 10 == 0 else " ")
        )
    return "".join(parts).rstrip(". \n") + "."


def edge_case_texts() -> list[str | None]:
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "Two words",
        "I'm sure they'll say it's 42nd...  'Quoted' ''s\r\n\n  indented \n",
        "no\xa0break\u2003em\x85next\x1cfile \x00 nul",
        "ÉCOLE École 世界 \U0001f375\u200d\U0001f525 e\u0301 İ <|endoftext|>",
        "la " * 70,
        "x" * 3000,
        generate_prose(1),
        generate_prose(1),
        generate_prose(1).upper(),
        generate_prose(1, 45) + " " + generate_prose(2),
    ]


def edge_case_documents() -> list[Document]:
    """Pair :func:`edge_case_texts` with unique, unordered IDs, including extreme 64-bit values."""
    texts = edge_case_texts()
    ids = [-(2**63), 2**63 - 2, *Random(0).sample(range(-5, 100), len(texts) - 2)]
    return list(zip(ids, texts, strict=True))


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_small_df(spark, list(rows), "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit("own"), F.lit(name)) for name in CONFLICTING_COLUMNS}
    )


def assert_columns_preserved(result: pa.Table, *replaced_columns: str) -> None:
    """Assert that column names are unique and conflicting columns other than ``replaced_columns`` are unchanged."""
    assert len({name.lower() for name in result.column_names}) == result.num_columns
    for name in CONFLICTING_COLUMNS:
        if name.lower() not in replaced_columns:
            assert result[name].to_pylist() == [[("own", name)]] * result.num_rows


def write_corpus(
    data_dir: Path, rows: Sequence[Document], labels: Sequence[tuple] = ()
) -> str:
    """Write the input tables for the named queries; ``conversations`` has two turns per document."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "n_chars": long_type,
            },
            [(*row, None, len(row[1] or "")) for row in rows],
        ),
        "labels": ({"doc_id": long_type, "quality": pa.int32()}, labels),
        "conversations": (
            {
                "conv_id": long_type,
                "turn": long_type,
                "role": string_type,
                "text": string_type,
            },
            [
                (doc_id, turn, role, text)
                for doc_id, text in rows
                for turn, role in enumerate(("user", "assistant"))
            ],
        ),
    }
    for name, (columns, records) in tables.items():
        row_dicts = [dict(zip(columns, record, strict=True)) for record in records]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def label_connected_components(nodes: Sequence, has_edge) -> list[int]:
    """Label each node with the lowest index in its connected component, testing ``has_edge`` pairwise."""
    roots = list(range(len(nodes)))
    for j in range(len(nodes)):
        for i in range(j):
            if roots[i] != roots[j] and has_edge(nodes[i], nodes[j]):
                low, high = sorted((roots[i], roots[j]))
                roots = [low if root == high else root for root in roots]
    return roots
