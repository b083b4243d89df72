"""Small synthetic corpora for tests."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "x",
    "Two Words",
    "  padded   with  spaces  ",
    "trailing space ",
    "nul\0byte and \x1c\x1f separators \x85 too",
    "no\u00a0break \u00a0 and\u2003em \u3000 spaces",
    "ÉCOLE École école İstanbul STRASSE straße ǅ",
    "漢字と かな 😀😀 👩\u200d👩\u200d👧 e\u0301",
    "line one\r\nline one\r\n\n\nline one\nline one",
    "▁marked ▁ words▁ ▁▁ here▁",
    "<s> tags </s> <unk>\n\n<|endoftext|> a<|endoftext|>b",
    "don't it's we'll 'quoted' a.b,c;d:e!f?g 3.14 1,000!!",
    "12345 67890 !!! ???",
    "y" * 5000,
    "echo " * 400,
]


def words(seed: int, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(seed, count, syllables))


def documents(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: list
) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text)`` rows and extra string columns."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def labelled(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "label": label} for doc_id, label in rows],
        pa.schema({"doc_id": pa.int64(), "label": pa.int32()}),
    )
    return spark.createDataFrame(table)


def by_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple if several columns are given."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def get_sample_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(f"{get_sample_dir(scale)}/{table}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))
