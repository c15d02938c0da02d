"""Helpers for building small test corpora. All texts, pages and conversations are synthetic."""

import re
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUMBER, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": NUMBER,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": NUMBER,
    },
    "pages": {"page_id": NUMBER, "url": TEXT, "html": TEXT},
    "benchmark": {"item_id": NUMBER, "text": TEXT},
    "conversations": {"conv_id": NUMBER, "turn": NUMBER, "role": TEXT, "text": TEXT},
    "embeddings": {
        "vec_id": NUMBER,
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}

# Edge cases for word tokenisation.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "no\xa0break\u2003here \x1c \x00",
    "É 😀 İ\x0bß\r\nK",
]


def write_table(folder: Path, name: str, rows: list[tuple], files: int = 3) -> str:
    """Write rows across ``files`` Parquet files and return ``folder`` as a string. Rows may omit trailing columns."""
    columns = SCHEMAS[name]
    records = [dict(zip(columns, row, strict=False)) for row in rows]
    (folder / f"{name}.parquet").mkdir(parents=True)
    for file_index in range(files):
        part = pa.Table.from_pylist(records[file_index::files], pa.schema(columns))
        pq.write_table(part, folder / f"{name}.parquet" / f"part-{file_index}.parquet")
    return str(folder)


def table(
    spark: SparkSession, folder: Path, name: str, rows: list[tuple], files: int = 3
) -> DataFrame:
    return spark.read.parquet(
        f"{write_table(folder, name, rows, files)}/{name}.parquet"
    )


def with_conflicting_columns(rows: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return rows.select(
        "*", *(F.lit("mine").alias(name) for name in column_names.split())
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def uses_python_workers(rows: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", rows._jdf.queryExecution().executedPlan().toString()
        )
    )
