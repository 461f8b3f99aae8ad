"""Helpers for building and inspecting small document DataFrames in tests."""

import re
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c",
    "one",
    "Zwei  WÖRTER\r\n",
    "İstanbul ΟΔΟΣ Kelvin a b c d e\u0085f ﻿bom",
    "😀 astral 𝒳 and \x00 nul, é combining",
    "日本語のテキスト。句読点、だけ",
    "it's  'll 've\n\n\nX <|endoftext|> 12345,67 ...",
    "1234 5678 !!! ???",
]
# Names that collide with the operators' output or internal columns, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = [
    "_fields",
    "_key",
    "_value",
    "_row",
    "key",
    "original",
    "words",
    "host",
    "first",
    "a.b",
    "c`d",
]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **columns,
):
    """Create a documents DataFrame with one row per text. ``lang`` and ``source`` may be passed as lists."""
    nulls = [None] * len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    rows = zip(
        ids or range(len(texts)),
        texts,
        columns.get("lang", nulls),
        columns.get("source", nulls),
        lengths,
    )
    return spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    return docs.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ),
    )


def assert_preserves_other_columns(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0),
    )


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
