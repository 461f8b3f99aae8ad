import pyarrow as pa
from pyspark.sql.functions import col

from apklake.llm.batches import CHUNK_BYTES, make_chunk_udf, apply_per_group
from tests.llm.support import collect_sorted_by_id, documents

TEXTS = [
    None,
    "",
    *("x" * (CHUNK_BYTES // 3 + extra) for extra in range(8)),
    "x" * 3 * CHUNK_BYTES,
    "last",
]


def test_chunk_udf_results_align_with_input_rows(spark):
    def describe_chunk(texts: list, ids: list) -> list[tuple]:
        return [
            (doc_id, len(text or ""), len(texts)) for text, doc_id in zip(texts, ids)
        ]

    stats_col = make_chunk_udf(
        describe_chunk, "doc_id long, length long, chunk_rows long"
    )("text", "doc_id")
    rows = collect_sorted_by_id(
        documents(spark, TEXTS).coalesce(1).select("doc_id", stats_col.alias("seen"))
    )
    assert [row["seen"]["doc_id"] for row in rows] == [*range(len(TEXTS))]
    assert [row["seen"]["length"] for row in rows] == [
        len(text or "") for text in TEXTS
    ]
    assert max(row["seen"]["chunk_rows"] for row in rows) < len(TEXTS)


def test_apply_per_group_result_is_valid_after_memory_release(spark):
    groups = documents(spark, TEXTS).groupBy(col("doc_id") % 2)
    rows = collect_sorted_by_id(
        apply_per_group(
            groups,
            lambda group: pa.table(group.select([0, 1]).to_pydict()),
            "doc_id long, text string",
        )
    )
    assert [row["text"] for row in rows] == TEXTS
