import random
from collections import defaultdict

import pytest

from linkfold.llm import queries
from linkfold.llm.line_dedup import (
    apply_keep_bitmaps,
    dedup_lines,
    line_keep_bitmaps,
    remove_shared_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    lower,
    numbered,
    random_text,
    assert_same_rows,
    with_clashing_columns,
)

pytestmark = pytest.mark.concurrent

DUPLICATE_LINE = "A Line That Is Long Enough To Be Dropped When Shared"


def reference_dedup(rows, min_length, min_documents):
    def normalize(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_length
            or len(doc_ids_by_line[normalize(line)]) < min_documents
            or doc_id == max(doc_ids_by_line[normalize(line)])
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize(
    "min_length, min_documents, batch", [(40, 5, 7), (0, 2, 3), (40, 1, 10_000)]
)
def test_dedup_lines_matches_reference(
    spark, configure, min_length, min_documents, batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(batch)
    line_pool = [random_text(9, seed) for seed in range(60)] + [
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
    ] * 4
    line_pool += [
        DUPLICATE_LINE,
        DUPLICATE_LINE.upper(),
        f"\t{DUPLICATE_LINE} \r",
        f" {DUPLICATE_LINE}",
    ] * 8
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(12))) for _ in range(80)]
    rows = numbered([*EDGE_CASE_TEXTS, *texts], -20)
    rows += rows[30:40]
    rng.shuffle(rows)
    result_df = dedup_lines(
        with_clashing_columns(documents(spark, rows)), min_length, min_documents
    )
    actual = result_df.select("doc_id", "n_lines", "n_dropped", "kept_text").collect()
    assert_same_rows(actual, reference_dedup(rows, min_length, min_documents))


def test_rows_with_null_or_duplicate_ids_are_not_merged(spark):
    rows = [
        (None, f"a\n{DUPLICATE_LINE}"),
        (None, f"{DUPLICATE_LINE}\nb"),
        (-1, f"c\n{DUPLICATE_LINE}"),
        (-1, "d\ne"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = remove_shared_lines(docs_df, min_documents=3)
    assert result_df.columns == docs_df.columns
    assert sorted(row.text for row in result_df.collect()) == [
        "a",
        "b",
        f"c\n{DUPLICATE_LINE}",
        "d\ne",
    ]


def test_bitmaps_are_compact_and_apply_only_to_matching_text(spark):
    long_text = "\n".join([DUPLICATE_LINE] * 50_000 + ["end"])
    docs_df = documents(spark, [(1, long_text), (2, DUPLICATE_LINE)])
    bitmaps_df = line_keep_bitmaps(docs_df, min_documents=2)
    [bitmap_row] = bitmaps_df.collect()
    assert bitmap_row.id == 1 and len(bitmap_row.keep_bitmap) < 100
    result_df = apply_keep_bitmaps(
        documents(spark, [(1, long_text), (1, "edited")]), bitmaps_df
    )
    assert_same_rows(
        result_df.select("n_dropped", "kept_text").collect(),
        [(50_000, "end"), (0, "edited")],
    )


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_line_dedup_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        spark, data_dir, queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL
    )
