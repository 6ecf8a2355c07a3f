import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkfold.sources.tables import read_table
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    numbered,
    random_text,
)

pytestmark = pytest.mark.concurrent

FOOTER = "This footer is long enough and sits under many documents."
QUESTION = random_text(40, 50)


def write_tables(data_dir, rows):
    def write_parquet(name, **columns):
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")

    ids, texts = ([row[col_index] for row in rows] for col_index in (0, 1))
    extra_columns = dict.fromkeys(
        ["lang", "source", *CONFLICTING_COLUMN_NAMES], pa.nulls(len(rows), "string")
    )
    extra_columns["n_chars"] = pa.nulls(len(rows), "int64")
    write_parquet(
        "documents",
        doc_id=pa.array(ids, "int64"),
        text=pa.array(texts, "string"),
        **extra_columns,
    )
    write_parquet(
        "labels",
        doc_id=[0, 1, 2, 3, 10, 11, 12, None],
        quality=[1, 1, 1, 1, 0, 0, 0, None],
    )
    write_parquet("benchmark", item_id=[1, None], text=[QUESTION, None])


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_rows = numbered(
        f"{random_text(100 + 10 * seed, seed)}\n{FOOTER}" for seed in range(6)
    )
    low_quality_rows = numbered(
        (random_text(105 + 6 * n, 10 + n).replace(" ", "$$$ ") for n in range(4)), 10
    )
    duplicate_rows = [
        (20, random_text(100, 0)),
        clean_rows[1],
        (21, clean_rows[2][1].replace(" ", "  ", 3)),
    ]
    benchmark_overlap_rows = [(30, f"{random_text(100, 30)} {QUESTION}")]
    benchmark_overlap_rows += [(31, f"{random_text(20_000, 31)} {QUESTION}\n{FOOTER}")]
    write_tables(
        tmp_path,
        [
            *clean_rows,
            *low_quality_rows,
            *duplicate_rows,
            *benchmark_overlap_rows,
            (None, random_text(90, 40)),
            *numbered(EDGE_CASE_TEXTS, 50),
        ],
    )

    final_ids = {0, 1, 2, 3, 4, 5, 31, None}
    expected_ids_per_stage = [
        final_ids | {20, 21, 30},
        final_ids | {20, 21, 30},
        final_ids | {30},
        final_ids,
    ]
    docs_df = source_df = read_table(spark, tmp_path, "documents")
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_per_stage
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == source_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == expected_ids

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(rows) == len(final_ids) and {row.doc_id for row in rows} == final_ids
    assert [row.doc_id for row in rows if FOOTER in row.text] == [31]
    assert all(row.lossless and row.n_tokens == len(row.ids) > 0 for row in rows)
    assert all(row.n_chars == len(row.text) for row in rows)


def test_empty_corpus(spark, tmp_path):
    write_tables(tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
