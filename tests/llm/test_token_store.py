import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from linkfold.llm import queries
from linkfold.llm.document_encoder import DocumentEncoder
from linkfold.llm.token_ids import tokenizer_path
from linkfold.llm.token_store import read_token_store, write_token_store
from linkfold.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    random_text,
    assert_same_rows,
    read_table_rows,
    with_clashing_columns,
)

pytestmark = pytest.mark.concurrent


def make_word_encoder(encoder_cls=DocumentEncoder):
    return encoder_cls(
        tokenizer_path(queries.WORD_TOKENIZER_FILE), 1, drops_white_space=True
    )


def reference_token_ids(texts, file_name=queries.WORD_TOKENIZER_FILE, end_id=1):
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


@pytest.mark.parametrize(
    "file_name, end_id, by_word",
    [(queries.WORD_TOKENIZER_FILE, 1, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_edge_case_rows_round_trip_in_id_order(
    spark, configure, tmp_path, file_name, end_id, by_word
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(50_000, 1),
        "ΟΔΟΣ e ́x it 's<|endoftext|>x",
        "a b\x85c",
    ]
    rows = [
        (None, "no id"),
        (3, "same id"),
        (-1, "twice"),
        (-1, "twice"),
        *numbered(texts)[::-1],
    ]
    store_dir = str(tmp_path / "a store")
    encoder = DocumentEncoder(tokenizer_path(file_name), end_id, by_word)
    write_token_store(with_clashing_columns(documents(spark, rows)), store_dir, encoder)

    stored_rows = read_token_store(spark, store_dir).orderBy("start").collect()
    doc_ids, texts = zip(*rows)
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored_rows],
        zip(doc_ids, reference_token_ids(texts, file_name, end_id)),
    )
    assert [row.doc_id for row in stored_rows] == [*sorted(doc_ids[1:]), None]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    filtered_rows = read_token_store(spark, store_dir, "doc_id IN (4, 6)").collect()
    assert_same_rows(
        filtered_rows, [row for row in stored_rows if row.doc_id in (4, 6)]
    )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    fragments = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ] + [" "] * 20
    fragments += [
        "'s",
        "'",
        "The",
        "J",
        "İ",
        "Σ",
        "12",
        "\u0301",
        "\u030c",
        "\u0344",
        "\u0958",
    ]
    fragments += ["\u1100", "\u1161", "…", "😀", "\x00", "<|endoftext|>", "--"]
    fragments += [
        ".",
        ",",
        ".",
        ",",
        "word",
        " Word",
        " J",
        "<|Endoftext|>",
        "É",
        "ß",
        "ñ",
        "µ",
        "ª",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5_000)]
    serialized = make_word_encoder().serialize(pa.array(texts))
    assert [
        np.frombuffer(ids, "<u2").tolist() for ids in serialized
    ] == reference_token_ids(texts)


def test_dictionary_improves_compression_of_short_documents(spark, data_root, tmp_path):
    docs_df = read_table(spark, data_root / "sf0.01", "documents").filter(
        "n_chars < 1500"
    )
    store_sizes = []
    for sample_size in (0, 200):
        write_token_store(
            docs_df,
            str(tmp_path / str(sample_size)),
            make_word_encoder(),
            3,
            30_000,
            sample_size,
        )
        store_sizes.append(
            sum(
                file.stat().st_size for file in tmp_path.glob(f"{sample_size}/frames/*")
            )
        )
    assert store_sizes[1] < 0.85 * store_sizes[0]


def test_reader_ignores_output_of_failed_task_attempts(spark, tmp_path):
    class FailOnceEncoder(DocumentEncoder):
        def serialize(self, texts):
            if (task_context := TaskContext.get()) and not task_context.attemptNumber():
                raise OSError("lost executor")
            return super().serialize(texts)

    write_token_store(
        documents(spark, numbered("abc")),
        str(tmp_path),
        make_word_encoder(FailOnceEncoder),
    )
    assert len(list(tmp_path.glob("frames/*"))) > 1
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.ids for row in stored_rows] == reference_token_ids("abc")


def test_store_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    docs_df = documents(spark, [(1, random_text(100, 1))])
    write_token_store(docs_df, str(tmp_path), make_word_encoder())
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), make_word_encoder())
    # Deliberately corrupt the files to trigger the integrity checks.
    [frames_file] = tmp_path.glob("frames/*")
    frames_file.write_bytes(frames_file.read_bytes()[:-4] + bytes(4))
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, str(tmp_path)).collect()
    (tmp_path / "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(tmp_path))


def test_empty_table_round_trips(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), make_word_encoder())
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_stored_tokens_query_matches_reference_tokenizer(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    )
    encoded = reference_token_ids(text for _, text in docs)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, _), start, ids in zip(
            docs, accumulate(map(len, encoded), initial=0), encoded
        )
    ]
    assert_same_rows(queries.stored_tokens(spark, str(data_dir)).collect(), expected)
