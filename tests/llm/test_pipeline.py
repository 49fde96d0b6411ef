import hashlib

import pytest

import corpus_pipeline
from formsift.sources.tables import create_small_table
from tests.llm.corpora import documents, replace_random_words, generate_prose
from tests.llm.test_quality import LABELS_SCHEMA, make_example_text


def write_corpus(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_small_table(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    texts = {doc_id: make_example_text(doc_id) for doc_id in range(80)} | {
        81: generate_prose(81, 60_000),
        83: generate_prose(83, 300),
    }
    rows = [(doc_id, text, None) for doc_id, text in texts.items()]
    rows += [
        (100, texts[1].replace(" ", "\n"), "x"),
        (101, replace_random_words(texts[83], 2, 0), "x"),
        (None, texts[3], "x"),
    ]
    rows += [rows[5], (102, None, "x"), (103, "", "x")]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(doc_id, doc_id % 2) for doc_id in range(60)]
    )

    encoded_rows = corpus_pipeline.run(spark, data_dir).collect()
    ids = [row.doc_id for row in encoded_rows]
    assert set(ids) == {doc_id for doc_id in texts if doc_id % 2}
    assert {ids.count(doc_id) for doc_id in ids} == {1, 2}
    assert all(
        row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        for row in encoded_rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, tmp_path, name, stage):
    empty_df = documents(spark, [])
    result_df = stage(spark, empty_df, write_corpus(spark, tmp_path, [], []))
    assert result_df.collect() == []
    assert result_df.dtypes == empty_df.dtypes or name == corpus_pipeline.STAGES[-1][0]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("exact_dedup", [1, 4]),
        ("minhash_near_dedup", [1, 2, 3, 4]),
        ("mix_sources", [4]),
        ("bpe_encode", [1, 2, 3, 4]),
    ],
)
def test_downstream_stages_handle_null_and_empty_texts(spark, name, kept):
    docs = documents(spark, [(1, None), (2, ""), (3, None), (4, "two words")])
    assert (
        sorted(
            row.doc_id
            for row in dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect()
        )
        == kept
    )
