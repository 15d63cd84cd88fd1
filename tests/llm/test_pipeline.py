import random

import pytest

import corpus_pipeline
from carveout.llm.cluster import checkpoint_to_storage
from tests.compare import to_multiset, values
from tests.llm.corpora import EDGE_CASE_ROWS, prose, random_sentence

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic benchmark item used to test decontamination.
BENCHMARK_ITEM = random_sentence(random.Random(0), 16, "bb")


@pytest.fixture
def folder(frame, target) -> str:
    frame([(1, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        f"{target}/benchmark.parquet"
    )
    return target


def make_documents(frame, rows, lang: str | None = "aa"):
    return frame(
        [(doc_id, text, lang, "web", -1) for doc_id, text in rows], DOCUMENT_SCHEMA
    )


def test_each_stage_removes_the_expected_documents(spark, frame, folder, cluttered):
    rng = random.Random(1)
    clean_texts = {doc_id: prose(rng, 8) for doc_id in range(40)}
    unique_text = random_sentence(rng, 30)
    dirty_texts = {
        100: "1234 !!!",
        101: None,
        102: clean_texts[3].upper(),
        103: f"{unique_text}\n{clean_texts[4]}",
        104: f"{clean_texts[5]}\n{clean_texts[6]}",
        105: f"{prose(rng, 3)} {BENCHMARK_ITEM}",
    }
    docs_df = cluttered(make_documents(frame, (clean_texts | dirty_texts).items()))
    schema, removed_per_stage = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        ids_before = set(values(docs_df, "doc_id"))
        docs_df = checkpoint_to_storage(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == schema
        removed_per_stage.append(ids_before - set(values(docs_df, "doc_id")))
    assert removed_per_stage == [{100, 101}, {102}, {104}, {105}]
    expected = [(doc_id, text, -1) for doc_id, text in clean_texts.items()] + [
        (103, unique_text, len(unique_text))
    ]
    assert to_multiset(docs_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )
    assert set(
        to_multiset(docs_df.select("language", "contaminated", "n_words", "aside"))
    ) == {("extra",) * 4}
    packed_df = corpus_pipeline.pack_into_sequences(spark, docs_df, folder)
    assert values(packed_df, "doc_id") == [*clean_texts, 103]


def test_handles_edge_case_rows_without_language_labels(spark, frame, folder):
    make_documents(frame, EDGE_CASE_ROWS, lang=None).write.parquet(
        f"{folder}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, folder).filter("piece = 0")
    assert values(packed_df, "doc_id") == [None, -9007, 9004, 9005, 9006, 9006]


def test_handles_empty_corpus(spark, frame, folder):
    make_documents(frame, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
