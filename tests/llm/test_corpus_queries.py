import os
import re
import zlib

import duckdb
import pandas as pd
import pytest

from carveout.llm import queries
from tests.compare import assert_matches_sql
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def join_with_table(result_df, folder: str, table_name: str) -> pd.DataFrame:
    table_pdf = pd.read_parquet(f"{folder}/{table_name}.parquet")
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(table_pdf, on=table_pdf.columns[0], validate="one_to_one")
    )


def fold_mask(doc_ids: pd.Series, num_folds: int, fold: int) -> list[bool]:
    return [zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in doc_ids]


@pytest.mark.parametrize(("query", "label"), [(queries.quality_scores, "quality")])
def test_classifier_accuracy_on_held_out_fold(spark, folder, query, label):
    pdf = join_with_table(query(spark, folder), folder, "labels")
    assert pdf.held_out.tolist() == fold_mask(pdf.doc_id, 5, 0)
    assert pdf.score.between(0, 1).all()
    for label_value, group in pdf[pdf.held_out].groupby(label):
        assert (group.predicted == label_value).mean() >= 0.8


def test_language_id_accuracy_on_held_out_fold(spark, folder):
    pdf = join_with_table(queries.languages(spark, folder), folder, "documents")
    assert pdf.held_out.tolist() == fold_mask(pdf.doc_id, 4, 2)
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() >= 0.98


def test_repeated_passages_match_reference_sql(spark, frame, folder, target):
    documents_df = queries.read_table(spark, folder, "documents").select(
        "doc_id", "text"
    )
    edge_cases_df = frame(
        [*EDGE_CASE_ROWS[:5], (9100, "a \n b  c\t\td")], DOCUMENT_SCHEMA
    )
    documents_df.union(edge_cases_df).write.parquet(f"{target}/documents.parquet")
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{target}/documents.parquet/*.parquet'"
        )
        expected = conn.sql(queries.REPEATED_PASSAGES_SQL)
        assert_matches_sql(queries.repeated_passages(spark, target), expected)


def test_page_texts_extracts_article_content(spark, folder):
    pdf = join_with_table(queries.page_texts(spark, folder), folder, "pages")
    assert (pdf.n_chars == pdf.text.map(len)).all()
    for row in pdf.itertuples():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert len(row.text.split()) == len(re.sub("<[^>]*>", " ", article).split())


def test_checksums_shard_balance_and_fingerprints(spark, folder):
    pdf = join_with_table(queries.shard_assignments(spark, folder), folder, "documents")
    assert pdf.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in pdf.text]
    shard_sizes = pdf.groupby("shard")["size"].sum()
    assert (
        shard_sizes.index.tolist() == list(range(16))
        and shard_sizes.max() < 1.3 * shard_sizes.min()
    )
    pdf = join_with_table(queries.near_duplicates(spark, folder), folder, "documents")
    assert pdf.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (pdf.groupby("text").component_id.nunique() == 1).all()
