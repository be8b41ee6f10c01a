"""Operators and pipeline stages on empty tables and on odd rows; all rows are made up for the tests."""

import os

import pytest

import corpus_pipeline
from arrearskit.llm import queries

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, score double, fingerprint string, shard int",
    "labels": "doc_id long, quality int, toxic int, text string",
    "benchmark": "item_id long, text string, hash long",
    "pages": "page_id long, url string, html string, text string, host string, path string, score double",
    "embeddings": "vec_id long, embedding array<float>, score long, rank int",
}
LONG = "a very long text with many words and numbers 12 " * 20_000
SAME = "the same words stand in several rows of this table and nobody minds"
ROWS = {
    "documents": [(1, SAME, "en", "a", 3, 1.0, "x", 9), (1, SAME, "en", "a", 3, 1.0, "x", 9), (2, SAME, None, None, None, None, None, None),
                  (3, None, "en", "b", 0, None, None, None), (4, "", "en", "b", 0, None, None, None), (5, LONG, "de", "b", 1, None, None, None),
                  (None, "no id but words in it", None, None, None, None, None, None), (6, "\x00 \u2028 \U0001F600", "xx", "c", 1, None, None, None)],
    "labels": [(1, 1, 0, "t"), (1, 1, 0, "t"), (5, 0, None, None), (None, 1, 1, None), (2, None, None, None), (77, 0, 0, None)],
    "benchmark": [(1, "an item that is nowhere else to be found here", 1), (None, SAME, 2), (2, None, 3), (3, "", 4)],
    "pages": [(1, "http://a.com/x", "<p>" + SAME, "", "", "", 1.0), (1, "http://a.com/x", "<p>" + SAME, "", "", "", 1.0), (2, None, None, None, None, None, None),
              (3, "", "<!-- <p>", None, None, None, None), (None, "http://b.net/es/1", "<p>" + LONG, None, None, None, None)],
    "embeddings": [(0, [1.0, 2.0], 1, 1), (0, [1.0, 2.0], 1, 1), (1, [], 1, 1), (100, [3.0], None, None), (None, None, None, None)],
}
QUERIES = [queries.page_main_text, queries.benchmark_leaks, queries.packed_sequences, queries.nearest_vectors,
           queries.url_verdicts, queries.document_languages, queries.near_duplicate_classes, queries.document_shards, queries.document_quality,
           queries.filled_in_middles, queries.phrase_collocations, queries.token_ids]
# Rows in the result: of the table read, or fixed by the query.
SIZES = {"page_main_text": "pages", "url_verdicts": "pages", "personal_data_spans": "documents", "document_languages": "documents",
         "near_duplicate_classes": "documents", "document_shards": "documents", "document_quality": "documents",
         "filled_in_middles": "documents", "token_ids": "documents"}


@pytest.fixture(scope="module", params=["empty", "odd"])
def tables(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(request.param))
    for name, schema in TABLES.items():
        rows = ROWS[name] if request.param == "odd" else []
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_queries_accept_odd_and_empty_tables(spark, tables, query):
    found = query(spark, tables).collect()
    if query.__name__ in SIZES:
        assert len(found) == spark.read.parquet(f"{tables}/{SIZES[query.__name__]}.parquet").count()


def test_pipeline_stages_keep_columns_and_clean_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.dtypes == docs.dtypes, name
        assert kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, tables).columns[:3] == ["doc_id", "start", "length"]


def test_pipeline_on_documents(spark, small_dir):
    assert os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    by_name = dict(corpus_pipeline.STAGES)
    classes = queries.near_duplicate_classes(spark, small_dir)
    kept = by_name["near duplicates"](spark, docs, small_dir)
    assert kept.count() == classes.select("component_id").distinct().count()
    masked = by_name["personal data"](spark, docs, small_dir)
    assert masked.where("text rlike '@mail[0-9]+[.]example[.]com'").count() == 0
    assert masked.where("n_chars <> length(text)").count() == 0
