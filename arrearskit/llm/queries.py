"""Each operator applied to its whole table; every function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearskit.llm import (byte_pairs, collocations, fill_in_middle, hilbert_shards, language_mixture, lexical_packing, page_text,
                            quality_network, segment_search, simhash, template_leaks, url_filter)
from arrearskit.session import materialize

# Domains and path starts whose pages are wanted or not; the longest rule that fits a URL decides.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
REJECT_BELOW = 0.7  # documents of lower quality scores go


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    text = page_text.extract_text(_table(spark, data_dir, "pages"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, literally or with other numbers and names."""
    return template_leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return lexical_packing.pack_documents(_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return segment_search.search(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is wanted, by rule or else by the language models."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; every fifth document is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    models = language_mixture.fit_languages(docs.where(_fold(5) != 0))
    found = language_mixture.detect_languages(docs.select("doc_id", "text"), models)
    return found.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(True)).alias("held_out"), "lang_pred", "score", "languages")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, radius=4)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal row counts along a Hilbert curve over language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = materialize(_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "document_sizes")
    placed = hilbert_shards.assign_shards(docs, ["lang", "source", "size"], ["doc_id", "text_crc32"], shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; every fourth document is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    net = quality_network.fit_quality(docs.where(_fold(4) != 2), _table(spark, data_dir, "labels"))
    scored = quality_network.score_quality(docs.select("doc_id", "text"), net)
    return scored.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(True)).alias("held_out"), "score",
                         (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))


def filled_in_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill in the middle: where it was cut, and digests of the result and of the text restored."""
    made = fill_in_middle.rearrange(_table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restore(F.col("arranged"), F.col("form"))
    digests = [F.sha2(c.cast("binary"), 256).alias(name) for c, name in ((F.col("arranged"), "output_sha256"), (restored, "restored_sha256"))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two to five words in the documents of every language."""
    return collocations.find_collocations(_table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of their ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
    decoded = byte_pairs.decode_ids(encoded, vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
