"""Each corpus operator applied to its whole table, with production parameters.

Texts and ids come from ``documents``, ``pages`` and ``embeddings`` in a folder of
``<table>.parquet``; long outputs are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import collocations, extraction, language, licences, mixture, nearest, quality, repeats, similarity, tokens, toxicity
from tablewright.sources.tables import read_table


def rank_file() -> str:
    """The rank file of the usual vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = tokens.encode(docs, rank_file()).select("doc_id", "n_tokens", "tokens")
    return tokens.decode(coded, rank_file()).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model of those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~language.held_out()))
    return language.predict_language(docs, model).select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by four-word shingles with a Jaccard similarity of 0.85."""
    return similarity.similar_documents(read_table(spark, data_dir, "documents"), width=4, threshold=85)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences that each document names."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 20 words and more that occur earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all vectors to every hundredth one."""
    return nearest.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extraction.extract_text(pages, extraction.learn_tag_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~language.held_out()).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", language.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents so that sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixture.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document, and judge it by the policy for clean prose."""
    rows = quality.ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failed_rules",
                       (~quality.passes(quality.BASE)).alias("base_failed"), quality.passes(quality.CLEAN_PROSE).alias("kept"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents").select("text", "lang"))
