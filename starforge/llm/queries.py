"""The corpus operators applied to the tables stored below a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm import (decontamination, exact_dedup, html_text, jaccard_join, language, lexical_search, lm_scoring, packing, quality,
                           token_counts, toxicity, warc)
from starforge.sources.tables import read_table


def _tokenizer_file(name: str, folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packing_tokenizer(folder: str | None = None) -> str:
    """Definition of the tokenizer that documents are packed with; ``folder`` defaults to TOKENIZER_DIR."""
    return _tokenizer_file("byte_bpe_50k.json", folder).decode()


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC and list the records read back."""
    return warc.archive_round_trip(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of the labels is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    return language.predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), packing_tokenizer(tokenizer_dir))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count every document's tokens under the pieces of a public vocabulary, made likely by their merge ranks."""
    vocabulary = token_counts.probabilities_from_ranks(
        token_counts.read_vocabulary(_tokenizer_file("piece_bpe_32k.model", tokenizer_dir)))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def good_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents; good ones have quality and are not toxic."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and say whether it is kept."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), good_labels(spark, data_dir))


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its closeness to the documents labelled good."""
    docs = read_table(spark, data_dir, "documents")
    good = good_labels(spark, data_dir).where("good").select("doc_id", "good").distinct()
    return lm_scoring.cross_entropy_difference(
        docs.join(good.hint("shuffle_hash"), "doc_id", "left"), F.col("good"), scored=docs)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of word shingles are nearly equal."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"), words=4, percent=85)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that hold passages of the benchmark, with the items concerned."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity; a third of the labels is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    return toxicity.score_toxicity(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def documents_ranked_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that answer each benchmark item best."""
    return lexical_search.ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
