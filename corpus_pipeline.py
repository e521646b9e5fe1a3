"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Stages decide on rows, not on ids: an id on two texts has each judged for itself, and rows
without an id are handled like others. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm import decontamination, exact_dedup, jaccard_join, packing, quality
from starforge.llm.queries import good_labels, packing_tokenizer
from starforge.llm.storage import stored
from starforge.operators.joins import rows_among, rows_not_among
from starforge.sources.tables import read_table


#: Names a row by its id and text while a stage decides on it.
KEY = "row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key that sorts by id; rows without an id come last."""
    number = F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("~"))
    return docs.withColumn(KEY, F.concat_ws("-", number, F.md5(F.coalesce("text", F.lit("")))))


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose key is not in ``dropped``; the texts of most others aren't shuffled."""
    return rows_not_among(keyed, stored(dropped.select(KEY).distinct(), "pipeline"), KEY).drop(KEY)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    keyed = _keyed(docs)
    labels = keyed.join(good_labels(spark, sf_dir), "doc_id").select(KEY, "good")
    return _without(keyed, quality.score_quality(keyed, labels, id_column=KEY).where("not kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, that with the smallest id.

    A row that is repeated with its id stays once.
    """
    keyed = _keyed(docs)
    copies = stored(exact_dedup.exact_duplicates(keyed, id_column=KEY).where("group_size > 1").select(KEY, "kept"), "pipeline")
    repeated = stored(copies.where("kept").groupBy(KEY).count().where("count > 1").select(KEY), "pipeline")
    single = _without(keyed, copies.where("not kept").select(KEY).union(repeated.select(KEY)))
    return single.union(rows_among(keyed, repeated, KEY).dropDuplicates([KEY]).select(single.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of 5-word shingles overlap by 80 % of their union, that with the smallest id."""
    keyed = _keyed(docs)
    return _without(keyed, jaccard_join.similar_documents(keyed, id_column=KEY, words=5, percent=80).where(f"component_id <> {KEY}"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    keyed = _keyed(docs)
    return _without(keyed, decontamination.contaminated(keyed, read_table(spark, sf_dir, "benchmark"), id_column=KEY))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of 2048 tokens."""
    return packing.pack(docs, packing_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
