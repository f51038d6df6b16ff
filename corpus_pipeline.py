"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept, and all but the last return
documents with their columns.  ``run`` writes each stage's result to the shared
checkpoint folder, so that a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm import decontaminate, jobs, packing, simhash, suffix_dedup, toxicity
from keyshift.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = jobs.toxicity_model(spark, docs, sf_dir)
    return docs.select(COLUMNS).where(toxicity.score(F.col("text"), model) < jobs.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Repeated rows count once.  Rows without an id can't be told apart, and stay.
    """
    groups = simhash.near_duplicates(docs, shingle=3, distance=3)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.select(COLUMNS).join(first, "doc_id", "left_semi")
    # Whole texts are only compared where ids repeat at all.
    if groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").take(1):
        named = named.dropDuplicates(["doc_id", "text"])
    return named.union(docs.select(COLUMNS).where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier.

    Characters cut in half go too.  A null text becomes an empty one.
    """
    found = suffix_dedup.remove_repeats(docs, length=100, carry=["lang", "source"])
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.size("spans") > 0, rest).otherwise(F.col("kept").cast("string"))
    return found.select("doc_id", text.alias("text"), "carried.lang", "carried.source").withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    found = decontaminate.contaminated_words(docs, jobs.table(spark, sf_dir, "benchmark"), carry=["lang", "source", "n_chars"])
    return found.where(F.size("spans") == 0).select("doc_id", "text", "carried.*").select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
