"""Runnable jobs over a folder of corpus tables, one Parquet table each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm import bestfit, decontaminate, infill, packing, quality, records, search, simhash, suffix_dedup, topk, toxicity, warc
from keyshift.llm.files import new_folder

# From this score on, a document counts as toxic.
TOXIC_SCORE = 0.7


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token records, then list what the files hold."""
    files = records.write_records(table(spark, folder, "documents"), new_folder(spark, "records"), tokenizer_file())
    found = records.read_records(files)
    return found.select("doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages as WARC files, then list what the archives hold."""
    archive = new_folder(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), archive)
    return warc.read_archives(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest scores for every twentieth one, in 1/64 steps."""
    x = F.col("embedding")
    whole = table(spark, folder, "embeddings").select("vec_id", x).where(F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))
    rows = whole.select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 64)).alias("vector"))
    return topk.top_k(spark, rows.where("vec_id % 20 = 0"), rows)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that are copies or near copies of each other."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, distance=3)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = decontaminate.contaminated_words(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.Model:
    """A model of the folder's labels, but for the third of them that is held out."""
    return toxicity.train(docs, table(spark, folder, "labels").where(~held_out()))


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity."""
    docs = table(spark, folder, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.score(docs["text"], toxicity_model(spark, docs, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the passages that occur earlier."""
    found = suffix_dedup.remove_repeats(table(spark, folder, "documents"), length=100)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality, by a model of the labels that aren't held out."""
    docs = table(spark, folder, "documents")
    model = quality.co_train(docs, table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Arrange all documents as fill-in-the-middle examples, and rebuild each from its example."""
    made = infill.fill_in_middle(table(spark, folder, "documents"))
    again = F.sha2(infill.restored(F.col("output"), F.col("form")), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", again.alias("restored_sha256"))


def whole_documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in training sequences that cut only those longer than one."""
    pieces = bestfit.pack_best_fit(table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
