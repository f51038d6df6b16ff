"""Attachments and their stored files.

An attachment names its owner by ``(res_model, res_id)`` and its file by
``store_fname``.  The file store is a table ``(store_fname, content)``; file
bytes join the metadata last, after ids are assigned and rejects split off,
so blobs never take part in broadcasts, arrays or the id shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.functions.columns import base64_line, base64_mime


def join_owners(attachments: DataFrame, documents: DataFrame, employees: DataFrame) -> DataFrame:
    """Document attachments with their document and the document's employee (inner joins).

    One row per matching attachment: ``attachment_id, document_id, emp_id,
    company_id, file_name, store_fname``.  NULL keys never match.
    """
    a = attachments.select(F.col("id").alias("attachment_id"), F.col("res_id"), "store_fname")
    d = documents.select(F.col("id").alias("document_id"), "emp_id", "file_name")
    e = employees.select(F.col("id").alias("_emp"), "company_id")
    return (
        a.join(d, a["res_id"] == d["document_id"])
        .join(e, F.col("emp_id") == F.col("_emp"))
        .select("attachment_id", "document_id", "emp_id", "company_id", "file_name", "store_fname")
    )


def first_per_key(attachments: DataFrame, key: str = "res_id") -> DataFrame:
    """The lowest-id attachment per owner key, with its file name even when NULL.

    ``min`` over ``struct(id, store_fname)`` aggregates partially on each
    partition before the shuffle, so a key shared by millions of attachments
    costs one small partial row per partition rather than a sorted window.
    """
    return (
        attachments.groupBy(key)
        .agg(F.min(F.struct(F.col("id"), F.col("store_fname"))).alias("_first"))
        .select(
            key,
            F.col("_first.id").alias("attachment_id"),
            F.col("_first.store_fname").alias("store_fname"),
        )
    )


def _payload(rows: DataFrame, files: DataFrame, encode, column: str) -> DataFrame:
    f = files.select(F.col("store_fname").alias("_pfile"), F.col("content").alias("_pcontent"))
    joined = rows.join(f, rows["store_fname"] == f["_pfile"], "left")
    return joined.withColumn(column, encode(F.col("_pcontent"))).drop("_pfile", "_pcontent")


def attach_payload(rows: DataFrame, files: DataFrame, column: str = "payload") -> DataFrame:
    """Add the file's bytes as one-line base64; '' for an empty file, NULL when absent."""
    return _payload(rows, files, base64_line, column)


def attach_payload_mime(rows: DataFrame, files: DataFrame, column: str = "payload") -> DataFrame:
    """Add the file's bytes as base64 wrapped at 76 characters, each line ended by a line feed."""
    return _payload(rows, files, base64_mime, column)


def outside_root(key) -> "F.Column":
    """True for a file key that would leave the file root: absolute, or with a '..' segment."""
    return key.startswith("/") | key.rlike(r"(^|/)\.\.(/|$)")


def leaves_root(key) -> "F.Column":
    """True for a file key that names a place outside the file root.

    It is absolute, or one of its '..' segments leads above the root; one that
    only leads back to a folder passed before does not.
    """
    depth = F.aggregate(
        F.split(key, "/"), F.lit(0),
        lambda d, s: F.when((d < 0) | s.isin("", "."), d).when(s == "..", d - 1).otherwise(d + 1),
    )
    return key.startswith("/") | (depth < 0)


def file_problems(attachments: DataFrame, files: DataFrame) -> DataFrame:
    """Attachments whose stored file cannot be carried across, with the first problem.

    Problems, in order: ``no_name`` (NULL key), ``outside_root``, ``missing``
    (no file with exactly that name), ``empty`` (zero bytes).
    """
    sizes = files.select(F.col("store_fname").alias("_file"), F.length("content").alias("_bytes"))
    j = attachments.join(sizes, attachments["store_fname"] == sizes["_file"], "left")
    problem = (
        F.when(F.col("store_fname").isNull(), F.lit("no_name"))
        .when(outside_root(F.col("store_fname")), F.lit("outside_root"))
        .when(F.col("_file").isNull(), F.lit("missing"))
        .when(F.col("_bytes") == 0, F.lit("empty"))
    )
    return j.withColumn("problem", problem).filter(F.col("problem").isNotNull()).drop("_file", "_bytes")
