"""Copies of the source for rehearsals, in which nobody can recognise a person.

Personal texts are replaced by keyed hashes (HMAC-SHA-256), so equal values stay
equal and different ones different, and every join, grouping and selection of the
migration gives the same rows as on the real data.  Without the secret nobody can
hash a guessed value and look for it in the copy.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.session import new_folder
from keyshift.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from keyshift.sources.tables import scan_source

# Columns of text that describe no person, in tables whose other texts all do.
IMPERSONAL = {"hr_employee": ("gender", "marital", "blood_group_type"), "res_partner": (), "emergency_contacts": (), "employee_references": ()}

# Personal columns of tables whose other texts stay.
PERSONAL = {"employee_document": ("file_name",), "ir_attachment": ("name",)}

BLOCK = 64  # bytes that SHA-256 takes at a time


def masked_columns(table: str) -> tuple[str, ...]:
    """The columns of a source table whose texts are replaced."""
    if table in IMPERSONAL:
        return tuple(f.name for f in SOURCE_SCHEMAS[table].fields if f.dataType == T.StringType() and f.name not in IMPERSONAL[table])
    return PERSONAL.get(table, ())


def keyed_hash(value: Column, secret: str, purpose: str) -> Column:
    """HMAC-SHA-256 of a text or of bytes as 64 hex digits, under a key made from the secret for one purpose."""
    key = hmac.digest(secret.encode(), purpose.encode(), hashlib.sha256).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def mask_text(column: str, secret: str, purpose: str) -> Column:
    """Replaces a text by 32 hex digits; NULL, empty text and spaces alone stay."""
    value = F.col(column)
    return F.when(F.trim(value) == "", value).otherwise(F.left(keyed_hash(value, secret, purpose), F.lit(32)))


def mask_bytes(content: Column, name: Column, secret: str) -> Column:
    """Other bytes of the same length, made from the secret and the file's name alone."""
    size = F.octet_length(content)
    digits = F.repeat(keyed_hash(F.coalesce(name, F.lit("")), secret, "content"), F.ceil(size / 32).cast("int"))

    def cut(text: Column) -> Column:
        return F.substring(F.unhex(text), F.lit(1), size)

    # A short file may happen to hold these very bytes; then each digit moves on by one.
    moved = F.translate(digits, "0123456789abcdef", "123456789abcdef0")
    return F.when(size == 0, content).when(cut(digits) == content, cut(moved)).otherwise(cut(digits))


def mask_table(df: DataFrame, table: str, secret: str) -> DataFrame:
    """A source table with its personal values replaced, row for row."""
    masked = {c: mask_text(c, secret, f"{table}.{c}") for c in masked_columns(table)}
    if table == "hr_employee":
        masked["birthday"] = F.trunc("birthday", "year")
    if table == "filestore":
        masked["content"] = mask_bytes(F.col("content"), F.col("store_fname"), secret)
    return df.withColumns(masked) if masked else df


def write_masked_copy(spark: SparkSession, source_dir: str, copy_dir: str, secret: str) -> None:
    """Write all source tables below ``copy_dir`` with personal data replaced, as a source to migrate from.

    Repeated rows stay repeated.  Only declared columns are copied, so that no
    column nobody thought of takes personal data along.  The same secret gives the
    same copy.  Plans and event logs of the job hold keys made from the secret: keep
    them from those who get the copy.
    """
    for table in SOURCE_TABLES:
        rows = scan_source(spark, source_dir, table, dedupe=False)
        mask_table(rows, table, secret).write.parquet(f"{copy_dir.rstrip('/')}/{table}.parquet")


def masked_rehearsal_copy(spark: SparkSession, source_dir: str, secret: str, copy_dir: str | None = None) -> DataFrame:
    """Write a masked copy of the source; its employees, read back."""
    copy_dir = copy_dir or new_folder(spark, "rehearsals")
    write_masked_copy(spark, source_dir, copy_dir, secret)
    return scan_source(spark, copy_dir, "hr_employee", dedupe=False)
