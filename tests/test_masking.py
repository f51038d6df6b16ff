"""Masked copies: nothing recognisable, everything joinable."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from keyshift.plans import masking, runner
from keyshift.sources.schemas import SOURCE_TABLES
from keyshift.sources.tables import scan_source


def test_keyed_hash_is_hmac(spark):
    got = spark.range(1).select(masking.keyed_hash(F.lit("Ada ሰላም"), "made-up secret", "t.c")).first()[0]
    key = hmac.digest(b"made-up secret", b"t.c", hashlib.sha256)
    assert got == hmac.new(key, "Ada ሰላም".encode(), hashlib.sha256).hexdigest()


def test_file_contents_become_other_bytes_of_the_same_length(spark):
    # Every single byte, so that one is sure to meet its own replacement.
    rows = [("a", bytes([b])) for b in range(256)] + [("b", b""), ("c", None), ("d", bytes(100)), ("e", bytes(64))]
    df = spark.createDataFrame(rows, "store_fname string, content binary")
    new = df.select("content", masking.mask_bytes(F.col("content"), F.col("store_fname"), "s").alias("masked")).collect()
    for r in new:
        if not r.content:
            assert r.masked == r.content
        else:
            assert len(r.masked) == len(r.content) and r.masked != r.content


def test_copy_keeps_rows_and_hides_people(spark, odd, scratch_dir):
    masking.write_masked_copy(spark, odd, f"{scratch_dir}/a", "one")
    masking.write_masked_copy(spark, odd, f"{scratch_dir}/b", "one")
    masking.write_masked_copy(spark, odd, f"{scratch_dir}/c", "two")
    for table in SOURCE_TABLES:
        real, a, b, c = (scan_source(spark, d, table, dedupe=False) for d in (odd, *(f"{scratch_dir}/{x}" for x in "abc")))
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0
        hidden = masking.masked_columns(table)
        changed = (*hidden, *{"hr_employee": ["birthday"], "filestore": ["content"]}.get(table, []))
        same = [x for x in real.columns if x not in changed]
        assert real.select(same).exceptAll(a.select(same)).count() == 0 and real.count() == a.count()
        for column in hidden:
            was, now, other = ({r[0]: r[1] for r in df.groupBy(column).count().collect()} for df in (real, a, c))
            kept = {v for v in was if v is None or not v.strip(" ")}
            assert sorted(was.values()) == sorted(now.values()), (table, column)
            assert was.keys() & now.keys() == kept == now.keys() & other.keys(), (table, column)
            assert all(was[v] == now[v] for v in kept)
    born = scan_source(spark, f"{scratch_dir}/a", "hr_employee").select("birthday").distinct().collect()
    assert all(r[0] is None or (r[0].month, r[0].day) == (1, 1) for r in born)


def test_a_rehearsal_migrates_like_the_source(spark, sf001, scratch_dir):
    masking.write_masked_copy(spark, sf001, f"{scratch_dir}/copy", "one")
    real, rehearsed = (runner.open_run(spark, d).run() for d in (sf001, f"{scratch_dir}/copy"))
    assert sorted(real.sizes().collect()) == sorted(rehearsed.sizes().collect())
    assert sorted(real.rejects().collect()) == sorted(rehearsed.rejects().collect())
