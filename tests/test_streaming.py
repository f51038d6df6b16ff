"""Streaming contract loads: same rows as the batch stage, exactly once across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keyshift.plans import stages as st
from keyshift.plans.jobs import migrate_contracts, prepare
from keyshift.plans.target import CONTRACT_COLUMNS
from keyshift.session import materialize
from keyshift.sources.schemas import SOURCE_SCHEMAS
from keyshift.streaming.migration import read_source_stream, stream_contracts


def _write_pieces(spark, folder, rows, pieces):
    numbered = rows.withColumn("_i", F.monotonically_increasing_id()).withColumn(
        "_p", F.pmod(F.col("_i"), F.lit(1000)) % len(pieces)
    )
    for p in pieces:
        numbered.filter(F.col("_p") == p).drop("_i", "_p").coalesce(1).write.parquet(
            f"{folder}/piece={p:03d}")


def test_replayed_and_repeated_batches_load_once(spark, odd, scratch_dir):
    source, target, _ = prepare(spark, odd, ("migrate_jobs", "migrate_departments", "migrate_employees"))
    contracts = spark.read.schema(SOURCE_SCHEMAS["hr_contract"]).parquet(f"{odd}/hr_contract.parquet")
    incoming, sink, ck = f"{scratch_dir}/in", f"{scratch_dir}/sink", f"{scratch_dir}/ck"
    _write_pieces(spark, incoming, contracts, range(0, 2))
    stream_contracts(spark, read_source_stream(spark, incoming, "hr_contract"), source, target, sink, ck)
    # Forget that the last batch committed, so the restart delivers it again.
    commits = sorted(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    os.remove(f"{ck}/commits/{commits[-1]}")
    crc = f"{ck}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    _write_pieces(spark, incoming, contracts, range(2, 4))
    # A piece repeating rows that already arrived.
    contracts.limit(50).coalesce(1).write.parquet(f"{incoming}/piece=900")
    out = stream_contracts(spark, read_source_stream(spark, incoming, "hr_contract"), source, target, sink, ck)
    batch = migrate_contracts(spark, odd)
    cols = [c for c in CONTRACT_COLUMNS if c != "id"]
    got = sorted(tuple(r[c] for c in cols) for r in out.collect())
    want = sorted(tuple(r[c] for c in cols) for r in batch.collect())
    assert got == want
    assert out.select("id").distinct().count() == out.count()


def test_contracts_stream_into_a_target_that_has_some(spark, sf001, scratch_dir):
    source, target, _ = prepare(spark, sf001, ("migrate_jobs", "migrate_departments", "migrate_employees"))
    early = {**source, "hr_contract": source["hr_contract"].filter("id % 2 = 0")}
    had = materialize(st.migrate_contracts(early, target, st.MigrationConfig()).tables["hr_contract"])
    source["hr_contract"].write.parquet(f"{scratch_dir}/in")
    stream = read_source_stream(spark, f"{scratch_dir}/in", "hr_contract")
    new = stream_contracts(spark, stream, source, {**target, "hr_contract": had}, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    both = [(r.id, r.old_id) for r in had.unionByName(new).collect()]
    assert had.count() and new.count()
    assert len(both) == len({i for i, _ in both}) == len({o for _, o in both})
    assert {o for _, o in both} == {r.old_id for r in migrate_contracts(spark, sf001).collect()}
