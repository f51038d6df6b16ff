"""Column expressions that must not depend on session settings."""

from __future__ import annotations

import base64

import pytest
from pyspark.sql import functions as F

from keyshift.functions.columns import base64_line, base64_mime


@pytest.mark.parametrize("broken", ["true", "false"])
def test_base64_whatever_spark_does_with_lines(spark, broken):
    setting = "spark.sql.legacy.chunkBase64String.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, broken)
    try:
        contents = [None, *(bytes(range(200))[:n] for n in (0, 1, 56, 57, 58, 114, 115, 200))]
        rows = spark.createDataFrame([(c,) for c in contents], "content binary").select(
            "content", base64_line(F.col("content")).alias("line"), base64_mime(F.col("content")).alias("mime")
        ).collect()
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
    for r in rows:
        if r.content is None:
            assert r.line is None and r.mime is None
        else:
            assert r.line == base64.b64encode(r.content).decode()
            assert r.mime == base64.encodebytes(r.content).decode()
