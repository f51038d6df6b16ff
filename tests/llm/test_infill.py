"""Fill-in-the-middle examples, against slicing lists of lines."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from keyshift.llm.infill import fill_in_middle, rebuild, restored

# Made up for the test: nulls, empty and long texts, sentinels, repeated rows and line feeds of all kinds.
ODD = [(1, "one\ntwo\nthree"), (2, None), (3, ""), (4, "a <P> in it"), (5, "\n\n"), (6, "ሰላም\n<\nP>\r\nend\n"), (6, "again"), (None, "no id\nx\n"), (7, "x" * 9 + "\n" + "long é\n" * 200_000), (8, "same\nrow"), (8, "same\nrow")]


def expected(name, text, rate=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"7:{'' if name is None else name}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return name, len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    spm = h[3] % 100 < suffix_first
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return name, len(lines), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in ODD], "doc_id long, text string, output string, n int")


@pytest.mark.parametrize("rates", [(100, 50), (50, 100), (100, 0)])
def test_examples_equal_joined_lines(docs, rates):
    rows = fill_in_middle(docs, *rates).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:6] for r in rows), key=str) == sorted((expected(*x, *rates) for x in ODD), key=str)
    assert sorted(r.again for r in rows) == sorted(t or "" for _, t in ODD)
    assert all(r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest() for r in rows)


def test_texts_that_look_like_halves_of_sentinels():
    assert rebuild(b"<P><<S>P><M>>", "psm") == b"<>P>"


def test_empty_table(docs):
    assert fill_in_middle(docs.where("false")).count() == 0
