"""Walking parent links (department trees, management chains) with pointer doubling.

A hierarchy is a table ``(id, parent)`` where each row has at most one
parent.  A parent that names no existing row ends the chain, like NULL.
Because every row has one outgoing link, the links form trees that end in a
root or run into a cycle.

Following links one step per round would take as many rounds (each a join)
as the deepest chain.  Pointer doubling instead keeps, per row, where
``2**k`` links lead, and composes that table with itself: round ``k + 1``
joins each row's pointer with the pointer stored at its target.  The number
of rounds grows with the logarithm of the depth.  Each round's table is
written to the checkpoint folder, so the plan never grows with the rounds
and a lost executor recomputes only the current round.

The joins are many-to-one (many rows point at the same ancestor), so a root
with a third of all rows below it makes one hot key on the streaming side;
adaptive execution splits such partitions, and the pointer side is unique
per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.session import materialize


def valid_links(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """``(id, parent)`` with ``parent`` NULL when it names no existing row."""
    ids = nodes.select(F.col(id_col).alias("_pid")).distinct()
    links = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("_raw")).distinct()
    j = links.join(ids, links["_raw"] == ids["_pid"], "left")
    return j.select("id", F.col("_pid").alias("parent"))


def ancestry(links: DataFrame) -> DataFrame:
    """Per row: ``root`` (last row reached), ``depth`` (links followed), ``cyclic``.

    Rows whose chain runs into a cycle get ``cyclic`` true and NULL root and
    depth.  ``links`` is the output of ``valid_links``.
    """
    spark = links.sparkSession
    # t: where the pointer leads; s: links covered; tp: t's own parent (NULL at a root).
    par = links.select(F.col("id").alias("_k"), F.col("parent").alias("_kp"))
    state = links.join(par, links["parent"] == par["_k"], "left").select(
        "id",
        F.coalesce("parent", "id").alias("t"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("s"),
        F.when(F.col("parent").isNotNull(), F.col("_kp")).alias("tp"),
    )
    state = materialize(state, "ancestry")
    pending = state.filter(F.col("tp").isNotNull()).count()
    while pending > 0:
        look = state.select(F.col("id").alias("_k"), F.col("t").alias("_t"), F.col("s").alias("_s"),
                            F.col("tp").alias("_tp"))
        open_rows = F.col("tp").isNotNull()
        nxt = state.join(look, state["t"] == look["_k"], "left").select(
            "id",
            F.when(open_rows, F.col("_t")).otherwise(F.col("t")).alias("t"),
            F.when(open_rows, F.col("s") + F.col("_s")).otherwise(F.col("s")).alias("s"),
            F.when(open_rows, F.col("_tp")).otherwise(F.col("tp")).alias("tp"),
        )
        state = materialize(nxt, "ancestry")
        still = state.filter(F.col("tp").isNotNull()).count()
        if still == pending:
            break
        pending = still
    cyclic = F.col("tp").isNotNull()
    return state.select(
        "id",
        F.when(~cyclic, F.col("t")).alias("root"),
        F.when(~cyclic, F.col("s")).alias("depth"),
        cyclic.alias("cyclic"),
    )


def cycle_members(links: DataFrame) -> DataFrame:
    """Rows lying on a cycle: ``id, cycle_id`` (smallest id on it), ``cycle_length``.

    Rows whose chain ends are removed first; among the rest, the rows reached
    after ``2**k`` links from some row shrink with ``k`` until they are exactly
    the cycle rows.  A second doubling walk then takes the minimum id around
    each cycle, and cycle lengths are counts per cycle id.
    """
    anc = ancestry(links)
    rest = links.join(anc.filter("cyclic").select("id"), "id", "left_semi").select(
        "id", F.col("parent").alias("t")
    )
    rest = materialize(rest, "cycles")
    size = rest.select("t").distinct().count()
    while True:
        look = rest.select(F.col("id").alias("_k"), F.col("t").alias("_t"))
        nxt = materialize(rest.join(look, rest["t"] == look["_k"]).select("id", F.col("_t").alias("t")),
                          "cycles")
        new_size = nxt.select("t").distinct().count()
        rest = nxt
        if new_size == size:
            break
        size = new_size
    on_cycle = rest.select(F.col("t").alias("id")).distinct()
    par = links.select(F.col("id").alias("_k"), F.col("parent").alias("_p"))
    state = on_cycle.join(par, on_cycle["id"] == par["_k"]).select(
        "id", F.col("_p").alias("t"), F.least("id", "_p").alias("m")
    )
    state = materialize(state, "cycles")
    while True:
        look = state.select(F.col("id").alias("_k"), F.col("t").alias("_t"), F.col("m").alias("_m"))
        nxt = materialize(state.join(look, state["t"] == look["_k"]).select(
            "id", F.col("_t").alias("t"), F.least("m", "_m").alias("m"), F.col("m").alias("_old")
        ), "cycles")
        changed = nxt.filter(F.col("m") != F.col("_old")).count()
        state = nxt.drop("_old")
        if changed == 0:
            break
    sizes = state.groupBy("m").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return state.join(sizes, "m").select("id", F.col("m").alias("cycle_id"), "cycle_length")


def reach_closure(links: DataFrame) -> DataFrame:
    """All pairs ``(id, ancestor)``: every row reachable from ``id`` by links, itself included.

    Built by doubling: the pairs within ``2**(k+1)`` links are those within
    ``2**k`` links, plus the pairs of the row ``2**k`` links up.  Its size is
    the sum of chain lengths, which is what a subtree total needs.
    """
    pairs = materialize(
        links.select("id", F.col("id").alias("a")).unionByName(
            links.filter(F.col("parent").isNotNull()).select("id", F.col("parent").alias("a"))
        ).distinct(),
        "closure",
    )
    jump = materialize(links.select("id", F.col("parent").alias("j")), "closure")
    size = pairs.count()
    while True:
        reach = jump.filter(F.col("j").isNotNull())
        p2 = pairs.select(F.col("id").alias("_via"), F.col("a").alias("_a"))
        more = reach.join(p2, reach["j"] == p2["_via"]).select("id", F.col("_a").alias("a"))
        pairs = materialize(pairs.unionByName(more).distinct(), "closure")
        new_size = pairs.count()
        if new_size == size:
            break
        size = new_size
        j2 = jump.select(F.col("id").alias("_k"), F.col("j").alias("_j"))
        jump = materialize(
            jump.join(j2, jump["j"] == j2["_k"], "left").select("id", F.col("_j").alias("j")),
            "closure",
        )
    return pairs
