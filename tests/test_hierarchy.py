"""Hierarchy walks against a brute-force walk over the same links."""

from __future__ import annotations

import duckdb
import pytest

from keyshift.operators.graph import ancestry, cycle_members, reach_closure, valid_links
from keyshift.plans import hierarchy


def brute(links: dict[int, int | None]):
    """Per id: (root, depth) or None for chains into a cycle; and cycle members."""
    parent = {k: (v if v in links else None) for k, v in links.items()}
    anc, on_cycle = {}, {}
    for start in links:
        seen, x, d = [], start, 0
        while True:
            if x in seen:
                loop = seen[seen.index(x):]
                if start in loop:
                    on_cycle[start] = (min(loop), len(loop))
                anc[start] = None
                break
            seen.append(x)
            if parent[x] is None:
                anc[start] = (x, d)
                break
            x, d = parent[x], d + 1
    return anc, on_cycle


def closure(links: dict[int, int | None]) -> set[tuple[int, int]]:
    parent = {k: (v if v in links else None) for k, v in links.items()}
    out = set()
    for start in links:
        x = start
        while x is not None and (start, x) not in out:
            out.add((start, x))
            x = parent[x]
    return out


SMALL = {1: None, 2: 1, 3: 2, 4: 3, 5: 5, 6: 7, 7: 6, 8: 6, 9: 8, 10: 99, 11: 10, 12: 13, 13: 14, 14: 12, 15: 12}


def links_df(spark, links):
    df = spark.createDataFrame(list(links.items()), "id long, parent_id long")
    return valid_links(df)


def test_ancestry_small(spark):
    want, _ = brute(SMALL)
    got = {r.id: (None if r.cyclic else (r.root, r.depth)) for r in ancestry(links_df(spark, SMALL)).collect()}
    assert got == want


def test_cycles_small(spark):
    _, want = brute(SMALL)
    got = {r.id: (r.cycle_id, r.cycle_length) for r in cycle_members(links_df(spark, SMALL)).collect()}
    assert got == want


def test_closure_small(spark):
    got = {(r.id, r.a) for r in reach_closure(links_df(spark, SMALL)).collect()}
    assert got == closure(SMALL)


def test_long_chain_needs_few_rounds(spark):
    chain = {i: (i - 1 if i > 1 else None) for i in range(1, 1001)}
    got = {r.id: (r.root, r.depth) for r in ancestry(links_df(spark, chain)).collect()}
    assert got[1000] == (1, 999) and got[1] == (1, 0)


def _table(folder, table, cols):
    con = duckdb.connect()
    return con.execute(f"SELECT DISTINCT {cols} FROM '{folder}/{table}.parquet'").fetchall()


@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_department_walks_match_brute_force(spark, request, data):
    folder = request.getfixturevalue(data)
    links = dict(_table(folder, "hr_department", "id, parent_id"))
    want_anc, want_cyc = brute(links)
    got = {r.id: (None if r.root_id is None else (r.root_id, r.depth))
           for r in hierarchy.department_ancestry(spark, folder).collect()}
    assert got == want_anc
    cyc = {r.id: (r.cycle_id, r.cycle_length) for r in hierarchy.department_cycle_report(spark, folder).collect()}
    assert cyc == want_cyc
    emps = _table(folder, "hr_employee", "id, department_id")
    pairs = closure(links)
    direct = {d: sum(1 for _, x in emps if x == d) for d in links}
    want_sub = {d: sum(direct[x] for x, a in pairs if a == d) for d in links}
    got_sub = {r.id: (r.direct_employees, r.subtree_employees)
               for r in hierarchy.department_subtree_headcount(spark, folder).collect()}
    assert got_sub == {d: (direct[d], want_sub[d]) for d in links}


@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_management_walks_match_brute_force(spark, request, data):
    folder = request.getfixturevalue(data)
    links = dict(_table(folder, "hr_employee", "id, parent_id"))
    want_anc, want_cyc = brute(links)
    got = {r.id: (None if r.top_manager_id is None else (r.top_manager_id, r.depth))
           for r in hierarchy.employee_reporting_depth(spark, folder).collect()}
    assert got == want_anc
    cyc = {r.id: (r.cycle_id, r.cycle_length)
           for r in hierarchy.employee_manager_cycle_report(spark, folder).collect()}
    assert cyc == want_cyc
