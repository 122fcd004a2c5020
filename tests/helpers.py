"""Small helpers for building inputs and comparing results."""

from __future__ import annotations

import datetime
from collections import Counter, deque


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def triples_df(spark, triples):
    return spark.createDataFrame(list(triples), "subject string, predicate string, object string")


def brute_force_owners(triples, roots):
    """Owner and depth of every term by a breadth-first search per root."""
    roots = set(roots)
    out = {}
    adj = {}
    for s, _, o in triples:
        if o not in roots and s != o:
            adj.setdefault(s, set()).add(o)
    best = {}
    for r in roots:
        dist = {r: 0}
        q = deque([r])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for v, d in dist.items():
            cand = (d, r)
            if v not in best or cand < best[v]:
                best[v] = cand
    for v, (d, r) in best.items():
        out[v] = (r, d)
    for r in roots:
        out[r] = (r, 0)
    return out
