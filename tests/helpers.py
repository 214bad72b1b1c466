"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq

from plain_codec import read

TABLES = ["txn_topic", "visit_topic", "txn_records", "visit_records", "group_commits",
          "entity_amounts", "topic_catalog", "events"]


def canon(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(data_dir: str, sql: str, cols):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out[tuple(canon(d[c]) for c in cols)] += 1
    return out


def assert_same(got: Counter, want: Counter):
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} rows, e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} rows, e.g. {list(extra)[:3]}")


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def sessions_of(visits):
    """Sessions of (ts_ms, site, ip) visits, one address after the other."""
    out, by_ip = Counter(), defaultdict(list)
    for ts, site, ip in visits:
        by_ip[ip].append((ts, ascii_lower(site)))
    for ip, seen in by_ip.items():
        session = []
        for visit in [*sorted(seen), None]:
            if session and (visit is None or visit[0] - session[-1][0] > 1_800_000):
                out[ip, session[0][0], session[-1][0], len(session), len({site for _, site in session})] += 1
                session = []
            session.append(visit)
    return out


def rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def messages(data_dir, name):
    """Each stored message once, keyed by (partition, offset)."""
    out = {}
    for r in rows(data_dir, name):
        out[(r["partition"], r["offset"])] = r
    return out


def utc(ts):
    return canon(ts)


def decoded(data_dir):
    out = {}
    for k, r in messages(data_dir, "txn_topic").items():
        rec, reason = read(r["value"])
        out[k] = (r, rec, reason)
    return out
