"""Transitions, shared visits, the shop directory, unusual amounts and applied resets, against plain Python."""

import hashlib
import hmac
import math
import statistics
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import ascii_lower, assert_same, canon, decoded, messages, rows, spark_rows, utc

from topicflow.functions.avro import encode_avro
from topicflow.functions.unicode import normalize_key
from topicflow.plans import reports, streams, visitors
from topicflow.plans.common import catalog_info
from topicflow.schemas import TRANSACTION_FIELDS
from topicflow.sources.topics import append_messages, read_topic
from topicflow.streaming import directory
from topicflow.streaming.directory import keep_directory, read_directory
from topicflow.streaming.latest import follow_latest
from topicflow.streaming.sessions import PAUSE_MS, touched_times


def plain_visits(data_dir):
    """(ts_ms, partition, offset, site, ip) of every page visit."""
    for (partition, offset), r in messages(data_dir, "visit_topic").items():
        parts = None if r["value"] is None else r["value"].decode("utf-8", "replace").split(",")
        if parts and len(parts) == 3 and parts[0].isascii() and parts[0].isdigit() and len(parts[0]) <= 18:
            yield int(parts[0]), partition, offset, parts[1], parts[2]


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_site_transitions(spark, data_dir):
    by_ip, moves = defaultdict(list), defaultdict(list)
    for ts, partition, offset, site, ip in plain_visits(data_dir):
        by_ip[ip].append((ts, partition, offset, ascii_lower(site)))
    for ip, visits in by_ip.items():
        visits.sort()
        for a, b in zip(visits, visits[1:]):
            if b[0] - a[0] <= 1_800_000 and a[3] != b[3]:
                moves[a[3], b[3]].append((b[0] - a[0], ip))
    want = Counter((*pair, len(m), len({ip for _, ip in m}), sum(p for p, _ in m) / len(m)) for pair, m in moves.items())
    assert_same(spark_rows(visitors.site_transitions(spark, data_dir)), want)


def test_shared_visits_hide_addresses(spark, small, workdir):
    secret = b"made up for the test"
    got = visitors.share_visits(spark, small, secret, f"{workdir}/shared")
    want = Counter((p, o, ts, site, hmac.new(secret, ip.encode(), hashlib.sha256).hexdigest())
                   for ts, p, o, site, ip in plain_visits(small))
    assert_same(spark_rows(got), want)
    shared = spark.read.parquet(f"{workdir}/shared")
    assert shared.columns == ["ts_ms", "site", "visitor"] and shared.count() == sum(want.values())
    with pytest.raises(ValueError):
        visitors.share_visits(spark, small, b"")


def plain_directory(data_dir):
    shops = defaultdict(list)
    for (partition, offset), (r, record, _) in decoded(data_dir).items():
        if record is not None and normalize_key(record["Entity"]):
            shops[normalize_key(record["Entity"])].append((r["timestamp"], partition, offset, record))
    out = Counter()
    for key, seen in shops.items():
        seen.sort(key=lambda m: m[:3])
        names = Counter(m[3]["Entity"] for m in seen)
        name = min(names, key=lambda n: (-names[n], n.encode()))
        last = [next((m[3][f] for m in reversed(seen) if m[3][f]), "") for f in ("Country", "Address", "PostCode")]
        out[(key, name, *last, canon(seen[-1][3]["Latitude"]), canon(seen[-1][3]["Longitude"]), len(seen), utc(seen[-1][0]))] += 1
    return out


def test_shop_directory(spark, data_dir):
    assert_same(spark_rows(streams.shop_directory(spark, data_dir)), plain_directory(data_dir))


def test_shop_directory_in_any_order_of_arrival(spark, small, workdir):
    topic, info, told = f"{workdir}/topic", catalog_info(spark, small, "shop_txns"), []
    stored = read_topic(spark, f"{small}/txn_topic.parquet")
    for part in ("offset % 3 = 2", "offset % 3 < 2", "offset % 3 > 0"):  # the last one brings copies only
        append_messages(stored.filter(part).coalesce(1), topic)
        keep_directory(spark, topic, info, f"{workdir}/table", f"{workdir}/ckpt", f"{workdir}/bad", compact_after=1)
    assert_same(spark_rows(read_directory(spark, f"{workdir}/table")), plain_directory(small))
    keep_directory(spark, topic, info, lambda entries, batch: told.append(entries.count()), f"{workdir}/other", f"{workdir}/bad")
    assert told == [sum(plain_directory(small).values())]


def test_a_shop_name_is_normalised_once(spark, small, workdir, monkeypatch):
    calls = spark.sparkContext.accumulator(0)

    @F.pandas_udf("string")
    def counted(names: pd.Series) -> pd.Series:
        calls.add(len(names))
        return names.map(normalize_key)

    monkeypatch.setattr(directory, "normalized_key", counted)
    # made-up messages of one shop in two spellings, of one whose name is blank and of one without a name
    names = spark.createDataFrame([(name, i) for i, name in enumerate(["Corner  Shop", "corner shop", " ", ""] * 5)], "Entity string, offset bigint")
    fields = [F.lit(1.5 if kind == "double" else "x").alias(name) for name, kind in TRANSACTION_FIELDS if name != "Entity"]
    sent = encode_avro(names.select("*", *fields), keep=["offset"]).select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("shop_txns").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.lit("2026-03-02").cast("timestamp").alias("timestamp"))
    append_messages(sent.unionByName(sent.limit(3)), f"{workdir}/topic")
    keep_directory(spark, f"{workdir}/topic", catalog_info(spark, small, "shop_txns"), f"{workdir}/table", f"{workdir}/ckpt",
                   f"{workdir}/bad")
    assert [(r.shop_key, r.name, r.messages) for r in read_directory(spark, f"{workdir}/table").collect()] == [
        ("corner shop", "Corner  Shop", 10)]
    assert calls.value == 4


def test_spellings_are_summed_per_shop_without_another_shuffle(spark, small, workdir):
    plans = []

    def seen(entries, batch):
        entries.collect()  # how cached rows are dealt out is known only after that
        plans.append(entries._jdf.queryExecution().executedPlan().toString())

    keep_directory(spark, f"{small}/txn_topic.parquet", catalog_info(spark, small, "shop_txns"), seen, f"{workdir}/ckpt", f"{workdir}/bad")
    assert plans
    for plan in plans:
        above, cached, _ = plan.partition("InMemoryTableScan")
        assert cached
        assert "Exchange" not in above


def test_unusual_transactions(spark, data_dir):
    sent, shops = {}, defaultdict(list)
    for at, (r, record, _) in sorted(decoded(data_dir).items()):
        if record is not None and math.isfinite(record["Amount"]):
            sent.setdefault((r["value"], r["timestamp"]), (*at, r["timestamp"], record))
    for partition, offset, ts, record in sent.values():
        shops[record["Entity"], record["Currency"]].append((partition, offset, ts, record["Amount"]))
    for times, least in ((20.0, 20), (2.0, 3)):
        want = Counter()
        for shop, seen in shops.items():
            usual = statistics.median(abs(m[3]) for m in seen)
            if len(seen) >= least and usual > 0:
                want.update((p, o, utc(ts), *shop, amount, usual) for p, o, ts, amount in seen if abs(amount) >= times * usual)
        assert_same(spark_rows(reports.unusual_transactions(spark, data_dir, times, least)), want)
    assert want


def plain_resets(data_dir):
    stored, commits, asked = defaultdict(set), {}, defaultdict(set)
    for table in ("txn_topic", "visit_topic"):
        for r in rows(data_dir, table):
            stored[r["topic"], r["partition"]].add(r["offset"])
    for r in rows(data_dir, "group_commits"):
        key = r["group_id"], r["topic"], r["partition"]
        commits[key] = max(commits.get(key, (r["committed_at"], r["offset"])), (r["committed_at"], r["offset"]))
    for r in rows(data_dir, "group_resets"):
        asked[r["group_id"], r["topic"], r["partition"]].add((r["requested_at"], r["offset"]))
    for key in {*commits, *asked}:
        offsets = stored[key[1:]]
        end = max(offsets, default=-1) + 1
        old = commits[key][1] if key in commits else min(offsets, default=0)
        valid = [a for a in asked[key] if 0 <= a[1] <= end]
        new = max(valid)[1] if valid else old
        yield (*key, old, new, len(asked[key]) - len(valid), sum(new <= o < old for o in offsets), sum(old <= o < new for o in offsets))


def test_latest_messages_as_streaming_state(spark, small, workdir):
    topic, table = f"{workdir}/topic", {}
    stored = read_topic(spark, f"{small}/visit_topic.parquet")

    def write(changed, batch):
        table.update({r.key and bytes(r.key): (r.timestamp, r.partition, r.offset, r.value and bytes(r.value)) for r in changed.collect()})

    for part in ("offset % 3 = 2", "offset % 3 < 2", "offset % 3 > 0"):
        append_messages(stored.filter(part).coalesce(2), topic)
        follow_latest(spark, topic, "site_visits", write, f"{workdir}/ckpt", max_files_per_trigger=1)
    want = {}
    for r in stored.collect():
        key, row = r.key and bytes(r.key), (r.timestamp, r.partition, r.offset, r.value and bytes(r.value))
        want[key] = max(want.get(key, row), row, key=lambda m: m[:3])
    assert table == want


def test_a_visit_with_a_wrong_time_adds_a_short_span(spark):
    day = 86_400_000
    visits = spark.createDataFrame([(1_772_000,), (20_000 * day,), (20_000 * day + 5,), (20_001 * day,)], "ts_ms bigint")
    old, new = (1_772_000 - PAUSE_MS, 1_772_000 + PAUSE_MS), (20_000 * day - PAUSE_MS, 20_001 * day + PAUSE_MS)
    assert touched_times(visits, 2) == [old, new]
    assert touched_times(visits, 1) == [(old[0], new[1])]
    assert len(touched_times(spark.range(50).select((F.col("id") * 9 * day).alias("ts_ms")), 8)) <= 8
