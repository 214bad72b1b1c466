"""Publishing, topic audits and group positions, checked against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from topicflow.plans import audits, codecs, publishing, stats

from helpers import assert_same, decoded, messages, rows, spark_rows, utc
from plain_codec import FIELDS, encode_plain

SCALES = ["sf0.001", "odd"]
TOPICS = {"shop_txns": "txn_topic", "site_visits": "visit_topic"}


def route(ip):
    """The partition of five that an address belongs to, or None."""
    host, dot, last = ip.rpartition(".")
    if not dot or not host:
        return 0
    if not re.fullmatch("[+-]?[0-9]+", last) or not -2**31 <= int(last) < 2**31:
        return None
    left = int(math.fmod(int(last), 5))
    return left if left >= 0 else None


def numbered(records, partition_of, ends):
    """(seq, partition, offset) of records in seq order, each partition counted on from its end."""
    ends = Counter(ends)
    for seq in sorted(records):
        p = partition_of[seq]
        yield seq, p, ends[p]
        ends[p] += 1


def ends_of(data_dir, topic):
    ends = {}
    for p, o in messages(data_dir, topic):
        ends[p] = max(ends.get(p, 0), o + 1)
    return ends


@pytest.mark.parametrize("scale", SCALES)
def test_visit_records(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    records = {r["seq"]: r for r in rows(d, "visit_records")}
    invalid, encoded, routes, partition_of = Counter(), Counter(), Counter(), {}
    pairs = {}
    for seq, r in records.items():
        place = None if r["ip"] is None else route(r["ip"])
        routes[seq, r["ip"], place, place is not None] += 1
        if None in (r["ts_ms"], r["site"], r["ip"]):
            invalid[seq, r["ip"], "null_field"] += 1
            encoded[seq, None, None, False] += 1
            continue
        pairs[seq] = r["ip"].encode(), f"{r['ts_ms']},{r['site']},{r['ip']}".encode()
        encoded[seq, *pairs[seq], True] += 1
        if place is None:
            invalid[seq, r["ip"], "unroutable"] += 1
        else:
            partition_of[seq] = place
    assert_same(spark_rows(audits.validate_visit_records(spark, d)), invalid)
    assert_same(spark_rows(codecs.encode_page_visits(spark, d)), encoded)
    assert_same(spark_rows(codecs.route_by_key_suffix(spark, d)), routes)
    for job, ends in ((publishing.publish_page_visits, {}), (publishing.publish_keyed, ends_of(d, "visit_topic"))):
        want = Counter((seq, *pairs[seq], p, o) for seq, p, o in numbered(partition_of, partition_of, ends))
        assert_same(spark_rows(job(spark, d), ["seq", "key", "value", "partition", "offset"]), want)


@pytest.mark.parametrize("scale", SCALES)
def test_transaction_records(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    records = {r["seq"]: r for r in rows(d, "txn_records")}
    missing = {seq: tuple(f for f in FIELDS if r[f] is None) for seq, r in records.items()}
    assert_same(spark_rows(audits.validate_transaction_records(spark, d)),
                Counter((seq, fields) for seq, fields in missing.items() if fields))
    complete = {seq: encode_plain(r) for seq, r in records.items() if not missing[seq]}
    for job, ends in ((publishing.publish_transactions, {}), (publishing.publish_unkeyed, ends_of(d, "txn_topic"))):
        got = spark_rows(job(spark, d), ["seq", "key", "value", "partition", "offset"])
        partition_of = {r[0]: r[3] for r in got}  # any partition will do
        assert set(partition_of.values()) <= {0, 1, 2, 3} and partition_of.keys() == complete.keys()
        assert_same(got, Counter((seq, None, complete[seq], p, o) for seq, p, o in numbered(complete, partition_of, ends)))


@pytest.mark.parametrize("scale", SCALES)
def test_entity_and_amount(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = {k: (utc(r["timestamp"]), rec["Entity"], rec["Amount"]) for k, (r, rec, _) in decoded(d).items() if rec}
    got = codecs.project_entity_amount(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        at, entity, amount = want[r.partition, r.offset]
        assert (utc(r.timestamp), r.entity) == (at, entity)
        same_sign = math.copysign(1, r.amount) == math.copysign(1, amount)
        assert r.amount == amount and same_sign or math.isnan(r.amount) and math.isnan(amount)


@pytest.mark.parametrize("scale", SCALES)
def test_topic_audits(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    clean, gaps, load = Counter(), Counter(), {}
    for topic, table in TOPICS.items():
        copies = Counter((r["partition"], r["offset"]) for r in rows(d, table))
        stored = messages(d, table)
        parts = defaultdict(list)
        for (p, o), r in sorted(stored.items()):
            clean[topic, p, o, r["key"], r["value"], utc(r["timestamp"]), copies[p, o]] += 1
            parts[p].append((o, r))
        for p, held in parts.items():
            for (low, _), (high, _) in zip(held, held[1:]):
                if high > low + 1:
                    gaps[topic, p, low + 1, high - 1, high - low - 1] += 1
            sizes = [len(r["value"]) for _, r in held if r["value"] is not None]
            times = [utc(r["timestamp"]) for _, r in held]
            load[topic, p] = (len(held), len(held) - len(sizes), sum(sizes), max(sizes), held[0][0], held[-1][0],
                              min(times), max(times), pytest.approx(len(held) / len(stored)))
    assert_same(spark_rows(audits.dedupe_topics(spark, d),
                           ["topic", "partition", "offset", "key", "value", "timestamp", "copies"]), clean)
    assert_same(spark_rows(audits.offset_gaps(spark, d), ["topic", "partition", "gap_start", "gap_end", "missing"]), gaps)
    columns = ["topic", "partition", "messages", "null_values", "value_bytes", "max_value_bytes", "first_offset",
               "last_offset", "min_ts", "max_ts", "share"]
    assert {r[:2]: r[2:] for r in spark_rows(stats.partition_load(spark, d), columns)} == load


@pytest.mark.parametrize("scale", SCALES)
def test_late_and_repeated_messages(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    late, retries, newest, first = Counter(), Counter(), {}, {}
    for (p, o), r in sorted(messages(d, "txn_topic").items()):
        at = utc(r["timestamp"])
        if at < newest.get(p, at):
            late[p, o, at, (newest[p] - at) // dt.timedelta(milliseconds=1)] += 1
        newest[p] = max(at, newest.get(p, at))
        if r["value"] is not None:
            original = first.setdefault((r["value"], at), (p, o))
            if original != (p, o):
                retries[p, o, *original] += 1
    assert_same(spark_rows(audits.late_messages(spark, d), ["partition", "offset", "timestamp", "lateness_ms"]), late)
    assert_same(spark_rows(audits.producer_retries(spark, d),
                           ["partition", "offset", "first_partition", "first_offset"]), retries)


@pytest.mark.parametrize("scale", SCALES)
def test_latest_visits(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    by_key, by_place = {}, {}
    for (p, o), r in sorted(messages(d, "visit_topic").items()):
        if r["key"] is None:
            continue
        found = utc(r["timestamp"]), p, o, r["value"]
        by_key[r["key"]] = max(by_key.get(r["key"], found), found, key=lambda f: f[:3])
        by_place[p, r["key"]] = found
    assert_same(spark_rows(codecs.latest_by_key(spark, d), ["timestamp", "partition", "offset", "value", "key"]),
                Counter((*found, key) for key, found in by_key.items()))
    assert_same(spark_rows(codecs.compact_visit_topic(spark, d), ["timestamp", "partition", "offset", "value", "key"]),
                Counter((*found, key) for (_, key), found in by_place.items() if found[3] is not None))
