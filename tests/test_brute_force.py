"""Jobs without reference SQL, checked against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import re
import struct
import unicodedata
from collections import Counter, defaultdict

import pytest

from topicflow.plans import audits, codecs, keyed, moves, publishing, reports, stats, streams

from helpers import ascii_lower, assert_same, canon, decoded, messages, rows, sessions_of, spark_rows, utc
from plain_codec import FIELDS, encode_plain, java_double, read

SCALES = ["sf0.001", "odd"]


def latest(entries):
    """entries: iterable of (entity, order key, payload) -> {entity: payload of greatest order}."""
    best = {}
    for entity, order, payload in entries:
        if entity not in best or order > best[entity][0]:
            best[entity] = (order, payload)
    return {e: v[1] for e, v in best.items()}


def topic_latest(data_dir, until=None):
    entries = []
    for (p, o), (r, rec, _) in decoded(data_dir).items():
        if rec is None or (until is not None and utc(r["timestamp"]) > until):
            continue
        entries.append((rec["Entity"], (utc(r["timestamp"]), p, o), (rec["Amount"], utc(r["timestamp"]))))
    return latest(entries)


def num(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x


@pytest.mark.parametrize("scale", SCALES)
def test_decode_and_quarantine(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    dec = decoded(d)
    want = Counter()
    bad = Counter()
    for (p, o), (r, rec, reason) in dec.items():
        vals = tuple(num(rec[f]) if rec else None for f in FIELDS)
        want[(p, o, utc(r["timestamp"])) + vals + (rec is not None,)] += 1
        if rec is None:
            bad[(p, o, canon(r["value"]), reason)] += 1
    assert_same(spark_rows(codecs.decode_avro(spark, d)), want)
    assert_same(spark_rows(audits.quarantine_bad_payloads(spark, d)), bad)


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_and_rebuild(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    from_topic = {e: v[0] for e, v in topic_latest(d).items()}
    table = {r["entity"]: r["amount"] for r in rows(d, "entity_amounts")}
    want = Counter((e, num(a)) for e, a in {**table, **from_topic}.items())
    assert_same(spark_rows(keyed.ingest_transactions(spark, d)), want)
    assert_same(spark_rows(keyed.rebuild_entity_table(spark, d)),
                Counter((e, num(a)) for e, a in from_topic.items()))


@pytest.mark.parametrize("scale", SCALES)
def test_as_of_and_reconcile(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    at = dt.datetime(2026, 3, 5, 12, 0, 0)
    want = Counter((e, num(a), ts) for e, (a, ts) in topic_latest(d, until=at).items())
    assert_same(spark_rows(keyed.entity_amounts_as_of(spark, d)), want)
    topic = {e: v[0] for e, v in topic_latest(d).items()}
    table = {r["entity"]: r["amount"] for r in rows(d, "entity_amounts")}
    rec = Counter()
    for e in set(topic) | set(table):
        ta, tp = table.get(e), topic.get(e)
        if e not in topic:
            s = "table_only"
        elif e not in table:
            s = "topic_only"
        elif ta is not None and (ta == tp or (math.isnan(ta) and math.isnan(tp))):
            s = "match"
        else:
            s = "differs"
        rec[(e, num(ta), num(tp), s)] += 1
    assert_same(spark_rows(keyed.reconcile_entity_table(spark, d)), rec)


@pytest.mark.parametrize("scale", SCALES)
def test_write_counts_hot_and_top_keys(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    per = defaultdict(list)
    for (p, o), (r, rec, _) in decoded(d).items():
        if rec is not None:
            per[rec["Entity"]].append(((utc(r["timestamp"]), p, o), rec["Amount"]))
    want = Counter()
    for e, msgs in per.items():
        msgs.sort()
        changes = sum(1 for a, b in zip(msgs, msgs[1:])
                      if not (a[1] == b[1] or (math.isnan(a[1]) and math.isnan(b[1]))))
        want[(e, len(msgs), changes, msgs[0][0][0], msgs[-1][0][0])] += 1
    assert_same(spark_rows(stats.entity_write_counts(spark, d)), want)

    total = sum(len(v) for v in per.values())
    hot = Counter((e, len(v)) for e, v in per.items() if len(v) >= 0.01 * total)
    assert_same(spark_rows(stats.approx_hot_entities(spark, d)), hot)

    visits = Counter()
    for r in messages(d, "visit_topic").values():
        if r["key"] is not None:
            visits[r["key"].decode("utf-8", "replace")] += 1
    tops = Counter()
    for topic, counts in (("site_visits", visits), ("shop_txns", Counter({e: len(v) for e, v in per.items()}))):
        n = sum(counts.values())
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        for i, (k, c) in enumerate(ranked, 1):
            tops[(topic, i, k, c, c / n)] += 1
    assert_same(spark_rows(stats.top_keys_per_topic(spark, d)), tops)


@pytest.mark.parametrize("scale", SCALES)
def test_report_and_monitor_lines(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = Counter()
    txn_lines = Counter()
    for (p, o), r in messages(d, "visit_topic").items():
        if r["value"] is not None:
            want[("site_visits", p, o, "text", f"Thread {p}: " + r["value"].decode("utf-8", "replace"))] += 1
    for (p, o), (r, rec, _) in decoded(d).items():
        if rec is not None:
            line = f"Entity = {rec['Entity']}, Amount = {java_double(rec['Amount'])}"
            want[("shop_txns", p, o, "transaction", line)] += 1
            txn_lines[(p, o, line)] += 1
    assert_same(spark_rows(codecs.report_lines(spark, d)), want)
    assert_same(spark_rows(streams.monitor_transactions(spark, d)), txn_lines)


def split_visit(value):
    if value is None:
        return None
    parts = value.decode("utf-8", "replace").split(",")
    if len(parts) != 3 or not re.fullmatch(r"[0-9]{1,18}", parts[0]):
        return None
    return int(parts[0]), parts[1], parts[2]


@pytest.mark.parametrize("scale", SCALES)
def test_visit_text_jobs(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    msgs = messages(d, "visit_topic")
    dec = Counter()
    text = Counter()
    arch = Counter()
    sites = defaultdict(set)
    mismatch = Counter()
    bad_utf8 = Counter()
    for (p, o), r in msgs.items():
        v = split_visit(r["value"])
        ts = utc(r["timestamp"])
        ms = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
        if v:
            dec[(p, o, v[0], v[1], v[2], ms - v[0], True)] += 1
            arch[(p, o, ts, ts.date(), v[0], v[1], v[2])] += 1
            sites[re.sub("[A-Z]", lambda m: m.group(0).lower(), v[1])].add(v[2])
        else:
            dec[(p, o, None, None, None, None, False)] += 1
        k = None if r["key"] is None else r["key"].decode("utf-8", "replace")
        t = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        text[(p, o, k, t)] += 1
        if k is not None and t is not None and len(t.split(",")) == 3 and t.split(",")[2] != k:
            mismatch[(p, o, k, t.split(",")[2])] += 1
        for field in ("key", "value"):
            b = r[field]
            if b:
                try:
                    b.decode("utf-8")
                except UnicodeDecodeError:
                    bad_utf8[(p, o, field, b)] += 1
    assert_same(spark_rows(codecs.decode_visit_messages(spark, d)), dec)
    assert_same(spark_rows(codecs.decode_text(spark, d)), text)
    assert_same(spark_rows(streams.archive_visits_by_day(spark, d)), arch)
    assert_same(spark_rows(audits.key_value_mismatch(spark, d)), mismatch)
    assert_same(spark_rows(audits.invalid_utf8_messages(spark, d)), bad_utf8)
    est = {r.site: r.est_visitors for r in stats.approx_distinct_visitors(spark, d).collect()}
    assert set(est) == set(sites)
    for s, ips in sites.items():
        assert abs(est[s] - len(ips)) <= 0.05 * len(ips), s


@pytest.mark.parametrize("scale", SCALES)
def test_archive_transactions(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = Counter()
    for (p, o), (r, rec, _) in decoded(d).items():
        if rec is not None:
            ts = utc(r["timestamp"])
            want[(p, o, ts, ts.date()) + tuple(num(rec[f]) for f in FIELDS)] += 1
    assert_same(spark_rows(streams.archive_transactions(spark, d)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_records_and_upsert(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    recs = {r["seq"]: r for r in rows(d, "txn_records")}
    complete = [r for r in recs.values() if all(r[f] is not None for f in FIELDS)]
    want = latest((r["Entity"], r["seq"], r["Amount"]) for r in complete)
    assert_same(spark_rows(publishing.records_to_latest_amounts(spark, d)),
                Counter((e, num(a)) for e, a in want.items()))
    batch = latest((r["Entity"], r["seq"], r["Amount"]) for r in recs.values()
                   if r["Entity"] is not None and r["Amount"] is not None)
    table = {r["entity"]: r["amount"] for r in rows(d, "entity_amounts")}
    assert_same(spark_rows(keyed.upsert_table(spark, d)),
                Counter((e, num(a)) for e, a in {**table, **batch}.items()))


def norm(s):
    s = unicodedata.normalize("NFC", s).casefold()
    return " ".join(s.split())


@pytest.mark.parametrize("scale", SCALES)
def test_entity_key_variants(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    keys = {r["entity"] for r in rows(d, "entity_amounts")}
    keys |= {rec["Entity"] for _, rec, _ in decoded(d).values() if rec is not None}
    groups_ = defaultdict(set)
    for k in keys:
        groups_[norm(k)].add(k)
    want = Counter((n, tuple(sorted(v, key=lambda s: s.encode("utf-8"))), len(v))
                   for n, v in groups_.items() if len(v) >= 2)
    assert_same(spark_rows(stats.entity_key_variants(spark, d)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_routing_audit_and_repartition(spark, data_root, scale):
    d = f"{data_root}/{scale}"

    def route(k, n):
        if k is None:
            return None
        i = k.rfind(".")
        if i <= 0:
            return 0
        s = k[i + 1:]
        if not re.fullmatch(r"[+-]?[0-9]+", s) or not (-2**31 <= int(s) < 2**31):
            return None
        r = int(math.fmod(int(s), n))
        return r if r >= 0 else None

    msgs = messages(d, "visit_topic")
    audit = Counter()
    wide = defaultdict(list)
    for (p, o), r in msgs.items():
        k = None if r["key"] is None else r["key"].decode("utf-8", "replace")
        e = route(k, 5)
        prob = "null_key" if k is None else "unroutable" if e is None else "wrong_partition" if e != p else None
        if prob:
            audit[(p, o, k, e, prob)] += 1
        n8 = route(k, 8)
        if n8 is not None:
            wide[n8].append(((utc(r["timestamp"]), p, o), r))
    assert_same(spark_rows(audits.routing_audit(spark, d)), audit)
    want = Counter()
    for np_, lst in wide.items():
        for i, (order, r) in enumerate(sorted(lst, key=lambda x: x[0])):
            want[(order[1], order[2], r["key"], r["value"], order[0], np_, i)] += 1
    assert_same(spark_rows(publishing.repartition_visit_topic(spark, d)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_message_rate_per_minute(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = Counter()
    for name, topic in (("txn_topic", "shop_txns"), ("visit_topic", "site_visits")):
        per = defaultdict(lambda: [0, 0])
        for (p, o), r in messages(d, name).items():
            ts = utc(r["timestamp"]).replace(second=0, microsecond=0)
            per[(p, ts)][0] += 1
            per[(p, ts)][1] += len(r["value"]) if r["value"] is not None else 0
        for (p, ts), (n, b) in per.items():
            want[(topic, p, ts, n, b)] += 1
    assert_same(spark_rows(streams.message_rate_per_minute(spark, d)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_partition_key_skew(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    counts = defaultdict(Counter)
    for (p, o), r in messages(d, "visit_topic").items():
        if r["key"] is not None:
            counts[("site_visits", p)][r["key"].decode("utf-8", "replace")] += 1
    for (p, o), (r, rec, _) in decoded(d).items():
        if rec is not None:
            counts[("shop_txns", p)][rec["Entity"]] += 1
    want = Counter()
    for (topic, p), c in counts.items():
        key, n = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0]
        total = sum(c.values())
        want[(topic, p, len(c), key, n, total, n / total)] += 1
    assert_same(spark_rows(stats.partition_key_skew(spark, d)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_encode_avro_bytes(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = Counter()
    for r in {r["seq"]: r for r in rows(d, "txn_records")}.values():
        ok = all(r[f] is not None for f in FIELDS)
        want[(r["seq"], encode_plain(r) if ok else None, ok)] += 1
    assert_same(spark_rows(codecs.encode_avro(spark, d)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_entity_amount_changes(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    per = defaultdict(list)
    for (p, o), (r, rec, _) in decoded(d).items():
        if rec is not None:
            per[rec["Entity"]].append(((utc(r["timestamp"]), p, o), rec["Amount"]))
    want = Counter()
    for e, msgs in per.items():
        msgs.sort()
        prev = None
        for i, ((ts, p, o), a) in enumerate(msgs):
            same = i > 0 and (a == prev or (math.isnan(a) and math.isnan(prev)))
            if not same:
                want[(e, ts, p, o, num(a), None if i == 0 else num(prev))] += 1
            prev = a
    assert_same(spark_rows(stats.entity_amount_changes(spark, d)), want)


def visits_of(data_dir):
    """(topic position, ts_ms, site, ip) of every value that is a page visit."""
    for key, r in messages(data_dir, "visit_topic").items():
        parts = [] if r["value"] is None else r["value"].decode("utf-8", "replace").split(",")
        if len(parts) == 3 and re.fullmatch("[0-9]{1,18}", parts[0]):
            yield key, int(parts[0]), parts[1], parts[2]


@pytest.mark.parametrize("scale", SCALES)
def test_daily_shop_turnover(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    sent = {(utc(r["timestamp"]), bytes(r["value"])): rec for r, rec, _ in decoded(data_dir).values() if rec}
    want = defaultdict(list)
    for (ts, _), rec in sent.items():
        want[ts.date(), rec["Entity"], rec["Currency"]].append(rec["Amount"])
    got = {(r.day, r.entity, r.currency): r for r in reports.daily_shop_turnover(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, amounts in want.items():
        finite = [a for a in amounts if math.isfinite(a)]
        assert got[key].transactions == len(amounts)
        assert abs(got[key].turnover - math.fsum(finite)) <= 1e-9 * math.fsum(map(abs, finite))


@pytest.mark.parametrize("scale", SCALES)
def test_site_traffic_by_hour(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    hours, first = defaultdict(list), {}
    for _, ts, site, ip in visits_of(data_dir):
        site, hour = ascii_lower(site), ts // 3_600_000 * 3_600_000
        hours[site, hour].append(ip)
        first[site, ip] = min(hour, first.get((site, ip), hour))
    want = Counter((site, hour, len(ips), len(set(ips)), sum(first[site, ip] == hour for ip in set(ips)))
                   for (site, hour), ips in hours.items())
    assert_same(spark_rows(reports.site_traffic_by_hour(spark, data_dir)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_repair_framed_transactions(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    want = Counter()
    for (p, o), r in messages(data_dir, "txn_topic").items():
        value = bytes(r["value"] or b"")
        rec, _ = read(value[5:])
        if value[:1] == b"\0" and rec and read(value[5:-1])[0] is None:
            want[p, o, struct.unpack(">i", value[1:5])[0], value[5:], rec["Entity"], canon(rec["Amount"])] += 1
    assert_same(spark_rows(moves.repair_framed_transactions(spark, data_dir)), want)


@pytest.mark.parametrize("scale", SCALES)
def test_migrate_topics(spark, data_root, scale, workdir):
    data_dir = f"{data_root}/{scale}"
    moved = defaultdict(list)
    for table in ("txn_topic", "visit_topic"):
        for _, r in sorted(messages(data_dir, table).items()):
            moved[r["topic"], r["partition"]].append(r)
    held = {}
    for r in rows(data_dir, "group_commits"):
        key, at = (r["group_id"], r["topic"], r["partition"]), (r["committed_at"], r["offset"])
        held[key] = max(at, held.get(key, at))
    want = Counter()
    for (group, topic, partition), (_, old) in held.items():
        there = moved[topic, partition]
        new = sum(r["offset"] < old for r in there)
        want[group, topic, partition, old, new, len(there), utc(there[new]["timestamp"]) if new < len(there) else None] += 1
    assert_same(spark_rows(moves.migrate_topics(spark, data_dir, workdir)), want)
    envelopes = Counter((r["topic"], p, i, canon(r["key"]), canon(r["value"]), utc(r["timestamp"]))
                        for (_, p), there in moved.items() for i, r in enumerate(there))
    columns = ["topic", "partition", "offset", "key", "value", "timestamp"]

    def new_topics():
        return spark_rows(spark.read.parquet(f"{workdir}/txn_topic").unionByName(
            spark.read.parquet(f"{workdir}/visit_topic")), columns)

    assert_same(new_topics(), envelopes)
    moves.migrate_topics(spark, data_dir, workdir)  # a rerun moves nothing twice
    assert_same(new_topics(), envelopes)


@pytest.mark.parametrize("scale", SCALES)
def test_visitor_sessions(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    want = sessions_of((ts, site, ip) for _, ts, site, ip in visits_of(data_dir))
    assert_same(spark_rows(streams.visitor_sessions(spark, data_dir)), want)
