"""Avro datums, text decoding, routing and number formatting, against fixed cases."""

import math
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topicflow.functions.avro import decode_batch, encode_batch
from topicflow.functions.routing import route_by_key_suffix
from topicflow.functions.numbers import java_double_text
from topicflow.functions.text import utf8_text
from topicflow.schemas import TRANSACTION_FIELDS, UnsupportedSchema, avro_record_fields

from plain_codec import java_double, read

SHOP0 = ("Shop 0", "GR", "Right Here", "123456", 1.2, 0.3, 6.023, "$")
SHOP0_HEX = ("0c53686f70203004475214526967687420486572650c313233343536333333333333f33f333333333333d33f"
             "643bdf4f8d1718400224")


def _encode(records):
    cols = [pa.array([r[i] for r in records], type=pa.string() if t == "string" else pa.float64())
            for i, (_, t) in enumerate(TRANSACTION_FIELDS)]
    return encode_batch(cols, TRANSACTION_FIELDS)


def test_golden_bytes():
    recs = [SHOP0, ("", "", "", "", 0.0, 0.0, 0.0, ""), ("Καφέ", "GR", "", "007", -33.5, 151.25, -0.5, "€"),
            ("x" * 64,) + SHOP0[1:], (None,) + SHOP0[1:]]
    values, ok = _encode(recs)
    got = values.to_pylist()
    assert got[0].hex() == SHOP0_HEX
    assert got[1].hex() == "00" * 29
    assert got[2].hex() == ("10ce9aceb1cf86cead04475200063030370000000000c040c00000000000e86240000000000000e0bf"
                            "06e282ac")
    assert len(got[3]) == 113 and got[3].hex().startswith("800178")
    assert got[4] is None and list(ok) == [True, True, True, True, False]


# Deliberately corrupted payloads, made up for the test.
@pytest.mark.parametrize("payload,reason", [
    (bytes.fromhex(SHOP0_HEX)[:-1], "truncated"),
    (bytes.fromhex(SHOP0_HEX)[:-2], "truncated"),
    (b"", "empty"),
    (None, "null"),
    (b"\x01" + bytes.fromhex(SHOP0_HEX)[1:], "negative_length"),
    (b"1704067207179,www.example.com,10.55.61.8", "negative_length"),
    (b"\xff" * 12, "bad_varint"),
    (bytes.fromhex(SHOP0_HEX) + b"\xff", None),
    (b"\x00\x00\x00\x00\x01" + bytes.fromhex(SHOP0_HEX), None),
])
def test_decode_failures(payload, reason):
    out = decode_batch(pa.array([payload], type=pa.binary()), TRANSACTION_FIELDS)
    assert out["reason"][0].as_py() == reason
    assert out["ok"][0].as_py() == (reason is None)


text = st.text(alphabet=st.characters(exclude_categories=("Cs",)), max_size=300)
doubles = st.floats(allow_nan=True, allow_infinity=True, width=64)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(text, text, text, text, doubles, doubles, doubles, text), min_size=1, max_size=20))
def test_round_trip_matches_plain_reader(records):
    values, _ = _encode(records)
    for rec, value in zip(records, values.to_pylist()):
        back, reason = read(value)
        assert reason is None
        for name, want in zip([n for n, _ in TRANSACTION_FIELDS], rec):
            got = back[name]
            if isinstance(want, float):
                assert struct.pack("<d", got) == struct.pack("<d", want)
            else:
                assert got == want
    dec = decode_batch(values, TRANSACTION_FIELDS)
    assert all(dec["ok"].to_pylist())


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=80))
def test_decoder_agrees_with_plain_reader_on_any_bytes(payload):
    out = decode_batch(pa.array([payload], type=pa.binary()), TRANSACTION_FIELDS)
    rec, reason = read(payload)
    assert out["reason"][0].as_py() == reason
    if rec is not None:
        assert out["__raw_Entity"][0].as_py().decode("utf-8", "replace") == rec["Entity"]


def test_catalog_schema_refusal():
    with pytest.raises(UnsupportedSchema):
        avro_record_fields('{"type":"record","name":"t","fields":[{"name":"a","type":"long"}]}')
    with pytest.raises(UnsupportedSchema):
        avro_record_fields('{"type":"record","name":"t","fields":[{"name":"a","type":["null","string"]}]}')


ROUTES = [("10.55.61.0", 0), ("10.55.61.7", 2), ("10.55.61.254", 4), ("nodot", 0), ("", 0), (".7", 0),
          ("..7", 2), ("a.007", 2), ("a.+8", 3), ("a.-5", 0), ("a.-7", None), ("a.2147483647", 2),
          ("a.2147483648", None), ("a.", None), ("a.b", None), ("a. 7", None), ("a.٧", None), (None, None),
          ("a.7\n", None)]


def test_routing_cases(spark):
    df = spark.createDataFrame(ROUTES, "key string, want int")
    p, ok = route_by_key_suffix(F.col("key"), 5)
    for r in df.select("key", "want", p.alias("p"), ok.alias("ok")).collect():
        assert r.p == r.want, r.key
        assert r.ok == (r.want is not None)


def test_utf8_replacement(spark):
    cases = [b"a\xffb", b"\xff\xff", b"\xe2\x82", b"\xc0\xaf", b"\xed\xa0\x80", b"", None, b"ok\r\n"]
    df = spark.createDataFrame([(c,) for c in cases], "v binary")
    got = [r.t for r in df.select(utf8_text("v").alias("t")).collect()]
    assert got == [None if c is None else c.decode("utf-8", "replace") for c in cases]


def test_java_double_text(spark):
    rng = random.Random(7)
    vals = [6.023, 5.0, 1e7, 1e-4, -0.5, 0.001, 0.00099, 9999999.0, 12345678.9, float("nan"), -0.0, 0.0,
            2.82879384806159e17, 1.0e23, 2e23, 0.1 + 0.2, 1.7976931348623157e308, float("inf"),
            4.9e-324, 1e-323, 8e-323, -1.58e-322, 2.65249474e-315, 9.892985009487028e17, 2.4996964836998023e25]
    for _ in range(3000):
        vals.append(struct.unpack("<d", rng.getrandbits(64).to_bytes(8, "little"))[0])
        vals.append(round(rng.uniform(-1e9, 1e9), rng.randint(0, 6)))
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    rows = df.select("d", java_double_text(F.col("d")).alias("s")).collect()
    bad = [(r.d, r.s, java_double(r.d)) for r in rows if r.s != java_double(r.d)]
    assert not bad, bad[:5]
    assert {r.s for r in rows} >= {"4.9E-324", "9.9E-324", "2.0E23", "9.892985009487028E17", "-0.0"}
    assert java_double(1e-4) == "1.0E-4" and java_double(5.0) == "5.0" and math.isnan(float("nan"))


def test_failfast_stops_on_a_bad_payload(spark, small):
    from topicflow.functions.avro import decode_avro
    topic = spark.read.parquet(f"{small}/txn_topic.parquet")
    good = topic.filter("value IS NOT NULL AND octet_length(value) > 40")
    # the stored topic holds undecodable payloads, so fail-fast must stop the job
    with pytest.raises(Exception, match="Malformed Avro payload"):
        decode_avro(topic, keep=["partition", "offset"], mode="FAILFAST").collect()
    clean = decode_avro(good, keep=["partition", "offset"]).filter("ok").select("partition", "offset")
    kept = good.join(clean, ["partition", "offset"])
    assert decode_avro(kept, keep=["offset"], mode="FAILFAST").count() == kept.count()


def test_jobs_refuse_unsupported_layouts_before_starting(spark, workdir):
    from topicflow.sources.catalog import TopicInfo
    from topicflow.streaming.archive import archive_visits_by_day
    from topicflow.streaming.ingest import ingest_transactions
    text_topic = TopicInfo("site_visits", 5, "utf8", "csv", "ts_ms BIGINT, site STRING, ip STRING")
    with pytest.raises(UnsupportedSchema):
        ingest_transactions(spark, f"{workdir}/none", text_topic, f"{workdir}/t", f"{workdir}/c", f"{workdir}/q")
    nested = TopicInfo("shop_txns", 4, "none", "avro",
                       '{"type":"record","name":"t","fields":[{"name":"a","type":"long"}]}')
    with pytest.raises(UnsupportedSchema):
        ingest_transactions(spark, f"{workdir}/none", nested, f"{workdir}/t", f"{workdir}/c", f"{workdir}/q")
    odd_layout = TopicInfo("site_visits", 5, "utf8", "csv", "ts_ms TIMESTAMP, site STRING")
    with pytest.raises(UnsupportedSchema):
        archive_visits_by_day(spark, f"{workdir}/none", odd_layout, f"{workdir}/a", f"{workdir}/q", f"{workdir}/c")
    import os
    assert not os.path.exists(f"{workdir}/t") and not os.path.exists(f"{workdir}/c")
