"""The ingest's own figures, against the stored messages."""

from collections import Counter

from helpers import decoded, rows

from topicflow.plans import keyed
from topicflow.plans.common import catalog_info
from topicflow.sources.topics import append_messages, read_topic
from topicflow.streaming.figures import read_figures
from topicflow.streaming.ingest import ingest_transactions


def plain_report(data_dir):
    """Per partition: rows, messages, undecodable ones, entities inserted and overwritten."""
    out, latest, known = {}, {}, {r["entity"] for r in rows(data_dir, "entity_amounts")}
    for r in rows(data_dir, "txn_topic"):
        out.setdefault(r["partition"], [0] * 5)[0] += 1
    for (partition, offset), (r, record, _) in decoded(data_dir).items():
        out[partition][1] += 1
        out[partition][2] += record is None
        if record is not None:
            entity, at = record["Entity"], (r["timestamp"], partition, offset)
            latest[entity] = max(latest.get(entity, at), at)
    for entity, (_, partition, _) in latest.items():
        out[partition][4 if entity in known else 3] += 1
    return Counter((p, *counts) for p, counts in out.items())


def test_report_equals_the_stored_messages(spark, small):
    assert Counter(tuple(r) for r in keyed.ingest_run_report(spark, small).collect()) == plain_report(small)


def test_figures_add_up_over_micro_batches_and_restarts(spark, small, workdir):
    topic, info = f"{workdir}/topic", catalog_info(spark, small, "shop_txns")
    stored = read_topic(spark, f"{small}/txn_topic.parquet")
    for part in ("offset % 3 = 0", "offset % 3 = 1", "offset % 3 > 0"):  # the last one repeats the second
        append_messages(stored.filter(part).coalesce(2), topic)
        ingest_transactions(spark, topic, info, f"{workdir}/table", f"{workdir}/ckpt", f"{workdir}/bad", trigger="available_now",
                            max_files_per_trigger=1, figures=f"{workdir}/figures")
    figures = read_figures(spark, f"{workdir}/figures").collect()
    want = plain_report(small)
    assert sum(r.messages for r in figures) == sum(r[2] for r in want)
    assert sum(r.set_aside for r in figures) == sum(r[3] for r in want)
    assert sum(r.rows_read for r in figures) == stored.count() + stored.filter("offset % 3 = 1").count()
    assert len({r.batch for r in figures}) >= 3 and all(r.seconds > 0 for r in figures)
    assert max(sum(r.upserted for r in figures if r.batch == b) for b in {r.batch for r in figures}) > 0
