"""Streaming jobs: results over deliveries, and restarts from the last committed batch."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from rdfsplit.streaming import jobs

D = "<http://e/cdm#demography>"

# Made-up extract lines for the test, one broken on purpose.
DELIVERIES = [
    [
        "# first extract",
        f"<http://e/patient/1> {D} <http://e/demo/1> .",
        "<http://e/demo/1> <http://e/p> <http://e/x> .",
        "not a statement",
    ],
    [
        "<http://e/x> <http://e/p> <http://e/y> .",
        "<http://e/z> <http://e/p> <http://e/x> .",
    ],
    [
        f"<http://e/patient/0> {D} <http://e/z> .",
        "<http://e/demo/1> <http://e/p> <http://e/x> .",
    ],
]


def _deliver(folder: str, i: int, lines: list[str], name: str | None = None) -> None:
    """Write one delivery file, stamped so deliveries are read in order."""
    received = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=i)
    table = pa.table(
        {
            "file_name": [name or f"extract-{i}.nt"] * len(lines),
            "line_no": list(range(1, len(lines) + 1)),
            "value": lines,
            "extracted_at": [received - datetime.timedelta(minutes=5)] * len(lines),
            "received_at": [received] * len(lines),
        },
        schema=pa.schema(
            [
                ("file_name", pa.string()),
                ("line_no", pa.int64()),
                ("value", pa.string()),
                ("extracted_at", pa.timestamp("us", tz="UTC")),
                ("received_at", pa.timestamp("us", tz="UTC")),
            ]
        ),
    )
    path = f"{folder}/delivery-{i:03d}.parquet"
    pq.write_table(table, path)
    stamp = int(received.timestamp() * 1e9)
    os.utime(path, ns=(stamp, stamp))


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_parse_restarts_without_loss_or_repeats(spark, tmp_folder):
    src = f"{tmp_folder}/in"
    os.makedirs(src)
    for i in range(2):
        _deliver(src, i, DELIVERIES[i])
    args = (f"{tmp_folder}/out", f"{tmp_folder}/quarantine", f"{tmp_folder}/ckpt")
    _run(jobs.start_parse(jobs.read_deliveries(spark, src), *args))
    assert jobs.parsed_statements(spark, args[0]).count() == 4
    _deliver(src, 2, DELIVERIES[2])
    _run(jobs.start_parse(jobs.read_deliveries(spark, src), *args))
    assert jobs.parsed_statements(spark, args[0]).count() == 6
    assert spark.read.parquet(args[1]).count() == 1


def test_dedup_and_first_seen(spark, tmp_folder):
    src = f"{tmp_folder}/in"
    os.makedirs(src)
    for i, d in enumerate(DELIVERIES):
        _deliver(src, i, d)
    _deliver(src, 3, DELIVERIES[0], "extract-0.nt")  # the first extract delivered again
    _run(jobs.start_dedup(jobs.read_deliveries(spark, src), f"{tmp_folder}/dedup", f"{tmp_folder}/c1"))
    got = jobs.first_deliveries(spark, f"{tmp_folder}/dedup").collect()
    assert len(got) == 8
    first = {r["value"]: r["first_received"].day for r in got if r["file_name"] == "extract-0.nt"}
    assert set(first.values()) == {1}
    _run(jobs.start_find_roots(jobs.read_deliveries(spark, src), f"{tmp_folder}/roots", f"{tmp_folder}/c2"))
    roots = {r["root"]: r["first_seen"].day for r in jobs.roots_first_seen(spark, f"{tmp_folder}/roots").collect()}
    assert roots == {"http://e/patient/1": 1, "http://e/patient/0": 3}


def test_dedup_passes_a_line_once_and_reads_no_history(spark, tmp_folder):
    src, out, ckpt = (f"{tmp_folder}/{x}" for x in ("in", "dedup", "ckpt"))
    os.makedirs(src)
    for i in (2, 1):  # one micro-batch with two deliveries of the same lines: the earlier one counts
        _deliver(src, i, DELIVERIES[0], "same.nt")
    _run(jobs.start_dedup(jobs.read_deliveries(spark, src, 10), out, ckpt))
    first = spark.read.parquet(out)
    assert first.count() == len(DELIVERIES[0]) and {r["first_received"].day for r in first.collect()} == {2}
    _deliver(src, 3, [*DELIVERIES[0], "one more"], "same.nt")
    query = jobs.start_dedup(jobs.read_deliveries(spark, src, 10), out, ckpt)
    _run(query)
    passed = spark.read.parquet(out).collect()
    assert len(passed) == len(DELIVERIES[0]) + 1 and {r["value"] for r in passed if r["first_received"].day == 4} == {"one more"}
    assert sum(p["numInputRows"] for p in query.recentProgress) == len(DELIVERIES[0]) + 1


@pytest.mark.parametrize("start", [jobs.start_dedup, jobs.start_find_roots, jobs.start_malformed_by_hour])
def test_keyed_state_has_no_more_stores_than_cores(spark, tmp_folder, start):
    src = f"{tmp_folder}/in"
    os.makedirs(src)
    _deliver(src, 0, DELIVERIES[0])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        _run(start(jobs.read_deliveries(spark, src), f"{tmp_folder}/out", f"{tmp_folder}/ckpt"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [d for d in os.listdir(f"{tmp_folder}/ckpt/state/0") if d.isdigit()]
    assert len(stores) == spark.sparkContext.defaultParallelism


def test_lines_of_one_delivery_are_parsed_by_several_tasks(spark, tmp_folder):
    src, out = f"{tmp_folder}/in", f"{tmp_folder}/out"
    os.makedirs(src)
    _deliver(src, 0, [f"<http://e/s/{i}> <http://e/p> <http://e/o> ." for i in range(40)])
    _run(jobs.start_parse(jobs.read_deliveries(spark, src), out, f"{tmp_folder}/quarantine", f"{tmp_folder}/ckpt"))
    assert jobs.parsed_statements(spark, out).count() == 40
    (batch,) = (d for d in os.listdir(out) if d.startswith("batch="))
    files = [f for f in os.listdir(f"{out}/{batch}") if f.endswith(".parquet")]
    assert len(files) == spark.sparkContext.defaultParallelism
