"""Streams over small landing folders: late files, restarts and replayed micro-batches.  All sales are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from merchantlens.schemas import RAW_TRANSACTIONS_SCHEMA
from merchantlens.streaming import reports
from merchantlens.streaming.arrivals import read_transaction_stream
from merchantlens.streaming.buckets import BucketTable
from merchantlens.streaming.gate import batch_statuses, read_gate_output, start_quality_gate
from merchantlens.streaming.merchant_upsert import DELIVERY_SCHEMA, read_delivery_stream, read_dimension, start_merchant_upsert

NOON = datetime(2019, 5, 6, 12, 20)


def sale(customer: str, arrival: datetime | None, *, flag: str = "Y", amount: float = 8.0, bought: datetime = NOON) -> tuple:
    values = dict.fromkeys(RAW_TRANSACTIONS_SCHEMA.names) | {
        "customer_id": customer, "merchant_id": "M9", "purchase_date": bought, "purchase_amount": amount,
        "authorized_flag": flag, "installments": 1, "city_id": 4, "state_id": 2, "ingested_at": arrival,
    }
    return tuple(values.values())


def land(spark, folder: str, sales: list[tuple]) -> None:
    spark.createDataFrame(sales, RAW_TRANSACTIONS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(params=[8, 40])
def partitions(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_gate_keeps_every_row_of_late_files(spark, tmp_path, partitions):
    day = timedelta(days=1)
    files = [
        [sale("a", NOON), sale("b", NOON, flag="N"), sale("a", NOON)],
        [sale("a", NOON + 31 * day), sale("b", NOON + day), sale("c", NOON + 60 * day), sale("d", None), sale("d", None)],
        [sale("late", NOON - 9 * day), sale("c", NOON + 50 * day)],
        [sale("a", NOON + 63 * day), sale("c", NOON + 61 * day)],
    ]
    for sales in files:
        land(spark, f"{tmp_path}/landing", sales)
        stream = read_transaction_stream(spark, f"{tmp_path}/landing", max_files_per_trigger=1)
        start_quality_gate(stream, f"{tmp_path}/clean", f"{tmp_path}/rejected", f"{tmp_path}/checkpoint").awaitTermination()
    got = read_gate_output(spark, f"{tmp_path}/clean", f"{tmp_path}/rejected")
    statuses = sorted((r.customer_id, str(r.ingested_at), r.status) for r in got.collect())
    assert statuses == sorted([
        ("a", str(NOON), "clean"), ("a", str(NOON), "duplicate"), ("b", str(NOON), "denied"),
        ("a", str(NOON + 31 * day), "duplicate"), ("b", str(NOON + day), "duplicate"), ("c", str(NOON + 60 * day), "clean"),
        ("d", "None", "clean"), ("d", "None", "clean"),
        ("late", str(NOON - 9 * day), "clean"), ("c", str(NOON + 50 * day), "clean"),
        ("a", str(NOON + 63 * day), "clean"), ("c", str(NOON + 61 * day), "duplicate"),
    ])


def test_sink_without_clean_sales_is_an_empty_table(spark, tmp_path):
    merchants = spark.createDataFrame([("M9", "Zoo")], "merchant_id string, merchant_name string")
    found = []
    for sales in [[sale("a", NOON, flag="N")], [sale("b", NOON), sale("c", NOON)]]:
        land(spark, f"{tmp_path}/landing", sales)
        stream = read_transaction_stream(spark, f"{tmp_path}/landing")
        reports.start_clean_sales_sink(stream, merchants, f"{tmp_path}/sales", f"{tmp_path}/checkpoint").awaitTermination()
        found.append(sorted((r.customer_id, r.merchant) for r in reports.read_parts(spark, f"{tmp_path}/sales").collect()))
    assert found == [[], [("b", "Zoo"), ("c", "Zoo")]]


def test_replayed_batch_gives_the_same_statuses(spark, tmp_path):
    def statuses(batch_id: int, arrival: datetime) -> list[str]:
        rows = spark.createDataFrame([sale("a", arrival)], RAW_TRANSACTIONS_SCHEMA).withColumn("_row_id", F.lit(0).cast("bigint"))
        return [r.status for r in batch_statuses(rows, batch_id, str(tmp_path)).collect()]

    assert statuses(0, NOON) == statuses(0, NOON) == ["clean"]
    assert statuses(1, NOON + timedelta(days=2)) == statuses(1, NOON + timedelta(days=2)) == ["duplicate"]


def test_hours_count_every_clean_row_once(spark, tmp_path, partitions):
    hour = timedelta(hours=1)
    files = [
        [sale("a", NOON + hour), sale("b", NOON + 2.7 * hour, amount=3.0)],
        [sale("c", NOON + 9 * hour), sale("d", NOON + hour, amount=5.0)],
        [sale("e", NOON + 4 * hour, bought=NOON + 3 * hour)],
    ]
    for sales in files:
        land(spark, f"{tmp_path}/landing", sales)
        stream = read_transaction_stream(spark, f"{tmp_path}/landing")
        reports.start_hourly_revenue(stream, f"{tmp_path}/hours", f"{tmp_path}/checkpoint").awaitTermination()
    noon, three = datetime(2019, 5, 6, 12), datetime(2019, 5, 6, 15)
    rows = sorted(tuple(r) for r in reports.hourly_revenue(spark, f"{tmp_path}/hours").collect())
    assert rows == [(noon, noon + hour, 13.0, 2, 2), (three, three + hour, 8.0, 1, 0)]
    closed = reports.hourly_revenue(spark, f"{tmp_path}/hours", closed_at="2019-05-06 15:00:00").collect()
    assert [r.window_start for r in closed] == [noon]


def test_bucket_table_rewrites_only_touched_buckets(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), "item int, n bigint", F.pmod("item", F.lit(4)), 4)

    def merge(items: list[int], batch_id: int) -> None:
        changes = spark.createDataFrame([(i, 1) for i in items], "item int, n bigint")
        table.merge(changes, lambda rows: rows.groupBy("item").agg(F.sum("n").alias("n")), batch_id)

    def files() -> dict:
        return {f: f.stat().st_mtime_ns for f in tmp_path.glob("rows/bucket=*/*/*.parquet")}

    assert table.read().count() == 0
    merge([0, 1, 5], 0)
    first = files()
    merge([1, 2], 1)
    merge([1, 2], 1)
    assert first.items() <= files().items()
    assert dict(table.read().collect()) == {0: 1, 1: 2, 5: 1, 2: 1}
    assert dict(table.read(before=1).collect()) == {0: 1, 1: 1, 5: 1}
    merge([4], 2)
    assert dict(table.read().collect()) == {0: 1, 1: 2, 5: 1, 2: 1, 4: 1}
    table.replace(table.read(3).where("false"), [1], 3)
    assert dict(table.read().collect()) == {0: 1, 2: 1, 4: 1}


def test_keys_are_forgotten_after_their_window(spark, tmp_path):
    for batch_id, days in enumerate([0, 20, 32, 90]):
        rows = [sale(f"c{days}", NOON + timedelta(days=days)), sale("often", NOON + timedelta(days=days))]
        rows = spark.createDataFrame(rows, RAW_TRANSACTIONS_SCHEMA).withColumn("_row_id", F.monotonically_increasing_id())
        statuses = {r.customer_id: r.status for r in batch_statuses(rows, batch_id, str(tmp_path)).collect()}
        assert statuses == {f"c{days}": "clean", "often": "clean" if days in (0, 90) else "duplicate"}


def test_long_batch_leaves_only_keys_of_the_last_month(spark, tmp_path):
    days = [0, 10, 200, 220, 229]
    rows = [sale(f"c{d}", NOON + timedelta(days=d)) for d in days] + [sale("c229", NOON + timedelta(days=229))]
    rows = spark.createDataFrame(rows, RAW_TRANSACTIONS_SCHEMA).withColumn("_row_id", F.monotonically_increasing_id())
    statuses = sorted((r.customer_id, r.status) for r in batch_statuses(rows, 0, str(tmp_path)).collect())
    assert statuses == sorted([(f"c{d}", "clean") for d in days] + [("c229", "duplicate")])
    remembered = spark.read.parquet(f"{tmp_path}/seen_keys/rows").select("customer_id").collect()
    assert sorted(r.customer_id for r in remembered) == ["c200", "c220", "c229"]


def test_waiting_deliveries_are_merged_in_one_micro_batch(spark, tmp_path):
    files = [("a.csv", ["merchant_id,merchant_name", "M1,Zoo", "M2,Bar"]), ("b.csv", ["merchant_name,merchant_id", "Ape,M1"]),
             ("a.csv", ["merchant_name,merchant_id", "Cat,M3"])]
    for name, lines in files:
        rows = [(name, i, line) for i, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    stream = read_delivery_stream(spark, f"{tmp_path}/landing")
    query = start_merchant_upsert(stream, f"{tmp_path}/merchants", f"{tmp_path}/staging", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    names = {r.merchant_id: r.merchant_name for r in read_dimension(spark, f"{tmp_path}/merchants").collect()}
    assert names == {"M1": "Ape", "M2": "Bar", "M3": "Cat"}
    assert len(list(tmp_path.glob("staging/batch=*"))) == 1
