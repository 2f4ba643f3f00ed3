"""Merchant CSV line parsing, sinks, the batch job and plan shapes.

Every delivery line and table row here is made up for the test.
"""

from __future__ import annotations

import csv
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from merchantlens.schemas import MissingColumnsError
from merchantlens.operators.quality import classify_transactions, clean_rows
from merchantlens.plans import batch, insights
from merchantlens.plans.batch import run_batch
from merchantlens.plans.sales import accepted_rows
from merchantlens.sources import csv_lines
from merchantlens.sources.sinks import publish_results, read_back, write_csv, write_parquet, write_quarantine
from merchantlens.sources.tables import load_merchants, load_transactions, raw_merchants, raw_transactions
from merchantlens.sources.workspace import new_run_folder, written
from tests.conftest import assert_same_rows, data_dir

HEADER = "merchant_name,merchant_id,city_id,numerical_1"


def delivery(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def staged(spark, tmp_path, files):
    folder = str(tmp_path / "stage")
    csv_lines.stage_files(delivery(spark, files), folder)
    return csv_lines.read_staged_lines(spark, folder)


FILES = {
    "a.csv": [
        "﻿" + HEADER + "\r",
        '"Shop, Inc.",M1,7,1.5\r',
        '"Say ""hi""",M2,,inf',
        '"",M3,x7,nan',
        "",
        'Bad \\"quote\\",M4,1,2',
        "Short,M5,1",
        "  Spaces  ,M6,-3,-2.5e3",
    ],
    "b.csv": ["merchant_id,numerical_1,merchant_name,city_id", "M7,0.25,Café 東京,12"],
}


def test_staged_lines_keep_numbers_and_text(spark, tmp_path):
    back = staged(spark, tmp_path, FILES)
    original = delivery(spark, FILES)
    def text(line):
        return line.lstrip("\ufeff").rstrip("\r")

    got = sorted((r.file_name, r.line_no, text(r.line)) for r in back.collect())
    want = sorted((r.file_name, r.line_no, text(r.line)) for r in original.collect())
    assert got == want


def test_parse_binds_by_header_and_decodes_fields(spark, tmp_path):
    rows = csv_lines.parse_typed(staged(spark, tmp_path, FILES)).select("merchant_name", "merchant_id", "city_id", "numerical_1")
    got = {r.merchant_id: (r.merchant_name, r.city_id, r.numerical_1) for r in rows.collect()}
    assert set(got) == {"M1", "M2", "M3", "M6", "M7"}
    assert got["M1"] == ("Shop, Inc.", 7, 1.5)
    assert got["M2"][0] == 'Say "hi"' and got["M2"][1] is None and got["M2"][2] == float("inf")
    assert got["M3"][0] == "" and got["M3"][1] is None
    assert got["M6"] == ("  Spaces  ", -3, -2500.0)
    assert got["M7"] == ("Café 東京", 12, 0.25)


def test_rejects_give_the_first_reason(spark, tmp_path):
    got = {(r.file_name, r.line_no): (r.reason, list(r.bad_columns)) for r in csv_lines.rejects(staged(spark, tmp_path, FILES)).collect()}
    assert got == {
        ("a.csv", 4): ("bad_value", ["city_id"]),
        ("a.csv", 6): ("bad_quoting", []),
        ("a.csv", 7): ("field_count", []),
    }


def test_header_without_id_fails_naming_the_file(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="c.csv"):
        csv_lines.parse_strings(staged(spark, tmp_path, {"c.csv": ["merchant_name,city_id", "x,1"]}))


def test_empty_first_field_and_an_independent_reader(spark, tmp_path):
    lines = ["merchant_name,merchant_id,city_id", ",M1,7", '"a, b",M2,', ",,", '"say ""x""",M3,8']
    tokens = csv_lines.tokenize(staged(spark, tmp_path, {"d.csv": lines})).orderBy("line_no").collect()
    assert [[v or "" for v in t.fields] for t in tokens] == list(csv.reader(lines))


def test_all_delivered_lines_match_an_independent_reader(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/merchant_csv_lines.parquet")
    csv_lines.stage_files(lines, str(tmp_path / "stage"))
    tokens = csv_lines.tokenize(csv_lines.read_staged_lines(spark, str(tmp_path / "stage")))
    got = {(r.file_name, r.line_no): [v or "" for v in r.fields] for r in tokens.collect()}
    texts = {(r.file_name, r.line_no): r.line.removeprefix("\ufeff").rstrip("\r") for r in lines.collect()}
    expected = {at: next(csv.reader([text], escapechar="\\")) or [""] for at, text in texts.items() if at in got}
    assert got == expected
    assert {at for at, text in texts.items() if text and at[1] > 1} <= set(got)


def test_typed_csv_without_a_required_column_fails_first(spark, tmp_path):
    (tmp_path / "m.csv").write_text("merchant_name,city_id\nx,1\n")
    (tmp_path / "t.csv").write_text("merchant_id,city_id\nx,1\n")
    with pytest.raises(MissingColumnsError, match="merchant_id"):
        load_merchants(spark, str(tmp_path / "m.csv"))
    with pytest.raises(MissingColumnsError, match="purchase_amount"):
        load_transactions(spark, str(tmp_path / "t.csv"))


def test_clean_sales_filter_in_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    raw = raw_transactions(spark, data_dir("sf0.001"))
    plan = accepted_rows(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "EqualTo(authorized_flag,Y)" in plan and "GreaterThan(purchase_amount,0.0)" in plan
    assert_same_rows(accepted_rows(raw).collect(), clean_rows(classify_transactions(raw)).collect())


def test_csv_round_trip_and_overwrite(spark, tmp_path):
    df = spark.createDataFrame(
        [("a, b", 1, 0.1 + 0.2), ('say "x"', 2, None), ("  edge ", None, float("nan")), ("", 3, -0.0)],
        "merchant string, city_id int, purchase_total double",
    )
    path = str(tmp_path / "out")
    write_csv(df.repartition(3), path)
    earlier = set(glob.glob(os.path.join(path, "part-*")))
    write_csv(df, path)
    assert earlier and not earlier & set(glob.glob(os.path.join(path, "part-*")))
    back = read_back(spark, path, "csv", df)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    for part in glob.glob(os.path.join(path, "part-*")):
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().strip() == "merchant,city_id,purchase_total"


def test_single_sorted_file(spark, tmp_path):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v")).orderBy("v")
    path = str(tmp_path / "one")
    write_csv(df, path, single_file=True)
    files = glob.glob(os.path.join(path, "part-*"))
    assert len(files) == 1
    with open(files[0]) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "v" and [int(x) for x in lines[1:]] == sorted(int(x) for x in lines[1:])


def test_quarantine_replaces_old_reasons(spark, tmp_path):
    raw = raw_transactions(spark, data_dir("sf0.001"))
    path = str(tmp_path / "q")
    write_quarantine(classify_transactions(raw), path)
    assert os.path.isdir(os.path.join(path, "status=denied"))
    write_quarantine(classify_transactions(raw.where(F.col("authorized_flag") == "Y")), path)
    assert not os.path.isdir(os.path.join(path, "status=denied"))


def test_publish_continues_past_a_failure(spark, tmp_path):
    good = spark.range(3)

    def broken():
        raise RuntimeError("made-up failure")

    write_parquet(good, str(tmp_path / "two"))  # left by an earlier run
    manifest = publish_results(spark, [("one", good), ("two", broken), ("three", good)], str(tmp_path), "parquet")
    assert spark.read.parquet(str(tmp_path / "two")).count() == 0
    assert [tuple(r) for r in manifest.collect()] == [("one", 3, "written"), ("two", None, "failed"), ("three", 3, "written")]
    with pytest.raises(ValueError):
        publish_results(spark, [("one", good)], str(tmp_path / "x"), "json")
    assert not os.path.exists(tmp_path / "x")


def test_batch_rerun_replaces_a_stopped_run_over_other_input(spark, tmp_path):
    folder = data_dir("sf0.001")
    txns, merchants = f"{folder}/card_txns.parquet", f"{folder}/merchants.parquet"
    other, out, single = str(tmp_path / "other.parquet"), str(tmp_path / "run"), str(tmp_path / "single")
    # Made-up earlier input: nothing denied, every city unknown.
    earlier = raw_transactions(spark, folder).withColumns({"authorized_flag": F.lit("Y"), "city_id": F.lit(-1)})
    earlier.write.parquet(other)
    run_batch(spark, other, merchants, out, "parquet").collect()
    # A stopped write leaves a table without its success marker and with files under _temporary.
    os.remove(f"{out}/top_cities_by_revenue/_SUCCESS")
    shutil.copytree(f"{out}/clean_sales", f"{out}/top_cities_by_revenue/_temporary/0")

    manifest = run_batch(spark, txns, merchants, out, "parquet").collect()
    assert_same_rows(manifest, run_batch(spark, txns, merchants, single, "parquet").collect())
    assert {r.status for r in manifest} == {"written"} and len(manifest) == 10
    for table in ["clean_sales", "quarantine", *[r.table for r in manifest]]:
        again, once = spark.read.parquet(f"{out}/{table}"), spark.read.parquet(f"{single}/{table}")
        assert_same_rows(again.collect(), once.collect())
    assert not os.path.exists(f"{out}/top_cities_by_revenue/_temporary")


def test_batch_keeps_only_recurring_keys_between_its_steps(spark, tmp_path, monkeypatch):
    sold = {"customer_id": F.concat(F.lit("C"), F.col("id")), "merchant_id": F.lit("M1"), "purchase_amount": F.lit(5.0), "city_id": F.lit(1),
            "state_id": F.lit(1), "installments": F.lit(0), "authorized_flag": F.lit("Y"),
            "purchase_date": F.lit("2019-05-04 10:00:00").cast("timestamp_ntz")}
    log = spark.range(200).union(spark.range(1)).withColumns(sold).drop("id")
    log.write.parquet(str(tmp_path / "log.parquet"))
    spark.createDataFrame([("M1", "Shop")], "merchant_id string, merchant_name string").write.parquet(str(tmp_path / "merchants.parquet"))
    kept = []

    def keep(table, name):
        kept.append(written(table, name))
        return kept[-1]

    monkeypatch.setattr(batch, "written", keep)
    out = str(tmp_path / "run")
    run_batch(spark, str(tmp_path / "log.parquet"), str(tmp_path / "merchants.parquet"), out, "parquet").collect()
    assert [table.count() for table in kept] == [1]
    assert spark.read.parquet(f"{out}/clean_sales").select("customer_id").distinct().count() == 200
    assert spark.read.parquet(f"{out}/clean_sales").count() == 200
    assert [r.status for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["duplicate"]


def test_empty_clean_sales_give_empty_tables(spark, tmp_path):
    folder = data_dir("sf0.001")
    src = str(tmp_path / "denied.parquet")
    raw_transactions(spark, folder).withColumn("authorized_flag", F.lit("N")).write.parquet(src)
    manifest = run_batch(spark, src, f"{folder}/merchants.parquet", str(tmp_path / "run"), "parquet").collect()
    assert {(r.row_count, r.status) for r in manifest} == {(0, "written")}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_group_limits_and_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    from merchantlens.plans.sales import clean_sales

    sales = clean_sales(raw_transactions(spark, folder), raw_merchants(spark, folder))
    a1 = insights.top_merchants_by_city_month(sales)
    a1.collect()
    plan = a1._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    a6 = insights.top_cities_by_revenue(sales)
    a6.collect()
    assert "TakeOrderedAndProject" in a6._jdf.queryExecution().executedPlan().toString()
    gate = classify_transactions(raw_transactions(spark, folder))
    gate_plan = gate._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in gate_plan and "PythonUDF" not in gate_plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_keeps_line_breaks_quotes_and_commas_in_one_field(spark, single_file):
    texts = ['a "b", c\nd', "x\r\ny", "\n", "lone\rreturn", " edge ", "", None, 'ends with "', "\\", '\\"', "last"]
    table = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "n int, first string, second string").coalesce(1)
    path = new_run_folder(spark, "test-breaks")
    write_csv(table, path, single_file=single_file)
    back = read_back(spark, path, "csv", table)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))
