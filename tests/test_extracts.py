"""CSV extracts: exact round trips, lenient read-back, missing files, publishing and the dashboard refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from reconkit.plans import dashboard, extracts
from reconkit.sources.extracts import export_report, read_extract, read_report_csv
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql,name", [
    (extracts.export_matched_extract, extracts.EXPORT_MATCHED_EXTRACT_SQL, "matched"),
    (extracts.export_open_breaks_extract, extracts.EXPORT_OPEN_BREAKS_EXTRACT_SQL, "open"),
    (extracts.export_aged_extract, extracts.EXPORT_AGED_EXTRACT_SQL, "aged"),
    (extracts.export_monthly_extract, extracts.EXPORT_MONTHLY_EXTRACT_SQL, "monthly"),
], ids=["matched", "open", "aged", "monthly"])
def test_exports_round_trip(spark, odd_dir, job, sql, name):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_publish_counts(spark, small_dir):
    assert_same(extracts.publish_report_extracts(spark, small_dir), small_dir, extracts.PUBLISH_REPORT_EXTRACTS_SQL)
    assert spark.sql("SELECT count(*) FROM vw_open_breaks").first()[0] > 0


def test_dashboard_refresh_equals_kpis(spark, small_dir):
    assert_same(extracts.dashboard_refresh(spark, small_dir), small_dir, dashboard.KPI_SUMMARY_SQL)


def test_csv_keeps_quotes_commas_spaces_and_nulls(spark):
    # Made-up rows for the test: notes with commas, quotes, a line break and padding.
    rows = [(1, ' padded ', 'a, "quoted" note', None, Decimal("1.50"), dt.date(2025, 1, 2)),
            (2, '', 'line one\nline two', 'x', Decimal("0.00"), None)]
    df = spark.createDataFrame(rows, "id long, s string, notes string, z string, a decimal(18,2), d date")
    path = tempfile.mkdtemp(prefix="reconkit-csv-") + "/extract"
    export_report(df, path, ["id"])
    back = read_extract(spark, path, df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == rows
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert '"a, ""quoted"" note"' in text and "1.50" in text and "2025-01-02" in text


def test_lenient_reader(spark):
    path = tempfile.mkdtemp(prefix="reconkit-csv-") + "/edited.csv"
    with open(path, "w") as fh:
        fh.write(" Reconciliation_RESULT_id , Notes ,EXCEPTION_CODE\n")
        fh.write("  7 ,  \"a, b\"  ,  \n")
    df = read_report_csv(spark, path, ["reconciliation_result_id", "exception_code", "notes", "absent"])
    assert [tuple(r) for r in df.collect()] == [("7", None, "a, b", None)]


def test_missing_and_empty_extracts(spark):
    folder = tempfile.mkdtemp(prefix="reconkit-csv-")
    assert read_report_csv(spark, folder + "/nothing-here", ["a"]).count() == 0
    empty = folder + "/empty.csv"
    open(empty, "w").close()
    assert read_report_csv(spark, empty, ["a"]).count() == 0
    kpis, inventory = extracts.refresh_from_extracts(spark, folder)
    assert tuple(kpis.first()) == (0, 0, 0, 0, 0)
    assert all(r.is_empty for r in inventory.collect())


def test_sql_names(spark, small_dir):
    spark.range(3).createOrReplaceTempView("funds")  # an older definition
    assert assert_same(extracts.publish_sql_tables(spark, small_dir), small_dir, extracts.PUBLISH_SQL_TABLES_SQL) == 15
    joined = spark.sql("SELECT count(*) FROM vw_open_breaks b JOIN funds f USING (fund_code) JOIN accounts a ON a.fund_id = f.fund_id")
    assert joined.first()[0] > 0


def test_team_extracts_with_different_headers(spark):
    # Made-up extracts: several names of one list, padded cells, an empty and a missing file.
    folder = tempfile.mkdtemp(prefix="reconkit-csv-")
    texts = {0: "reconciliation_result_id,exception_priority,PRIORITY,status,Break_Type,notes\n1,Low, High ,OPEN,A,x\n2,Low,,ESCALATED,B,\n",
             1: "notes,exception_type,exception_code,days_open,reconciliation_result_id\n n ,second,first,7,3\n", 2: ""}
    for team, text in texts.items():
        with open(f"{folder}/{team}.csv", "w") as fh:
            fh.write(text)
    found = extracts.merge_team_extracts(spark, {team: f"{folder}/{team}.csv" for team in range(4)}, f"{folder}/inventory")
    rows = sorted(tuple(r) for r in found.select("reconciliation_result_id", "team", "exception_code", "exception_priority", "break_status",
                                                 "days_open", "notes").collect())
    assert rows == [(1, 0, "A", "High", "OPEN", None, "x"), (2, 0, "B", None, "ESCALATED", None, None), (3, 1, "first", None, None, 7, "n")]
    assert sorted(map(tuple, spark.read.parquet(f"{folder}/inventory").collect())) == [("0", 2, False), ("1", 1, False), ("2", 0, True), ("3", 0, True)]
