"""CSV exports and the versions of listings on small made-up files and rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

from rentlens.plans.audits import load_listings
from rentlens.plans.history import listing_history, versions
from rentlens.plans.market import quarantine_listings
from rentlens.sources.exports import import_csv
from rentlens.sources.tables import listings
from tests.conftest import data_dir

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("open", T.BooleanType()), T.StructField("rate", T.DoubleType())])

# The second file has records cut off, too long, and with a number that is none.
FILES = {
    "a.csv": 'id,name,open,rate\n1," say ""hi"", you\nand me\t",t,1.5\n2,NA,f,\n3,"",NA,2\n 4 ,plain \t,"t",  3.25\n5,"N/A\\",f,NA\n',
    "b.csv": 'id,name,open,rate\n6,cut off\n7,"one, two",t,1,extra\n8,x,t,cheap\n9,last,f,0\n',
}


def test_records_are_read_or_set_aside(spark, tmp_path):
    (tmp_path / "export").mkdir()
    for name, text in FILES.items():
        (tmp_path / "export" / name).write_text(text)
    rows = import_csv(spark, f"{tmp_path}/export", SCHEMA, f"{tmp_path}/out")
    assert sorted(map(tuple, rows.collect())) == [
        (1, 'say "hi", you\nand me', True, 1.5), (2, None, False, None), (3, None, None, 2.0), (4, "plain", True, 3.25), (5, "N/A\\", False, None), (9, "last", False, 0.0)]
    broken = sorted(r["record"].strip() for r in spark.read.parquet(f"{tmp_path}/out/records").where("verdict = 'broken'").collect())
    assert broken == ["6,cut off", '7,"one, two",t,1,extra', "8,x,t,cheap"]
    assert {r["verdict"]: r["records"] for r in spark.read.parquet(f"{tmp_path}/out/report").collect()} == {"read": 6, "broken": 3}


def test_late_and_unchanged_snapshots_take_their_place(spark):
    day = lambda n: datetime(2023, 1, n)
    rows = [(1, day(5), "b", None), (1, day(1), "a", 1), (1, day(5), "b", None), (1, day(3), "a", 1), (2, day(2), None, None)]
    found = versions(spark.createDataFrame(rows, "id long, last_scraped timestamp, price string, beds int")).orderBy("id", "version").collect()
    assert [(r["id"], r["version"], r["valid_from"], r["valid_to"], r["is_current"], r["changed_columns"]) for r in found] == [
        (1, 1, day(1), day(3), False, []), (1, 2, day(3), day(5), False, []), (1, 3, day(5), None, True, ["beds", "price"]), (2, 1, day(2), None, True, [])]


def test_history_is_written_whole_and_its_current_rows_are_the_latest(spark, tmp_path):
    folder = data_dir("odd")
    listing_history(spark, folder, f"{tmp_path}/history")
    latest = listings(spark, folder)
    current = spark.read.parquet(f"{tmp_path}/history").where("is_current").select(*latest.columns)
    assert current.exceptAll(latest).isEmpty() and latest.exceptAll(current).isEmpty()


def test_quarantine_does_not_depend_on_the_time_zone(spark):
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(quarantine_listings(spark, data_dir("sf0.01")).groupBy("rule").count().orderBy("rule").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] == found[2]


def test_load_report_is_written_beside_the_table(spark, tmp_path):
    load_listings(spark, data_dir("odd"), f"{tmp_path}/listings")
    report = spark.read.parquet(f"{tmp_path}/listings-report").first()
    assert report["table"] == "listings"
    assert report["rows_read"] == spark.read.parquet(f"{data_dir('odd')}/listings.parquet").count()
