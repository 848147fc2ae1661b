"""Streaming jobs survive stops and restarts and match the batch result.

The landed files are small listing tables made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from rentlens.sources.schemas import LISTINGS
from rentlens.sources.tables import latest_snapshots
from rentlens.streaming import jobs as streams
from rentlens.streaming.snapshots import StreamPaths, folder_stream, stored_parts


def _row(i, day, city, label, price):
    row = {f.name: None for f in LISTINGS.fields}
    row.update(id=i, last_scraped=dt.datetime(2023, 1, day), city_name=city, perfect_rating_score=label, price=price,
               description=f"Quiet flat {city} near park")
    return tuple(row[f.name] for f in LISTINGS.fields)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, LISTINGS).coalesce(1).write.parquet(os.path.join(folder, name))


def test_upsert_survives_restart_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    paths = StreamPaths(os.path.join(root, "ckpt"), os.path.join(root, "log"))
    first = [_row(1, 5, "Oakhurst", "YES", "$10.00"), _row(2, 5, " oakhurst", "NO", "$20.00"), _row(1, 5, "Oakhurst", "YES", "$10.00")]
    second = [_row(1, 9, "Stoneville", "NO", "$11.00"), _row(3, 2, None, "YES", "$5.00")]
    late = [_row(1, 7, "Oakhurst", "YES", "$99.00"), _row(2, 5, " oakhurst", "NO", "$20.00")]
    _land(spark, landing, "part1", first)
    streams.upsert_listing_snapshots(spark, "", paths, folder_stream(spark, os.path.join(landing, "*"), "listings"))
    _land(spark, landing, "part2", second)
    _land(spark, landing, "part3", late)
    got = streams.upsert_listing_snapshots(spark, "", paths, folder_stream(spark, os.path.join(landing, "*"), "listings"))
    expected = latest_snapshots(spark.createDataFrame(first + second + late, LISTINGS))
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    assert {r["id"]: r["price"] for r in got.collect()} == {1: "$11.00", 2: "$20.00", 3: "$5.00"}


def test_table_folders_are_read_whole_and_half_written_batches_ignored(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    rows = [_row(i, 1 + i % 9, "Oakhurst", "YES", "$10.00") for i in range(40)]
    spark.createDataFrame(rows, LISTINGS).repartition(3).write.parquet(os.path.join(root, "listings.parquet"))
    paths = StreamPaths(os.path.join(root, "ckpt"), os.path.join(root, "log"))
    assert streams.upsert_listing_snapshots(spark, root, paths).count() == 40
    # A merge that was being written when its job was lost.
    whole = spark.read.parquet(stored_parts(spark, paths)[0].path)
    half = os.path.join(paths.table, "batches=0-1", "attempt=0")
    whole.limit(1).write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    assert streams.upsert_listing_snapshots(spark, root, paths).count() == 40


def test_small_batches_leave_large_parts_alone(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    paths = StreamPaths(os.path.join(root, "ckpt"), os.path.join(root, "log"))
    rows = [_row(i, 1 + i % 9, f"Oakhurst {i * 7919 % 10007}", "YES", f"${i * 31 % 977}.00") for i in range(20_000)]
    landed = []

    def run(name, new):
        landed.extend(new)
        _land(spark, landing, name, new)
        return streams.upsert_listing_snapshots(spark, "", paths, folder_stream(spark, os.path.join(landing, "*"), "listings"))

    run("part00", rows)
    large = stored_parts(spark, paths)[0]
    for k in range(1, 7):
        got = run(f"part{k:02}", [_row(k, 20 + k, "Stoneville", "NO", "$1.00"), _row(1, 12 + k, "Stoneville", "NO", f"${k}.00")])
        parts = stored_parts(spark, paths)
        assert parts[-1] == large and len(parts) <= 4
        assert [p.last for p in parts[1:]] == [p.first - 1 for p in parts[:-1]]
    expected = latest_snapshots(spark.createDataFrame(landed, LISTINGS)).select(*got.columns)
    assert got.count() == 20_000 and got.exceptAll(expected).isEmpty()
    run("part07", rows)
    assert len(stored_parts(spark, paths)) == 1
    # A batch that runs again starts from the parts before it.
    assert stored_parts(spark, paths, before=7)[-1] == large


def test_class_counts_follow_the_newest_snapshot(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    paths = StreamPaths(os.path.join(root, "ckpt"), os.path.join(root, "log"))
    _land(spark, landing, "part1", [_row(1, 5, "Oakhurst", "YES", "$1"), _row(2, 5, "oakhurst ", "NO", "$1")])
    streams.stream_class_counts_by_city(spark, "", paths, folder_stream(spark, os.path.join(landing, "*"), "listings"))
    _land(spark, landing, "part2", [_row(1, 8, "Stoneville", "NO", "$1"), _row(2, 1, "Stoneville", "YES", "$1")])
    got = streams.stream_class_counts_by_city(spark, "", paths, folder_stream(spark, os.path.join(landing, "*"), "listings"))
    rows = {r["city_key"]: (r["listings"], r["yes_rows"], r["no_rows"]) for r in got.collect()}
    assert rows == {"oakhurst": (1, 0, 1), "stoneville": (1, 0, 1)}


def test_streamed_scores_equal_batch_scores(spark):
    from rentlens.plans import modeling
    from tests.conftest import data_dir

    d = data_dir("sf0.001")
    batch = {r["id"]: r["prediction"] for r in modeling.score_logistic(spark, d).collect()}
    streamed = {r["id"]: r["prediction"] for r in streams.stream_score_listings(spark, d).collect()}
    assert batch == streamed
