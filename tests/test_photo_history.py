"""Periods of each photo's bytes, tags and score. All rows are made up for the tests."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tagsight.plans.photo_history import PhotoHistory, photo_history

FILES = "path string, modification_time timestamp, length long, content binary"
SCORES = "item_id string, model string, scored_at timestamp, probabilities array<float>"
START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def day(n):
    return START + timedelta(days=n)


def tables(spark, photos=(), tags=(), scores=()):
    listed = lambda rows: spark.createDataFrame([(path, day(n), len(body), bytearray(body)) for path, n, body in rows], FILES)
    runs = [(item, model, day(n), [0.0] * best + [1.0] + [0.0] * (1007 - best)) for item, model, n, best in scores]
    return {"photo_files": listed(photos), "tag_files": listed(tags), "class_scores": spark.createDataFrame(runs, SCORES)}


def rows(history):
    found = history.orderBy("item_id", "valid_from").collect()
    days = lambda t: t and round((t.astimezone(timezone.utc) - START).total_seconds() / 86400)
    return [(r.item_id, days(r.valid_from), days(r.valid_to), r.sha256 and r.sha256[:2], r.tags, r.model, r.top and r.top[0].category_id) for r in found]


def test_periods_change_only_with_the_state(spark):
    photos = [("x/im1.jpg", 1, b"a"), ("x/im1.jpg", 4, b"a"), ("x/im1.jpg", 4, b"a"), ("x/im1.jpg", 6, b"b"), ("x/im1.JPG", 7, b"c")]
    tags = [("x/tags1.txt", 2, b"sky\r\nsea"), ("y/tags1.txt", 2, b""), ("x/tags2.txt", 3, b"only")]
    scores = [("1", "m1", 5, 7), ("1", "m2", 5, 8), ("1", "m1", 5, 7)]
    assert rows(photo_history(spark, tables(spark, photos, tags, scores))) == [
        ("1", 1, 2, "ca", None, None, None),
        ("1", 2, 5, "ca", [], None, None),
        ("1", 5, 6, "ca", [], "m2", 8),
        ("1", 6, None, "3e", [], "m2", 8),
        ("2", 3, None, None, ["only"], None, None),
    ]
    assert photo_history(spark, tables(spark)).count() == 0


def test_late_and_repeated_deliveries_give_the_same_table(spark, sf01, tmp_dir):
    whole = photo_history(spark, sf01)
    history = PhotoHistory(spark, f"{tmp_dir}/history", compact_every=2)
    times = {"photo_files": "modification_time", "tag_files": "modification_time", "class_scores": "scored_at"}
    for batch, rest in enumerate([2, 0, 1, 1]):
        part = lambda name: spark.read.parquet(f"{sf01}/{name}.parquet").where(F.pmod(F.xxhash64(times[name]), F.lit(3)) == rest)
        history.apply({name: part(name) for name in times}, min(batch, 2))
    assert history.table().exceptAll(whole).count() == 0 and whole.exceptAll(history.table()).count() == 0
    now = history.at(datetime(2027, 1, 1))
    assert now.count() == whole.where("valid_to IS NULL").count() == whole.select("item_id").distinct().count()
    past = history.at(day(60))
    early = {n: spark.read.parquet(f"{sf01}/{n}.parquet").where(F.col(t) <= day(60)) for n, t in times.items()}
    expected = photo_history(spark, early).where("valid_to IS NULL").select(past.columns)
    assert past.count() > 0 and past.exceptAll(expected).count() == 0 and expected.exceptAll(past).count() == 0
