"""Validation checks on made-up files, and the shape of the main plans."""

import datetime as dt

from tagsight.operators import validation
from tagsight.plans import associations, scoring

T = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
LISTING = "path string, modification_time timestamp, length bigint, content binary"


def _listing(spark, rows):
    return spark.createDataFrame([(p, T + dt.timedelta(hours=h), len(c), bytearray(c)) for p, h, c in rows], LISTING)


def test_photo_reasons(spark):
    jpeg = b"\xff\xd8\xff\xe0data"
    # made-up deliveries, including an HTML error page and an upload leftover
    rows = [
        ("d/im1.jpg", 0, jpeg), ("d/im1.jpg", 0, jpeg), ("d/im1.jpg", 1, jpeg + b"2"), ("d/im2.jpg", 0, b""),
        ("d/im3.jpg", 0, b"<html>error</html>"), ("d/im4.JPG", 0, jpeg), ("d/_tmp_upload_5.tmp", 0, jpeg),
        ("d/imx.jpg", 0, jpeg),
    ]
    got = {(r.path, r.modification_time.hour): (r.reason, r.item_id) for r in validation.photo_ingest_validation(_listing(spark, rows)).collect()}
    assert got == {
        ("d/im1.jpg", 0): ("superseded", "1"), ("d/im1.jpg", 1): (None, "1"), ("d/im2.jpg", 0): ("empty", "2"),
        ("d/im3.jpg", 0): ("not_jpeg", "3"), ("d/im4.JPG", 0): ("bad_name", None),
        ("d/_tmp_upload_5.tmp", 0): ("bad_name", None), ("d/imx.jpg", 0): ("bad_name", None),
    }


def test_tag_file_checks(spark):
    rows = [
        ("d/tags1.txt", 0, b"sky\r\nsea\r\n"), ("d/tags2.txt", 0, b""), ("d/tags3.txt", 0, b"caf\xe9\n"),
        ("d/tags4.txt", 0, b"\xef\xbb\xbfsky\n"), ("d/tags5.txt", 0, b"a\n\nb"), ("d/tags6.txt", 0, b"a\na\n"),
        ("d/tags7.txt", 0, b"x" * 300), ("d/tags08.bak", 0, b"a"),
    ]
    got = {r.path: r for r in validation.tag_file_validation(_listing(spark, rows)).collect()}
    assert got["d/tags1.txt"].ok and got["d/tags1.txt"].n_lines == 2
    assert got["d/tags2.txt"].empty and not got["d/tags2.txt"].ok
    assert got["d/tags3.txt"].bad_utf8
    assert got["d/tags4.txt"].has_bom
    assert got["d/tags5.txt"].blank_line and got["d/tags5.txt"].n_lines == 3
    assert got["d/tags6.txt"].repeated_tag
    assert got["d/tags7.txt"].long_tag
    assert got["d/tags08.bak"].bad_name


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_and_no_cartesian(spark, sf01):
    plan = _plan(associations.category_tags(spark, sf01))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, sf01):
    df = scoring.filter_tagged(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    photo_scans = [line for line in plan.splitlines() if "photo_files" in line and "ReadSchema" in line]
    assert photo_scans and all("content" not in line for line in photo_scans)
