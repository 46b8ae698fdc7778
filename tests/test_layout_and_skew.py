"""Results do not depend on how the input is split into files; hot keys are combined before shuffles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagsight.plans import associations, scoring, training, vocabulary
from tagsight.sources import files

TABLES = ["photo_files", "tag_files", "class_scores", "synset_lines", "class_map_lines"]
QUERIES = [
    vocabulary.tag_vocabulary,
    vocabulary.encode_tags,
    scoring.latest_scores,
    associations.category_tags,
    associations.tag_categories,
    training.area_under_roc,
    training.train_test_split,
]


@pytest.fixture(scope="module")
def reshuffled(spark, sf01, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reshuffled"))
    for t in TABLES:
        df = spark.read.parquet(f"{sf01}/{t}.parquet")
        df.repartition(7, F.rand(11)).write.parquet(f"{folder}/{t}.parquet")
    return folder


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_from_reshuffled_files(spark, sf01, reshuffled, query):
    assert _rows(query(spark, reshuffled)) == _rows(query(spark, sf01))


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_combine_before_the_shuffle(spark, sf01):
    plan = _physical(vocabulary.tag_counts(spark, sf01))
    exchange = plan.index("Exchange hashpartitioning(tag")
    assert "partial_count" in plan[exchange:]


def _exchange_inputs(df):
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    blocks = [b.strip() for b in text.split("\n\n") if b.strip()]
    return [b for b in blocks if ") Exchange" in b.splitlines()[0]]


def test_photo_checks_shuffle_digests_not_bytes(spark, sf01):
    from tagsight.operators.validation import photo_ingest_validation
    from tagsight.plans import analytics

    photo_files = spark.read.parquet(f"{sf01}/photo_files.parquet")
    for df in (analytics.duplicate_photo_content(spark, sf01), photo_ingest_validation(photo_files)):
        exchanges = _exchange_inputs(df)
        assert exchanges and all("content" not in b for b in exchanges)


def _wide_steps(df):
    """Exchanges and sorts through which file bytes go."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    blocks = [b.strip() for b in text.split("\n\n") if b.strip()]
    return [b for b in blocks if any(f") {step}" in b.splitlines()[0] for step in ("Exchange", "Sort")) and "content" in b]


def _first_byte_model():
    # defined inside so that it travels to the workers by value
    return lambda contents: [[float(c[0]) if len(c) else -1.0] for c in contents]


def test_photo_bytes_stay_where_they_are_read(spark, sf01):
    photos = spark.read.parquet(f"{sf01}/photo_files.parquet")
    scans = [vocabulary.scan_images(spark, sf01), scoring.batch_inference(spark, sf01, lambda: _first_byte_model())]
    assert all(_wide_steps(df) == [] for df in scans)
    chosen = files.latest_versions(files.with_addresses(photos), "im*.jpg", ("address",))
    many = files.with_content(chosen, photos, most=10)
    assert all("Sort" not in b.splitlines()[0] for b in _wide_steps(many)) and _wide_steps(many)
    assert _rows(many.select("path", "content")) == _rows(scans[0])


def test_one_row_of_copies_is_fetched(spark, tmp_dir):
    # made-up photos, delivered twice and with an older version
    rows = [("/p/im1.jpg", dt.datetime(2026, 1, d), 1, bytes([d])) for d in (1, 2, 2)] + [("/p/im2.jpg", dt.datetime(2026, 1, 1), 0, b"")] * 2
    listing = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    listing.repartition(3).write.parquet(f"{tmp_dir}/listing")
    for source in (listing, spark.read.parquet(f"{tmp_dir}/listing")):
        assert sorted((r.path, bytes(r.content)) for r in files.scan_images(source).collect()) == [("/p/im1.jpg", b"\x02"), ("/p/im2.jpg", b"")]


def test_models_get_few_photos_at_a_time(spark):
    from tagsight.operators.inference import batch_inference

    def load():
        return lambda contents: [[float(len(contents)), float(contents[0][0])] for _ in contents]

    photos = spark.range(900).coalesce(1).selectExpr("id", "array(id, null) AS tags", "cast('a' AS binary) AS content")
    got = batch_inference(photos, load, keep=("id", "tags")).collect()
    assert sorted((r.id, r.tags) for r in got) == [(i, [i, None]) for i in range(900)]
    assert max(r.probabilities[0] for r in got) <= 250 and {r.probabilities[1] for r in got} == {97.0}
