"""Spark queries against the DuckDB SQL that states what they return, on the sf0.01 tables."""

import datetime as dt

import duckdb
import pytest

from tagsight.plans import analytics, associations, duckdb_sql, jobs, photo_history, scoring, search, tagging, training, vocabulary

CASES = {
    "tag_counts": (vocabulary.tag_counts, duckdb_sql.TAG_COUNTS),
    "tag_vocabulary": (vocabulary.tag_vocabulary, duckdb_sql.TAG_VOCABULARY),
    "tag_vocabulary_job": (jobs.tag_vocabulary_job, duckdb_sql.TAG_VOCABULARY),
    "explode_tags": (vocabulary.explode_tags, duckdb_sql.EXPLODE_TAGS),
    "encode_tags": (vocabulary.encode_tags, duckdb_sql.ENCODE_TAGS),
    "tag_rank_frequency": (vocabulary.tag_rank_frequency, duckdb_sql.TAG_RANK_FREQUENCY),
    "item_id_from_path": (vocabulary.item_id_from_path, duckdb_sql.ITEM_ID_FROM_PATH),
    "explode_predictions": (scoring.explode_predictions, duckdb_sql.EXPLODE_PREDICTIONS),
    "latest_scores": (scoring.latest_scores, duckdb_sql.LATEST_SCORES),
    "tag_category_pairs": (associations.tag_category_pairs, duckdb_sql.TAG_CATEGORY_PAIRS),
    "confident_pairs": (associations.confident_pairs, duckdb_sql.CONFIDENT_PAIRS),
    "frequent_categories": (associations.frequent_categories, duckdb_sql.FREQUENT_CATEGORIES),
    "tag_cooccurrence": (analytics.tag_cooccurrence, duckdb_sql.TAG_COOCCURRENCE),
    "photo_volume_daily": (analytics.photo_volume_daily, duckdb_sql.PHOTO_VOLUME_DAILY),
    "category_score_histogram": (analytics.category_score_histogram, duckdb_sql.CATEGORY_SCORE_HISTOGRAM),
    "synset_names": (scoring.synset_names, duckdb_sql.SYNSET_NAMES),
    "class_synsets": (scoring.class_synsets, duckdb_sql.CLASS_SYNSETS),
    "class_names": (scoring.class_names, duckdb_sql.CLASS_NAMES),
    "orphan_report": (analytics.orphan_report, duckdb_sql.ORPHAN_REPORT),
    "name_predictions": (scoring.name_predictions, duckdb_sql.NAME_PREDICTIONS),
    "join_images_tags": (scoring.join_images_tags, duckdb_sql.JOIN_IMAGES_TAGS),
    "filter_tagged": (scoring.filter_tagged, duckdb_sql.FILTER_TAGGED),
    "sparse_observations": (training.sparse_observations, duckdb_sql.SPARSE_OBSERVATIONS),
    "one_vs_rest_labels": (training.one_vs_rest_labels, duckdb_sql.ONE_VS_REST_LABELS),
    "train_test_split": (training.train_test_split, duckdb_sql.TRAIN_TEST_SPLIT),
    "leak_free_split": (training.leak_free_split, duckdb_sql.LEAK_FREE_SPLIT),
    "area_under_roc": (training.area_under_roc, duckdb_sql.AREA_UNDER_ROC),
    "area_under_pr": (training.area_under_pr, duckdb_sql.AREA_UNDER_PR),
    "tags_per_photo_stats": (vocabulary.tags_per_photo_stats, duckdb_sql.TAGS_PER_PHOTO_STATS),
    "top_tags_per_category": (associations.top_tags_per_category, duckdb_sql.TOP_TAGS_PER_CATEGORY),
    "tag_specificity": (associations.tag_specificity, duckdb_sql.TAG_SPECIFICITY),
    "category_cooccurrence": (associations.category_cooccurrence, duckdb_sql.CATEGORY_COOCCURRENCE),
    "tag_category_lift": (associations.tag_category_lift, duckdb_sql.TAG_CATEGORY_LIFT),
    "photos_per_category_daily": (analytics.photos_per_category_daily, duckdb_sql.PHOTOS_PER_CATEGORY_DAILY),
    "duplicate_photo_content": (analytics.duplicate_photo_content, duckdb_sql.DUPLICATE_PHOTO_CONTENT),
    "score_validation": (jobs.score_validation, duckdb_sql.SCORE_VALIDATION),
    "score_upsert": (jobs.score_upsert, duckdb_sql.SCORE_UPSERT),
    "photo_history": (photo_history.photo_history, photo_history.PHOTO_HISTORY),
    "photo_search": (search.photo_search, search.PHOTO_SEARCH),
    "tag_synonyms": (tagging.tag_synonyms, tagging.TAG_SYNONYMS),
    "tag_zipf_fit": (analytics.tag_zipf_fit, duckdb_sql.TAG_ZIPF_FIT),
    "stratified_sample_by_category": (analytics.stratified_sample_by_category, duckdb_sql.STRATIFIED_SAMPLE_BY_CATEGORY),
    "monthly_vocabulary_drift": (analytics.monthly_vocabulary_drift, duckdb_sql.MONTHLY_VOCABULARY_DRIFT),
    "new_tags_by_month": (analytics.new_tags_by_month, duckdb_sql.NEW_TAGS_BY_MONTH),
    "tag_file_upsert": (jobs.tag_file_upsert, duckdb_sql.TAG_FILE_UPSERT),
    "approx_tag_heavy_hitters": (analytics.approx_tag_heavy_hitters, duckdb_sql.APPROX_TAG_HEAVY_HITTERS),
    "photo_ingest_validation": (jobs.photo_ingest_validation, duckdb_sql.PHOTO_INGEST_VALIDATION),
    "model_version_agreement": (scoring.model_version_agreement, duckdb_sql.MODEL_VERSION_AGREEMENT),
    "dense_observations": (training.dense_observations, duckdb_sql.DENSE_OBSERVATIONS),
    "label_lookup_load": (jobs.label_lookup_load, duckdb_sql.LABEL_LOOKUP_LOAD),
    "export_association_lists": (jobs.export_association_lists, duckdb_sql.EXPORT_ASSOCIATION_LISTS),
    "tag_cooccurrence_components": (analytics.tag_cooccurrence_components, duckdb_sql.TAG_COOCCURRENCE_COMPONENTS),
    "tag_suggestions": (associations.tag_suggestions, duckdb_sql.TAG_SUGGESTIONS),
    "category_from_tags": (associations.category_from_tags, duckdb_sql.CATEGORY_FROM_TAGS),
    "scan_images": (vocabulary.scan_images, duckdb_sql.SCAN_IMAGES),
    "tag_file_validation": (jobs.tag_file_validation, duckdb_sql.TAG_FILE_VALIDATION),
    "top_k_predictions": (scoring.top_k_predictions, duckdb_sql.TOP_K_PREDICTIONS),
    "category_tags": (associations.category_tags, duckdb_sql.CATEGORY_TAGS),
    "tag_categories": (associations.tag_categories, duckdb_sql.TAG_CATEGORIES),
    "tag_category_associations": (jobs.tag_category_associations, duckdb_sql.TAG_CATEGORY_ASSOCIATIONS),
    "tag_category_lists_job": (jobs.tag_category_lists_job, duckdb_sql.TAG_CATEGORY_LISTS_JOB),
    "photo_scoring_job": (jobs.photo_scoring_job, duckdb_sql.PHOTO_SCORING_JOB),
    "category_vectors": (training.category_vectors, duckdb_sql.CATEGORY_VECTORS),
    "category_tag_pairs_long": (associations.category_tag_pairs_long, duckdb_sql.CATEGORY_TAG_PAIRS_LONG),
    "tag_category_pairs_long": (associations.tag_category_pairs_long, duckdb_sql.TAG_CATEGORY_PAIRS_LONG),
}


def _norm(v):
    if isinstance(v, dict):  # DuckDB structs; Spark rows are tuples already
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        return v
    return v


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["photo_files", "tag_files", "class_scores", "synset_lines", "class_map_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf01}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, sf01, duck, name):
    fn, sql = CASES[name]
    expected = sorted(tuple(_norm(x) for x in r) for r in duck.execute(sql).fetchall())
    got = sorted(tuple(_norm(x) for x in r) for r in fn(spark, sf01).collect())
    assert got == expected


def test_category_tag_lists_match_pair_counts(spark, sf01, duck):
    lists = associations.category_tags(spark, sf01).collect()
    expected = dict(duck.execute(duckdb_sql.CATEGORY_TAGS_COUNTS).fetchall())
    assert {r.category_id: r.n_pairs for r in lists} == expected
    for r in lists:
        keys = [(p.tag_id, p.score) for p in r.pairs]
        assert keys == sorted(keys) and len(keys) == r.n_pairs


def test_tag_category_lists_match_pair_counts(spark, sf01, duck):
    lists = associations.tag_categories(spark, sf01).collect()
    expected = dict(duck.execute(duckdb_sql.TAG_CATEGORIES_COUNTS).fetchall())
    assert {r.tag_id: r.n_pairs for r in lists} == expected
