"""Observation features, splits, per-category forests and their evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsight.operators import features as feat
from tagsight.operators import forest, metrics, tag_model
from tagsight.operators.associations import CATEGORY_TO_TAGS_MIN_SCORE
from tagsight.plans.catalog import Catalog
from tagsight.plans.tables import VersionedTable, read_if_written, write_table
from tagsight.session import checkpoint_dir, work_path


def sparse_observations(spark: SparkSession, data_dir: str, width: int = 1000) -> DataFrame:
    """One sparse tag vector per scored item and kept category, valued at the category's score."""
    return feat.sparse_observations(Catalog(spark, data_dir).scored, width)


def dense_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense form of the observation vectors."""
    return feat.dense_observations(feat.sparse_observations(Catalog(spark, data_dir).scored))


def one_vs_rest_labels(spark: SparkSession, data_dir: str, targets: Sequence[int] = feat.DEFAULT_TARGETS) -> DataFrame:
    """Every observation labelled per target: 1.0 for the target category, else 0.0."""
    obs = feat.sparse_observations(Catalog(spark, data_dir).scored)
    return feat.one_vs_rest_labels(obs, targets).select("target", "item_id", "category_id", "label")


def train_test_split(spark: SparkSession, data_dir: str, by_item: bool = False) -> DataFrame:
    """Reproducible 70/30 split of the observations by a hash of (item_id, category_id) or item_id."""
    obs = feat.sparse_observations(Catalog(spark, data_dir).scored)
    return feat.hash_split(obs, by_item=by_item).select("item_id", "category_id", "u", "part")


def leak_free_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split keyed on item_id so that all rows of one photo fall on the same side."""
    return feat.leak_free_split(feat.sparse_observations(Catalog(spark, data_dir).scored))


def category_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sparse observation vectors of each category."""
    return feat.category_vectors(feat.sparse_observations(Catalog(spark, data_dir).scored))


def category_vector_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation vectors of each category on pages of bounded size."""
    return feat.category_vector_pages(feat.sparse_observations(Catalog(spark, data_dir).scored))


def split_observations(cat: Catalog, by_item: bool = False) -> DataFrame:
    """Observations with their feature vectors and their part of the split."""
    return forest.with_features(feat.hash_split(feat.sparse_observations(cat.scored), by_item=by_item))


class ForestRun:
    """Observations built once (materialised), split, labelled per target, and one forest per target."""

    def __init__(
        self, cat: Catalog, targets: Sequence[int] = feat.DEFAULT_TARGETS, by_item: bool = False, observations: DataFrame | None = None
    ):
        """``observations`` are those of an earlier run (see :func:`split_observations`)."""
        self.cat = cat
        self.spark = cat.spark
        self.targets = [int(t) for t in targets]
        checkpoint_dir(self.spark)
        self.observations = observations or split_observations(cat, by_item).checkpoint(eager=True)
        labelled = feat.one_vs_rest_labels(self.observations, self.targets)
        self.train = labelled.where(F.col("part") == "train")
        self._models = None

    @property
    def models(self):
        if self._models is None:
            self._models = forest.fit_forests(self.observations.where(F.col("part") == "train"), self.targets)
        return self._models

    def save(self, folder: str) -> dict[int, str]:
        return forest.save_models(self.models, folder)

    def predictions(self) -> DataFrame:
        test = self.observations.where(F.col("part") == "test")
        return forest.predict(self.models, test, keep=("item_id", "category_id"))


def train_random_forest(spark: SparkSession, data_dir: str, targets: Sequence[int] = feat.DEFAULT_TARGETS) -> DataFrame:
    """Fit and save one forest per target; one summary row per target."""
    run = ForestRun(Catalog(spark, data_dir), targets)
    run.save(work_path(spark, "forests"))
    return forest.forest_summary(spark, run.models, run.train)


def predict_labels(spark: SparkSession, data_dir: str, targets: Sequence[int] = feat.DEFAULT_TARGETS) -> DataFrame:
    """Hard 0/1 predictions with probabilities for every test observation of each target."""
    run = ForestRun(Catalog(spark, data_dir), targets)
    return run.predictions().select("target", "item_id", "category_id", "label", "prediction", "probability")


def confusion_counts_per_category(spark: SparkSession, data_dir: str, targets: Sequence[int] = feat.DEFAULT_TARGETS) -> DataFrame:
    """tp, fp, fn, tn of each target forest's predictions on its test rows."""
    run = ForestRun(Catalog(spark, data_dir), targets)
    return metrics.confusion_counts(run.predictions(), ["target"])


def _observation_areas(spark: SparkSession, data_dir: str, targets: Sequence[int]) -> DataFrame:
    obs = feat.sparse_observations(Catalog(spark, data_dir).scored)
    labelled = feat.one_vs_rest_labels(obs, targets)
    return metrics.binary_areas(labelled, ["target"], score="score", label="label")


def area_under_roc(spark: SparkSession, data_dir: str, targets: Sequence[int] = feat.DEFAULT_TARGETS) -> DataFrame:
    """Area under the ROC curve of each target's labelled observations scored by their category score."""
    return _observation_areas(spark, data_dir, targets).select("target", "n_pos", "n_neg", "area_under_roc")


def area_under_pr(spark: SparkSession, data_dir: str, targets: Sequence[int] = feat.DEFAULT_TARGETS) -> DataFrame:
    """Area under the precision-recall curve of each target's labelled observations."""
    return _observation_areas(spark, data_dir, targets).select("target", "n_pos", "n_neg", "area_under_pr")


def model_report(run: ForestRun) -> DataFrame:
    """(category_id, name, n_test, n_test_pos, area_under_pr, area_under_roc) from hard test predictions."""
    preds = run.predictions()
    # hard predictions take two values, so the curves have at most two points per target
    areas = metrics.binary_areas(preds, ["target"], score="prediction", label="label", few_scores=True)
    names = run.cat.class_names.select(F.col("category_id").alias("target"), "name")
    report = areas.join(names, "target", "left")
    n_pos = F.col("n_pos")
    zero = n_pos == 0
    return report.select(
        F.col("target").alias("category_id"),
        F.coalesce("name", F.lit("")).alias("name"),
        (F.col("n_pos") + F.col("n_neg")).alias("n_test"),
        F.col("n_pos").alias("n_test_pos"),
        F.when(zero, F.lit(0.0)).otherwise(F.col("area_under_pr")).alias("area_under_pr"),
        F.when(zero, F.lit(0.0)).otherwise(F.col("area_under_roc")).alias("area_under_roc"),
    )


def report_in_steps(cat: Catalog, targets: Sequence[int], out: str, step: int = 8) -> DataFrame:
    """Fit, save and report ``step`` targets at a time, and note below ``out`` which are finished.

    A run that was stopped goes on where it was: over the same folder, finished targets aren't fitted again, and the others
    see the observations of the first run.
    """
    spark = cat.spark
    stored = VersionedTable(spark, f"{out}/observations")
    if stored.current() is None:
        stored.commit(split_observations(cat), 0)
    schema = "category_id int, name string, n_test long, n_test_pos long, area_under_pr double, area_under_roc double"
    finished = read_if_written(spark.read.schema(schema), f"{out}/finished")
    known = set() if finished is None else {r.category_id for r in finished.select("category_id").collect()}
    left = [t for t in dict.fromkeys(int(t) for t in targets) if t not in known]
    for i in range(0, len(left), step):
        run = ForestRun(cat, left[i : i + step], observations=stored.current())
        run.save(f"{out}/models")
        model_report(run).coalesce(1).write.mode("append").parquet(f"{out}/finished")
    finished = read_if_written(spark.read.schema(schema), f"{out}/finished")
    if finished is None:
        return spark.createDataFrame([], schema)
    return finished.where(F.col("category_id").isin([int(t) for t in targets]))


def category_model_report(
    spark: SparkSession, data_dir: str, targets: Sequence[int] | None = feat.DEFAULT_TARGETS, out_dir: str | None = None
) -> DataFrame:
    """Train, test and score one forest per target; targets default to categories 330 and 364, or pass None
    to train every frequent category. With the same ``out_dir``, a run that was stopped goes on."""
    cat = Catalog(spark, data_dir)
    if targets is None:
        from tagsight.operators.associations import frequent_categories

        # the list of categories drives one fit each; it is bounded by the number of categories
        targets = [r[0] for r in frequent_categories(cat.scored).orderBy("category_id").collect()]
    return report_in_steps(cat, targets, out_dir or work_path(spark, "category_model_report"))


def cross_validated_forest(
    spark: SparkSession, data_dir: str, targets: Sequence[int] = feat.DEFAULT_TARGETS, folds: int = 3
) -> DataFrame:
    """Per target and fold: a forest trained on the other folds, scored on the fold by probability."""
    checkpoint_dir(spark)
    obs = feat.hash_split(feat.sparse_observations(Catalog(spark, data_dir).scored))
    obs = forest.with_features(obs.withColumn("fold", F.floor(F.col("u") * folds).cast("int"))).checkpoint(eager=True)

    @inheritable_thread_target
    def fold_predictions(fold: int) -> DataFrame:
        models = forest.fit_forests(obs.where(F.col("fold") != fold), targets)
        return forest.predict(models, obs.where(F.col("fold") == fold), keep=("fold",))

    # the folds' fits are independent distributed jobs, submitted together
    with ThreadPoolExecutor(max_workers=folds) as pool:
        parts = list(pool.map(fold_predictions, range(folds)))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    areas = metrics.binary_areas(scored, ["target", "fold"], score="probability", label="label")
    return areas.select(
        "target", "fold", (F.col("n_pos") + F.col("n_neg")).alias("n_rows"), "n_pos", "area_under_roc"
    )


def forest_feature_importance(spark: SparkSession, data_dir: str, targets: Sequence[int] = feat.DEFAULT_TARGETS) -> DataFrame:
    """The tags that matter most to each target's forest, ranked by importance."""
    cat = Catalog(spark, data_dir)
    run = ForestRun(cat, targets)
    imp = forest.feature_importances(spark, run.models)
    w = Window.partitionBy("target").orderBy(F.desc("importance"), F.asc("tag_id"))
    ranked = imp.withColumn("rank", F.row_number().over(w).cast("int"))
    vocab = F.broadcast(cat.vocabulary.select("tag_id", "tag"))
    return ranked.join(vocab, "tag_id", "left").select("target", "tag_id", "tag", "importance", "rank")


def forest_tag_scoring(spark: SparkSession, data_dir: str, targets: Sequence[int] = feat.DEFAULT_TARGETS) -> DataFrame:
    """Apply each target's saved forest to every tagged item, with 1.0 at each of its tag ids."""
    cat = Catalog(spark, data_dir)
    run = ForestRun(cat, targets)
    paths = run.save(work_path(spark, "forests"))
    models = forest.load_models(paths)
    items = cat.encoded.where(F.size("tag_ids") > 0).select(
        "item_id", F.array_sort(F.array_distinct("tag_ids")).alias("indices")
    )
    width = cat.vocabulary_size
    items = items.select(
        "item_id", F.lit(width).alias("size"), "indices", F.array_repeat(F.lit(1.0), F.size("indices")).alias("values")
    )
    items = forest.with_features(items)
    return forest.predict(models, items.select("item_id", "features"), keep=("item_id",)).select("item_id", "target", "probability", "prediction")


def tags_to_category_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_items: int = 3) -> DataFrame:
    """Train one model that names a photo's category from its tags, and apply it to the test photos.

    The label is an item's best category if its score is confident; labels with at most ``min_items`` items are left out.
    The model, its categories, and the test items and right predictions of each category are written below ``out_dir``.
    """
    out, cat = out_dir or work_path(spark, "tags_to_category_model"), Catalog(spark, data_dir)
    best = F.col("top")[0]
    items = cat.scored.dropDuplicates(["item_id"]).where(best["score"] > CATEGORY_TO_TAGS_MIN_SCORE)
    items = feat.hash_split(items.select("item_id", "tag_ids", best["category_id"].alias("category_id")), by_item=True)
    items = write_table(items, f"{out}/items")
    usual = items.groupBy("category_id").agg(F.count("*").alias("n")).where(F.col("n") > min_items)
    items = tag_model.with_tag_vector(items.join(F.broadcast(usual), "category_id", "left_semi"), cat.vocabulary_size)
    fitted = tag_model.fit_tag_model(items.where(F.col("part") == "train"))
    if fitted is None:
        return spark.createDataFrame([], "item_id string, category_id int, predicted int, probability double, baseline int")
    model, categories, baseline = fitted
    model.write().overwrite().save(f"{out}/model")
    write_table(spark.createDataFrame(list(enumerate(categories)), "label int, category_id int"), f"{out}/categories")
    named = tag_model.name_categories(model, categories, items.where(F.col("part") == "test"))
    rows = named.select("item_id", "category_id", "predicted", "probability", F.lit(baseline).alias("baseline"))
    rows = write_table(rows, f"{out}/predictions")
    right = F.count_if(F.col("predicted") == F.col("category_id"))
    write_table(rows.groupBy("category_id").agg(F.count("*").alias("n_test"), right.alias("n_right")), f"{out}/report")
    return rows
