"""Flag data: profiling, features, seeded splits, rebalancing and classifiers.

Every job takes ``(spark, root)`` and reads ``flag_records`` (and
``dataset_notes``) under ``root``. Models are MLlib estimators; only models and
metrics reach the driver.
"""

from __future__ import annotations

import itertools
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.functions.columns import attribute_name, decode_label, seeded_hash
from rivulet.operators.features import (
    class_weights,
    equal_width_bin,
    indicator_columns,
    min_max_bounds,
    min_max_scaled,
    one_hot_levels,
    pairwise_correlation,
    seeded_split,
    smote,
    within_class_rank,
)
from rivulet.operators.forests import FIT_NODES, ForestParts, fit_forest
from rivulet.session import run_dir
from rivulet.sources.landing import read_table

CONTINUOUS = ["area", "population", "bars", "stripes", "colours", "circles", "crosses",
              "saltires", "quarters", "sunstars"]
BINARY = ["red", "green", "blue", "gold", "white", "black", "crescent", "triangle", "icon",
          "animate", "text"]
CATEGORICAL = ["landmass", "zone", "language", "mainhue", "topleft", "botright"]
# Display names of the religion codes 0-7, in code order.
RELIGION_NAMES = {0: "Catholic", 1: "Other Christian", 2: "Muslim", 3: "Buddhist", 4: "Hindu",
                  5: "Ethnic", 6: "Marxist", 7: "Others"}
SEED = 42
ATTRIBUTE_START = "7. Attribute Information:"
ATTRIBUTE_END = "8. Missing values: None"


def flags(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flag records (exact repeats collapse)."""
    return read_table(spark, root, "flag_records").distinct()


def merged_class(religion) -> F.Column:
    """3, 4, 7 → 3; 5 → 4; 6 → 5; other codes unchanged; NULL stays NULL."""
    r = F.col(religion) if isinstance(religion, str) else religion
    return (
        F.when(r.isin(3, 4, 7), F.lit(3)).when(r == 5, F.lit(4)).when(r == 6, F.lit(5)).otherwise(r)
    ).cast("long")


def flag_attribute_names(spark: SparkSession, root: str) -> DataFrame:
    """Column names listed between two marker lines of each dataset note."""
    notes = read_table(spark, root, "dataset_notes")
    lines = notes.select("note_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    starts = lines.where(F.col("line") == ATTRIBUTE_START).groupBy("note_id").agg(
        F.min("pos").alias("_start"))
    ends = (lines.where(F.col("line") == ATTRIBUTE_END).join(starts, "note_id")
            .where(F.col("pos") > F.col("_start")).groupBy("note_id").agg(F.min("pos").alias("_end")))
    inside = (lines.join(starts, "note_id").join(ends, "note_id")
              .where((F.col("pos") > F.col("_start")) & (F.col("pos") < F.col("_end")))
              .select("note_id", "pos", attribute_name(F.col("line")).alias("attribute"))
              .where(F.col("attribute").isNotNull()))
    w = Window.partitionBy("note_id").orderBy("pos")
    return inside.select("note_id", F.row_number().over(w).cast("int").alias("position"), "attribute")


def profile_flag_columns(spark: SparkSession, root: str) -> DataFrame:
    """Type, filled count and zero count of every flag column, in one pass."""
    df = read_table(spark, root, "flag_records")
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_total")]
    parts = []
    for i, c in enumerate(df.columns):
        aggs.append(F.count(c).alias(f"_f{i}"))
        numeric = types[c] != "string"
        if numeric:
            aggs.append(F.count_if(F.col(c) == 0).alias(f"_z{i}"))
        parts.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
            F.col(f"_f{i}").alias("non_null"),
            (F.col(f"_z{i}") if numeric else F.lit(None).cast("long")).alias("zero_values"),
            F.col("_total").alias("total_rows")))
    return df.agg(*aggs).select(F.explode(F.array(*parts)).alias("p")).select("p.*")


def religion_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per religion code with its display name, largest first."""
    counts = (flags(spark, root).where(F.col("religion").isNotNull())
              .groupBy("religion").agg(F.count(F.lit(1)).alias("rows")))
    return counts.select("religion", decode_label(F.col("religion"), RELIGION_NAMES).alias("religion_name"),
                         "rows").orderBy(F.desc("rows"), "religion")


def _long_measures(df: DataFrame, cols: list[str]) -> DataFrame:
    stack = ", ".join(f"'{c}', cast({c} as double)" for c in cols)
    return df.select("religion", F.expr(f"stack({len(cols)}, {stack}) as (column_name, x)"))


def flag_histograms(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of each continuous measure per religion, each over its own range."""
    long = _long_measures(flags(spark, root), CONTINUOUS).where(F.col("x").isNotNull())
    ranges = long.groupBy("column_name", "religion").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    binned = long.join(ranges, ["column_name", "religion"]).withColumn(
        "bin", equal_width_bin(F.col("x"), F.col("lo"), F.col("hi"), bins))
    counts = binned.groupBy("column_name", "religion", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("rows"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return counts.select("column_name", "religion", "bin",
                         (F.col("lo") + (F.col("bin") - 1) * width).alias("lower_edge"),
                         (F.col("lo") + F.col("bin") * width).alias("upper_edge"), "rows")


def flag_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric flag columns."""
    df = flags(spark, root)
    numeric = [c for c, t in df.dtypes if t == "bigint"]
    return pairwise_correlation(df, numeric)


def flag_pair_density(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Population by area counts per religion on a bins x bins grid."""
    df = flags(spark, root).where(F.col("population").isNotNull() & F.col("area").isNotNull())
    r = df.agg(F.min("population").cast("double").alias("xlo"), F.max("population").cast("double").alias("xhi"),
               F.min("area").cast("double").alias("ylo"), F.max("area").cast("double").alias("yhi"))
    binned = df.crossJoin(r).select(
        "religion",
        equal_width_bin(F.col("population"), F.col("xlo"), F.col("xhi"), bins).alias("x_bin"),
        equal_width_bin(F.col("area"), F.col("ylo"), F.col("yhi"), bins).alias("y_bin"))
    return binned.groupBy("religion", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("rows"))


def green_religion_split(spark: SparkSession, root: str) -> DataFrame:
    """Religion shares among flags with and without green."""
    df = flags(spark, root).withColumn("has_green", F.coalesce(F.col("green") == 1, F.lit(False)))
    counts = df.groupBy("has_green", "religion").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("has_green").agg(F.sum("rows").alias("_total"))
    return counts.join(totals, "has_green").select(
        "has_green", "religion", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def encoded(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Feature rows (name, features, label, merged_label) and feature names.

    Rows with a NULL in a used column and names carried by differing rows are
    left out; one indicator per level of each categorical column.
    """
    used = CONTINUOUS + BINARY + CATEGORICAL + ["religion"]
    df = flags(spark, root)
    complete = F.lit(True)
    for c in used:
        complete = complete & F.col(c).isNotNull()
    df = df.where(complete)
    clean_names = df.groupBy("name").count().where("count = 1").select("name")
    df = df.join(clean_names, "name", "left_semi")
    names = list(CONTINUOUS) + list(BINARY)
    cols = [F.col(c).cast("double") for c in CONTINUOUS + BINARY]
    levels = one_hot_levels(df, CATEGORICAL)
    for c in CATEGORICAL:
        for label, expr in indicator_columns(c, levels[c]):
            names.append(label)
            cols.append(expr)
    out = df.select("name", F.array(*cols).alias("features"), F.col("religion").alias("label"),
                    merged_class("religion").alias("merged_label"))
    return out, names


def encode_flag_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature vector of each flag record: continuous, binary, one-hot."""
    return encoded(spark, root)[0].select("name", "features", "label")


def merge_religion_classes(spark: SparkSession, root: str) -> DataFrame:
    """Merged class of each distinct pair of name and religion.

    Records of a name that agree on the religion give one row; a name whose records disagree
    gives one row for each religion, so no record's class is lost.
    """
    return flags(spark, root).select("name", "religion").distinct().withColumn("merged_label", merged_class("religion"))


def _split(spark: SparkSession, root: str, stratified: bool) -> DataFrame:
    rows, _ = encoded(spark, root)
    folder = run_dir(spark, "split")
    return seeded_split(rows, "name", f"{folder}/ranked", 0.2, SEED,
                        class_col="merged_label" if stratified else None)


def flag_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 hold-out split by hash of the name."""
    return _split(spark, root, False).select("name", "split")


def flag_stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split inside each merged class."""
    return _split(spark, root, True).select("name", "merged_label", "split")


def stratified_parts(spark: SparkSession, root: str):
    """Encoded rows with split and, for training rows, fold 0-2; plus feature names."""
    rows, names = encoded(spark, root)
    folder = run_dir(spark, "parts")
    split = seeded_split(rows, "name", f"{folder}/split", 0.2, SEED, class_col="merged_label")
    split.write.mode("overwrite").parquet(f"{folder}/split_rows")
    split = spark.read.parquet(f"{folder}/split_rows")
    train = split.where(F.col("split") == "train").drop("h", "rank", "class_rows")
    folds = within_class_rank(train, "merged_label", "name", SEED, f"{folder}/folds").select(
        "name", (F.col("rank") % 3).cast("int").alias("fold"))
    parts = split.drop("h", "rank", "class_rows").join(folds, "name", "left")
    parts.write.mode("overwrite").parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts"), names


def flag_stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Three stratified folds over the training rows."""
    parts, _ = stratified_parts(spark, root)
    return parts.where(F.col("split") == "train").select("name", "merged_label", "fold")


def flag_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced weights of the merged classes over training rows."""
    parts, _ = stratified_parts(spark, root)
    return class_weights(parts.where(F.col("split") == "train"), "merged_label")


def _bounds_and_long(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    exploded = parts.select(
        "name", "split", *[F.col("features")[i].alias(c) for i, c in enumerate(CONTINUOUS)])
    bounds = min_max_bounds(exploded.where(F.col("split") == "train"), CONTINUOUS)
    return exploded, bounds


def scale_flag_features(spark: SparkSession, root: str) -> DataFrame:
    """Continuous measures scaled to [0, 1] with training-row bounds."""
    parts, _ = stratified_parts(spark, root)
    exploded, bounds = _bounds_and_long(parts)
    scaled = exploded.crossJoin(bounds).select(
        "name", "split", *[min_max_scaled(c).alias(c) for c in CONTINUOUS])
    stack = ", ".join(f"'{c}', {c}" for c in CONTINUOUS)
    return scaled.select("name", "split", F.expr(f"stack({len(CONTINUOUS)}, {stack}) as (column_name, scaled)")) \
        .select("name", "column_name", "split", "scaled")


def scaled_parts(parts: DataFrame) -> DataFrame:
    """Parts with the continuous block of ``features`` min-max scaled (train bounds)."""
    _, bounds = _bounds_and_long(parts)
    n = len(CONTINUOUS)
    with_b = parts.crossJoin(bounds)
    scaled = [
        F.when(F.col(f"hi_{c}") == F.col(f"lo_{c}"), F.lit(0.0)).otherwise(
            (F.col("features")[i] - F.col(f"lo_{c}")) / (F.col(f"hi_{c}") - F.col(f"lo_{c}")))
        for i, c in enumerate(CONTINUOUS)
    ]
    rest = F.slice("features", n + 1, F.size("features"))
    return with_b.select(
        *[c for c in parts.columns if c != "features"],
        F.concat(F.array(*scaled), rest).alias("features"),
    )


def oversampled(spark: SparkSession, scaled: DataFrame, approximate: bool = False) -> DataFrame:
    """Training rows of ``scaled`` plus synthetic rows growing each class to the largest."""
    train = scaled.where(F.col("split") == "train")
    return smote(train.select("name", "merged_label", "features"), "merged_label", "name", "features",
                 f"{run_dir(spark, 'smote')}/ranked", k=5, seed=SEED, approximate=approximate)


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Training rows plus synthetic rows growing each class to the largest."""
    parts, _ = stratified_parts(spark, root)
    return oversampled(spark, scaled_parts(parts)).select("name", "merged_label", "synthetic", "features")


def smote_oversample_lsh(spark: SparkSession, root: str) -> DataFrame:
    """Oversampling with LSH neighbour candidates, for classes too large for exact search."""
    parts, _ = stratified_parts(spark, root)
    return oversampled(spark, scaled_parts(parts), approximate=True).select("name", "merged_label", "synthetic", "features")


def _vec(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("fv", array_to_vector("features")).withColumn("y", F.col(label).cast("double"))


def forest(weight_col: str | None = None, trees: int = 100, depth: int = 20, leaf: int = 5):
    rf = RandomForestClassifier(featuresCol="fv", labelCol="y", numTrees=trees, maxDepth=depth,
                                minInstancesPerNode=leaf, seed=SEED, cacheNodeIds=True)
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf


def boosting(rounds: int = 100):
    gbt = GBTClassifier(featuresCol="fv", labelCol="y", maxIter=rounds, maxDepth=3, seed=SEED)
    return OneVsRest(classifier=gbt, featuresCol="fv", labelCol="y", parallelism=8)


def logistic():
    return LogisticRegression(featuresCol="fv", labelCol="y", family="multinomial", regParam=0.01,
                              elasticNetParam=0.0, maxIter=200)


def _predictions(model, df: DataFrame, label: str) -> DataFrame:
    out = model.transform(_vec(df, label))
    return out.select("name", "split", F.col(label).alias("label"), F.col("prediction").cast("long").alias("prediction"),
                      *([vector_to_array("probability").alias("probability")] if "probability" in out.columns else []))


def _test(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "test").select("name", "label", "prediction")


def religion_logistic_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial logistic regression on raw features, eight classes."""
    rows, _ = encoded(spark, root)
    split = seeded_split(rows, "name", f"{run_dir(spark, 'split')}/ranked", 0.2, SEED)
    train = split.where(F.col("split") == "train")
    model = logistic().fit(_vec(train, "label"))
    out = _predictions(model, split, "label").where(F.col("split") == "test")
    return out.select("name", "label", "prediction",
                      F.element_at("probability", (F.col("prediction") + 1).cast("int")).alias("probability"))


def _in_threads(tasks: dict) -> dict:
    """Run independent fits concurrently: each submits small Spark jobs, so
    several at once keep the executors busy."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _training_table(df: DataFrame, path: str) -> DataFrame:
    """``df`` written in files of even size, ready to fit.

    A fit scans its rows thousands of times. Few rows end in one file and so one task a scan,
    many rows in as many as their size asks for.
    """
    df.hint("rebalance").write.parquet(path)
    return _vec(df.sparkSession.read.parquet(path), "merged_label").cache()


def fitted_models(spark: SparkSession, scaled: DataFrame, which: list[str], rounds: int = 100) -> dict:
    """Fit the named religion models on the training rows of ``scaled``, concurrently."""
    folder = run_dir(spark, "training")
    rows = scaled.where(F.col("split") == "train")
    train = _training_table(rows, f"{folder}/rows")
    needs_smote = {"oversampled_forest", "boosting"} & set(which)
    synthetic = _training_table(oversampled(spark, scaled), f"{folder}/oversampled") if needs_smote else None
    w = class_weights(rows, "merged_label").select(
        "merged_label", F.col("weight").alias("w"))
    builders = {
        "logistic": lambda: logistic().fit(train),
        "forest": lambda: fit_forest(forest(), train, f"{folder}/forest"),
        "weighted_forest": lambda: fit_forest(
            forest("w"), train.join(F.broadcast(w), "merged_label"), f"{folder}/weighted_forest"),
        "oversampled_forest": lambda: fit_forest(forest(), synthetic, f"{folder}/oversampled_forest"),
        "boosting": lambda: boosting(rounds).fit(synthetic),
    }
    return _in_threads({name: builders[name] for name in which})


def _model_job(spark: SparkSession, root: str, which: str) -> DataFrame:
    parts, _ = stratified_parts(spark, root)
    scaled = scaled_parts(parts)
    return _test(_predictions(fitted_models(spark, scaled, [which])[which], scaled, "merged_label"))


def religion_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest on scaled features and merged classes."""
    return _model_job(spark, root, "forest")


def religion_forest_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Random forest with balanced class weights."""
    return _model_job(spark, root, "weighted_forest")


def religion_forest_oversampled(spark: SparkSession, root: str) -> DataFrame:
    """Random forest trained on oversampled training rows."""
    return _model_job(spark, root, "oversampled_forest")


def religion_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """One-versus-rest gradient boosting on oversampled training rows."""
    return _model_job(spark, root, "boosting")


def stacking_predictions(
    spark: SparkSession, parts: DataFrame, rounds: int = 100, full: dict | None = None
) -> DataFrame:
    """Out-of-fold base scores feed a final multinomial logistic model.

    All base models see features on one scale, that of all training rows.
    ``full`` may pass base models already fitted on all training rows.
    """
    sp = scaled_parts(parts)
    bases = ["logistic", "forest", "boosting"]
    folder = run_dir(spark, "stacking")
    training = F.col("split") == "train"

    def scores(models: dict, df: DataFrame, path: str) -> DataFrame:
        out = df.select("name", "split", "merged_label")
        for b in bases:
            s = models[b].transform(_vec(df, "merged_label")).select(
                "name", vector_to_array("rawPrediction").alias(f"s_{b}"))
            out = out.join(s, "name")
        # The scores feed both the final fit and its predictions.
        out.write.parquet(path)
        return spark.read.parquet(path)

    def fold_scores(k: int) -> DataFrame:
        models = fitted_models(spark, sp.where(training & (F.col("fold") != k)), bases, rounds)
        return scores(models, sp.where(training & (F.col("fold") == k)), f"{folder}/fold-{k}")

    def test_scores() -> DataFrame:
        models = full if full is not None else fitted_models(spark, sp, bases, rounds)
        return scores(models, sp.where(F.col("split") == "test"), f"{folder}/test")

    scored = _in_threads({"test": test_scores, **{k: (lambda k=k: fold_scores(k)) for k in range(3)}})
    oof = scored[0].unionByName(scored[1]).unionByName(scored[2])
    feats = F.concat(*[F.col(f"s_{b}") for b in bases])
    meta = logistic().fit(_vec(oof.withColumn("features", feats), "merged_label"))
    both = oof.unionByName(scored["test"]).withColumn("features", feats)
    return _predictions(meta, both, "merged_label")


def religion_stacking(spark: SparkSession, root: str) -> DataFrame:
    """Stacked logistic, forest and boosting models."""
    parts, _ = stratified_parts(spark, root)
    return _test(stacking_predictions(spark, parts))


FOREST_GRID = {"trees": [50, 100, 200], "depth": [5, 10, 20], "leaf": [1, 3, 5]}


def _grid_settings() -> list[tuple[int, int, int]]:
    return list(itertools.product(FOREST_GRID["trees"], FOREST_GRID["depth"], FOREST_GRID["leaf"]))


def cross_validate(spark: SparkSession, parts: DataFrame, settings) -> DataFrame:
    """Mean 3-fold accuracy of each forest setting; best marks the first maximum."""
    train = _vec(scaled_parts(parts).where(F.col("split") == "train"), "merged_label").cache()
    accuracy = MulticlassClassificationEvaluator(labelCol="y", metricName="accuracy")
    folder, at_once, folds = run_dir(spark, "search"), 4, 3

    def score(fold: int, setting: int) -> float:
        model = fit_forest(forest(None, *settings[setting]), train.where(F.col("fold") != fold),
                           f"{folder}/{fold}-{setting}", FIT_NODES // at_once)
        return accuracy.evaluate(model.transform(train.where(F.col("fold") == fold)))

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        found = [[pool.submit(score, fold, i) for fold in range(folds)] for i in range(len(settings))]
        scores = [sum(f.result() for f in of_setting) / folds for of_setting in found]
    train.unpersist()
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    rows = [(f"trees={t},depth={d},leaf={l}", float(s), i == best)
            for i, ((t, d, l), s) in enumerate(zip(settings, scores))]
    return spark.createDataFrame(rows, "setting string, mean_accuracy double, best boolean")


def religion_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Forest settings scored by stratified three-fold cross-validation."""
    parts, _ = stratified_parts(spark, root)
    return cross_validate(spark, parts, _grid_settings())


def religion_random_search(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A seeded random subset of the forest grid, cross-validated."""
    parts, _ = stratified_parts(spark, root)
    settings = random.Random(SEED).sample(_grid_settings(), n)
    return cross_validate(spark, parts, settings)


def flag_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each feature in the religion forest."""
    parts, names = stratified_parts(spark, root)
    model = fitted_models(spark, scaled_parts(parts), ["forest"])["forest"]
    imp = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(names, [float(v) for v in imp])), "feature string, importance double")


def select_features_random_probe(spark: SparkSession, root: str) -> DataFrame:
    """Features a forest ranks above a seeded random probe column."""
    parts, names = stratified_parts(spark, root)
    probe = seeded_hash(SEED, F.col("name")).cast("double") / F.lit(float(2 ** 32))
    train = parts.where(F.col("split") == "train").withColumn(
        "features", F.concat("features", F.array(probe)))
    model = fit_forest(forest(), _vec(train, "merged_label").cache(), f"{run_dir(spark, 'probe')}/forest")
    imp = [float(v) for v in model.featureImportances.toArray().tolist()]
    all_names = names + ["probe"]
    probe_imp = imp[-1]
    rows = [(n, v, (v > probe_imp) and n != "probe") for n, v in zip(all_names, imp)]
    return spark.createDataFrame(rows, "feature string, importance double, kept boolean")


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted means."""
    p = pred.select(F.col(label).alias("l"), F.col(prediction).alias("p"))
    classes = p.select(F.col("l").alias("c")).union(p.select(F.col("p").alias("c"))).distinct()
    actual = p.groupBy(F.col("l").alias("c")).agg(F.count(F.lit(1)).alias("support"))
    predicted = p.groupBy(F.col("p").alias("c")).agg(F.count(F.lit(1)).alias("predicted"))
    tp = p.where(F.col("l") == F.col("p")).groupBy(F.col("l").alias("c")).agg(F.count(F.lit(1)).alias("tp"))
    per = (classes.join(actual, "c", "left").join(predicted, "c", "left").join(tp, "c", "left")
           .fillna(0, ["support", "predicted", "tp"]))
    prec = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.select(F.col("c").cast("string").alias("class_name"), prec.cast("double").alias("precision"),
                     rec.cast("double").alias("recall"), "support")
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                         .otherwise(F.lit(0.0)))
    totals = p.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("l") == F.col("p")).alias("hits"))
    acc = totals.select(F.lit("accuracy").alias("class_name"), *[(F.col("hits") / F.col("n")).alias(c) for c in ("precision", "recall", "f1")],
                        F.col("n").alias("support"))
    means = per.crossJoin(totals).groupBy("n").agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"))
    macro = means.select(F.lit("macro avg").alias("class_name"), F.col("mp").alias("precision"),
                         F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support"))
    weighted = means.select(F.lit("weighted avg").alias("class_name"), F.col("wp").alias("precision"),
                            F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").alias("support"))
    cols = ["class_name", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(acc.select(*cols)).unionByName(macro).unionByName(weighted)


def religion_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Classification report of rule-made stand-in predictions."""
    df = flags(spark, root).where(F.col("religion").isNotNull())
    pred = df.select(F.col("religion").alias("label"),
                     F.pmod(F.col("landmass") + F.col("colours"), F.lit(8)).alias("prediction"))
    return classification_report(pred)


def compare_religion_models(spark: SparkSession, root: str) -> DataFrame:
    """Train and test accuracy of each religion model."""
    parts, _ = stratified_parts(spark, root)
    sp = scaled_parts(parts)
    models = fitted_models(spark, sp, ["logistic", "forest", "weighted_forest", "oversampled_forest", "boosting"])
    preds = []
    for name, model in models.items():
        preds.append(_predictions(model, sp, "merged_label").select(F.lit(name).alias("model"), "split", "label", "prediction"))
    stacked = stacking_predictions(spark, parts, full=models).select(F.lit("stacking").alias("model"), "split", "label", "prediction")
    preds.append(stacked)
    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def religion_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """The religion forest saved, reloaded and applied to every record."""
    from pyspark.ml.classification import RandomForestClassificationModel

    parts, _ = stratified_parts(spark, root)
    model = fitted_models(spark, scaled_parts(parts), ["forest"])["forest"]
    if isinstance(model, ForestParts):
        # Its parts were saved as they were fitted.
        loaded = ForestParts(spark, model.path)
    else:
        path = f"{run_dir(spark, 'religion_forest')}/model"
        model.write().overwrite().save(path)
        loaded = RandomForestClassificationModel.load(path)
    out = loaded.transform(_vec(scaled_parts(parts), "merged_label"))
    return out.select("name", F.col("prediction").cast("long").alias("prediction"),
                      vector_to_array("probability").alias("probability"))
