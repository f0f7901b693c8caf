import math

from pyspark.sql import functions as F

from rivulet.operators.features import pairwise_correlation
from rivulet.plans import flags


def test_attribute_names(spark, data_root):
    rows = flags.flag_attribute_names(spark, data_root).orderBy("note_id", "position").collect()
    assert rows[0].attribute == "name" and rows[-1].attribute == "botright"
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert {r.note_id for r in rows} == {1}


def test_classification_report_brute_force(spark):
    pairs = [(0, 0), (0, 1), (1, 1), (2, 1), (2, 2), (2, 2), (3, 0)]
    df = spark.createDataFrame(pairs, "label long, prediction long")
    rep = {r.class_name: r for r in flags.classification_report(df).collect()}
    classes = sorted({c for p in pairs for c in p})
    for c in classes:
        tp = sum(1 for l, p in pairs if l == c and p == c)
        pred = sum(1 for _, p in pairs if p == c)
        act = sum(1 for l, _ in pairs if l == c)
        prec = tp / pred if pred else 0.0
        rec = tp / act if act else 0.0
        assert math.isclose(rep[str(c)].precision, prec) and math.isclose(rep[str(c)].recall, rec)
        assert rep[str(c)].support == act
    assert math.isclose(rep["accuracy"].f1, 4 / 7) and rep["accuracy"].support == 7


def test_correlation_brute_force(spark):
    rows = [(1, 2, 5), (2, 4, 5), (3, 7, 5), (None, 1, 5), (4, None, 5)]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    got = {(r.col_a, r.col_b): r for r in pairwise_correlation(df, ["a", "b", "c"]).collect()}
    xs, ys = [1, 2, 3], [2, 4, 7]
    mx, my = sum(xs) / 3, sum(ys) / 3
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    r = cov / math.sqrt(sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
    assert math.isclose(got[("a", "b")].correlation, r) and got[("b", "a")].pairs == 3
    assert got[("a", "c")].correlation is None and got[("c", "c")].correlation is None
    assert len(got) == 9


def test_splits_sizes_and_folds(spark, data_root):
    parts, names = flags.stratified_parts(spark, data_root)
    sizes = {(r.merged_label, r.split): r.n for r in parts.groupBy("merged_label", "split").agg(F.count("*").alias("n")).collect()}
    for c in {k[0] for k in sizes}:
        total = sizes.get((c, "test"), 0) + sizes.get((c, "train"), 0)
        assert sizes.get((c, "test"), 0) == math.ceil(0.2 * total)
    folds = parts.where("split = 'train'").groupBy("fold").count().collect()
    assert {r.fold for r in folds} == {0, 1, 2}
    assert len(names) == len(parts.first().features)


def test_smote_counts(spark, data_root):
    out = flags.smote_oversample(spark, data_root)
    counts = {(r.merged_label, r.synthetic): r.n for r in out.groupBy("merged_label", "synthetic").agg(F.count("*").alias("n")).collect()}
    real = {c: n for (c, s), n in counts.items() if not s}
    largest = max(real.values())
    for c, n in real.items():
        assert n + counts.get((c, True), 0) == largest


def test_merged_classes_lose_no_record_on_odd_rows(spark, odd_root):
    rows = flags.merge_religion_classes(spark, odd_root).collect()
    records = flags.flags(spark, odd_root).select("name", "religion").collect()
    assert len(rows) == len(set(records)) and {(r.name, r.religion) for r in rows} == set(map(tuple, records))
    mapping = {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 4, 6: 5, 7: 3}
    assert all(r.merged_label == mapping.get(r.religion, r.religion) for r in rows)


def test_reloaded_forest_scores_like_the_fitted_one(spark, data_root):
    from pyspark.ml.classification import RandomForestClassificationModel
    from pyspark.ml.functions import vector_to_array

    from rivulet.session import run_dir

    parts, _ = flags.stratified_parts(spark, data_root)
    model = flags.fitted_models(spark, flags.scaled_parts(parts), ["forest"])["forest"]
    path = f"{run_dir(spark, 'forest_test')}/model"
    model.write().overwrite().save(path)
    loaded = RandomForestClassificationModel.load(path)
    rows = flags._vec(flags.scaled_parts(parts), "merged_label")

    def scored(m):
        out = m.transform(rows).select("name", "prediction", vector_to_array("probability").alias("p"))
        return {r.name: (r.prediction, tuple(r.p)) for r in out.collect()}

    a, b = scored(model), scored(loaded)
    assert a == b
    assert all(math.isclose(sum(p), 1.0) for _, p in a.values())


def test_neighbours_in_blocks_equal_brute_force(spark):
    import numpy as np

    from rivulet.operators.features import exact_neighbours

    rng = np.random.default_rng(3)
    points = {f"p{i}": (i % 3 == 0, rng.integers(0, 6, 3).astype(float).tolist()) for i in range(60)}
    rows = [(name, int(side), vector) for name, (side, vector) in points.items()]
    found = exact_neighbours(
        spark.createDataFrame(rows, "name string, c int, v array<double>"), "c", "name", "v", 4, block_rows=7
    )
    for row in found.collect():
        side, own = points[row["name"]]
        others = sorted(
            (sum((a - b) ** 2 for a, b in zip(own, v)), name)
            for name, (s, v) in points.items() if s == side and name != row["name"]
        )
        assert row["neighbours"] == [points[name][1] for _, name in others[:4]]
    assert found.count() == 60


def test_crowded_hash_buckets_are_cut_and_near_rows_still_found(spark):
    import numpy as np

    from rivulet.operators.features import lsh_neighbours

    # Made-up points: 40 tight groups of 5 that nearly all share one hash bucket.
    rng = np.random.default_rng(5)
    points = {f"g{g}-{i}": (centre + rng.random(3) * 1e-6).tolist()
              for g, centre in enumerate(rng.random((40, 3)) * 40) for i in range(5)}
    df = spark.createDataFrame([(name, 1, v) for name, v in points.items()], "name string, c int, v array<double>")
    found = lsh_neighbours(df, "c", "name", "v", 4, seed=1, bucket_length=50.0, block_rows=60).collect()
    assert len(found) == 200
    group = {tuple(v): name.split("-")[0] for name, v in points.items()}
    for row in found:
        assert len(row.neighbours) == len({tuple(v) for v in row.neighbours}) == 4
    same = [group[tuple(v)] == row["name"].split("-")[0] for row in found for v in row.neighbours]
    assert sum(same) / len(same) > 0.9
