"""Dataset manifest against a tree built level by level in plain Python."""

from hashlib import sha256

from pyspark.sql import functions as F

from rivulet.llm import manifest


def plain_tree(leaves):
    """Root of ``leaves`` and, for each, the digests before and after it on every level."""
    ways, level = [[] for _ in leaves], [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(level) > 1:
        parents = []
        for first in range(0, len(level), 8):
            run = level[first : first + 8]
            for at, (_, below) in enumerate(run):
                for k in below:
                    ways[k].append(("".join(d for d, _ in run[:at]), "".join(d for d, _ in run[at + 1 :])))
            joined = sha256("".join(d for d, _ in run).encode()).hexdigest()
            parents.append((joined, [k for _, below in run for k in below]))
        level = parents
    return level[0][0], ways


def test_trees_of_one_and_of_several_pieces(spark):
    # 4,105 leaves are more than one piece holds; the last piece and runs are not full.
    ids = spark.range(4105).withColumn("lang", F.lit("en"))
    others = spark.createDataFrame([(5, None), (6, None), (7, "é"), *((k, "zz") for k in range(9))], "id long, lang string")
    records = ids.union(others).repartition(5).select(
        F.col("id").alias("doc_id"), "lang", F.sha2(F.col("id").cast("string"), 256).alias("leaf"), F.lit(1).alias("size")
    )
    rows = manifest.with_proofs(records).where("lang is null or lang <> 'en' or doc_id % 500 = 0 or doc_id > 4090").collect()
    leaf = lambda k: sha256(str(k).encode()).hexdigest()
    trees = [(None, [leaf(5), leaf(6)]), ("en", [leaf(k) for k in range(4105)]), ("zz", [leaf(k) for k in range(9)]), ("é", [leaf(7)])]
    subroots = [plain_tree(leaves) for _, leaves in trees]
    root, above = plain_tree([top for top, _ in subroots])
    expected = {}
    for (lang, leaves), (subroot, ways), top in zip(trees, subroots, above):
        for own, way in zip(leaves, ways):
            expected[lang, own] = (subroot, root, [*way, *top])
    assert len(rows) == 9 + 14 + 12
    for row in rows:
        assert (row.subroot, row.root, [tuple(s) for s in row.path]) == expected[row.lang, row.leaf]
        assert row["size"] == 1


def test_record_digests_and_folding(spark):
    rows = spark.createDataFrame([(1, "é", None), (2, "", "x")], "doc_id int, lang string, text string")
    leaves = rows.withColumn("leaf", manifest.record_digest(["doc_id", "lang", "text"]))
    proven = manifest.with_proofs(leaves).withColumn("found", manifest.folded(F.col("leaf"), F.col("path")))
    wrong = proven.withColumn("wrong", manifest.folded(F.sha2("leaf", 256), F.col("path"))).orderBy("doc_id").collect()
    assert [r.leaf for r in wrong] == [sha256(t.encode()).hexdigest() for t in ("1:12:é-", "1:20:1:x")]
    assert all(r.found == r.root != r.wrong for r in wrong)


def test_odd_rows(spark):
    schema = "doc_id long, lang string, leaf string, root string, record int, tree int"
    assert manifest.with_proofs(spark.createDataFrame([], schema)).count() == 0
    alone = manifest.with_proofs(spark.createDataFrame([(1, None, "a", "b", 3, 4)], schema)).collect()
    assert [(r.root, r.subroot, r.path, r.record, r.tree) for r in alone] == [("a", "a", [], 3, 4)]
    repeated = [(None, "en", "b", "", 1, 1), (None, "en", "a", "", 1, 1), (3, "en", "c", "", 1, 1), (3, "en", "c", "", 1, 1)]
    rows = manifest.with_proofs(spark.createDataFrame(repeated, schema)).collect()
    assert len(rows) == 4 and {r.root for r in rows} == {sha256(b"abcc").hexdigest()}
