"""URL filter: host and path rules first, then character language models, in Spark SQL functions alone.

URLs that a rule accepts or rejects also train two character models, one on each side.
A URL without a rule is judged by the mean, over its characters, of
ln(accepted probability / rejected probability).
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import run_dir
from rivulet.sources.landing import read_table

#: Characters that a model looks back on.
ORDER = 4
SIDES = ("allow", "block")

RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path up to the query; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits the host or a parent domain; else NULL."""
    fitting = [
        F.when(
            ((host == domain) | host.endswith(f".{domain}")) & path.startswith(prefix),
            F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, domain, prefix in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1])), reverse=True)
    ]
    return F.coalesce(*fitting, F.lit(None))


def grams(text: Column) -> Column:
    """Each character of the text, and its end, with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit("\u0002" * ORDER), text, F.lit("\u0003"))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda at: padded.substr(at, F.lit(ORDER + 1)))


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` from a file in the shared run folder, for tables that several steps read."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def character_ratios(urls: DataFrame) -> DataFrame:
    """ln(allow / block probability) for each gram of ``urls`` (text, side, pages).

    Both models are Witten-Bell smoothed: each context length trusts its own counts by as
    much as the context has been seen, and leaves the rest to the next shorter context.
    ``side`` names the model that a URL trains, or is NULL.
    """
    counts = (
        urls.select("side", "pages", F.explode(grams(F.col("text"))).alias("gram")).groupBy("gram")
        .agg(*(F.sum(F.when(F.col("side") == s, F.col("pages")).otherwise(0)).alias(s) for s in SIDES))
    )
    counts = written(counts, "url-grams")
    chance = {s: F.lit(1 / 256) for s in SIDES}
    table = counts
    for order in range(ORDER + 1):
        tail, context = F.right("gram", F.lit(order + 1)), F.substring("gram", ORDER + 1 - order, order)
        seen = counts.groupBy(tail.alias(f"tail{order}"), context.alias("context")).agg(
            *(F.sum(s).alias(f"{s}_n{order}") for s in SIDES)
        )
        contexts = seen.groupBy(F.col("context").alias(f"context{order}")).agg(
            *(F.sum(f"{s}_n{order}").alias(f"{s}_all{order}") for s in SIDES),
            *(F.count_if(F.col(f"{s}_n{order}") > 0).alias(f"{s}_kinds{order}") for s in SIDES),
        )
        table = (
            table.withColumns({f"tail{order}": tail, f"context{order}": context})
            .join(seen.drop("context"), f"tail{order}").join(contexts, f"context{order}")
        )
        for s in SIDES:
            n, total, kinds = (F.col(f"{s}_{part}{order}") for part in ("n", "all", "kinds"))
            table = table.withColumn(
                f"{s}_p{order}",
                F.when(total > 0, (n + kinds * chance[s]) / (total + kinds)).otherwise(chance[s]),
            )
            chance[s] = F.col(f"{s}_p{order}")
    return table.select("gram", (F.ln(chance["allow"]) - F.ln(chance["block"])).alias("ratio"))


def threshold(scored: DataFrame) -> float:
    """The score at which as large a share of allowed URLs falls below as of blocked ones stays above.

    ``scored`` has side, pages and score. Scores are counted in steps of 0.01, so what
    reaches the driver is bounded. Without URLs on both sides it is 0.
    """
    steps = (
        scored.where("side is not null").groupBy(F.round("score", 2).alias("score"))
        .agg(*(F.sum(F.when(F.col("side") == s, F.col("pages")).otherwise(0)).alias(s) for s in SIDES))
        .orderBy("score").collect()
    )
    allowed, blocked = (sum(row[s] for row in steps) for s in SIDES)
    if not allowed or not blocked:
        return 0.0
    lost, passed, best = 0, blocked, (2.0, 0.0)
    for row in steps:
        best = min(best, (abs(lost / allowed - passed / blocked), row["score"]))
        lost, passed = lost + row["allow"], passed - row["block"]
    return best[1]


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and score to each row of ``pages`` (url).

    A rule's verdict holds; other URLs are allowed from the calibrated score on. A fifth of
    the URLs with a rule, by hash, is kept out of the models to calibrate them. NULLs and
    strings without ``://`` have empty host and path and are judged as an empty URL. Rows
    are never dropped; a column that has one of the new names is replaced. Equal URLs are
    scored once.
    """
    host, path = host_and_path(F.col("url"))
    added = ("host", "path", "rule", "verdict", "score")
    parts = pages.select(*(F.col(f"`{c}`") for c in pages.columns if c not in added), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules))
    distinct = ruled.groupBy("host", "path").agg(
        F.first("__rule.verdict").alias("side"), F.count("*").alias("pages")
    ).withColumn("text", F.concat("host", "path"))
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    ratios = character_ratios(distinct.withColumn("side", F.when(~held_out, F.col("side"))))
    scored = (
        distinct.select("host", "path", "side", "pages", F.explode(grams(F.col("text"))).alias("gram"))
        .join(ratios, "gram").groupBy("host", "path")
        .agg(F.avg("ratio").alias("score"), F.first("side").alias("side"), F.first("pages").alias("pages"))
    )
    scored = written(scored, "url-scores")
    least = threshold(scored.where(held_out))
    verdict = F.coalesce("__rule.verdict", F.when(F.col("score") >= least, "allow").otherwise("block"))
    return ruled.join(scored.select("host", "path", "score"), ["host", "path"]).select(
        *(ruled[f"`{c}`"] for c in parts.columns), F.col("__rule.rule").alias("rule"), verdict.alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url")).drop("url")
