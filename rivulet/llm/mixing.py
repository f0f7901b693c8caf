"""Mixing document domains to target weights, without Python on the executors.

A classifier trained on documents with a known domain gives every document a share in
each domain. Nonnegative rates, one for each document, are then fitted so that the
expected tokens of each domain match the targets: rate 2 means to use a document twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import run_dir
from rivulet.sources.landing import read_table

LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}
FEATURES = 1 << 14
#: No document is used more often than this, however scarce its domain is.
MAX_RATE = 8.0


def with_features(docs: DataFrame) -> DataFrame:
    """Add n_tokens, the number of words of the whole text, and features, their hashed shares."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), lambda word: word != "")
    counted = docs.withColumn("__words", words).withColumn("n_tokens", F.size("__words").cast("long"))
    hashed = HashingTF(numFeatures=FEATURES, inputCol="__words", outputCol="__counts").transform(counted)
    return Normalizer(p=1.0, inputCol="__counts", outputCol="features").transform(hashed).drop("__words", "__counts")


@dataclass
class Mixture:
    """Fitted classifier and rates: base + sum of share x push over the domains, from 0 to ``max_rate``.

    ``unmet`` names the domains that stay short of their target, with the share they reach.
    """

    domains: list[str]
    model: LogisticRegressionModel | None
    base: float = 1.0
    push: tuple[float, ...] = ()
    max_rate: float = MAX_RATE
    unmet: dict[str, float] = field(default_factory=dict)

    def with_shares(self, docs: DataFrame) -> DataFrame:
        """Add n_tokens and shares, the probability of each domain in the order of ``domains``."""
        if self.model is None:
            even = F.array(*(F.lit(1 / len(self.domains)) for _ in self.domains))
            return with_features(docs).drop("features").withColumn("shares", even)
        scored = self.model.transform(with_features(docs))
        found = vector_to_array("probability")
        shares = F.array(*(F.coalesce(F.get(found, F.lit(k)), F.lit(0.0)) for k in range(len(self.domains))))
        return scored.withColumn("shares", shares).drop("features", "rawPrediction", "probability", "prediction")

    def rate(self) -> Column:
        pushed = sum((F.col("shares")[k] * push for k, push in enumerate(self.push)), F.lit(self.base))
        return F.least(F.lit(float(self.max_rate)), F.greatest(F.lit(0.0), pushed))


def train_classifier(docs: DataFrame, domain: str, domains: list[str], max_labelled: int) -> LogisticRegressionModel | None:
    """Multinomial logistic regression on at most ``max_labelled`` documents with a known domain."""
    label = F.array_position(F.array(*map(F.lit, domains)), F.col(domain)) - 1
    picked = (
        docs.select("doc_id", label.cast("double").alias("label")).where("label >= 0").dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    sample = with_features(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))
    sample = sample.select("label", "features").persist()
    try:
        if sample.isEmpty():
            return None
        return LogisticRegression(maxIter=30, regParam=1e-5, family="multinomial").fit(sample)
    finally:
        sample.unpersist()


def fit_mixture(
    docs: DataFrame, targets: dict[str, float], domain: str = "lang", max_labelled: int = 5_000,
    tolerance: float = 1e-3, steps: int = 50, max_rate: float = MAX_RATE,
) -> tuple[Mixture, DataFrame]:
    """Fit rates for ``docs`` (doc_id, text, ``domain``) to the weights in ``targets``.

    The total is the smallest at which no domain has to shrink, so documents of scarce
    domains are repeated, up to ``max_rate`` times; ``Mixture.unmet`` tells which targets
    that or the end of ``steps`` leaves unmet. Rates below 1 arise only where the shares of
    other domains' documents would overfill a domain. The least-squares fit takes
    gradient steps on the gap between expected and wanted tokens. All documents get the
    same ``base`` rate, and a step moves each by its shares in the gap; the projection to
    rates of at least 0 is applied whenever rates are read. So a step is one aggregation
    over a written table of shares, and its state is one number for each domain.

    Returns the mixture and that table (doc_id, n_tokens, shares). NULL and empty texts have
    0 tokens and stay in it. A domain without tokens can't be repeated and is left out.
    """
    domains = sorted(targets)
    mixture = Mixture(domains, train_classifier(docs, domain, domains, max_labelled), max_rate=max_rate)
    path = run_dir(docs.sparkSession, "shares")
    mixture.with_shares(docs.select("doc_id", "text")).drop("text").write.parquet(path)
    shares = docs.sparkSession.read.parquet(path)

    def totals(weight: Column) -> list[float]:
        sums = (F.sum(F.col("n_tokens") * F.col("shares")[k] * weight) for k in range(len(domains)))
        return [value or 0.0 for value in shares.agg(*(s.alias(f"d{k}") for k, s in enumerate(sums))).first()]

    held = totals(F.lit(1.0))
    whole = sum(held)
    present = [k for k, value in enumerate(held) if value > 1e-6 * whole and targets[domains[k]] > 0]
    mixture.push = (0.0,) * len(domains)
    if not present:
        return mixture, shares
    weight = sum(targets[domains[k]] for k in present)
    wanted = {k: targets[domains[k]] / weight for k in present}
    total = max(held[k] / wanted[k] for k in present)
    before = None
    for _ in range(steps):
        now = totals(mixture.rate())
        gap = {k: wanted[k] * total - now[k] for k in present}
        if max(map(abs, gap.values())) <= tolerance * total or now == before:
            break
        before = now
        mixture.push = tuple(push + gap.get(k, 0.0) / max(held[k], 1.0) for k, push in enumerate(mixture.push))
    reached = totals(mixture.rate())
    mixture.unmet = {domains[k]: reached[k] / sum(reached) for k in present if reached[k] < (wanted[k] - tolerance) * total}
    return mixture, shares


def mixed(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says.

    The whole part of the rate is the number of copies; the fraction is the chance of one
    more, drawn from a hash of the id, so a repeated run gives the same rows. The columns
    are those of ``docs``. Documents without words keep one row.
    """
    work = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("__row"), "doc_id", "text")
    rate = F.when(F.col("n_tokens") > 0, mixture.rate()).otherwise(1.0)
    drawn = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1_000_000)) / 1e6
    copies = (F.floor(rate) + (drawn < rate % 1).cast("int")).cast("int")
    repeated = mixture.with_shares(work).select("__row", F.explode(F.array_repeat(F.lit(0), copies)))
    return repeated.select("__row.*")


def document_rates(spark: SparkSession, root: str, targets: dict[str, float] | None = None) -> DataFrame:
    """Language shares and mixing rate of every document."""
    mixture, shares = fit_mixture(read_table(spark, root, "documents"), targets or LANGUAGE_WEIGHTS)
    named = F.create_map(*(x for k, d in enumerate(mixture.domains) for x in (F.lit(d), F.col("shares")[k])))
    rate = F.when(F.col("n_tokens") > 0, mixture.rate()).otherwise(1.0)
    return shares.select("doc_id", "n_tokens", named.alias("shares"), rate.alias("rate"))
