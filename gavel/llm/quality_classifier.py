"""Tell good documents from bad by their text and by where they come from.

A logistic model gives each document's own evidence. It sees simple counts and
which telling words the text has: those that labelled documents show to stand
mostly in bad ones, such as insults. A bad document is one labelled as of low
quality or as toxic. The
sites behind the documents add what is known about their neighbours: the share
of good documents of a host, and of a path on that host, is estimated from all
documents by grouped sums, and shrunk the more toward the level above the
fewer documents there are. How strongly to shrink is itself learned from how
much hosts and paths differ.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.text import shingle_hashes, stored, words_of

#: Labelled documents that the model is fitted on, at most.
MAX_TRAINING_ROWS = 50_000
FEATURES = ("marks", "capitals", "variety", "word_length", "log_words")
TINY = 1e-6
#: Telling words that the model can hold: the strongest of the sample.
MAX_TELLING_WORDS = 500
#: How many standard errors a word's share of bad documents must lie above one half.
CERTAINTY = 2.5


def distinct_words(text: str) -> Column:
    """The different words of a text without case and punctuation."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))


def text_features(docs: DataFrame, host: str, path: str, telling: list[str], *others: str) -> DataFrame:
    """What the model sees, one row per document, with ``others`` of its columns. A null or empty text has
    zeros; a null host or path is a site of its own."""
    text = F.coalesce("text", F.lit(""))
    found = F.array_intersect(distinct_words("text"), F.lit(telling).cast("array<string>"))
    parts = docs.select(
        "doc_id", F.col(host).alias("host"), F.col(path).alias("path"), text.alias("text"), words_of(text).alias("words"),
        found.alias("telling"), *others,
    )
    length, n_words = F.greatest(F.length("text"), F.lit(1)), F.greatest(F.size("words"), F.lit(1))
    return parts.select(
        "doc_id", "host", "path", "telling", *others,
        (F.length(F.regexp_replace("text", r"[\p{L}\s.,]", "")) / length).alias("marks"),
        (1 - F.length(F.regexp_replace("text", r"\p{Lu}", "")) / length).alias("capitals"),
        (F.log1p(F.size(F.array_distinct("words"))) / F.log1p(n_words)).alias("variety"),
        F.log1p(length / n_words).alias("word_length"),
        F.log1p(F.size("words")).alias("log_words"),
    )


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most ``MAX_TRAINING_ROWS`` labelled documents with ``label``, 1 for a
    good one. Of several labels of a document the worst counts."""
    toxic = F.coalesce("toxic", F.lit(0)) if "toxic" in labels.columns else F.lit(0)
    good = F.when((F.col("quality") == 1) & (toxic != 1), 1).otherwise(0)
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min(good).alias("label"))
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id")).limit(MAX_TRAINING_ROWS)
    return stored(docs.join(F.broadcast(stored(chosen, "training-labels")), "doc_id"), "training")


def telling_words(sample: DataFrame) -> list[str]:
    """Words that stand in bad documents significantly more than in good ones
    (lower end of Wilson's interval for the share of bad documents). Near copies,
    which mostly share their smallest shingle hash, count as one document: else
    all rare words of a bad text with many copies would seem telling."""
    hashed = sample.select("doc_id", "label", "text", words_of(F.col("text")).alias("words"))
    copies = F.array_min(shingle_hashes("words", 5))
    distinct = hashed.groupBy(copies).agg(F.min_by(F.struct("label", "text"), "doc_id").alias("first")).select("first.*")
    n, bad, z2 = F.col("n"), F.col("bad"), CERTAINTY**2
    margin = CERTAINTY * F.sqrt(bad * (n - bad) / n + z2 / 4)
    by_word = (
        distinct.select("label", F.explode(distinct_words("text")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum(1 - F.col("label")).alias("bad"))
        .withColumn("least", (bad + z2 / 2 - margin) / (n + z2))
    )
    strongest = by_word.where("least > 0.5 and word <> ''").orderBy(F.desc("least"), "word").limit(MAX_TELLING_WORDS)
    return [row.word for row in strongest.select("word").collect()]


def fit_evidence(sample: DataFrame, telling: list[str]) -> tuple[Column, float]:
    """The model's score for a document as a column, and the share of good
    documents among those it was fitted on. Without both kinds of label there
    is no evidence."""
    share = sample.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return F.lit(0.0), 0.5
    inputs = list(FEATURES)
    if telling:
        sample = CountVectorizerModel.from_vocabulary(telling, "telling", "words", binary=True).transform(sample)
        inputs.append("words")
    rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(sample)
    model = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50).fit(rows)
    weights = [float(weight) for weight in model.coefficients]
    score = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, weights):
        score = score + F.col(name) * weight
    if telling:
        of_word = F.map_from_arrays(F.lit(telling), F.lit(weights[len(FEATURES):]))
        score = score + F.aggregate("telling", F.lit(0.0), lambda total, word: total + of_word[word])
    return score, share


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _logit(p: Column) -> Column:
    safe = F.greatest(F.least(p, F.lit(1 - TINY)), F.lit(TINY))
    return F.log(safe / (1 - safe))


def _strength(groups: DataFrame, n: str, good: str, prior: str) -> float:
    """How many documents the level above counts for: few where groups differ
    much from it, many where they are all alike (method of moments)."""
    mean = F.col(good) / F.col(n)
    noise = F.sum(F.col(prior) * (1 - F.col(prior)))
    spread = F.sum(F.col(n) * (mean - F.col(prior)) ** 2)
    total = F.sum(n) - F.count("*")
    inner, between, weight = groups.agg(noise, spread, total).first()
    if not weight or weight <= 0:
        return 1.0
    variance = max((between - inner) / weight, TINY)
    average = inner / groups.count()
    return min(max(average / variance - 1, 1.0), 1 / TINY)


def score_documents(
    docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", threshold: float = 0.5
) -> DataFrame:
    """``doc_id, evidence, site_rate, quality, kept`` for every document.

    ``host`` and ``path`` name the columns of the site and of the part of it.
    A document's own evidence doesn't count in the rate of its site. ``labels``
    has ``doc_id``, ``quality`` and, if known, ``toxic``; rows without a quality
    of 0 or 1 are ignored. A null text is empty, a null host or path is one of its
    own, and repeated rows are scored each on their own. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", *{host, path})
    sample = training_sample(docs, labels)
    telling = telling_words(sample)
    score, share = fit_evidence(text_features(sample, host, path, telling, "label"), telling)
    features = stored(text_features(docs, host, path, telling), "text-features")
    scored = features.select("doc_id", "host", "path", score.alias("score")).withColumn("good", _sigmoid(F.col("score")))
    paths = stored(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("good").alias("sum")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("sum").alias("host_sum"))
    prior = hosts.agg(F.sum("host_sum") / F.sum("host_n")).first()[0]
    hosts = hosts.withColumn("prior", F.lit(prior if prior is not None else 0.5))
    host_strength = _strength(hosts, "host_n", "host_sum", "prior")
    host_rate = (F.col("host_sum") + host_strength * F.col("prior")) / (F.col("host_n") + host_strength)
    hosts = hosts.select(F.col("host").alias("of_host"), host_rate.alias("host_rate"))
    sites = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))), "sites")
    path_strength = _strength(sites, "n", "sum", "host_rate")
    sites = sites.select("of_host", F.col("path").alias("of_path"), "n", "sum", "host_rate")
    same_site = F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path"))
    others = (F.col("sum") - F.col("good") + path_strength * F.col("host_rate")) / (F.col("n") - 1 + path_strength)
    evidence = F.col("score") - _logit(F.lit(share))
    return (
        scored.join(sites, same_site)
        .select("doc_id", evidence.alias("evidence"), others.alias("site_rate"))
        .withColumn("quality", _sigmoid(F.col("evidence") + _logit(F.col("site_rate"))))
        .withColumn("kept", F.col("quality") >= threshold)
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    rejected = stored(score_documents(docs, labels).where("not kept").select("doc_id"), "rejected")
    return docs.join(rejected, "doc_id", "left_anti")


def quality_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
