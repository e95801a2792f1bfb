"""Document quality from the text itself and from the site that it comes from.

The text's evidence is a naive Bayes score over its form (capitals, symbols, repeated words, word and
line lengths) and over its words, each in a few steps, with weights counted from labelled
documents. Sites (a source, and a section within it) have posterior means of that evidence: a
section with few documents is drawn towards its source, and a source with few towards all
documents, by priors whose strength is estimated from how much sections differ within their
sources, and sources among themselves. A document's quality combines its own evidence with the
posterior of its section's other documents.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ensemble_engine.llm.line_rules import BLANKS, SYMBOLS
from ensemble_engine.llm.shared_files import fixed
from ensemble_engine.tables import read_table

#: Upper ends of the steps of each measure.
STEPS = {
    "capitals": [0.01, 0.03, 0.08, 0.2, 0.5],
    "symbols": [0.001, 0.005, 0.02, 0.06, 0.15],
    "distinct_words": [0.1, 0.2, 0.35, 0.5, 0.7],
    "word_length": [3.0, 4.5, 6.0, 8.0, 11.0],
    "words_a_line": [3.0, 8.0, 15.0, 30.0, 80.0],
    "words": [5.0, 20.0, 50.0, 200.0, 1000.0],
    "vocabulary": [-0.5, -0.2, -0.05, 0.05, 0.2, 0.5],
}
#: Labels that the weights are counted from, about; more are sampled by their ids. They are sent to
#: every task (some 10 MB), so texts stay where they are.
LABELS = 400_000
#: Words are told apart by so many hash values.
WORD_BUCKETS = 8192
#: Measures depend on one another, so their joint evidence counts for this part of its sum.
DAMPING = 0.7
#: Bounds of the prior's strength, in documents.
LEAST_PRIOR, MOST_PRIOR = 2.0, 10_000.0


def _share(part: Column, of: Column) -> Column:
    return F.when(of > 0, part / of).otherwise(0.0)


def _words(text: Column) -> Column:
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))


def _buckets(words: Column) -> Column:
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_BUCKETS)).cast("int"))


def word_weights(labelled: DataFrame, text_column: str) -> list[float]:
    """For each hash value of a word, the log odds that good documents hold it rather than bad ones.

    Half of the labelled documents are counted, so that the others show what the weights are worth."""
    rows = labelled.where("quality in (0, 1) and pmod(xxhash64(_id), 2) = 0")
    words = F.array_distinct(_buckets(_words(F.coalesce(F.col(text_column), F.lit("")))))
    total = dict(rows.groupBy("quality").count().collect())
    found = {(r[0], r[1]): r[2] for r in rows.select("quality", F.explode(words).alias("bucket")).groupBy(
        "bucket", "quality").count().collect()}  # two for each hash value at most
    if len(total) < 2:
        return [0.0] * WORD_BUCKETS
    # One more document holds each word, of both kinds in the proportion in which they occur.
    part = lambda bucket, q: found.get((bucket, q), 0) / total[q] + 1 / sum(total.values())
    return [log(part(i, 1) / part(i, 0)) for i in range(WORD_BUCKETS)]


def form_steps(docs: DataFrame, keys: dict[str, Column], vocabulary: list[float], text_column: str = "text") -> DataFrame:
    """`keys` and, for each measure of the text, the number of its step."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    weights = F.from_json(F.lit(json.dumps(vocabulary)), "array<double>")
    marks = text
    for mark in SYMBOLS + "!":
        marks = F.replace(marks, F.lit(mark), F.lit(""))
    read = docs.select(
        *(c.alias(k) for k, c in keys.items()), F.length(text).alias("_size"),
        F.length(F.regexp_replace(text, r"\p{Lu}+", "")).alias("_lower"),
        F.length(marks).alias("_plain"), F.length(F.replace(text, F.lit("\n"), F.lit(""))).alias("_flat"),
        _words(text).alias("_words"))
    read = read.withColumn("_distinct", F.array_distinct("_words"))
    size, words, distinct = F.col("_size"), F.size("_words"), F.size("_distinct")
    weight = F.aggregate(_buckets(F.col("_distinct")), F.lit(0.0), lambda total, i: total + F.get(weights, i))
    measures = {
        "capitals": _share(size - F.col("_lower"), size),
        "symbols": _share(size - F.col("_plain"), size),
        "distinct_words": _share(distinct, words),
        "word_length": _share(size, words),
        "words_a_line": words / (size - F.col("_flat") + 1),
        "words": words.cast("double"),
        "vocabulary": _share(weight, distinct),
    }
    steps = {k: sum(((measures[k] > end).cast("int") for end in ends), F.lit(0))
             for k, ends in STEPS.items()}
    return read.select(*keys, *(c.alias(k) for k, c in steps.items()))


def evidence_weights(labelled: DataFrame) -> tuple[float, dict[str, list[float]]]:
    """Log odds of good quality before any evidence, and what each step of each measure adds.

    `labelled` holds the steps, `quality` (1 good, 0 bad) and `fresh`, whether the word weights were
    counted without the document, which alone tells what they are worth. Without labels of both kinds
    nothing adds evidence."""
    measures = F.explode(F.array(*(F.struct(F.lit(k).alias("measure"), F.col(k).alias("step"))
                                   for k in STEPS)))
    counts = (labelled.where("quality in (0, 1)").select("quality", "fresh", measures.alias("m"))
              .where("fresh or m.measure != 'vocabulary'")
              .groupBy("m.measure", "m.step", "quality").count().collect())  # a few for each step
    found = {(r["measure"], r["step"], r["quality"]): r["count"] for r in counts}
    total = {(k, q): sum(n for (m, _, w), n in found.items() if m == k and w == q) for k in STEPS for q in (0, 1)}

    def add(measure: str, step: int) -> float:
        if not (total[measure, 0] and total[measure, 1]):
            return 0.0
        odds = [(found.get((measure, step, q), 0) + 1) / (total[measure, q] + len(STEPS[measure]) + 1)
                for q in (1, 0)]
        return DAMPING * log(odds[0] / odds[1])

    good, bad = total["words", 1], total["words", 0]
    return log(good / bad) if good and bad else 0.0, {k: [add(k, i) for i in range(len(ends) + 1)]
                                                      for k, ends in STEPS.items()}


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))
    return F.log(p / (1 - p))


def prior_strength(sites: DataFrame, around: Column) -> float:
    """How many documents the prior is worth, from the sites' `n` and `total`: small when sites differ
    from the mean `around` them much more than chance would have it."""
    p = F.col("total") / F.col("n")
    spread, chance, level = sites.agg(
        F.sum(F.col("n") * (p - around) ** 2) / F.sum("n"), F.sum(p * (1 - p)) / F.sum("n"),
        F.sum(F.col("n") * around * (1 - around)) / F.sum("n")).first()
    between = max((spread or 0.0) - (chance or 0.0), 1e-9)
    return min(MOST_PRIOR, max(LEAST_PRIOR, (level or 0.0) / between - 1))


def posteriors(scored: DataFrame) -> DataFrame:
    """`scored` (`host`, `path`, `evidence` and others) with `mean`, `host_posterior` and
    `path_posterior`, each from all documents but the row's own."""
    paths = fixed(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("total")), "quality-sites")
    hosts = fixed(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "quality-hosts")
    n, total = hosts.agg(F.sum("n"), F.sum("total")).first()
    mean = F.lit(total / n if n else 0.5)
    of_host = prior_strength(hosts, mean)
    hosts = hosts.select(F.col("host").alias("_host"), F.col("n").alias("host_n"), F.col("total").alias("host_total"))
    sites = fixed(paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host"), "quality-sites")
    of_path = prior_strength(sites, (F.col("host_total") + of_host * mean) / (F.col("host_n") + of_host))
    sites = sites.withColumnsRenamed({"host": "_host", "path": "_path"})
    same = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
    own = F.col("evidence")
    host = (F.col("host_total") - own + of_host * mean) / (F.col("host_n") - 1 + of_host)
    path = (F.col("total") - own + of_path * F.col("host_posterior")) / (F.col("n") - 1 + of_path)
    return scored.join(sites, same).withColumn("mean", mean).withColumn("host_posterior", host).withColumn(
        "path_posterior", path).drop("_host", "_path", "n", "total", "host_n", "host_total")


def site_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: `doc_id`, `host`, `path`, `evidence` (probability of good
    quality from the text alone), `host_posterior`, `path_posterior`, `quality` and `keep`.

    A null host or path is a site of its own; a null text counts as an empty one. Documents with
    several labels count for each. Without labels, every document has an even chance and stays.
    """
    share = min(1.0, LABELS / max(1, labels.count()))
    known = F.broadcast(labels.where(F.pmod(F.xxhash64(F.lit("label"), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
                        .select(F.col("doc_id").alias("_id"), F.col("quality")))
    texts = docs.select(F.col(id_column).alias("_doc"), F.col(text_column).alias("_text"))
    vocabulary = word_weights(texts.join(known, F.col("_doc") == F.col("_id")), "_text")
    steps = fixed(form_steps(docs, {"doc_id": F.col(id_column), "host": host, "path": path},
                             vocabulary, text_column), "quality-steps")
    labelled = steps.join(known, F.col("doc_id") == F.col("_id"))
    before, weights = evidence_weights(labelled.withColumn("fresh", F.expr("pmod(xxhash64(_id), 2) = 1")))
    odds = sum((F.get(F.array(*map(F.lit, w)), F.col(k)) for k, w in weights.items()), F.lit(before))
    scored = fixed(steps.select("doc_id", "host", "path", (1 / (1 + F.exp(-odds))).alias("evidence")),
                   "quality-evidence")
    quality = 1 / (1 + F.exp(-(_logit(F.col("evidence")) + _logit(F.col("path_posterior")) - _logit(F.col("mean")))))
    return (posteriors(scored).withColumn("quality", quality).drop("mean")
            .withColumn("keep", F.col("quality") >= 0.5))


def site_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with its source as the host and its language as the section."""
    return site_quality(read_table(spark, tables_dir, "documents"),
                        read_table(spark, tables_dir, "labels"), F.col("source"), F.col("lang"))
