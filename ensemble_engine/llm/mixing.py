"""Mixing sources, languages and topics to target shares of tokens.

Tokens are summed for each combination of the three. Iterative proportional fitting then rakes
the combinations' weights to one set of target shares after the other until all hold. Each
document is kept with a probability in proportion to its combination's weight over the tokens
it has, by a hash of its id, so a repeated run keeps the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ensemble_engine.llm.shared_files import fixed
from ensemble_engine.tables import read_table

#: Marginals hold when none of their shares is off by more than this part of itself. Raking also ends
#: when a round leaves more than STALLED of what was off before.
TOLERANCE, STALLED = 0.002, 0.98
#: Target share of a value in proportion to its share to this power: below 1, large sources
#: give way to small ones.
TEMPER = 0.7
MARGINALS = ["source", "lang", "topic"]


def tokens_estimate(text: Column) -> Column:
    """Tokens of a text, from its length: about four bytes each; none for a null text."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def text_topic(text: Column) -> Column:
    """A coarse topic by the form of a text: `technical` with many digits and symbols, `dialogue`
    with questions and exclamations, else `prose`; `none` without text."""
    size = F.length(text)
    marks = F.length(F.replace(F.replace(text, F.lit("?"), F.lit("")), F.lit("!"), F.lit("")))
    plain = F.length(F.regexp_replace(text, r"[0-9{}()\[\]=_<>/\\|]+", ""))
    return (F.when(F.coalesce(size, F.lit(0)) == 0, "none")
            .when((size - plain) * 50 >= size, "technical")
            .when((size - marks) * 100 >= size, "dialogue").otherwise("prose"))


def tempered_targets(cells: DataFrame, marginal: str, temper: float = TEMPER) -> DataFrame:
    """Target shares (`marginal`, `share`) from the tokens at hand, evened out by `temper`."""
    sums = cells.groupBy(marginal).agg(F.pow(F.sum("tokens"), F.lit(temper)).alias("w"))
    total = sums.agg(F.sum("w")).first()[0] or 1.0
    return sums.select(marginal, (F.col("w") / total).alias("share"))


def stated_targets(spark: SparkSession, marginal: str, shares: dict[str | None, float]) -> DataFrame:
    """Target shares from a dictionary; they are scaled to add up to 1."""
    total = sum(shares.values())
    return spark.createDataFrame([(v, float(s) / total) for v, s in shares.items()], f"{marginal} string, share double")


def _matched(rows: DataFrame, values: DataFrame, marginal: str, how: str = "inner") -> DataFrame:
    """`rows` joined with a table of one marginal's values, null with null."""
    same = F.col(marginal).eqNullSafe(F.col("_value"))
    return rows.join(values.withColumnRenamed(marginal, "_value"), same, how).drop("_value")


def _wanted(cells: DataFrame, marginal: str, target: DataFrame, total: float | None) -> DataFrame:
    """`want` for each value of a marginal: its share, or its part of `total` tokens. A value that has
    fewer is wanted whole, and the others make up for what it lacks."""
    have = cells.groupBy(marginal).agg(F.sum("tokens").cast("double").alias("have"))
    values = fixed(_matched(have, target, marginal, "left").fillna(0.0, ["share"]), "mixing-values")
    if total is None:
        return values.select(marginal, F.col("share").alias("want"))
    scale, before = total, None
    while scale != before:
        whole = F.col("share") * scale >= F.col("have")
        held, others = values.agg(F.sum(F.when(whole, F.col("have"))), F.sum(F.when(~whole, F.col("share")))).first()
        before, scale = scale, max(scale, (total - (held or 0.0)) / others) if others else scale
    return values.select(marginal, F.least("have", F.col("share") * scale).alias("want"))


def raked(cells: DataFrame, targets: dict[str, DataFrame], total: float | None = None) -> DataFrame:
    """`cells` (one row per combination of the marginals, with `tokens` above 0) with `weight`.

    Without `total`, weights are shares that add up to 1 and meet each marginal's target shares. With
    it, they are tokens to keep, about `total` in all, and no cell gives more than it has: what it
    lacks comes from others with the same values. Values without a target keep no weight. Raking
    goes on until every marginal holds to TOLERANCE, or, where targets contradict one another or the
    cells can't meet them together, until it comes no closer.
    """
    wants = {m: fixed(_wanted(cells, m, t, total), "mixing-targets") for m, t in targets.items()}
    start = 1.0 if total is None else total / (cells.agg(F.sum("tokens")).first()[0] or 1)
    names = cells.columns
    out = fixed(cells.withColumn("weight", F.col("tokens") * F.lit(float(start))), "mixing-cells")
    full = F.lit(False) if total is None else F.col("weight") >= F.col("tokens")
    now, held = F.col("now"), F.col("held")
    # Full cells can only give less; what is still wanted comes from the others.
    step = F.when(now >= F.col("want"), F.col("want") / now).when(full, 1.0).otherwise(
        (F.col("want") - held) / (now - held))
    before = float("inf")
    while True:
        out = out.withColumn("off", F.lit(0.0))
        for m, want in wants.items():
            sums = out.groupBy(m).agg(F.sum("weight").alias("now"), F.sum(F.when(full, F.col("weight")).otherwise(0.0)).alias("held"))
            rows = _matched(out, _matched(want, sums, m), m, "left").fillna(0.0, ["want", "now", "held"])
            off = F.when((F.col("want") > 0) & ((now > F.col("want")) | (now > held)), F.abs(now / F.col("want") - 1)).otherwise(0.0)
            weight = F.when(now > 0, F.col("weight") * F.coalesce(step, F.lit(1.0))).otherwise(0.0)
            weight = weight if total is None else F.least(weight, "tokens")
            out = fixed(rows.select(*names, weight.alias("weight"), F.greatest("off", off).alias("off")), "mixing-cells")
        off = out.agg(F.max("off")).first()[0] or 0.0
        if off <= TOLERANCE or off > before * STALLED:
            return out.drop("off")
        before = off


def mixing_rates(cells: DataFrame, targets: dict[str, DataFrame], kept_share: float | None = None
                 ) -> DataFrame:
    """`raked` cells with `rate`, the probability with which a document of the cell is kept.

    Without `kept_share`, the scarcest cell is kept whole and the others in proportion. With
    it, that share of all tokens is kept, as near to the targets as the tokens at hand allow."""
    if kept_share is not None:
        total = cells.agg(F.sum("tokens")).first()[0] or 0
        return raked(cells, targets, total * kept_share).withColumn("rate", F.col("weight") / F.col("tokens"))
    weights = fixed(raked(cells, targets), "mixing-weights")
    need = F.col("weight") / F.col("tokens")
    greatest = weights.agg(F.max(need)).first()[0]
    return weights.withColumn("rate", F.least(F.lit(1.0), need / (greatest or 1.0)))


def mixed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          topic: Column | None = None, kept_share: float | None = None, seed: int = 17,
          targets: dict[str, dict[str | None, float]] | None = None) -> DataFrame:
    """`docs` packed into the column `row`, with `source`, `lang`, `topic`, `tokens`, `rate`
    and `sampled` beside it, mixed to the target shares of each marginal.

    `targets` states the shares of tokens, for example `{"lang": {"en": 0.7, "de": 0.3}}`. A marginal that
    it leaves out gets tempered shares of what there is. A null source or language is a value of its
    own. Documents without text have no tokens: they change no share and aren't sampled. Rows that
    repeat an id are sampled together.
    """
    packed = docs.select(F.struct("*").alias("row"))
    text = F.col(f"row.{text_column}")
    packed = packed.select(
        "row", F.col("row.source").alias("source"), F.col("row.lang").alias("lang"),
        (text_topic(text) if topic is None else topic).alias("topic"),
        tokens_estimate(text).alias("tokens"))
    cells = fixed(packed.groupBy(*MARGINALS).agg(F.sum("tokens").alias("tokens"))
                  .where("tokens > 0"), "mixing-sums")
    wanted = {m: stated_targets(docs.sparkSession, m, targets[m]) if m in (targets or {}) else tempered_targets(cells, m)
              for m in MARGINALS}
    rates = mixing_rates(cells, wanted, kept_share)
    keys = [F.col(m).alias(f"_{m}") for m in MARGINALS]
    same = [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in MARGINALS]
    # Rows without an id are drawn by their text.
    named = F.col(f"row.{id_column}")
    name = F.when(named.isNull(), F.xxhash64(F.lit(seed), text)).otherwise(F.xxhash64(F.lit(seed), named))
    drawn = F.pmod(name, F.lit(1 << 30)) / F.lit(1 << 30)
    return (packed.join(rates.select(*keys, "rate"), same, "left").drop(*(f"_{m}" for m in MARGINALS))
            .fillna(0.0, ["rate"]).withColumn("sampled", (F.col("tokens") > 0) & (drawn < F.col("rate"))))


def mixing_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's combination, tokens, sampling rate and whether it is sampled."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    return mixed(docs).select(F.col("row.doc_id").alias("doc_id"), *MARGINALS, "tokens", "rate",
                              "sampled")
