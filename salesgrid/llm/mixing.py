"""Mixing sources to target weights.

Temperature mixing raises each source's share of the tokens to a common
exponent.  An exponent of 1 keeps the natural mixture, 0 gives every source the
same weight.  The exponent is found by bisection: the flattest mixture that
repeats no source more often than a limit, or the most natural one that reaches
a target entropy.

The weights are realised within a token budget as passes over each source.
Every pass is a permutation of its own; the last may be partial and then takes
its first documents up to the budget.  Positions interleave the sources, so each
block of the result has the target mixture.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.ordering import preceding_sum, unit_hash
from salesgrid.llm.storage import materialise
from salesgrid.sources.tables import read_source

WORD = r"[^\x20\x09-\x0D]+"
ROUNDS = 8  # of narrowing the exponent to a 64th, down to 2^-48


def token_count(text: str) -> Column:
    """Words of the text and one end mark."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long") + 1


def _edge(accepts: Callable[[list[float]], list[bool]], rising: bool) -> float:
    """The exponent in [0, 1] at the edge of what ``accepts`` allows.  With ``rising``,
    larger exponents are accepted and the smallest of these is wanted, else the largest
    of the smaller ones.  One call tries the bounds of 64 parts, as six bisections do."""
    lo, hi = 0.0, 1.0
    for _ in range(ROUNDS):
        points = [lo + (hi - lo) * i / 64 for i in range(65)]
        allowed = sum(accepts(points[1:-1]))
        part = 63 - allowed if rising else allowed
        lo, hi = points[part], points[part + 1]
    return hi if rising else lo


def source_weights(
    totals: DataFrame, max_repetitions: float | None = 2.0, target_entropy: float | None = None,
    budget_tokens: int | None = None,
) -> DataFrame:
    """Weights and repetitions of each source from its ``tokens``.

    Without a budget, the result is as large as it must be for each source to
    appear in full at least once.  A budget that would repeat even the natural mixture
    more often than ``max_repetitions`` is cut to that many repetitions of everything.
    ``target_entropy`` is in nats and takes the place of the repetition limit; one that
    no exponent reaches gives equal weights.

    The sums that an exponent needs are aggregated over the sources: the driver gets
    64 of them at a time, however many sources there are.
    """
    total, fewest, most = totals.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    total = float(total or 1)
    smallest, largest = (fewest or 1) / total, (most or 1) / total
    share = F.col("tokens") / F.lit(total)

    def sums(exponents: list[float]) -> list[tuple[float, float]]:
        """Of the powers of all shares, and of these times their logarithms."""
        power = F.pow(share, "exponent")
        rows = (
            totals.select("tokens", F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
            .groupBy("exponent")
            .agg(F.sum(power).alias("norm"), F.sum(power * F.col("exponent") * F.log(share)).alias("logs"))
        )
        found = {r["exponent"]: (r["norm"], r["logs"]) for r in rows.collect()}
        return [found.get(e, (1.0, 0.0)) for e in exponents]

    if target_entropy is not None:
        exponent = _edge(lambda es: [log(n) - x / n >= target_entropy for n, x in sums(es)], rising=False)
    elif budget_tokens is None:
        exponent = _edge(lambda es: [(largest / smallest) ** (1 - e) <= max_repetitions for e in es], rising=True)
    else:
        budget_tokens = min(budget_tokens, max_repetitions * total)

        def within(exponents: list[float]) -> list[bool]:
            # The smallest source is repeated most.
            return [
                smallest ** (e - 1) / norm * budget_tokens <= max_repetitions * total
                for e, (norm, _) in zip(exponents, sums(exponents))
            ]

        exponent = _edge(within, rising=True)
    norm = sums([exponent])[0][0]
    budget = total * norm * largest ** (1 - exponent) if budget_tokens is None else float(budget_tokens)
    return (
        totals.withColumn("exponent", F.lit(exponent))
        .withColumn("weight", F.pow(share, "exponent") / norm)
        # Whole passes stay whole in spite of rounding.
        .withColumn("repetitions", F.round(F.col("weight") * budget / F.col("tokens"), 9))
        .select("origin", "tokens", "exponent", "weight", "repetitions")
    )


def mixed_documents(
    docs: DataFrame,
    max_repetitions: float | None = 2.0,
    target_entropy: float | None = None,
    budget_tokens: int | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Every document as often as its source's weight asks for.

    Returns ``document`` (a struct of the input row), ``source_weight``,
    ``repetitions`` of its source, ``pass`` from 0 and ``position`` in [0, 1):
    sorted by it, any stretch of the result has the target mixture.

    Rows without a source form a source of their own.  NULL and empty texts
    count as one token.  Repeated rows are independent rows, but share their
    place in each permutation.  Without a budget no document is left out.  An
    empty table gives an empty result.
    """
    origin = F.xxhash64(F.col(source_col).isNull(), source_col)
    row_hash = F.xxhash64(id_col, text_col)
    light = materialise(
        docs.select(origin.alias("origin"), row_hash.alias("row"), token_count(text_col).alias("tokens")), "mixing-tokens"
    )
    totals = materialise(light.groupBy("origin").agg(F.sum("tokens").alias("tokens")), "mixing-totals")
    weights = materialise(source_weights(totals, max_repetitions, target_entropy, budget_tokens), "mixing-weights")

    # The last pass of a source ends at the document that reaches its budget.
    last = F.floor("repetitions")
    partial = (
        light.join(weights.select("origin", "repetitions", F.col("tokens").alias("source_tokens")), "origin")
        .where(F.col("repetitions") > last)
        .withColumn("order", unit_hash(F.lit(seed), last, "row"))
        .withColumn("wanted", (F.col("repetitions") - last) * F.col("source_tokens"))
    )
    reached = preceding_sum(partial, light.count(), ["origin"], "order", F.col("tokens"), "before", ties=["row"])
    ends = reached.where(F.col("before") < F.col("wanted")).groupBy("origin").agg(F.max("order").alias("last_order"))
    plan = materialise(weights.join(ends, "origin", "left").drop("tokens", "exponent"), "mixing-plan")

    order = unit_hash(F.lit(seed), "pass", "row")
    # The documents of a partial pass share the stretch that is left after the full ones.
    place = F.when(F.col("pass") < last, F.col("order")).otherwise(
        F.col("order") / F.col("last_order") * (F.col("repetitions") - last) * (1 - 1e-9)
    )
    return (
        docs.select(F.struct("*").alias("document"), origin.alias("origin"), row_hash.alias("row"))
        .join(plan, "origin")
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .withColumn("order", order)
        .where((F.col("pass") < last) | (F.col("order") <= F.col("last_order")))
        .select(
            "document",
            F.col("weight").alias("source_weight"),
            "repetitions",
            "pass",
            ((F.col("pass") + place) / F.col("repetitions")).alias("position"),
        )
    )


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole document table, flattened as far as two passes over its
    smallest source allow: one row for each use of a document."""
    mixed = mixed_documents(read_source(spark, source_dir, "documents"))
    return mixed.select("document.doc_id", "document.source", "source_weight", "repetitions", "pass", "position")
