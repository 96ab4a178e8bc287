"""Mix sources to target weights by temperature.

The share of each source in all tokens is raised to an exponent between 0 (equal
weights) and 1 (weights as they are). The exponent is bisected until the mix has
a wanted entropy, or until no source comes more often than a limit allows. The
weights are then realised on the documents: a source is passed over in
permutations, whole ones first, and a last one up to its token budget. All
passes are spread evenly over blocks, so that every block holds the mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.llm.shared import stored

#: Passes of the most repeated source for each pass of the least repeated one.
MOST_PASSES = 2.0

#: Tokens of a block.
BLOCK_TOKENS = 2_000_000

#: Exponents that one turn of the bisection tries together, and its turns.
GRID, TURNS = 16, 6

#: Shares of a permutation whose tokens are summed before the last pass is cut.
CUTS = 4096


def token_count(text: str | Column) -> Column:
    """Words of a text, as a measure of its tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _measures(sources: DataFrame, exponents: list[float]) -> dict[float, tuple[float, float]]:
    """Entropy and ratio of passes of the mix, for each exponent."""
    raised = F.pow("share", "exponent")
    rows = (
        sources.where("tokens > 0").withColumn("exponent", F.explode(F.array(*map(F.lit, exponents)))).groupBy("exponent")
        .agg(F.sum(raised).alias("total"), F.sum(raised * F.log(raised)).alias("logs"), F.max(raised / F.col("share")).alias("most"), F.min(raised / F.col("share")).alias("least"))
        .collect()
    )
    return {r["exponent"]: (math.log(r["total"]) - r["logs"] / r["total"], r["most"] / r["least"]) for r in rows}


def exponent(sources: DataFrame, entropy: float | None = None, most_passes: float = MOST_PASSES) -> float:
    """The smallest exponent from 0 to 1 with at most ``entropy`` (in nats), if given, or else ``most_passes``.

    ``sources`` has the columns tokens and share, one row for each source.
    """
    low, high = 0.0, 1.0
    for _ in range(TURNS):
        tried = [low + (high - low) * k / GRID for k in range(GRID + 1)]
        found = _measures(sources, tried)
        fits = [x for x in tried if x in found and (found[x][0] <= entropy if entropy is not None else found[x][1] <= most_passes)]
        if not found or not fits:
            return 1.0
        high = min(fits)
        low = max((x for x in tried if x < high), default=high)
        if low == high:
            break
    return high


def _drawn(order: Column) -> Column:
    """Place in a permutation, from 0 to 1, of a 64-bit hash."""
    return F.shiftrightunsigned(order, 11) / float(1 << 53)


def mixed(docs: DataFrame, entropy: float | None = None, most_passes: float = MOST_PASSES, budget: int | None = None, block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """Rows (doc, tokens, pass, block, weight): ``doc`` is a row of ``docs`` with all its columns.

    ``docs`` needs the columns doc_id, text and source. ``budget`` is the number of
    tokens of the mix. By default it is the smallest one at which every document
    comes at least once, so that mixing repeats documents but loses none. Rows
    without a source form a source of their own. A source without any words gets
    no weight, and its rows come once. Rows that repeat an id stay together.
    Partitions hold whole blocks, in their order and in that of the permutations.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").cast("string").alias("source"), F.col("doc_id").cast("string").alias("id"), token_count("text").alias("tokens"))
    small = rows.select("source", "id", "tokens")
    sums = stored(small.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")), "sources")
    total = sums.agg(F.sum("tokens")).first()[0] or 0
    sources = sums.withColumn("share", F.col("tokens") / F.lit(float(max(total, 1))))
    power = exponent(sources, entropy, most_passes)
    raised = F.pow("share", F.lit(power))
    norm, widest = sources.where("tokens > 0").agg(F.sum(raised), F.max(F.col("share") / raised)).first()
    size = float(budget) if budget is not None else total * (widest or 1.0) * (norm or 1.0)

    weighted = F.when(F.col("tokens") > 0, raised / F.lit(norm or 1.0)).otherwise(0.0)
    passes = F.when(F.col("tokens") > 0, F.round(F.lit(size) * F.col("weight") / F.greatest("tokens", F.lit(1)), 9)).otherwise(1.0)
    plan = sources.withColumn("weight", weighted).withColumn("passes", passes).withColumn("full", F.floor("passes")).withColumn("rest", F.round((F.col("passes") - F.col("full")) * F.col("tokens")).cast("long"))
    plan = stored(plan.select("source", "weight", "passes", "full", "rest"), "source-plan")

    def order(number: Column) -> Column:
        return F.xxhash64(F.lit(seed), "id", number.cast("long"))

    def same_source(a: str, b: str) -> Column:
        return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))

    # The last, partial pass ends where the running sum of tokens reaches what is left.
    last = small.alias("r").join(plan.alias("p"), same_source("r", "p")).where("rest > 0").select("p.source", "rest", "tokens", _drawn(order(F.col("full"))).alias("at"))
    last = last.withColumn("cut", F.floor(F.col("at") * CUTS))
    by_cut = stored(last.groupBy("source", "rest", "cut").agg(F.sum("tokens").alias("tokens")), "cuts")
    before = by_cut.selectExpr("source", "rest", "cut", "tokens", "sum(tokens) over (partition by source order by cut) - tokens as before")
    edge = before.where("before <= rest and before + tokens > rest").select("source", "cut", "before")
    inside = last.alias("r").join(edge.alias("e"), same_source("r", "e") & (F.col("r.cut") == F.col("e.cut"))).select("r.source", "rest", "before", "at", "tokens")
    ends = (
        inside.selectExpr("source", "rest", "at", "before + sum(tokens) over (partition by source order by at) as reached")
        .groupBy("source").agg(F.min(F.when(F.col("reached") > F.col("rest"), F.col("at"))).alias("end"))
    )
    plan = stored(plan.alias("p").join(ends.alias("e"), same_source("p", "e"), "left").select("p.*", F.coalesce("end", F.when(F.col("rest") > 0, 2.0).otherwise(0.0)).alias("end")), "source-ends")

    blocks = max(1, math.ceil(size / block_tokens))
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.col("full")))
    at = _drawn(order(F.col("pass")))
    taken = (
        rows.alias("r").join(plan.alias("p"), same_source("r", "p")).select("doc", "id", "tokens", "weight", "passes", "full", "end", number.alias("pass"))
        .withColumn("at", at).where("pass < full or at < end")
        .withColumn("block", F.least(F.floor((F.col("pass") + F.col("at")) / F.col("passes") * blocks), F.lit(blocks - 1)).cast("long"))
    )
    return taken.repartition("block").sortWithinPartitions("block", F.xxhash64("block", "id", "pass"), "id").select("doc", "tokens", "pass", "block", "weight")
