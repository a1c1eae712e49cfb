"""Temperature mixing of sources, in DataFrame expressions only.

Source weights are token shares raised to an exponent between 0 (all sources alike) and 1 (as they
are). The exponent is found by bisection so that the mix reaches a target entropy, or as even as it can be while
no source is repeated more than a limit. The weights are then realised under a token budget: each pass over a
source is a fresh permutation of its documents, dealt in blocks, and the last pass ends where
the source's budget does. A first pass keeps the document that crosses the budget, so that no source vanishes for a
long document; a repeated pass ends before it, which keeps the repetition limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibcart.llm.columns import free_name
from bibcart.session import stored

#: Documents in one block of a permutation.
BLOCK_DOCUMENTS = 5000
#: The bracket is halved so often, HALVINGS at a time in one job.
ROUNDS, HALVINGS = 6, 5


def word_count(text: str) -> Column:
    """Number of words in a column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _measures(sources: DataFrame, exponents: list[float]) -> DataFrame:
    """Entropy and largest repetition of the mix at each exponent."""
    terms = (sources.where("tokens > 0").select("share", F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
             .withColumn("mass", F.pow("share", "exponent")))
    return (terms.groupBy("exponent").agg(F.sum("mass").alias("all"), F.sum(F.col("mass") * F.log("mass")).alias("inner"), F.max(F.col("mass") / F.col("share")).alias("most"))
            .select("exponent", (F.log("all") - F.col("inner") / F.col("all")).alias("entropy"), (F.col("most") / F.col("all")).alias("repeats")))


def find_exponent(sources: DataFrame, max_repeats: float | None, target_entropy: float | None, budget_share: float) -> float:
    """The exponent between 0 and 1 that meets the target entropy (in nats), or the least one within the repetition limit."""
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        grid = [low + (high - low) * k / 2 ** HALVINGS for k in range(2 ** HALVINGS + 1)]
        found = {row["exponent"]: row for row in _measures(sources, grid).collect()}
        if not found:
            return 1.0
        fits = [x for x in grid if (found[x]["entropy"] <= target_entropy if target_entropy is not None else found[x]["repeats"] * budget_share <= max_repeats)]
        if not fits:
            return 1.0
        high = fits[0]
        low = max([low, *(x for x in grid if x < high)])
        if high == grid[0]:
            break
    return high


def _permuted(columns: list[str], seed: int):
    """Block and place of a document in one pass of its source."""
    place = F.xxhash64(*columns, F.col("pass"), F.lit(seed))
    return F.pmod(F.shiftright(place, 20), F.col("blocks")), place


def mix_sources(docs: DataFrame, max_repeats: float | None = 1.25, target_entropy: float | None = None,
                budget_share: float = 1.0, seed: int = 1) -> DataFrame:
    """Draw documents so that sources get their mixed weights.

    Takes ``doc_id, text, source`` and any other columns. The budget is ``budget_share`` times all tokens.
    Returns the input's columns with ``pass`` (0, 1, ...), ``block`` and ``place``; reading by these gives the permutations. A document
    of a source with a larger weight comes several times; a source above its weight loses the end of its
    permutation. Null is a source of its own; sources without tokens are taken once. If the input has a column ``pass``, ``block`` or
    ``place``, the new one gets an underscore behind its name. An empty table gives no rows.
    """
    columns = docs.columns
    identity = ["doc_id"]
    slim = stored(docs.select("doc_id", "source", word_count("text").alias("_tokens")), "document-tokens")
    sources = slim.groupBy("source").agg(F.sum("_tokens").alias("tokens"), F.count(F.lit(1)).alias("documents"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    sources = stored(sources.withColumn("share", F.col("tokens") / F.lit(float(max(total, 1)))), "source-shares")
    exponent = find_exponent(sources, max_repeats, target_entropy, budget_share)
    mass = sources.where("tokens > 0").agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    budget = F.when(F.col("tokens") > 0, F.pow("share", F.lit(exponent)) / F.lit(mass) * F.lit(total * budget_share)).otherwise(0)
    plan = (sources.withColumn("budget", budget)
            .withColumn("passes", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int"))
            .withColumn("left", F.greatest(F.col("budget") - F.col("passes") * F.col("tokens"), F.lit(0)))
            .withColumn("blocks", 1 + F.floor(F.col("documents") / BLOCK_DOCUMENTS))
            .select(F.col("source").alias("_source"), "passes", "left", "blocks"))

    # Where the last pass ends: whole blocks first, then single documents of one block.
    block, place = _permuted(identity, seed)
    last = (slim.join(plan.where("left >= 1"), F.col("source").eqNullSafe(F.col("_source"))).withColumn("pass", F.col("passes"))
            .withColumn("block", block).withColumn("place", place))
    so_far = Window.partitionBy("_source").orderBy("block")
    ends = (last.groupBy("_source", "block").agg(F.sum("_tokens").alias("size"), F.first("left").alias("left"))
            .withColumn("before", F.sum("size").over(so_far) - F.col("size"))
            .where("before < left AND before + size >= left").groupBy("_source").agg(F.min("block").alias("block"), F.min_by("before", "block").alias("before")))
    inside = Window.partitionBy("_source", "block").orderBy("place")
    earlier = F.coalesce(F.sum("_tokens").over(inside.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    upto = F.sum("_tokens").over(inside.rangeBetween(Window.unboundedPreceding, 0))
    fits = F.when(F.col("pass") == 0, F.col("before") + earlier < F.col("left")).otherwise(F.col("before") + upto <= F.col("left"))
    cuts = (last.join(ends.withColumnsRenamed({"_source": "_end", "block": "_block"}),
                      F.col("_source").eqNullSafe(F.col("_end")) & (F.col("block") == F.col("_block")))
            .withColumn("fits", fits)
            .groupBy("_source", "block").agg(F.max(F.when(F.col("fits"), F.col("place"))).alias("cut_place"))
            .withColumnsRenamed({"_source": "_cut", "block": "cut_block"}))
    plan = stored(plan.join(cuts, F.col("_source").eqNullSafe(F.col("_cut")), "left").drop("_cut"), "mixing-plan")

    # The input's own columns go by their numbers meanwhile, so that none meets a column of the plan.
    inputs = [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(columns)]
    outputs = [F.col(f"_{i}").alias(c) for i, c in enumerate(columns)]
    return (docs.select(*inputs, "doc_id", "source").join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes"))))
            .withColumn("block", block).withColumn("place", place)
            .where((F.col("pass") < F.col("passes")) | (F.col("block") < F.col("cut_block"))
                   | ((F.col("block") == F.col("cut_block")) & (F.col("place") <= F.col("cut_place"))))
            .select(*outputs, *(F.col(c).alias(free_name(c, columns)) for c in ("pass", "block", "place"))))
