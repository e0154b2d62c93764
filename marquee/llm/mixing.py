"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are) and normalised. The exponent is found by
bisection: the largest one whose weights reach a target entropy, or the smallest
one that repeats no source more often than allowed. The weights then become
token budgets. A budget is whole epochs of a source and a part of one more. A
document belongs to one block for good. An epoch is a permutation of the
source's blocks and of the documents in them; the
part takes whole blocks in that order, then documents of one last block until
its tokens are reached.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_dir

#: Blocks are numbered by so many bits, at first by those of a hash of the document.
BLOCK_BITS = 16
_WORD = r"[^\x20\x09-\x0D]+"


def temperature_weights(tokens: dict, entropy: float | None = None, repeats: float | None = None) -> dict:
    """The weight of each source, from its tokens; sources without tokens get 0.

    ``entropy`` is the least entropy of the weights, as a share of that of equal
    weights. ``repeats`` is how often a source may be repeated at most while the
    largest one is used once. If both are given, the limit on repeats wins.
    """
    sizes = {k: v for k, v in tokens.items() if v}
    if not sizes:
        return dict.fromkeys(tokens, 0.0)
    logs = {k: math.log(v / max(sizes.values())) for k, v in sizes.items()}

    def weights(power: float) -> dict:
        raw = {k: math.exp(power * x) for k, x in logs.items()}
        return {k: x / sum(raw.values()) for k, x in raw.items()}

    def spread(power: float) -> float:
        return -sum(w * math.log(w) for w in weights(power).values()) if len(sizes) > 1 else 0.0

    power = 1.0
    if entropy is not None:
        power = _bisect(lambda x: spread(x) < entropy * math.log(len(sizes)))
    if repeats is not None:
        least = _bisect(lambda x: math.exp((x - 1) * min(logs.values())) <= repeats)
        power = least if entropy is None else max(power, least)
    return dict.fromkeys(tokens, 0.0) | weights(power)


def _bisect(beyond: Callable[[float], bool]) -> float:
    """Where ``beyond`` becomes true between 0 and 1."""
    if beyond(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if beyond(middle) else (middle, high)
    return high


def mix_sources(docs: DataFrame, entropy: float | None = None, repeats: float | None = 2.0, budget: float | None = None) -> DataFrame:
    """The mixture: a row of ``docs`` for each time it is used, with ``n_tokens`` long, ``epoch``, ``block`` int and ``place`` long.

    Tokens are words. ``budget`` is the mixture's number of tokens; without it,
    the mixture is the smallest that uses every document at least once. Read in
    the order of ``epoch``, ``block`` and ``place``, the sources come well mixed.
    Documents without words have no tokens and are used as often as their source
    is as a whole. A null source is a source of its own. Repeated rows count each
    time and are taken together.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "mixing")
    order = F.xxhash64("doc_id", "text")
    tokens = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    docs.select("source", order.alias("place"), tokens.alias("n")).write.parquet(path)
    sized = spark.read.schema("source string, place long, n long").parquet(path)
    totals = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("n").alias("n")).collect()}  # a row for each source
    weights = temperature_weights(totals, entropy, repeats)
    if budget is None:
        budget = max((totals[k] / w for k, w in weights.items() if w), default=0.0)
    uses = {k: weights[k] * budget / n if n else 1.0 for k, n in totals.items()}
    # Rounding must not turn a whole epoch into nearly one.
    epochs = {k: math.floor(x + 1e-9) for k, x in uses.items()}
    part = {k: max(0.0, uses[k] - epochs[k]) * totals[k] for k in uses}
    whole, last = _by_source(epochs, "int"), _by_source(_last_places(sized, epochs, part), "long")
    used = whole + F.when(_place(F.col("_order"), whole) < last, 1).otherwise(0)
    kept = [c for c in docs.columns if c.lower() not in ("n_tokens", "epoch", "block", "place")]
    rows = docs.select(*kept, tokens.alias("n_tokens"), order.alias("_order"))
    rows = rows.withColumn("epoch", F.explode(F.when(used > 0, F.sequence(F.lit(0), used - 1)))).withColumn("place", _place(F.col("_order"), F.col("epoch")))
    return rows.select(*kept, "n_tokens", "epoch", _block("place").alias("block"), "place")


def _place(order: Column, epoch: Column) -> Column:
    """A document's place in an epoch: its block's first, then its own among the block's documents."""
    most = (1 << BLOCK_BITS) - 1
    # An odd factor and a shift permute the blocks' numbers.
    block = F.shiftrightunsigned(order, 64 - BLOCK_BITS) * F.xxhash64(epoch).bitwiseAND(most).bitwiseOR(1) + F.xxhash64(epoch, F.lit(1)).bitwiseAND(most)
    block = block.bitwiseAND(most) - (1 << (BLOCK_BITS - 1))
    return F.shiftleft(block, 64 - BLOCK_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(order, epoch), BLOCK_BITS))


def _block(place: str) -> Column:
    return (F.shiftright(place, 64 - BLOCK_BITS) + (1 << (BLOCK_BITS - 1))).cast("int")


def _by_source(values: dict, kind: str):
    """A column with the value of each row's source."""
    pairs = [F.lit(x) for k, v in values.items() if k is not None for x in (k, v)]
    known = F.create_map(*pairs)[F.col("source")] if pairs else F.lit(None)
    return F.when(F.col("source").isNull(), F.lit(values.get(None))).otherwise(known).cast(kind)


def _last_places(sized: DataFrame, epochs: dict, part: dict) -> dict:
    """For each source, the place before which the documents of its last epoch hold the tokens asked for.

    Only the sums of blocks and the documents of one block of each source are put in order.
    """
    rows = sized.select("source", "n", _by_source(part, "double").alias("part"), _place(F.col("place"), _by_source(epochs, "int")).alias("place"))
    rows = rows.where("part > 0").withColumn("block", _block("place"))
    blocks = rows.groupBy("source", "part", "block").agg(F.sum("n").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = blocks.withColumn("before", before).where("before < part").groupBy("source").agg(F.max(F.struct("block", "before")).alias("cut"))
    cuts = {r["source"]: tuple(r["cut"]) for r in cut.collect()}
    inside = rows.where(F.col("block") == _by_source({k: b for k, (b, _) in cuts.items()}, "int"))
    smaller = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    taken = _by_source({k: n for k, (_, n) in cuts.items()}, "long") + F.coalesce(F.sum("n").over(smaller), F.lit(0))
    ends = inside.withColumn("taken", taken).where("taken >= part").groupBy("source").agg(F.min("place").alias("end")).collect()
    most, least = (1 << 63) - 1, -(1 << 63)
    # If a block ends before its tokens are reached by rounding alone, all of it is taken.
    first_free = {k: ((b + 1 - (1 << (BLOCK_BITS - 1))) << (64 - BLOCK_BITS)) for k, (b, _) in cuts.items()}
    return dict.fromkeys(part, least) | {k: min(x, most) for k, x in first_free.items()} | {r["source"]: r["end"] for r in ends}
