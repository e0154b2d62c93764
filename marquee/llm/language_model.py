"""Language-model scoring: the log10 probability of every text under a word bigram model of the corpus.

The model is a deleted interpolation. The probability of a token is a mixture of
its maximum-likelihood estimates from the bigram, from the single token and from
an even share for each known token and one unknown one. The mixture weights
depend on how often the preceding token was seen, in buckets of powers of two.
A tenth of the training documents is held out to learn the weights: their tokens
are counted by bucket and by their estimates from the other nine tenths, and
expectation-maximisation runs on those counts. The final scores use the counts
of all training documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import ASKED, ask, gathered, grow, pack, same_keys, shrink, slots_for, unpack
from marquee.llm.words import find_words, hash_words, join_hashes, put_columns, put_fields
from marquee.session import work_dir

TRAIN, WEIGHTS, OTHER = 0, 1, 2
_BEGIN, _END = np.uint64(0xB5AD4ECEDA1CE2A9), np.uint64(0xE220A8397B1DCDAF)
_KIND = np.uint64(1)
_ANSWER = "slot int, block long, part int, n int, seen binary, rest binary, " + ", ".join(
    f"{c} long" for c in ("types", "tokens", "rest_types", "rest_tokens")
)
_CELLS = "bucket int, pair int, single int, n long"
#: Estimates that share a cell of the held-out counts differ by less than a tenth.
STEP = np.log(1.1)


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``train_tokens`` long, ``base_score`` and ``score`` double.

    ``train`` marks the rows to learn from; a null mark counts as no. Tokens are
    the words of a text with A-Z folded, and one end token; a null or empty text
    has the end alone. ``n_known`` counts tokens seen in training.
    ``base_score`` is the plain add-half estimate from single tokens,
    ``score`` the model's; both are log10 probabilities of the whole text. With
    nothing to learn from, every token has probability one. Repeated rows count
    each time.
    """
    spark = docs.sparkSession
    fold = F.when(~F.coalesce(train, F.lit(False)), OTHER)
    fold = fold.when(F.pmod(F.xxhash64("text"), F.lit(10)) == 0, WEIGHTS).otherwise(TRAIN)
    root = work_dir(spark, "language_model")
    blocks = pack(docs.withColumn("_fold", fold), f"{root}/blocks", part="_fold")
    slots = slots_for(spark, blocks.count())

    def count(batches):
        for batch in batches:
            for block, part, rows in zip(*(batch[c].to_pylist() for c in ("block", "part")), batch["rows"], strict=True):
                single, pair, _ = _tokens(unpack(rows))
                keys, counts = np.unique(np.concatenate([single, pair]), return_counts=True)
                yield from ask(block, part, keys, counts, slots).to_batches()

    blocks.mapInArrow(count, ASKED).groupBy("slot").applyInArrow(_add_up, _ANSWER).write.partitionBy("part").parquet(
        f"{root}/counts"
    )
    counts = spark.read.schema(_ANSWER).parquet(f"{root}/counts")
    sums = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("types", "tokens", "rest_types", "rest_tokens"))).first()
    types, tokens, rest_types, rest_tokens = sums
    held = (
        _with_counts(blocks, counts, WEIGHTS, lambda table, found: _held_out(table, found, rest_types, rest_tokens), _CELLS)
        .groupBy("bucket", "pair", "single")
        .agg(F.sum("n"))
        .toPandas()  # a row for each cell, whose number does not grow with the corpus
    )
    weights = learn_weights(*(held[c].to_numpy() for c in held.columns), 1 / (rest_types + 1))
    schema = put_fields(
        docs.schema, "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return _with_counts(blocks, counts, None, lambda table, found: _score(table, found, types, tokens, weights), schema)


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of single tokens and of pairs with the token before, and where each document's tokens begin."""
    words = find_words(table["text"], lower=True)
    n = np.diff(words.first)
    first = words.first + np.arange(len(n) + 1)
    single = np.full(first[-1], _END)
    single[np.arange(len(words.start)) + np.repeat(np.arange(len(n)), n)] = hash_words(words)
    before = np.roll(single, 1)
    before[first[:-1]] = _BEGIN
    return single & ~_KIND, join_hashes(before, single) | _KIND, first


def _add_up(table: pa.Table) -> pa.Table:
    """Answer each block with the training counts of its keys; one more row has the slot's totals."""
    keys, counts, at = gathered(table)
    distinct, place = same_keys(keys)
    part = np.repeat(table["part"].to_numpy(), np.diff(at))
    total = np.bincount(place, counts * (part != OTHER), minlength=len(distinct)).astype(np.uint64)
    rest = np.bincount(place, counts * (part == TRAIN), minlength=len(distinct)).astype(np.uint64)
    single = (distinct & _KIND) == 0
    sums = [int(x) for c in (total, rest) for x in ((c[single] > 0).sum(), c[single].sum())]
    pieces = list(zip(at[:-1], at[1:], table["part"].to_pylist(), strict=True))
    slot = table["slot"][0].as_py()
    answers = pa.table(
        {
            "slot": table["slot"], "block": table["block"], "part": table["part"], "n": table["n"],
            "seen": pa.array([shrink(total[place[a:b]]) for a, b, _ in pieces], pa.binary()),
            "rest": pa.array([shrink(rest[place[a:b]]) if p == WEIGHTS else None for a, b, p in pieces], pa.binary()),
            **{c: pa.nulls(len(table), pa.int64()) for c in ("types", "tokens", "rest_types", "rest_tokens")},
        }
    )
    own = pa.Table.from_pylist(
        [{"slot": slot, "part": -1, "types": sums[0], "tokens": sums[1], "rest_types": sums[2], "rest_tokens": sums[3]}],
        schema=answers.schema,
    )
    return pa.concat_tables([answers, own])


def _with_counts(blocks: DataFrame, counts: DataFrame, part: int | None, use, schema) -> DataFrame:
    """Apply ``use`` to each block's documents and the answers to its keys."""
    wanted = F.col("part") == part if part is not None else F.col("part") >= 0
    counts = counts.where(wanted).select("slot", "block", "n", "seen", "rest")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return use(unpack(left["rows"][0]), right.sort_by("slot"))

    return blocks.where(wanted).groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(run, schema)


def _estimates(table: pa.Table, found: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each token, of its pair and of its context, and where each document's tokens begin."""
    single, pair, first = _tokens(table)
    _, place = same_keys(np.concatenate([single, pair]))
    seen = np.concatenate([grow(s, n, np.uint64) for s, n in zip(found[column], found["n"].to_pylist(), strict=True)])
    seen = seen[place].astype(np.int64)
    single, pair = seen[: len(single)], seen[len(single) :]
    context = np.roll(single, 1)
    context[first[:-1]] = single[first[1:] - 1]  # a text begins as often as one ends
    return single, pair, context, first


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else one more than the whole part of its count's log2."""
    return np.frexp(context.astype(float))[1]


def _held_out(table: pa.Table, found: pa.Table, types: int, tokens: int) -> pa.Table:
    single, pair, context, _ = _estimates(table, found, "rest")
    cells = np.stack([_bucket(context), _cell(pair, context), _cell(single, np.full(len(single), tokens))], axis=1)
    cells, n = np.unique(cells, axis=0, return_counts=True)
    return pa.table({c: pa.array(v, pa.int32()) for c, v in zip(("bucket", "pair", "single"), cells.T, strict=True)} | {"n": pa.array(n, pa.int64())})


def _cell(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The cell of the estimate ``part / whole``; -1 where it is zero."""
    return np.where(part > 0, np.rint(np.log(np.maximum(whole, 1) / np.maximum(part, 1)) / STEP), -1).astype(np.int32)


def learn_weights(bucket: np.ndarray, pair: np.ndarray, single: np.ndarray, n: np.ndarray, even: float) -> np.ndarray:
    """Weights of the pair, single and even estimates for each of 65 buckets, by expectation-maximisation.

    Each estimate counts as having explained a tenth of a token more than it did, so no
    weight falls to zero where all held-out tokens were known. Buckets without
    held-out tokens get the weights of all tokens together, those of unseen
    contexts none for the pair.
    """
    rates = np.stack([np.where(c < 0, 0.0, np.exp(-np.maximum(c, 0) * STEP)) for c in (pair, single)] + [np.full(len(n), even)], axis=1)

    def fit(rows: np.ndarray) -> np.ndarray:
        weights = np.full(3, 1 / 3)
        for _ in range(200):
            share = rates[rows] * weights
            share *= (n[rows] / share.sum(axis=1))[:, None]
            new = (share.sum(axis=0) + 0.1) / (n[rows].sum() + 0.3)
            done = np.abs(new - weights).max() < 1e-7
            weights = new
            if done:
                break
        return weights

    out = np.tile(fit(np.arange(len(n))) if len(n) else np.full(3, 1 / 3), (65, 1))
    for b in np.unique(bucket):
        out[b] = fit(np.flatnonzero(bucket == b))
    out[0, 0] = 0
    out[0] /= out[0].sum()
    return out


def _score(table: pa.Table, found: pa.Table, types: int, tokens: int, weights: np.ndarray) -> pa.Table:
    single, pair, context, first = _estimates(table, found, "seen")
    w = weights[_bucket(context)]
    even = 1 / (types + 1)
    chance = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * single / max(tokens, 1) + w[:, 2] * even
    chance = chance if tokens else np.ones(len(single))
    base = np.log10((single + 0.5) / (tokens + 0.5 * (types + 1)))
    add = lambda x: np.add.reduceat(x, first[:-1])  # each document has its end token at least
    return put_columns(
        table,
        {
            "n_tokens": pa.array(np.diff(first), pa.int64()),
            "n_known": pa.array(add((single > 0).astype(np.int64)), pa.int64()),
            "train_tokens": pa.array(np.full(len(table), tokens), pa.int64()),
            "base_score": pa.array(add(base)),
            "score": pa.array(add(np.log10(chance))),
        },
    )
