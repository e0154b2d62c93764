"""Token counts: an exact histogram of encoded lengths that answers every context limit.

Documents are encoded whole and counted by their number of tokens, first in each
task, then over all. Sums over the histogram from its long end tell, for any
limit, how many documents and tokens fit and what is lost by cutting.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The pattern can't take runs of white space of about a million characters; from this length on they are encoded apart.
LONG_SPACE = 1 << 16


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a file of base64 tokens and ranks."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """The number of tokens of a text.

    The pattern takes white space up to the end of a text as one piece, and
    before a word all of it but the last character. So do the pieces here.
    """
    if len(text) < LONG_SPACE:
        return len(encoding.encode_ordinary(text))
    count = at = 0
    for run in re.finditer(rf"(?:(?![\x1c-\x1f])\s){{{LONG_SPACE},}}", text):
        end = run.end() - (run.end() < len(text))
        count += len(encoding.encode_ordinary(text[at : run.start()])) + len(encoding._encode_single_piece(text[run.start() : end]))
        at = end
    return count + len(encoding.encode_ordinary(text[at:]))


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``length`` and ``documents`` long: how many texts of ``docs`` have that many tokens.

    ``vocabulary`` is a rank file, by default the one in the folder that
    TOKENIZER_DIR names. A null text has no tokens, like an empty one. Repeated
    rows count each time.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        ranks = file.read()

    def run(batches):
        encoding = encoder(ranks)
        counts: Counter[int] = Counter()
        for batch in batches:
            counts.update(count_tokens(encoding, text) if (text := t.as_py()) else 0 for t in batch["text"])
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], names=["length", "documents"])

    found = docs.select("text").mapInArrow(run, "length long, documents long")
    return found.groupBy("length").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps: a row for each length that occurs, as ``context_limit``.

    ``documents`` have just that length, ``documents_longer`` more;
    ``share_within`` is the share of documents that fit, so the first row where
    it reaches q is the q-quantile. ``tokens_kept`` and ``tokens_cut`` are the
    tokens of all documents up to the limit and beyond it. The histogram has at
    most as many rows as the longest text has tokens.
    """
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("length") * F.col("documents")
    rest = lambda x: F.coalesce(F.sum(x).over(longer), F.lit(0))
    rows = histogram.select("length", "documents", rest("documents").alias("documents_longer"), rest(tokens).alias("tokens_longer"))
    total = Window.partitionBy()
    cut = F.col("tokens_longer") - F.col("length") * F.col("documents_longer")
    return rows.select(
        F.col("length").alias("context_limit"),
        "documents",
        "documents_longer",
        (1 - F.col("documents_longer") / F.sum("documents").over(total)).alias("share_within"),
        (F.sum(tokens).over(total) - cut).alias("tokens_kept"),
        cut.alias("tokens_cut"),
    )
