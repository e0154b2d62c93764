"""Language identification with string kernels.

The kernel of two texts is the number of character n-grams of one to three
characters that both contain, over the root of the product of how many each
contains. Kernel ridge regression, one language against the rest, is fitted on
a sample of labelled texts; the Nyström method expresses it by the kernels with
a few landmark texts. Scores of a batch are two matrix products: of the texts'
n-gram presence with the landmarks', and of that with the coefficients. The
second factor is the same for all texts, so both are multiplied out once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import put_columns, put_fields

#: N-grams are told apart by this many bits of their hashes.
BITS = 15
ORDERS = 3
#: The most labelled texts of one language that the model is fitted on, and how many landmarks it has.
PER_LANGUAGE, LANDMARKS = 400, 300
_ROWS = 256
_SPREAD = np.array([0, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], dtype=np.uint64)


def predict_languages(docs: DataFrame, train: Column, per_language: int = PER_LANGUAGE) -> DataFrame:
    """``docs`` with ``lang_pred`` string and ``score`` double, from the whole ``text`` alone.

    The model learns from rows that ``train`` marks and whose ``lang`` is
    neither null nor ``und``: about ``per_language`` of each language, drawn at
    random with a fixed seed, or all if there are fewer. Texts that are null or
    have no letters get ``und`` and score 0. If there is nothing to learn from,
    all others get ``und`` and a null score. Ties go to the language that sorts first. The score is the regression's
    value for the language, cut to 0 to 1.
    """
    labelled = docs.where(train & (F.col("lang") != "und") & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row for each language
    languages = sorted(counts)
    weights = None
    if languages:
        share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, per_language / counts[k]))))
        weights = fit(_sample(labelled.where(F.rand(seed=1) < share[F.col("lang")])), languages)

    def run(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            texts = table["text"].to_pylist()
            known = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], dtype=bool)
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for a in range(0, len(texts), _ROWS):
                if weights is not None and known[a : a + _ROWS].any():
                    rows = presence(texts[a : a + _ROWS])
                    values = rows.astype(np.float32) @ weights / np.sqrt(np.maximum(rows.sum(axis=1), 1))[:, None]
                    best[a : a + _ROWS], score[a : a + _ROWS] = values.argmax(axis=1), values.max(axis=1)
            named = [languages[b] if k and languages else "und" for b, k in zip(best.tolist(), known.tolist(), strict=True)]
            score = np.where(known, np.clip(score, 0, 1), 0.0)
            score = pa.array(score, mask=known if weights is None else None)
            yield from put_columns(table, {"lang_pred": pa.array(named, pa.string()), "score": score}).to_batches()

    return docs.mapInArrow(run, put_fields(docs.schema, "lang_pred string, score double"))


def presence(texts: list[str | None]) -> np.ndarray:
    """Which hashed n-grams each text contains: a row of booleans for each text. Case is folded."""
    out = np.zeros((len(texts), 1 << BITS), bool)
    for row, text in zip(out, texts, strict=True):
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        for start in range(0, len(codes), 1 << 18):  # in pieces that overlap, so very long texts need little memory
            piece = codes[start : start + (1 << 18) + ORDERS - 1]
            grams = piece
            for order in range(1, ORDERS + 1):
                row[(grams * _SPREAD[order] >> np.uint64(64 - BITS)).view(np.int64)] = True
                if order < ORDERS:
                    grams = (grams[:-1] << np.uint64(21)) | piece[order:]
    return out


def _sample(rows: DataFrame) -> tuple[np.ndarray, list[str]]:
    """Packed presence of the sample's texts, and their languages."""

    def run(batches):
        for batch in batches:
            for a in range(0, len(batch), _ROWS):
                part = batch.slice(a, _ROWS)
                bits = np.packbits(presence(part["text"].to_pylist()), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([b.tobytes() for b in bits], pa.binary()), part["lang"]], names=["bits", "lang"])

    found = sorted(tuple(r) for r in rows.select("text", "lang").mapInArrow(run, "bits binary, lang string").collect())
    bits = np.frombuffer(b"".join(bytes(b) for b, _ in found), np.uint8).reshape(len(found), -1)
    return bits, [lang for _, lang in found]


def fit(sample: tuple[np.ndarray, list[str]], languages: list[str], ridge: float = 1e-3) -> np.ndarray:
    """Weights of each n-gram for each language, for texts' presence over the root of its sum."""
    bits, names = sample
    pick = np.linspace(0, len(bits) - 1, min(LANDMARKS, len(bits))).astype(int)

    def unit(rows: np.ndarray) -> np.ndarray:
        rows = np.unpackbits(rows, axis=1).astype(np.float32)
        return rows / np.sqrt(np.maximum(rows.sum(axis=1), 1))[:, None]

    marks = unit(bits[pick])
    kernels = np.concatenate([unit(bits[a : a + _ROWS]) @ marks.T for a in range(0, len(bits), _ROWS)]).astype(float)
    targets = np.array([[name == lang for lang in languages] for name in names], dtype=float)
    among = kernels[pick]
    system = kernels.T @ kernels + ridge * len(bits) * (among + 1e-6 * np.eye(len(pick)))
    return (marks.T.astype(float) @ np.linalg.lstsq(system, kernels.T @ targets, rcond=None)[0]).astype(np.float32)
