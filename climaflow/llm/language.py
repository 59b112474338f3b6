"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKET_BITS = 16
SIZES = (1, 2, 3)
CHUNK_CHARS = 1 << 18  # characters hashed at a time


@dataclass(frozen=True)
class LanguageModel:
    """``languages``, the log of their shares, and one row of n-gram log-probabilities for each."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray


def _chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Lower-cased texts in lists of about CHUNK_CHARS characters; a longer text is a list of its own."""
    held, chars = [], 0
    for text in texts:
        text = (text or "").lower()
        if held and chars + len(text) > CHUNK_CHARS:
            yield held
            held, chars = [], 0
        held.append(text)
        chars += len(text)
    if held:
        yield held


def hashed_ngrams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram size the bucket of the n-gram at every position, and where each text begins.

    Every text is framed by spaces, so that word ends count and no n-gram
    holds characters of two texts.
    """
    gap = " " * max(SIZES)
    codes = np.frombuffer((gap.join(["", *texts]) + gap).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.array([len(t) + len(gap) for t in texts])
    starts = np.cumsum(lengths) - lengths + len(gap) - 1  # the space before the text
    n = len(codes) - max(SIZES) + 1
    mixed, found = np.zeros(n, np.uint32), []
    for k in range(max(SIZES)):
        mixed = (mixed ^ codes[k:k + n]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if k + 1 in SIZES:
            found.append((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS))
    return found, starts


def train(examples: DataFrame) -> LanguageModel:
    """Fits the model on ``text`` and ``lang`` of all examples; rows without either are ignored.

    All languages count as equally frequent, since the corpus to be judged
    need not be mixed like the examples.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                total = sums.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                for chunk in _chunks(list(texts)):
                    for buckets in hashed_ngrams(chunk)[0]:
                        total += np.bincount(buckets, minlength=len(total))
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])],
                names=["lang", "bucket", "n"])

    known = examples.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counted = known.mapInArrow(count, "lang string, bucket int, n long")
    sums: pd.DataFrame = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(sums["lang"].unique()))
    table = np.ones((len(languages), 1 << BUCKET_BITS))
    table[np.searchsorted(languages, sums["lang"]) if languages else [], sums["bucket"]] += sums["n"]
    log_prob = np.log(table) - np.log(table.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.full(len(languages), -np.log(max(1, len(languages)))), log_prob.astype(np.float32))


def score(texts: Iterable[str | None], model: LanguageModel) -> np.ndarray:
    """Probability of each language (columns) for each text (rows)."""
    logs = []
    for chunk in _chunks(texts):
        found, starts = hashed_ngrams(chunk)
        logs.append(np.stack([sum(np.add.reduceat(row[b], starts, dtype=np.float64) for b in found)
                              for row in model.log_prob], axis=1) + model.log_prior)
    raw = np.concatenate(logs)
    odds = np.exp(raw - raw.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``, from the whole text alone.

    NULL texts, texts without any letter, and all texts if the model knows no
    language get ``und`` with score 0.  Equally likely languages go to the
    first by name.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_prior, model.log_prob))

    def predict(texts: pa.Array) -> pa.Array:
        model = LanguageModel(*sent.value)
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        which = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
        if len(which) and model.languages:
            odds = score((texts[row].as_py() for row in which.tolist()), model)
            best = odds.argmax(axis=1)
            scores[which] = odds[np.arange(len(which)), best]
            for row, lang in zip(which, best):
                langs[row] = model.languages[lang]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    # Only the text goes to Python; all other columns stay in the JVM.
    judge = F.arrow_udf(predict, "lang_pred string, score double")
    text = F.col(text_column)
    judged = judge(F.when(has_letter(text), text))
    kept = [F.col(c) for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, judged["lang_pred"].alias("lang_pred"), judged["score"].alias("score"))
