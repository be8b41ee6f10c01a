"""Languages of a document as a mixture, found by expectation-maximisation over n-gram likelihoods.

For every language, smoothed probabilities of hashed letter trigrams are counted
over all training documents.  A text is cut into short runs, each run gets its
log-likelihood under every language, and expectation-maximisation estimates which
proportions of the languages explain the runs best.  Languages are then dropped
one at a time, rarest first, while the likelihood, less a penalty for each
language kept, does not fall.  The language with the largest proportion is the
prediction and that proportion its score.

Defined results: a text that is null or has no letter is ``und`` with score 0;
of languages with equal proportions the first in alphabetical order wins; with no
training document every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField

from arrearskit.llm.arrow_map import append_columns, cut_segments, segment_blocks, text_bytes

SLOTS = 1 << 16
RUN = 48            # bytes whose language is taken to be one
BLOCK = 1 << 20     # bytes scored at once
STEPS = 8
SMOOTHING = 0.5
UNKNOWN = "und"

# Bytes as the models see them: A-Z in lower case, other ASCII that is no letter as a space.
_SEEN = np.arange(256, dtype=np.uint8)
_SEEN[:128] = 32
_SEEN[97:123] = np.arange(97, 123)
_SEEN[65:91] = np.arange(97, 123)


@dataclass
class LanguageModels:
    names: list[str]
    log_p: np.ndarray  # (SLOTS, languages)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Slot of the three bytes from each position on; the last two positions are filled up with spaces."""
    seen = np.concatenate([_SEEN[data], np.full(2, 32, np.uint8)]).astype(np.uint32)
    mixed = (seen[:-2] << 16 | seen[1:-1] << 8 | seen[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(16)


def fit_languages(docs: DataFrame) -> LanguageModels:
    """Count trigrams per value of ``lang`` over all rows of ``docs``; rows without text or language are left out.

    Each task counts its own rows first, so at most ``SLOTS`` rows per language
    leave a task, and the same number reaches the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            data, bounds = text_bytes(batch.column("text"))
            names = sorted(set(langs))
            code = {name: i for i, name in enumerate(names)}
            codes = np.array([code[x] for x in langs], np.int64)
            starts, ends, rows = cut_segments(bounds, BLOCK)
            for a, b in segment_blocks(starts, ends, BLOCK):
                slots = _trigrams(data[starts[a]:ends[b - 1]]).astype(np.int64)
                slots += np.repeat(codes[rows[a:b]], ends[a:b] - starts[a:b]) * SLOTS
                found = np.bincount(slots, minlength=len(names) * SLOTS).reshape(-1, SLOTS)
                for name, row in zip(names, found, strict=True):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            slot = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(slot), pa.string()), pa.array(slot.astype(np.int32)),
                                              pa.array(row[slot])], names=["lang", "slot", "n"])

    counted = (docs.where("text is not null and lang is not null").select("lang", "text")
               .mapInArrow(count, "lang string, slot int, n long")
               .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counted["lang"].unique())
    table = np.full((SLOTS, len(names)), SMOOTHING)
    table[counted["slot"], np.searchsorted(names, counted["lang"])] += counted["n"]
    return LanguageModels([str(x) for x in names], np.log(table / table.sum(axis=0)).astype(np.float32))


def _run_likelihoods(models: LanguageModels, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of every run under every language, and the row of each run."""
    starts, ends, rows = cut_segments(bounds, RUN)
    likelihood = np.zeros((len(rows), len(models.names)), np.float32)
    for a, b in segment_blocks(starts, ends, BLOCK):
        slots = _trigrams(data[starts[a]:ends[b - 1]])
        for last in (1, 2):  # trigrams that reach into the next text count as nothing known
            at = np.unique(bounds[1:]) - last - starts[a]
            slots[at[(at >= 0) & (at < len(slots))]] = 0
        likelihood[a:b] = np.add.reduceat(models.log_p[slots], starts[a:b] - starts[a], axis=0)
    return likelihood, rows


def _mixture(scaled: np.ndarray, first: np.ndarray, sizes: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions after some steps of expectation-maximisation, and each text's log-likelihood (up to a constant)."""
    for _ in range(STEPS):
        part = scaled * np.repeat(share, sizes, axis=0)
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first, axis=0) / sizes[:, None]
    each = np.log((scaled * np.repeat(share, sizes, axis=0)).sum(axis=1))
    return share, np.add.reduceat(each, first)


def proportions(models: LanguageModels, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Language proportions of each text; languages outside the selected set have zero."""
    langs = len(models.names)
    result = np.zeros((len(bounds) - 1, langs))
    likelihood, rows = _run_likelihoods(models, data, bounds)
    if not len(rows) or not langs:
        return result
    scaled = np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).astype(np.float64) + 1e-12
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    sizes = np.diff(np.r_[first, len(rows)])
    share, fit = _mixture(scaled, first, sizes, np.full((len(first), langs), 1 / langs))
    penalty = np.log(sizes + 1) + 1
    open_ = np.ones(len(first), bool)  # texts that may still lose a language
    for _ in range(langs - 1):
        texts = np.flatnonzero(open_)
        if not len(texts):
            break
        fewer = share[texts].copy()
        rarest = np.where(fewer > 0, fewer, np.inf).argmin(axis=1)
        fewer[np.arange(len(texts)), rarest] = 0
        fewer = (fewer + 1e-9) * (share[texts] > 0)
        fewer[np.arange(len(texts)), rarest] = 0
        fewer /= fewer.sum(axis=1, keepdims=True)
        runs = np.repeat(open_, sizes)
        its_first = np.cumsum(sizes[texts]) - sizes[texts]
        fewer, its_fit = _mixture(scaled[runs], its_first, sizes[texts], fewer)
        better = its_fit + penalty[texts] >= fit[texts]
        share[texts[better]] = fewer[better]
        fit[texts[better]] = its_fit[better]
        open_[texts[~better]] = False
        open_ &= (share > 0).sum(axis=1) > 1
    result[rows[first]] = share
    return result


def _lettered(text: pa.Array, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each text has a letter; only texts without an ASCII letter are looked at one by one."""
    plain = np.concatenate([[0], np.cumsum((_SEEN[data] != 32) & (data < 128))])
    found = plain[bounds[1:]] > plain[bounds[:-1]]
    for i in np.flatnonzero(~found & (np.diff(bounds) > 0)):
        found[i] = any(map(str.isalpha, text[int(i)].as_py() or ""))
    return found


def detect_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``score`` and ``languages``, the selected set, largest share first."""
    def detect(text: pa.Array) -> list:
        data, bounds = text_bytes(text)
        share = proportions(models, data, bounds)
        known = _lettered(text, data, bounds) & (share.sum(axis=1) > 0)
        order = np.argsort(-share, axis=1, kind="stable")
        names = [[models.names[j] for j in row if s[j] > 0] if k else [] for row, s, k in zip(order, share, known, strict=True)]
        score = np.where(known, share.max(axis=1, initial=0), 0.0)
        return [[n[0] if n else UNKNOWN for n in names], np.clip(score, 0, 1), names]

    return append_columns(docs, ["text"], [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                                           StructField("languages", ArrayType(StringType()))], detect)
