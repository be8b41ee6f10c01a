"""Quality classifier: a byte-level convolutional network in numpy over whole documents.

A document is cut into overlapping chunks that cover all of it.  Learned filters
three bytes wide run over every position; a filter's response in a chunk is the
mean of its rectified activations.  One further unit looks for repetition: the
share of a chunk's twelve-byte windows that the chunk already had.  The largest
response over all chunks of a document is its feature (max pooling), and one
logistic unit combines the features into the probability of good quality.

The network is fitted on a bounded sample of labelled documents and applied to
every document inside Arrow batches, where each task holds a few megabytes.

Defined results: a null text counts as empty; an empty text has all features at
zero and gets the score that the fitted bias gives; equal texts get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from arrearskit.llm.arrow_map import append_columns, cut_segments, segment_blocks, text_bytes

SEGMENT = 128        # a chunk is two neighbouring segments, so chunks overlap by half
REPEAT_CHUNK = 1024  # bytes in which repeated windows are counted
TAPS = 3
FILTERS = 8
BLOCK = 1 << 20      # bytes convolved at once

KEEP_WEIGHT = 3

# Bounds of the training sample.
SAMPLE_PER_LABEL = 1000
SAMPLE_MAX_CHARS = 50_000


@dataclass
class ConvNet:
    taps: np.ndarray     # (TAPS, 256, FILTERS)
    bias: np.ndarray     # (FILTERS,)
    weights: np.ndarray  # (FILTERS + 1,): one for each filter, one for repetition
    offset: float


def _activations(net: ConvNet, data: np.ndarray, start: int, end: int, text_ends: np.ndarray) -> np.ndarray:
    """Rectified filter responses at positions start..end; windows that leave their text give zero."""
    part = data[start:min(end + TAPS - 1, len(data))]
    if len(part) < end - start + TAPS - 1:
        part = np.concatenate([part, np.zeros(end - start + TAPS - 1 - len(part), np.uint8)])
    out = net.taps[0][part[:end - start]]
    for k in range(1, TAPS):
        out += net.taps[k][part[k:end - start + k]]
    out += net.bias
    np.maximum(out, 0, out=out)
    near = text_ends[np.searchsorted(text_ends, start):np.searchsorted(text_ends, end + TAPS)]
    for k in range(1, TAPS):
        at = near - k - start
        out[at[(at >= 0) & (at < end - start)]] = 0
    return out


def _repetition(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text the largest share, over its chunks, of windows seen before in the same chunk."""
    starts, ends, rows = cut_segments(bounds, REPEAT_CHUNK)
    share = np.zeros(len(bounds) - 1, np.float32)
    for a, b in segment_blocks(starts, ends, BLOCK):
        low, high = starts[a], ends[b - 1]
        if high - low < 12:
            continue
        raw = np.ascontiguousarray(data[low:high])
        wide = np.ndarray((len(raw) - 11,), "<u8", raw, strides=(1,))
        tail = np.ndarray((len(raw) - 11,), "<u4", raw, offset=8, strides=(1,))
        hashed = (wide * np.uint64(0x9E3779B97F4A7C15)) ^ (tail * np.uint64(0xC2B2AE3D27D4EB4F))
        hashed = (hashed * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(24)
        owner = np.repeat(np.arange(b - a), ends[a:b] - starts[a:b])
        whole = owner[:-11] == owner[11:]
        keys = np.sort((owner[:-11][whole].astype(np.uint64) << np.uint64(40)) | hashed[whole])
        fresh = np.ones(len(keys), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        of = (keys >> np.uint64(40)).astype(np.int64)
        total = np.bincount(of, minlength=b - a)
        seen = total - np.bincount(of[fresh], minlength=b - a)
        np.maximum.at(share, rows[a:b], (seen / np.maximum(total, 64)).astype(np.float32))
    return share


def _chunks(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of each segment, and whether the next segment continues the same text."""
    starts, ends, rows = cut_segments(bounds, SEGMENT)
    goes_on = np.zeros(len(rows), bool)
    goes_on[:-1] = rows[1:] == rows[:-1]
    return starts, ends, rows, goes_on


def features(net: ConvNet, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Max-pooled filter responses of each text, and the segment that starts the chunk of each maximum."""
    starts, ends, rows, goes_on = _chunks(bounds)
    sums = np.zeros((len(rows), FILTERS), np.float32)
    text_ends = np.unique(bounds[1:])
    for a, b in segment_blocks(starts, ends, BLOCK):
        active = _activations(net, data, starts[a], ends[b - 1], text_ends)
        sums[a:b] = np.add.reduceat(active, starts[a:b] - starts[a], axis=0)
    size = (ends - starts).astype(np.float32)
    following = np.flatnonzero(goes_on)
    mean = sums.copy()
    length = size.copy()
    mean[following] += sums[following + 1]
    length[following] += size[following + 1]
    mean /= np.maximum(length, SEGMENT)[:, None]
    pooled = np.zeros((len(bounds) - 1, FILTERS), np.float32)
    best = np.full((len(bounds) - 1, FILTERS), -1)
    if len(rows):
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        top = np.maximum.reduceat(mean, first, axis=0)
        pooled[rows[first]] = top
        nth = np.where(mean == np.repeat(top, np.diff(np.r_[first, len(rows)]), axis=0),
                       np.arange(len(rows))[:, None], len(rows))
        best[rows[first]] = np.minimum.reduceat(nth, first, axis=0)
    return pooled, best


def predict(net: ConvNet, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probability of good quality for each text."""
    pooled, _ = features(net, data, bounds)
    logit = pooled @ net.weights[:-1] + _repetition(data, bounds) * net.weights[-1] + net.offset
    return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))


def train(texts: list[str | None], labels: list[int], epochs: int = 16, seed: int = 7) -> ConvNet:
    """Fit the filters and the output unit together by Adam on the log loss.

    Good documents weigh ``KEEP_WEIGHT`` times as much as bad ones in total,
    because losing a good document costs more than keeping a bad one.
    """
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.3, (TAPS, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
              np.append(np.where(np.arange(FILTERS) % 2, 1.0, -1.0), -1.0).astype(np.float32), np.zeros(1, np.float32)]
    target = np.asarray(labels, np.float32)
    share = np.clip(target.mean() if len(target) else 0.5, 1e-3, 1 - 1e-3)
    weight = np.where(target > 0, KEEP_WEIGHT / share, 1 / (1 - share)).astype(np.float32) / (1 + KEEP_WEIGHT)
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    column = pa.array(texts, pa.large_string())
    repeated = _repetition(*text_bytes(column))
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 64):
            rows = order[at:at + 64]
            data, bounds = text_bytes(column.take(pa.array(rows)))
            net = ConvNet(params[0], params[1], params[2], float(params[3][0]))
            pooled, best = features(net, data, bounds)
            logit = pooled @ params[2][:-1] + repeated[rows] * params[2][-1] + params[3][0]
            slope = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target[rows]) * weight[rows] / len(rows)
            grads = [np.zeros_like(params[0]), np.zeros_like(params[1]),
                     np.append(slope @ pooled, slope @ repeated[rows]) + 1e-4 * params[2], slope.sum(keepdims=True)]
            _filter_gradients(net, data, bounds, best, slope, grads)
            step += 1
            rate = 0.02 * (1 - 0.8 * epoch / epochs)
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return ConvNet(params[0], params[1], params[2], float(params[3][0]))


def _filter_gradients(net: ConvNet, data: np.ndarray, bounds: np.ndarray, best: np.ndarray,
                      slope: np.ndarray, grads: list[np.ndarray]) -> None:
    """Send the loss back through the chunk that won each maximum."""
    starts, ends, _, goes_on = _chunks(bounds)
    padded = np.concatenate([data, np.zeros(2 * SEGMENT + TAPS, np.uint8)])
    reach = np.arange(2 * SEGMENT)
    for f in range(FILTERS):
        rows = np.flatnonzero(best[:, f] >= 0)
        won = best[rows, f]
        stop = np.where(goes_on[won], ends[np.minimum(won + 1, len(ends) - 1)], ends[won])
        at = starts[won][:, None] + reach
        z = net.bias[f] + sum(net.taps[k, padded[at + k], f] for k in range(TAPS))
        live = (z > 0) & (at < np.minimum(stop, bounds[rows + 1] - TAPS + 1)[:, None])
        flow = (slope[rows] * net.weights[f] / np.maximum(stop - starts[won], SEGMENT))[:, None] * live
        grads[1][f] += flow.sum()
        for k in range(TAPS):
            grads[0][k, :, f] += np.bincount(padded[at + k].ravel(), flow.ravel(), 256).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame) -> ConvNet:
    """Fit on labelled documents: at most ``SAMPLE_PER_LABEL`` of each label, none over ``SAMPLE_MAX_CHARS``.

    The sample is the documents with the smallest hashed id, so it does not
    depend on the order of rows.  Rows without an id, text or label are left out.
    With no labelled document the network scores everything by its start values.
    """
    marked = labels.where("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    # Ids are drawn first, so that only the texts of the sample leave their tasks.
    known = (docs.where(F.length("text") <= SAMPLE_MAX_CHARS).select("doc_id").distinct()
             .join(marked, "doc_id").withColumn("_draw", F.xxhash64("doc_id")))
    drawn = [known.where(F.col("quality") == label).orderBy("_draw").limit(SAMPLE_PER_LABEL) for label in (0, 1)]
    sample = F.broadcast(drawn[0].union(drawn[1]).select("doc_id", "quality"))
    rows = (docs.where(F.length("text") <= SAMPLE_MAX_CHARS).select("doc_id", "text").join(sample, "doc_id")
            .dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    return train([r["text"] for r in rows], [r["quality"] for r in rows])


def score_quality(docs: DataFrame, net: ConvNet, name: str = "score") -> DataFrame:
    """Every row of ``docs`` with the column ``name``: the probability of good quality, from the whole text."""
    return append_columns(docs, ["text"], [StructField(name, DoubleType())],
                          lambda text: [predict(net, *text_bytes(text))])
