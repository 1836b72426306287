"""Toxicity by compression distance.

Two Zstandard dictionaries are made: one is trained on ordinary text, the other
holds the word beginnings that set the windows of toxic documents apart. Each
text is cut into windows of a few words, and every window is compressed with
the ordinary dictionary and with both. The bytes that toxic content saves,
summed over the windows of a document, are turned into a probability by a curve
calibrated on documents that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.labels import labelled_sample
from feedlens.llm.tables import arrow_map
from feedlens.llm.text import groups, string_bytes, words

#: Words per window, and bytes of a word's beginning that the toxic dictionary learns.
WINDOW, STEM = 16, 7
#: Bytes of the ordinary dictionary, and the most of the toxic one.
ORDINARY_BYTES, TOXIC_BYTES = 65_536, 8192
#: A stem is learned from this many toxic documents, if it is in that many times as large a share of their windows as elsewhere.
LEAST_DOCUMENTS, LEAST_RATIO = 6, 8
#: Labelled documents to learn from, and the longest text among them in characters.
LABELLED, LONGEST = 6000, 50_000
#: Windows that the ordinary dictionary is trained on.
ORDINARY_WINDOWS = 40_000
#: Letters in lower case and bytes beyond ASCII stay; everything else separates words.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = 32
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)


class Detector(NamedTuple):
    """Dictionary contents and the calibrated curve; a few ten thousand bytes."""

    ordinary: bytes
    toxic: bytes
    slope: float
    middle: float


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, chain_log=17, hash_log=17, search_log=5, min_match=6, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte and text of each window, with one separator on both sides if there is one."""
    found = words(data, offsets, fold_case=False)
    many = -(-np.diff(found.bounds) // WINDOW)
    text = np.repeat(np.arange(len(many)), many)
    first = found.bounds[:-1][text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many))
    last = np.minimum(first + WINDOW, found.bounds[1:][text]) - 1
    return np.maximum(found.starts[first] - 1, offsets[text]), np.minimum(found.ends[last] + 1, offsets[text + 1]), text


def _sizes(compressor: zstandard.ZstdCompressor, data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    parts = np.stack([first, end - first], axis=1).astype(np.uint64)
    made = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data.tobytes(), parts.tobytes()), threads=0)
    return np.fromiter((len(made[i]) for i in range(len(first))), dtype=np.int64, count=len(first))


def saved_bytes(data: np.ndarray, offsets: np.ndarray, ordinary: zstandard.ZstdCompressor, both: zstandard.ZstdCompressor) -> np.ndarray:
    """Bytes that the toxic dictionary saves in each text, relative to the root of its number of windows."""
    data = _LETTERS[data]
    first, end, text = _windows(data, offsets)
    if not len(first):
        return np.zeros(len(offsets) - 1)
    saved = np.maximum(_sizes(ordinary, data, first, end) - _sizes(both, data, first, end), 0)
    n = len(offsets) - 1
    return np.bincount(text, weights=saved, minlength=n) / np.sqrt(np.maximum(np.bincount(text, minlength=n), 1))


def _stems(data: bytes) -> set[bytes]:
    """The words' beginnings; a shorter word keeps the space after it."""
    return {w[:STEM] if len(w) >= STEM else w + b" " for w in data.split()}


def _trained(samples: list[bytes], size: int) -> bytes:
    """Dictionary trained on ``samples``, or their joined end where they are too few to train on."""
    try:
        content = zstandard.train_dictionary(size, samples).as_bytes()
        return content[content.find(b" ") :] if b" " in content else content
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve through ``values``: the cut that best balances precision and recall scores 0.5."""
    cuts = np.unique(values)
    cuts = np.concatenate([(cuts[1:] + cuts[:-1]) / 2, [cuts[-1] + 1]])
    toxic = labels == 1
    balance = [2 * (toxic & (values >= c)).sum() / max(1, toxic.sum() + (values >= c).sum()) for c in cuts]
    return 2.0 / max(float(values.std()), 1e-6), float(cuts[int(np.argmax(balance))])


def fit(sample: pa.Table) -> Detector | None:
    """Fit on columns ``text`` (in lower case) and ``label``; None without documents of both classes."""
    labels = sample["label"].to_numpy()
    if len(np.unique(labels)) < 2:
        return None
    data, offsets = string_bytes(sample["text"].combine_chunks())
    plain = _LETTERS[data]
    raw = plain.tobytes()
    held = np.arange(len(labels)) % 4 == 0
    first, end, text = _windows(plain, offsets)
    # Shares of windows, not of documents: a long ordinary text holds most beginnings once, a toxic one repeats its own.
    places = [np.flatnonzero((labels[text] == c) & ~held[text]) for c in (0, 1)]
    counts = [Counter(s for i in p for s in _stems(raw[first[i] : end[i]])) for p in places]
    shares = [max(1, len(p)) for p in places]
    stems = {i: _stems(raw[offsets[i] : offsets[i + 1]]) for i in np.flatnonzero((labels == 1) & ~held)}
    spread = Counter(s for found in stems.values() for s in found)
    least = min(LEAST_DOCUMENTS, max(2, len(stems) // 8))
    marks = {s for s, n in spread.items() if n >= least and counts[1][s] / shares[1] >= LEAST_RATIO * (counts[0][s] + 0.5) / shares[0]}
    # Every beginning is there once, so that no language is crowded out; the most frequent ones come last.
    toxic = (b" " + b" ".join(sorted(marks, key=lambda s: (counts[1][s], s))) + b" ")[-TOXIC_BYTES:]
    usual = np.flatnonzero((labels[text] == 0) & ~held[text])
    usual = np.random.default_rng(0).permutation(usual)[:ORDINARY_WINDOWS]
    ordinary = _trained([w for w in (raw[first[i] : end[i]] for i in usual) if marks.isdisjoint(_stems(w))], ORDINARY_BYTES)
    values = saved_bytes(data, offsets, _compressor(ordinary), _compressor(ordinary + toxic))
    return Detector(ordinary, toxic, *_curve(values[held], labels[held]))


def _score(batches: Iterator[pa.RecordBatch], detector: Detector | None) -> Iterator[pa.RecordBatch]:
    if detector:
        ordinary, both = _compressor(detector.ordinary), _compressor(detector.ordinary + detector.toxic)
    for batch in batches:
        data, offsets = string_bytes(batch.column("text"))
        scores = np.full(batch.num_rows, 0.5)
        for low, high in groups(offsets) if detector else ():
            saved = saved_bytes(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], ordinary, both)
            scores[low:high] = 1 / (1 + np.exp(-detector.slope * (saved - detector.middle)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column | None = None, labelled: int = LABELLED) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``), learning from ``labels`` (``doc_id``, ``toxic``).

    Returns ``doc_id`` and ``score`` for each input row, from 0 to 1, higher for
    texts more like those labelled 1. Only labels of rows where ``learn`` holds
    are used, at most ``labelled`` of them. Null, empty and blank texts save no
    bytes and get the lowest score that occurs. Without labels of both classes
    all scores are 0.5. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.lower(F.col("text").cast("string")).alias("text"))
    detector = fit(labelled_sample(texts, labels, "toxic", learn, labelled, LONGEST))
    return texts.mapInArrow(partial(_score, detector=detector), "doc_id bigint, score double")
