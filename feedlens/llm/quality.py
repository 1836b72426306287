"""Text quality by the votes of the nearest labelled documents.

A document is a bag of terms: character trigrams, and marks for words that
repeat the two before. A truncated singular value decomposition of the
labelled sample gives a latent semantic space. Every document is projected
into it, compared with all labelled vectors by cosine, and gets the mean label
of the nearest, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.labels import labelled_sample
from feedlens.llm.tables import arrow_map, without_dropped
from feedlens.llm.text import groups, string_bytes, words

#: Hashed terms, dimensions of the latent space, and neighbours that vote.
TERMS, DIMENSIONS, NEIGHBOURS = 2048, 64, 15
#: Further directions and steps that make the search for the latent space exact enough.
SPARE, STEPS = 32, 25
#: Further terms that all stand for repeated words, so that repetition weighs as much as many trigrams.
MARKS = 64
#: Labelled documents to learn from, and the longest text among them in characters.
LABELLED, LONGEST = 5000, 50_000
#: Documents whose terms are counted, and that are compared with the labelled ones, at once.
BLOCK = 256


class Voters(NamedTuple):
    """A fitted classifier; its size depends on the parameters above alone."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each term occurs in each text, one row per text."""
    n = len(offsets) - 1
    counts = np.zeros((n, TERMS + MARKS), dtype=np.float32)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        codes = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
        text = np.repeat(np.arange(n), np.diff(offsets))
        same = text[:-2] == text[2:]
        counts[:, :TERMS] = np.bincount(text[:-2][same] * TERMS + codes[same], minlength=n * TERMS).reshape(n, TERMS)
    found = words(data, offsets)
    if len(found.hashes) > 2:
        text = np.repeat(np.arange(n), np.diff(found.bounds))
        again = (found.hashes[2:] == found.hashes[1:-1]) & (found.hashes[1:-1] == found.hashes[:-2]) & (text[2:] == text[:-2])
        counts[:, TERMS:] = np.bincount(text[2:][again], minlength=n)[:, None]
    return counts


def _counted(column: pa.Array) -> Iterator[np.ndarray]:
    """Term counts of a text column, a bounded number of texts and bytes at a time."""
    data, offsets = string_bytes(column)
    for low, high in groups(offsets, 1 << 20):
        for i in range(low, high, BLOCK):
            j = min(i + BLOCK, high)
            yield term_counts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit vectors of weighted terms; a text without terms stays at zero."""
    terms = np.log1p(counts) * weights
    return terms / np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-9)


def _project(counts: np.ndarray, weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Unit vectors in the latent space; a text without terms stays at zero."""
    latent = _weighted(counts, weights) @ axes
    return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)


def _leading_axes(products: np.ndarray) -> np.ndarray:
    """The first ``DIMENSIONS`` eigenvectors of a symmetric matrix, by subspace iteration (Halko et al., 2011).

    Works on a narrow matrix, where a full decomposition needs several times the memory of ``products``.
    """
    start = np.random.default_rng(0).standard_normal((len(products), DIMENSIONS + SPARE), dtype=np.float32)
    basis = np.linalg.qr(start)[0]
    for _ in range(STEPS):
        basis = np.linalg.qr(products @ basis)[0]
    _, turned = np.linalg.eigh(basis.T @ products @ basis)
    return np.ascontiguousarray((basis @ turned)[:, ::-1][:, :DIMENSIONS])


def fit(sample: pa.Table) -> Voters:
    """Fit on a sample with columns ``text`` and ``label``; without rows of both classes every score is 0.5.

    Beside the counts of the sample, only one block of it is worked on at a time.
    """
    labels = sample["label"].to_numpy().astype(np.float32)
    if len(np.unique(labels)) < 2:
        labels, sample = labels[:0], sample.slice(0, 0)
    parts = [counts for chunk in sample["text"].chunks for counts in _counted(chunk)]
    known = sum(((part > 0).sum(axis=0) for part in parts), np.zeros(TERMS + MARKS, dtype=np.int64))
    weights = np.log((1 + len(labels)) / (1 + known)).astype(np.float32) + 1
    products = np.zeros((TERMS + MARKS, TERMS + MARKS), dtype=np.float32)
    for part in parts:
        terms = _weighted(part, weights)
        products += terms.T @ terms
    axes = _leading_axes(products)
    vectors = [_project(part, weights, axes) for part in parts]
    return Voters(weights, axes, np.concatenate([np.zeros((0, DIMENSIONS), dtype=np.float32), *vectors]), labels)


def vote(counts: np.ndarray, voters: Voters) -> np.ndarray:
    """Probability-like score of label 1 for each row of term counts."""
    if not len(voters.labels):
        return np.full(len(counts), 0.5)
    near = _project(counts, voters.weights, voters.axes) @ voters.vectors.T
    k = min(NEIGHBOURS, near.shape[1])
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    close = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64) ** 4 + 1e-12
    ones = voters.labels[best] == 1
    return (close * ones).sum(axis=1) / close.sum(axis=1)


def _scores(batch: pa.RecordBatch, voters: Voters) -> Iterator[pa.RecordBatch]:
    scores = np.concatenate([vote(counts, voters) for counts in _counted(batch.column("text"))])
    yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("doc_id", "text_hash")], pa.array(scores)], names=["doc_id", "text_hash", "score"])


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column | None = None, labelled: int = LABELLED) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``), learning from ``labels`` (``doc_id``, ``quality``).

    Returns one row per input row: ``doc_id``; ``score`` from 0 to 1, higher for
    texts more like those labelled 1; ``text_hash``, which tells rows with a
    repeated doc_id apart. Only labels of rows where ``learn`` holds are used,
    at most ``labelled`` of them. Null texts are scored as empty ones.
    An empty text has no terms, is equally far from all labelled documents and
    gets the mean label of some of them. Without labels all scores are 0.5.
    """
    voters = fit(labelled_sample(docs, labels, "quality", learn, labelled, LONGEST))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    return arrow_map(texts, partial(_scores, voters=voters), "doc_id bigint, text_hash bigint, score double").select("doc_id", "score", "text_hash")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, learn: Column | None = None) -> DataFrame:
    """The rows of ``docs`` whose quality score is at least ``least``."""
    scores = quality_scores(docs, labels, learn)
    return without_dropped(docs, scores.select("doc_id", "text_hash", (F.col("score") >= least).alias("kept"), F.lit(False).alias("grouped")))
