"""Log-probability of whole documents under a recurrent language model.

Word counts come from all training documents. The most frequent words are
units of their own, and all others share units by their ending. A gated
recurrent network predicts the next unit; within a unit, words are as likely
as their counts say, and words never seen take the place of one word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm import recurrent
from feedlens.llm.tables import arrow_map, land
from feedlens.llm.text import groups, mix, string_bytes, words

#: Unit 0 is the end of a text, the next ones are single words, the rest endings.
SINGLE = 128
ENDINGS = recurrent.UNITS - SINGLE
#: Most frequent words whose counts every task holds; the counts of others are joined.
COMMON = 100_000
#: The network learns in rounds, each from the texts whose hash is in its share of 16; between rounds weights are averaged.
ROUNDS = ((0, 1), (1, 4), (4, 16))
#: A task with fewer tokens than this reads them again, at most so many times.
ENOUGH, PASSES = 500_000, 20
#: Tasks that average the weights which others learned.
AVERAGING = 8
#: The end of a text as a word.
END = np.int64(-7046029254386353131)


class Model(NamedTuple):
    """What every task needs; bounded by the parameters above."""

    common: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    weights: recurrent.Weights | None


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and ends of some texts in order: hash, ending, and where each text begins."""
    found = words(data, offsets)
    last = data[found.ends - 1].astype(np.uint64)
    first = data[np.maximum(found.ends - 2, found.starts)].astype(np.uint64)
    ending = (mix(first * np.uint64(256) + last) % np.uint64(ENDINGS)).astype(np.int32) + SINGLE
    where = found.bounds[1:]
    return np.insert(found.hashes.view(np.int64), where, END), np.insert(ending, where, 0), found.bounds + np.arange(len(offsets))


def _count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, offsets = string_bytes(batch.column("text"))
    for low, high in groups(offsets, 16 << 20):
        hashes, endings, _ = _tokens(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        word, first, n = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(endings[first]), pa.array(n)], names=["word", "ending", "n"])


def _units(model: Model, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit of each token, and its count if it is a common word, else -1."""
    at = np.minimum(np.searchsorted(model.common, hashes), len(model.common) - 1)
    known = model.common[at] == hashes
    unit = np.where(known & (model.units[at] >= 0), model.units[at], endings)
    return unit, np.where(known, model.counts[at], -1)


def _score(batch: pa.RecordBatch, model: Model) -> Iterator[pa.RecordBatch]:
    data, offsets = string_bytes(batch.column("text"))
    units, bounds, facts, rare, steps = [], [np.zeros(1, dtype=np.int64)], [], [], []
    for low, high in groups(offsets):
        hashes, endings, begin = _tokens(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        unit, count = _units(model, hashes, endings)
        text = np.repeat(np.arange(high - low), np.diff(begin))
        known = np.log10(np.maximum(count, 0) + 1.0)
        inside = unit >= SINGLE
        sums = [np.bincount(text, weights=x, minlength=high - low) for x in (known, known * inside, count > 0)]
        spread = np.stack([np.bincount(text[unit == 0], minlength=high - low), *sums], axis=1)
        facts.append(spread)
        per_unit = np.bincount(text * recurrent.UNITS + unit, minlength=(high - low) * recurrent.UNITS).reshape(high - low, -1)
        steps.append(per_unit[:, SINGLE:].astype(np.int32))
        bounds.append(begin[1:] + bounds[-1][-1])
        units.append(unit.astype(np.int32))
        lost = np.flatnonzero(count < 0)
        rare.append((hashes[lost], np.bincount(text[lost], minlength=high - low)))
    bounds, facts, steps = np.concatenate(bounds), np.concatenate(facts), np.concatenate(steps)
    scores = recurrent.log_probability(model.weights, np.concatenate(units), bounds) / np.log(10)
    cuts = np.concatenate([[0], np.cumsum(np.concatenate([n for _, n in rare]))]).astype(np.int32)
    totals = model.weights["ending_totals"]
    yield pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            batch.column("text_hash"),
            pa.array(np.diff(bounds)),
            pa.array(facts[:, 1]),
            pa.array(scores + facts[:, 2] - steps @ np.log10(totals)),
            pa.array(facts[:, 3].astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate([h for h, _ in rare]))),
        ],
        names=["doc_id", "text_hash", "n_tokens", "base", "score", "n_known", "rare"],
    )


def _packed(weights: recurrent.Weights, tokens: int) -> pa.RecordBatch:
    flat = np.concatenate([weights[k].ravel() for k in sorted(weights)]).astype("<f4")
    return pa.RecordBatch.from_arrays([pa.array([flat.tobytes()]), pa.array([tokens])], names=["weights", "tokens"])


def _unpacked(rows: pa.Table, like: recurrent.Weights) -> tuple[recurrent.Weights, int]:
    """The mean of packed weights, each counted by its tokens, and all tokens; ``like`` if there are none."""
    tokens, total = 0, np.zeros(sum(x.size for x in like.values()))
    for packed, n in zip(rows["weights"], rows["tokens"].to_pylist()):
        total += np.frombuffer(packed.as_py(), dtype="<f4") * float(n)
        tokens += n
    if not tokens:
        return like, 0
    cuts = np.cumsum([like[k].size for k in sorted(like)])[:-1]
    return {k: x.reshape(like[k].shape).astype(np.float32) for k, x in zip(sorted(like), np.split(total / tokens, cuts))}, tokens


def _learn(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Weights after a task has learned from all of its texts."""
    units = []
    for batch in batches:
        data, offsets = string_bytes(batch.column("text"))
        for low, high in groups(offsets):
            hashes, endings, _ = _tokens(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            units.append(_units(model, hashes, endings)[0].astype(np.uint8))
    if units:
        every = np.concatenate(units)
        passes = int(np.clip(ENOUGH // len(every), 1, PASSES))
        yield _packed(recurrent.train_on(model.weights, every, passes), len(every))


def _average(batches: Iterator[pa.RecordBatch], like: recurrent.Weights) -> Iterator[pa.RecordBatch]:
    mean, tokens = like, 0
    for batch in batches:
        new, n = _unpacked(pa.Table.from_batches([batch]), like)
        if n:
            mean = {k: (mean[k] * tokens + new[k] * n) / (tokens + n) for k in like}
            tokens += n
    if tokens:
        yield _packed(mean, tokens)


def _trained(texts: DataFrame, model: Model) -> recurrent.Weights:
    """Weights learned from every text: tasks learn from their own texts, and their weights are averaged after each round."""
    fields, share = "weights binary, tokens bigint", F.pmod(F.xxhash64("text_hash", "doc_id"), F.lit(16))
    for low, high in ROUNDS:
        chosen = texts.where((share >= low) & (share < high)).select("text")
        learned = chosen.mapInArrow(partial(_learn, model=model), fields)
        means = learned.repartition(AVERAGING).mapInArrow(partial(_average, like=model.weights), fields)
        model = model._replace(weights=_unpacked(means.toArrow(), model.weights)[0])
    return model.weights


def _fit(texts: DataFrame, counts: DataFrame) -> Model:
    """Take the common words and unit totals from all counts, and train the network on all texts."""
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    common, n = top["word"].to_numpy(), top["n"].to_numpy()
    single = np.full(len(common), -1)
    if len(common):
        chosen = np.flatnonzero(common != END)[: SINGLE - 1]
        single[chosen] = np.arange(1, len(chosen) + 1)
        single[common == END] = 0
    else:
        common, n, single = np.array([END]), np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    order = np.argsort(common)
    ending = top["ending"].to_numpy() if len(top) else np.zeros(1, dtype=np.int32)
    totals = np.ones(ENDINGS)
    unit_counts = np.zeros(recurrent.UNITS)
    for row in counts.where("ending > 0").groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        totals[row["ending"] - SINGLE] += row["n"] + row["words"]
        unit_counts[row["ending"]] += row["n"]
    own = (single > 0) & (ending > 0)
    np.subtract.at(totals, ending[own] - SINGLE, n[own] + 1)
    np.subtract.at(unit_counts, ending[own], n[own])
    unit_counts[single[single >= 0]] = n[single >= 0]
    model = Model(common[order], n[order], single[order], recurrent.start(unit_counts))
    return model._replace(weights=_trained(texts, model) | {"ending_totals": totals})


def text_probabilities(docs: DataFrame, learn: Column | None = None) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``), learning from the rows where ``learn`` holds.

    Tokens are the words, A-Z folded to a-z, and one end per text. Returns one
    row per input row:

    - ``doc_id``;
    - ``n_tokens``, and ``n_known`` of them that occur in the training documents;
    - ``train_tokens``: tokens of all training documents;
    - ``base_score``: log10-probability by word counts alone, add-one smoothed;
    - ``score``: log10-probability of the text under the model.

    A null text is an empty one and has one token, its end. Word counts and
    the network's weights come from all training documents. Other columns are
    ignored.
    """
    texts = docs.withColumn("__learn", F.lit(True) if learn is None else learn)
    texts = texts.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash"), "__learn")
    training, texts = texts.where("__learn"), texts.drop("__learn")
    counts = arrow_map(training.select("text"), _count, "word bigint, ending int, n bigint")
    counts = land(counts.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "words")
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    model = _fit(training, counts)
    fields = "doc_id bigint, text_hash bigint, n_tokens bigint, base double, score double, n_known bigint, rare array<bigint>"
    scored = arrow_map(texts, partial(_score, model=model), fields)
    scored = land(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").count()
    joined = rare.join(counts.select("word", "n"), "word").groupBy("row")
    found = joined.agg(F.sum(F.col("count") * F.log10(F.col("n") + 1)).alias("more"), F.sum("count").alias("seen"))
    more, seen = F.coalesce("more", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    return scored.drop("rare").join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + seen).cast("bigint").alias("n_known"),
        F.lit(sums["tokens"]).cast("bigint").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * F.log10(F.lit(float(sums["tokens"] + sums["words"] + 1)))).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
