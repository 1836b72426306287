"""Similarity join of texts on the Jaccard similarity of their word n-grams.

Texts whose n-gram sets are equal form one class, and only classes are
compared. Classes that agree on a band of MinHash values are candidates. For
each candidate pair the MinHash values are compared a few at a time; given the
matches so far, the pair is dropped as soon as the posterior probability of
reaching the threshold (uniform prior) falls below a tolerance (Satuluri and
Parthasarathy, 2012). Pairs that survive are verified on the n-gram sets
themselves. Pairs are compared inside a task and never become rows: a task
returns counts of links and one edge per linked class.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import arrow_map, land, sized, whole_groups, without_dropped
from feedlens.llm.text import groups, mix, shingles, string_bytes, words
from feedlens.operators.graph import connected_components

HASHES, BAND = 128, 4
#: MinHash values compared between two looks at the posterior.
STEP = 16
#: Classes of one group that meet in one task; larger groups are compared block by block.
BLOCK = 512
_PAIRS = 1 << 16
_MULTIPLY = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_ADD = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64))


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """Fewest matches after each ``STEP`` hashes with which a pair may still reach ``threshold``.

    With a uniform prior and m matches of n, P(J >= t) is the probability of
    at most m successes in n + 1 trials of probability t.
    """
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]
    ).cast(pa.binary())


def _text_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of texts: first and last row, n-gram hashes and their bounds."""
    data, offsets = string_bytes(batch.column("text"))
    for low, high in groups(offsets):
        found = words(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        yield low, high, *shingles(found, width)


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted and without repeats."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(bounds) - 1))])


def _set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id per set of distinct hashes."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _signatures(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    for low, high, hashes, bounds in _text_sets(batch, width):
        full = np.flatnonzero(np.diff(bounds))
        hashes, bounds = _distinct(hashes, bounds)
        ids = _set_ids(hashes, bounds)[full]
        least = np.zeros((len(full), HASHES), dtype=np.uint32)
        # Texts without words have no n-grams, so the starts of the others cover all hashes.
        if len(full):
            for k in range(HASHES):
                values = ((hashes * _MULTIPLY[k] + _ADD[k]) >> np.uint64(32)).astype(np.uint32)
                least[:, k] = np.minimum.reduceat(values, bounds[:-1][full])
        bands = np.zeros((len(full), HASHES // BAND), dtype=np.uint64)
        for k in range(HASHES):
            bands[:, k // BAND] = mix(bands[:, k // BAND] ^ least[:, k] + np.uint64(k))
        flat = pa.array(bands.view(np.int64).ravel())
        steps = pa.array(np.arange(len(full) + 1, dtype=np.int32) * bands.shape[1])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").slice(low, high - low).take(pa.array(full)),
                batch.column("text_hash").slice(low, high - low).take(pa.array(full)),
                pa.array(ids),
                _binary(least.astype(np.uint16)),
                pa.ListArray.from_arrays(steps, flat),
            ],
            names=["doc_id", "text_hash", "set_id", "signature", "bands"],
        )


def _members(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    for _, _, hashes, bounds in _text_sets(batch, width):
        hashes, bounds = _distinct(hashes, bounds)
        raw = pa.py_buffer(hashes.tobytes())
        sets = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 8), raw])
        yield pa.RecordBatch.from_arrays([pa.array(_set_ids(hashes, bounds)), sets.cast(pa.binary())], names=["set_id", "grams"])


def _pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs to compare: all of a group within a block, or those across its two blocks."""
    key = table.column("cell").to_numpy()
    side = table.column("side").to_numpy()
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    end = np.repeat(np.append(first[1:], len(key)), np.diff(np.append(first, len(key))))
    # Within a group rows are sorted by side: 0 meets 1 if both occur, else all rows meet each other.
    across = np.repeat(np.maximum.reduceat(side, first), np.diff(np.append(first, len(key)))) > 0
    ones = np.concatenate([[0], np.cumsum(side == 1)])
    begin = np.where(across, end - (ones[end] - ones[np.arange(len(key))]), np.arange(len(key)) + 1)
    many = np.where(across & (side == 1), 0, end - begin)
    totals = np.cumsum(many)
    row = 0
    while row < len(key):
        until = max(int(np.searchsorted(totals, (totals[row - 1] if row else 0) + _PAIRS, side="right")), row + 1)
        n = many[row:until]
        left = np.repeat(np.arange(row, until), n)
        yield left, np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + begin[left]
        row = until


def _may_reach(signatures: np.ndarray, left: np.ndarray, right: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    matches = np.zeros(len(left), dtype=np.int32)
    for step, fewest in enumerate(least):
        part = signatures[:, step * STEP : (step + 1) * STEP]
        matches = matches + (part[left] == part[right]).sum(axis=1)
        alive = matches >= fewest
        left, right, matches = left[alive], right[alive], matches[alive]
    return left, right


def _reach(grams: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose exact similarity is at least ``threshold``."""
    used, where = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = where[: len(left)], where[len(left) :]
    sizes = np.array([len(grams[i]) for i in used])
    _, column = np.unique(np.concatenate([grams[i] for i in used]), return_inverse=True)
    row = np.repeat(np.arange(len(used)), sizes)
    common = np.zeros(len(left), dtype=np.int64)
    span = 1 << 14
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for low in range(0, int(column[-1]) + 1, span):
        a, b = np.searchsorted(column, [low, low + span])
        bits = np.zeros((len(used), span), dtype=bool)
        bits[row[a:b], column[a:b] - low] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        for k in range(0, len(left), 4096):
            both = packed[left[k : k + 4096]] & packed[right[k : k + 4096]]
            common[k : k + 4096] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
    # In whole numbers of shared n-grams, so that a similarity of exactly the threshold counts.
    alike = common >= threshold * (sizes[left] + sizes[right] - common) - 1e-9
    return used[left[alike]], used[right[alike]]


def _joined(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest row connected with each row, given labels so far and further pairs."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _compare(batches: Iterator[pa.RecordBatch], least: list[int], threshold: float, weights: bool) -> Iterator[pa.RecordBatch]:
    """Rows (set_id, linked, links): an edge to another class of the group, and texts linked in this group."""
    for table in whole_groups(batches, "cell"):
        ids = table.column("set_id").to_numpy()
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint16).reshape(-1, HASHES)
        grams = [np.frombuffer(x, dtype=np.uint64) for x in table.column("grams").to_pylist()] if weights else []
        copies = table.column("copies").to_numpy() if weights else np.ones(len(ids), dtype=np.int64)
        labels, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
        for left, right in _pairs(table):
            left, right = _may_reach(signatures, left, right, least)
            if weights and len(left):
                left, right = _reach(grams, left, right, threshold)
                np.add.at(links, left, copies[right])
                np.add.at(links, right, copies[left])
            labels = _joined(labels, left, right)
        told = np.flatnonzero((labels != np.arange(len(ids))) | (links > 0))
        yield pa.RecordBatch.from_arrays([pa.array(ids[told]), pa.array(ids[labels[told]]), pa.array(links[told])], names=["set_id", "linked", "links"])


def _in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Give each row the ``cell`` of every pair of blocks it is compared in, and its ``side`` there."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id", F.lit(7)), F.col("blocks")).cast("int")
    cell = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    return (
        rows.join(sized(land(sizes.withColumn("blocks", blocks), "sizes")), group)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("*", cell.alias("cell"), F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("side"))
    )


def _compared(rows: DataFrame, least: list[int], threshold: float, weights: bool) -> DataFrame:
    columns = ["cell", "side", "set_id", "signature", *(["grams", "copies"] if weights else [])]
    dealt = rows.select(*columns).repartition("cell").sortWithinPartitions("cell", "side")
    step = partial(_compare, least=least, threshold=threshold, weights=weights)
    return dealt.mapInArrow(step, "set_id bigint, linked bigint, links bigint")


def _first(column: str) -> Column:
    """The smallest (doc_id, text_hash) of a group; a null doc_id comes before all others."""
    return F.min(column).alias("first")


def jaccard_join(docs: DataFrame, threshold: float = 0.8, width: int = 5, tolerance: float = 1e-6) -> DataFrame:
    """Link every text of ``docs`` (``doc_id``, ``text``) with those at least ``threshold`` similar.

    Returns one row per input row:

    - ``doc_id``;
    - ``class_id``: the smallest doc_id among all documents connected with this one by links;
    - ``links``: the number of other rows that are at least ``threshold`` similar;
    - ``text_hash``: tells rows with a repeated doc_id apart;
    - ``kept``: true for the first row of its class, by doc_id.

    Similarity is the Jaccard similarity of the sets of ``width`` words in a
    row, A-Z folded to a-z; a shorter text is one n-gram of all its words.
    Null, empty and blank texts have no n-grams: each is its own class with no
    links. Repeated rows link with each other, and all are marked like the
    first. A null doc_id stays null and counts as the smallest. Other columns
    of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).withColumn("text_hash", F.xxhash64("text"))
    least = least_matches(threshold, tolerance)
    signed = land(
        arrow_map(
            docs,
            partial(_signatures, width=width),
            "doc_id bigint, text_hash bigint, set_id bigint, signature binary, bands array<bigint>",
        ),
        "signatures",
    )
    sets = land(
        signed.withColumn("row", F.struct("doc_id", "text_hash"))
        .groupBy("set_id")
        .agg(_first("row"), F.count(F.lit(1)).alias("copies"), *[F.any_value(c).alias(c) for c in ("signature", "bands")]),
        "sets",
    )
    likely = _likely_classes(sets, least, threshold)
    linked = _links(docs, sets, likely, least, threshold, width)
    classes = _classes(sets, linked)

    rows = signed.select("doc_id", "text_hash", "set_id").join(sized(classes), "set_id", "left")
    alone = F.col("links").isNull()
    first = F.struct("doc_id", "text_hash").eqNullSafe(F.col("first"))
    worded = rows.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        "text_hash",
        (alone | first).alias("kept"),
    )
    blank = docs.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return worded.unionByName(
        blank.select(
            "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("links"), "text_hash", F.lit(True).alias("kept")
        )
    )


def _likely_classes(sets: DataFrame, least: list[int], threshold: float) -> DataFrame:
    """(node, component): sets connected by pairs that share a band and survive the pruning."""
    banded = sets.select("set_id", F.posexplode("bands").alias("band", "value")).select(
        "set_id", F.xxhash64("band", "value").alias("bucket")
    )
    shared = land(_in_blocks(banded, "bucket").select("set_id", "cell", "side"), "buckets")
    likely = land(_compared(shared.join(sets.select("set_id", "signature"), "set_id"), least, threshold, False), "likely")
    return land(connected_components(likely.select(F.col("set_id").alias("src"), F.col("linked").alias("dst"))), "near")


def _links(docs: DataFrame, sets: DataFrame, likely: DataFrame, least: list[int], threshold: float, width: int) -> DataFrame:
    """(set_id, linked, links): verified links inside the likely classes, whose texts are read again."""
    found = sets.join(sized(likely), sets["set_id"] == likely["node"]).select("set_id", "first", "copies", "signature", "component")
    found = land(found, "found")
    wanted = found.select("first.*")
    texts = docs.join(
        sized(wanted), docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (docs["text_hash"] == wanted["text_hash"]), "left_semi"
    )
    grams = arrow_map(texts, partial(_members, width=width), "set_id bigint, grams binary").dropDuplicates(["set_id"])
    whole = land(found.join(grams, "set_id"), "grams")
    return land(_compared(_in_blocks(whole, "component"), least, threshold, True), "links")


def _classes(sets: DataFrame, linked: DataFrame) -> DataFrame:
    """(set_id, first, links) for every set with a link or with several copies."""
    edges = linked.select(F.col("set_id").alias("src"), F.col("linked").alias("dst"))
    joined = land(connected_components(edges), "joined")
    narrow = sets.select("set_id", "first", "copies")
    members = narrow.join(sized(joined), narrow["set_id"] == joined["node"]).select("set_id", "first", "component")
    members = land(members, "members")
    firsts = land(members.groupBy("component").agg(_first("first")), "firsts")
    classes = members.select("set_id", "component").join(sized(firsts), "component").select("set_id", F.col("first").alias("class_first"))
    others = linked.groupBy("set_id").agg(F.sum("links").alias("others"))
    known = narrow.join(classes, "set_id", "left").join(others, "set_id", "left").where("copies > 1 OR others > 0")
    links = F.col("copies") - 1 + F.coalesce("others", F.lit(0))
    return land(known.select("set_id", F.coalesce("class_first", "first").alias("first"), links.alias("links")), "classes")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """``docs`` with the first document of each class of :func:`jaccard_join`, by doc_id.

    Texts without words are all kept.
    """
    joined = land(jaccard_join(docs, threshold, width), "decisions")
    return without_dropped(docs, joined.withColumn("grouped", F.col("links") > 0))
