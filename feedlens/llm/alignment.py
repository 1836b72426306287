"""How the tokens of two tokenizers correspond over a corpus.

Both tokenizers split the same bytes. Wherever a token of each ends at the same
byte, the text is cut, so every group between two cuts holds the same bytes in
both, and its last two tokens are linked. The counts of such links tell which
id of one vocabulary stands for which id of the other, for example to carry
embeddings over to a new tokenizer.

Most groups are one token on either side with the same bytes. For those an
array that maps each id of the first vocabulary to the id with the same bytes
is worked out once, and their links are counted in vectors as long as the
vocabulary. Only the links of irregular groups are shuffled as pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import arrow_map, arrow_map_with, land
from feedlens.llm.text import groups, string_bytes

#: Characters and tokens of distinct parts that a task remembers before it starts afresh, and parts aligned at once.
REMEMBERED, NEW = 6_000_000, 10_000
#: Bytes of text aligned at once.
TEXT = 1 << 20
#: Most pairs whose counts are copied to every executor: those that occur in the most documents.
FREQUENT = 100_000
#: A space and what follows it up to the next space. No token of either vocabulary reaches past the end of such
#: a part, unless it ends in white space; then the next part belongs to it.
PARTS = re.compile(r" +[^ ]*(?:(?<=\s) +[^ ]*)*")

_FIELDS = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "same array<int>, same_times array<int>, pairs array<bigint>, pair_times array<int>"
)


class Alignment(NamedTuple):
    """Result of :func:`align`: a row per document, and a row per pair of linked ids."""

    documents: DataFrame
    pairs: DataFrame


def _byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, all other bytes in order for the characters from U+0100.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabularies:
    """The two tokenizers, the bytes of every id, and ``same``: for each id of the first, the one of the second with equal bytes or -1."""

    def __init__(self, definition: str, model: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        # Spark runs a task on every core; threads of the tokenizer's own would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        stands_for = _byte_level()
        special = {str(t.content) for t in self.first.get_added_tokens_decoder().values()}
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for token, i in self.first.get_vocab().items():
            if token not in special:
                self.first_bytes[i] = bytes(stands_for[c] for c in token)
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        # Where a byte has an id beside the character's own, the later id is the character's.
        known = {token: i for i, token in enumerate(self.second_bytes) if token}
        self.same = np.array([known.get(token, -1) if token else -1 for token in self.first_bytes], dtype=np.int32)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_control(i) or self.second.is_unknown(i):
            return b""
        return bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def first_ids(self, parts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.first.encode_batch_fast(parts, add_special_tokens=False)]

    def second_ids(self, parts: list[str]) -> list[list[int]]:
        """Ids of ``parts``, which all begin with the space that this tokenizer adds by itself."""
        blank = [self.second.piece_to_id("▁")]
        found = self.second.encode([part[1:] for part in parts], num_threads=1)
        return [ids if len(part) > 1 else blank for part, ids in zip(parts, found)]


class _Lists:
    """Many short lists of numbers, one after the other in an array."""

    def __init__(self) -> None:
        self.values, self.ends = np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return self.ends[rows + 1] - self.ends[rows]

    def counted(self, rows: np.ndarray, owners: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct values of the lists ``rows`` for each of ``n`` owners, how often each occurs, and how many each owner has."""
        sizes = self.sizes(rows)
        before = np.cumsum(sizes) - sizes
        values = self.values[np.arange(sizes.sum()) + np.repeat(self.ends[rows] - before, sizes)]
        base = int(values.max(initial=0)) + 1
        keys, times = np.unique(np.repeat(owners, sizes) * base + values, return_counts=True)
        return keys % base, times, np.bincount(keys // base, minlength=n)


class _Parts:
    """Aligned groups of every distinct part of a text, worked out on first use."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.words = Vocabularies(definition, model)
        n = max(len(self.words.first_bytes), len(self.words.second_bytes))
        #: Every id as text, followed by each of the three separators.
        self.names = {c: np.array([f"{i}{c}" for i in range(n)], dtype=object) for c in ",|;"}
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.shown: list[str] = []
        self.size = 0
        #: Per part: ids of either side; ids of one-to-one groups that the map covers; linked pairs of all others.
        self.n_a, self.n_b, self.same, self.pairs = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), _Lists(), _Lists()

    def learn(self, parts: list[str]) -> None:
        """Align the tokens of new ``parts``; one whose bytes a tokenizer changes gets no groups."""
        texts = [part.encode("utf-8", "replace") for part in parts]
        a, n_a, at_a, right_a = _spelled(self.words.first_ids(parts), self.words.first_bytes, texts)
        b, n_b, at_b, right_b = _spelled(self.words.second_ids(parts), self.words.second_bytes, texts)
        right = right_a & right_b
        in_a, in_b = np.repeat(right, n_a), np.repeat(right, n_b)
        a, at_a, b, at_b = a[in_a], at_a[in_a], b[in_b], at_b[in_b]
        n_a, n_b = n_a * right, n_b * right
        # The last token of each group on either side.
        where = np.searchsorted(at_b, at_a)
        last_a = np.flatnonzero(at_b[np.minimum(where, len(at_b) - 1)] == at_a) if len(at_b) else np.zeros(0, dtype=np.int64)
        last_b = where[last_a]
        alone = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1) & (self.words.same[a[last_a]] == b[last_b])
        part = at_a[last_a] >> 32
        self.same.add(a[last_a][alone], np.bincount(part[alone], minlength=len(parts)))
        self.pairs.add((a[last_a] << 32 | b[last_b])[~alone], np.bincount(part[~alone], minlength=len(parts)))
        self.n_a, self.n_b = np.concatenate([self.n_a, n_a]), np.concatenate([self.n_b, n_b])

        # Both sides' ids in the order in which they are written, group by group.
        written = np.empty(len(a) + len(b), dtype=object)
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        to_a = np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]
        to_b = np.arange(len(b)) + (last_a + 1)[group_b]
        written[to_a], written[to_b] = self.names[","][a], self.names[","][b]
        written[to_a[last_a]], written[to_b[last_b]] = self.names["|"][a[last_a]], self.names[";"][b[last_b]]
        tokens, start = written.tolist(), 0
        for part, end in zip(parts, np.cumsum(n_a + n_b).tolist()):
            self.index[part] = len(self.shown)
            self.shown.append("".join(tokens[start:end]))
            self.size += len(part) + end - start
            start = end


def _spelled(ids: list[list[int]], token_bytes: list[bytes], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All ids in a row, how many each text has, where each ends (text number times 2^32 plus byte), and which texts they spell."""
    counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
    flat = np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=int(counts.sum()))
    tokens = [token_bytes[i] for i in flat.tolist()]
    ends = np.cumsum(np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)))
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
    spelled, cuts = b"".join(tokens), bounds.tolist()
    right = np.array([spelled[i:j] == text for i, j, text in zip(cuts, cuts[1:], texts)], dtype=bool)
    return flat, counts, ends - np.repeat(bounds[:-1], counts) + (np.repeat(np.arange(len(ids)), counts) << 32), right


def _list_column(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values).cast(kind))


def _aligned(batch: pa.RecordBatch, known: _Parts) -> Iterator[pa.RecordBatch]:
    data, offsets = string_bytes(batch.column("text"))
    for low, high in groups(offsets, TEXT):
        if known.size > REMEMBERED:
            known.forget()
        texts = [data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace") for i in range(low, high)]
        split = [PARTS.findall(" " + text) if text else [] for text in texts]
        new = list({part for parts in split for part in parts if part not in known.index})
        for i in range(0, len(new), NEW):
            known.learn(new[i : i + NEW])
        sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        found = np.fromiter(map(known.index.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=int(sizes.sum()))
        owner = np.repeat(np.arange(len(split)), sizes)
        # One part that does not match the text leaves its whole document without tokens.
        whole = np.bincount(owner[known.n_a[found] == 0], minlength=len(split)) == 0
        digests, start = [], 0
        for end, good in zip(np.cumsum(sizes).tolist(), whole.tolist()):
            shown = "".join([known.shown[i] for i in found[start:end].tolist()]) if good else ""
            digests.append(hashlib.sha256(shown[:-1].encode()).hexdigest() if shown else "")
            start = end
        kept = whole[owner]
        found, owner = found[kept], owner[kept]
        n_groups = np.bincount(owner, weights=known.same.sizes(found) + known.pairs.sizes(found), minlength=len(split)).astype(np.int64)
        n_a, n_b = (np.bincount(owner, weights=n[found], minlength=len(split)).astype(np.int64) for n in (known.n_a, known.n_b))
        same, same_times, same_sizes = known.same.counted(found, owner, len(split))
        pairs, pair_times, pair_sizes = known.pairs.counted(found, owner, len(split))
        columns = [
            *[pa.array(x) for x in (n_a, n_b, n_groups, n_groups, digests)],
            _list_column(same, same_sizes, pa.int32()),
            _list_column(same_times, same_sizes, pa.int32()),
            _list_column(pairs, pair_sizes, pa.int64()),
            _list_column(pair_times, pair_sizes, pa.int32()),
        ]
        names = [f.split()[0] for f in _FIELDS.split(", ")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, high - low), *columns], names=names)


def _summed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of every id below ``size`` in a task's documents."""
    total = np.zeros(size, dtype=np.int64)
    for batch in batches:
        ids, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("same", "same_times"))
        total += np.bincount(ids, weights=times, minlength=size).astype(np.int64)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["id_a", "links"])


def _looked_up(batch: pa.RecordBatch, counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document the summed counts of its one-to-one links, and how many of them are their id's best."""
    lists = batch.column("same")
    ids, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("same", "same_times"))
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)

    def per_row(values: np.ndarray) -> pa.Array:
        sums = np.concatenate([[0], np.cumsum(values)])
        return pa.array(sums[ends[1:]] - sums[ends[:-1]])

    kept = [c for c in batch.schema.names if c not in ("same", "same_times")]
    columns = [*[batch.column(c) for c in kept], per_row(times * best[ids]), per_row(times * counts[ids])]
    yield pa.RecordBatch.from_arrays(columns, names=[*kept, "same_best", "same_sum"])


def align(docs: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> Alignment:
    """Align the tokens of every whole text of ``docs`` (``doc_id``, ``text``) by a byte-level and a piece tokenizer.

    The files are by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``
    in the folder that the environment variable TOKENIZER_DIR names. Both
    tokenizers read a space and the text; special tokens in it are plain text.

    ``documents`` has a row per input row: ``doc_id``, the tokens of either side
    (``n_a``, ``n_b``), ``n_groups``, ``n_links``, ``n_best`` (links whose count
    is the highest of their second id, ties included), ``count_sum`` (the counts
    of its links together) and ``groups_sha256``, the digest of its groups
    written as ``a1,a2|b1;a3|b2``. A null or empty text, and one whose bytes a
    tokenizer changes, has no tokens: zeros and an empty digest.

    ``pairs`` has a row per linked pair: ``id_a``, ``id_b`` and ``links`` in the whole corpus.

    Repeated rows and doc_ids are separate documents. Other columns are ignored.
    """
    folder = Path(os.environ["TOKENIZER_DIR"]) if byte_tokenizer is None or piece_tokenizer is None else None
    definition = Path(byte_tokenizer or folder / "byte_bpe_50k.json").read_text(encoding="utf-8")
    model = Path(piece_tokenizer or folder / "piece_bpe_32k.model").read_bytes()
    same = Vocabularies(definition, model).same
    spark = docs.sparkSession

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows = arrow_map_with(texts, partial(_Parts, definition, model), _aligned, _FIELDS)
    rows = land(rows.withColumn("row", F.monotonically_increasing_id()), "aligned")

    # At most one number per id of the first vocabulary.
    regular = np.zeros(len(same), dtype=np.int64)
    for r in rows.select("same", "same_times").mapInArrow(partial(_summed, size=len(same)), "id_a int, links bigint").groupBy("id_a").sum("links").collect():
        regular[r[0]] = r[1]

    occurring = rows.select("row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("p")).select("row", "p.pairs", "p.pair_times")
    counted = occurring.groupBy("pairs").agg(F.sum("pair_times").alias("links"), F.count(F.lit(1)).alias("found_in"))
    id_b = F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF))
    counted = land(counted.withColumn("id_b", id_b.cast("int")), "irregular")

    # At most one number per id of the second vocabulary.
    most = np.zeros(int(same.max()) + 1, dtype=np.int64)
    np.maximum.at(most, same[same >= 0], regular[same >= 0])
    highest = dict(counted.groupBy("id_b").max("links").collect()) | {}
    for b in np.flatnonzero(most):
        highest[int(b)] = max(highest.get(int(b), 0), int(most[b]))
    best = np.array([b >= 0 and n > 0 and highest[int(b)] == n for b, n in zip(same, regular)], dtype=np.int64)
    top = spark.createDataFrame(list(highest.items()), "id_b int, top bigint")
    judged = land(counted.join(F.broadcast(top), "id_b").withColumn("best", (F.col("links") == F.col("top")).cast("bigint")), "judged")

    # Pairs met in many documents are copied to every task: found_in adds up to ``total``, so at most FREQUENT exceed
    # that share of it. The others are shuffled, and none of them is a hot key.
    total = judged.agg(F.sum("found_in")).first()[0] or 0
    often = F.col("found_in") > total / FREQUENT
    terms = (F.col("pair_times") * F.col("best")).alias("best"), (F.col("pair_times") * F.col("links")).alias("links")
    frequent = F.broadcast(judged.where(often).select("pairs", "links", "best"))
    rare = judged.where(~often).select("pairs", "links", "best")
    looked_up = occurring.join(frequent, "pairs").select("row", *terms).groupBy("row").agg(F.sum("best").alias("best"), F.sum("links").alias("links"))
    shuffled = occurring.join(frequent, "pairs", "left_anti").join(rare, "pairs").select("row", *terms)
    irregular = looked_up.unionByName(shuffled).groupBy("row").agg(F.sum("best").alias("pair_best"), F.sum("links").alias("pair_sum"))

    facts = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    fields = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, same_best bigint, same_sum bigint"
    regular_sums = arrow_map(rows.select(*facts, "same", "same_times"), partial(_looked_up, counts=regular, best=best), fields)
    documents = regular_sums.join(irregular, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("same_best") + F.coalesce("pair_best", F.lit(0))).alias("n_best"),
        (F.col("same_sum") + F.coalesce("pair_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
    mapped = [(int(a), int(same[a]), int(regular[a])) for a in np.flatnonzero(regular)]
    pairs = counted.select(F.shiftright("pairs", 32).cast("int").alias("id_a"), "id_b", "links").unionByName(
        spark.createDataFrame(mapped, "id_a int, id_b int, links bigint")
    )
    return Alignment(documents, pairs)
