"""Packing tokenised documents into training sequences with a grouping genetic algorithm.

Documents are tokenised and cut into pieces no longer than a sequence. The
pieces are dealt into pools of bounded size, and every pool evolves on several
islands. An individual is a grouping of the pool's pieces into sequences.
Crossover copies whole well-filled sequences from one parent into the other,
removes the sequences that held the same pieces, and puts the displaced pieces
back where they fit best (Falkenauer, 1996). Between epochs each island's best
grouping migrates to the next island. Pieces from sequences that stay poorly
filled are dealt into new pools for a last round.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import arrow_map_with, land
from feedlens.llm.text import groups, string_bytes

MAX_TOKENS = 4096
END_ID = 1
#: Pieces that evolve together, islands per pool, and exchanges between them.
POOL, ISLANDS, EPOCHS = 4096, 2, 2
POPULATION, GENERATIONS = 6, 12
#: A sequence filled to less than this share gives its pieces up for the last round.
WELL_FILLED = 0.995
#: New words after which a task forgets those not met since the last time, and the longest word it remembers in bytes.
REMEMBERED, LONGEST = 150_000, 64
#: Bytes of text whose words are looked up together, and new words that are tokenised at once.
TEXT, NEW = 1 << 20, 500
#: A control character as a word of its own, which marks the end of the word before it.
SEPARATOR = b" \x01 "
#: Ids below 65,536 are moved as 16-bit numbers, less this.
MIDDLE = 32_768
#: How a tokenizer must cut lower-cased text for words to be looked up without their case and marks (see :func:`_simpler`).
NORMAL = ["NFC", "Replace", "Lowercase"]
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_LETTER = (_LOWER >= 97) & (_LOWER <= 122)
_MARK = np.isin(_BYTE, np.frombuffer(b'!"#$%&()*+,-./:;=?@[]^_`{}~', dtype=np.uint8))


def _cuts_runs(rules: dict) -> bool:
    """Whether a tokenizer lower-cases text and takes runs of letters and runs of marks apart, each a word for its BPE."""
    normal, before = rules.get("normalizer") or {}, rules.get("pre_tokenizer") or {}
    steps = before.get("pretokenizers") or [{}]
    return (
        [step["type"] for step in normal.get("normalizers", [])] == NORMAL
        and [step.get("type") for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["pattern"], steps[0]["behavior"], steps[0]["invert"]) == ({"Regex": RUNS}, "Removed", True)
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and rules["model"]["type"] == "BPE"
        and bool(rules["model"].get("end_of_word_suffix"))
        and all(token["content"].startswith("<|") for token in rules["added_tokens"])
    )


def _simpler(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in lower case with a space between a letter and a mark after it, so that they hold fewer distinct words.

    Letters are those of ASCII and Latin-1. Apostrophes stay, as they may belong to the letters after them.
    """
    if b"<|" in data.tobytes():
        return data, offsets  # Perhaps a control token, which is only one as it is written.
    letter = _LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cuts = np.flatnonzero(letter[:-1] & _MARK[data[1:]]) + 1
    return np.insert(_LOWER[data], cuts, 32), offsets + np.searchsorted(cuts, offsets)


class _Ids(dict):
    """Token ids of words as little-endian 32-bit integers.

    Holds about two times ``REMEMBERED`` words and those of the texts at hand, and keeps words in frequent use.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        # Spark runs a task on every core; threads of the tokenizer's own would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.older = Tokenizer.from_str(definition), {}
        self.long: list[bytes] = []
        self._tokenise = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        # Two characters that share an id are unknown to the tokenizer, as words may be too.
        mark, other = (found.ids for found in self._tokenise([SEPARATOR.decode(), "\x02"]))
        self.mark_id = mark[0] if len(mark) == 1 and mark != other else None
        rules = json.loads(definition)
        self.cuts_runs = _cuts_runs(rules)
        if self.cuts_runs:
            # Words of the letters a to z are one run each, so they need no rules, and their last token tells their end.
            rules |= {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}
            self._tokenise_plain = partial(Tokenizer.from_str(json.dumps(rules)).encode_batch_fast, add_special_tokens=False)
            suffix, vocabulary = rules["model"]["end_of_word_suffix"], rules["model"]["vocab"]
            self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def learn(self, words: set[bytes]) -> None:
        """Work out the ids of ``words`` together, which is several times as fast as one by one."""
        for word in self.long:
            del self[word]
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        new = []
        for word in words - self.keys():
            packed = self.older.get(word)
            if packed is None:
                new.append(word)
            else:
                self[word] = packed
        plain = [word for word in new if word.isalpha() and word.islower()] if self.cuts_runs else []
        for i in range(0, len(plain), NEW):
            self._encode_plain(plain[i : i + NEW])
        other = [word for word in new if word not in self] if plain else new
        for i in range(0, len(other), NEW):
            self._encode(other[i : i + NEW])
        self.long = [word for word in new if len(word) > LONGEST]

    def _encode_plain(self, words: list[bytes]) -> None:
        """Tokenise ``words`` of the letters a to z as one text, and cut its ids after the last token of each word."""
        ids = np.array(self._tokenise_plain([b" ".join(words).decode()])[0].ids, dtype="<u4")
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == len(words):
            self._cut(words, ids, ends, 0)

    def _cut(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray, skipped: int) -> None:
        packed, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self[word] = packed[start:end]
            start = end + 4 * skipped

    def _encode(self, words: list[bytes]) -> None:
        """Tokenise ``words`` as one text with a mark after each word, and cut its ids at the marks."""
        if self.mark_id is not None:
            text = (SEPARATOR.join(words) + SEPARATOR).decode("utf-8", "replace")
            ids = np.array(self._tokenise([text])[0].ids, dtype="<u4")
            ends = np.flatnonzero(ids == self.mark_id)
            # With more marks than words, some word holds the mark itself.
            if len(ends) == len(words):
                self._cut(words, ids, ends, 1)
                return
        for word, found in zip(words, self._tokenise([word.decode("utf-8", "replace") for word in words])):
            self[word] = np.array(found.ids, dtype="<u4").tobytes()


def _pieces(batch: pa.RecordBatch, known: _Ids, most: int, end_id: int, ids: str | None) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], dtype="<u4").tobytes()
    data, offsets = string_bytes(batch.column("text"))
    for low, high in groups(offsets, TEXT):
        rows, made = [], []
        # The tokenizer never joins characters across white space, so words can be looked up one by one.
        texts, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        if known.cuts_runs and len(texts):
            texts, at = _simpler(texts, at)
        split = [texts[start:end].tobytes().split() for start, end in zip(at[:-1], at[1:])]
        known.learn(set().union(*split))
        for i, words in enumerate(split, start=low):
            packed = b"".join(map(known.__getitem__, words)) + end
            for piece, start in enumerate(range(0, len(packed), 4 * most)):
                part = packed[start : start + 4 * most]
                rows.append(i)
                made.append((piece, start // 4, len(part) // 4, zlib.crc32(part), part))
        piece, start, length, crc, parts = zip(*made)
        columns = [batch.column("doc_id").take(pa.array(rows)), *[pa.array(x, t) for x, t in ((piece, pa.int32()), (start, pa.int64()), (length, pa.int64()), (crc, pa.int64()))]]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        if ids:
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            numbers = np.frombuffer(b"".join(parts), dtype="<i4")
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers if ids == "int" else (numbers - MIDDLE).astype(np.int16))))
            names.append("ids")
        yield pa.RecordBatch.from_arrays(columns, names=names)


def _definition(tokenizer: str | None) -> str:
    path = Path(tokenizer) if tokenizer else Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    return path.read_text(encoding="utf-8")


def _tokenised(docs: DataFrame, definition: str, max_tokens: int, end_id: int, ids: str | None = None) -> DataFrame:
    """Pieces of ``docs``, with their token ids if ``ids`` names a type for them: ``int``, or ``smallint`` for ids less ``MIDDLE``."""
    step = partial(_pieces, most=max_tokens, end_id=end_id, ids=ids)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + (f", ids array<{ids}>" if ids else "")
    return arrow_map_with(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), partial(_Ids, definition), step, schema)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) whole and cut only documents longer than ``max_tokens``.

    ``tokenizer`` is a word-level definition file that splits at white space;
    by default ``word_bpe_49k.json`` in the folder that the environment variable
    TOKENIZER_DIR names. Its text is sent along with the tasks. Every document ends with ``end_id``,
    so a null or empty text is one piece of one token.
    """
    return _tokenised(docs, _definition(tokenizer), max_tokens, end_id)


def best_fit(lengths: np.ndarray, items: np.ndarray, groups_of: np.ndarray, room: int) -> None:
    """Put ``items`` into the fullest group of ``groups_of`` with room for each, longest first; opens groups as needed."""
    placed = groups_of >= 0
    used = np.bincount(groups_of[placed], weights=lengths[placed]).astype(np.int64)
    free = sorted((room - int(n), g) for g, n in enumerate(used) if 0 < n < room)
    new = len(used)
    for i in items[np.argsort(-lengths[items], kind="stable")]:
        size = int(lengths[i])
        k = bisect_left(free, (size, -1))
        if k < len(free):
            left, group = free.pop(k)
        else:
            left, group, new = room, new, new + 1
        groups_of[i] = group
        if left > size:
            insort(free, (left - size, group))


def _cost(lengths: np.ndarray, individual: np.ndarray) -> tuple[int, float]:
    """Groups used, and among equals the one with fuller groups first."""
    fill = np.bincount(individual, weights=lengths)
    return int((fill > 0).sum()), -float((fill**2).sum())


def cross(lengths: np.ndarray, into: np.ndarray, donor: np.ndarray, room: int, rng: np.random.Generator) -> np.ndarray:
    """``into`` with some of ``donor``'s best-filled groups, and displaced items fitted in again."""
    fill = np.bincount(donor, weights=lengths)
    best = np.argsort(-fill, kind="stable")[: max(1, int((fill > 0).sum()) // 2)]
    injected = np.isin(donor, best[rng.random(len(best)) < 0.5])
    hit = np.isin(into, into[injected])
    child = np.where(hit, -1, into)
    child[injected] = donor[injected] + into.max() + 1
    # The emptiest groups are opened as well, so that their items get another chance.
    kept = np.bincount(child[child >= 0], weights=lengths[child >= 0])
    weak = np.flatnonzero((kept > 0) & (kept < room * WELL_FILLED))
    child[np.isin(child, rng.permutation(weak)[: 1 + len(weak) // 4])] = -1
    child[child >= 0] = np.unique(child[child >= 0], return_inverse=True)[1]
    best_fit(lengths, np.flatnonzero(child < 0), child, room)
    return child


def evolve(lengths: np.ndarray, elites: list[np.ndarray], room: int, seed: int) -> np.ndarray:
    """The best grouping found from ``elites``, best-fit decreasing and random orders; stops at the lower bound."""
    rng = np.random.default_rng(seed)
    bound = -(-int(lengths.sum()) // room)
    first = np.full(len(lengths), -1)
    best_fit(lengths, np.arange(len(lengths)), first, room)
    population = [*elites, first]
    if min(_cost(lengths, x) for x in population)[0] > bound:
        while len(population) < POPULATION:
            some = np.where(rng.random(len(lengths)) < 0.5, first, -1)
            best_fit(lengths, np.flatnonzero(some < 0), some, room)
            population.append(some)
    population.sort(key=partial(_cost, lengths))
    for _ in range(GENERATIONS):
        if _cost(lengths, population[0])[0] <= bound:
            break
        children = []
        for _ in range(len(population)):
            a, b = rng.permutation(len(population))[:2]
            children.append(cross(lengths, population[a], population[b], room, rng))
        population = sorted([*population, *children], key=partial(_cost, lengths))[:POPULATION]
    return population[0]


def _island(rows: pd.DataFrame, room: int) -> pd.DataFrame:
    own = rows[rows["migrant"] == 0].sort_values("row")
    guest = rows[rows["migrant"] == 1].sort_values("row")
    lengths = own["length"].to_numpy()
    elites = [x["grouping"].to_numpy() for x in (own, guest) if len(x) and x["grouping"].iloc[0] >= 0]
    pool, island = int(own["pool"].iloc[0]), int(own["island"].iloc[0])
    best = evolve(lengths, elites, room, seed=pool * ISLANDS + island)
    used, squares = _cost(lengths, best)
    fill = np.bincount(best, weights=lengths)[best].astype(np.int64)
    return own.assign(grouping=best, fill=fill, cost=used + 1 + squares / (room * float(room) * (len(best) + 1)))


def _evolved(pieces: DataFrame, room: int, seed: int) -> DataFrame:
    """(row, length, pool, grouping, fill) of the best island of each pool."""
    pools = max(1, -(-pieces.count() // POOL))
    fields = "row bigint, length bigint, pool int, island int, migrant int, grouping bigint"
    dealt = pieces.select(
        "row",
        "length",
        F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(pools)).cast("int").alias("pool"),
        F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])).alias("island"),
        F.lit(0).alias("migrant"),
        F.lit(-1).cast("bigint").alias("grouping"),
    )
    for _ in range(EPOCHS):
        done = land(dealt.groupBy("pool", "island").applyInPandas(partial(_island, room=room), fields + ", fill bigint, cost double"), "islands")
        own = done.drop("fill", "cost")
        next_island = ((F.col("island") + 1) % ISLANDS).cast("int")
        dealt = own.unionByName(own.withColumns({"island": next_island, "migrant": F.lit(1)}))
    costs = done.groupBy("pool", "island").agg(F.first("cost").alias("cost"))
    best = costs.groupBy("pool").agg(F.min_by("island", F.struct("cost", "island")).alias("island"))
    return done.join(best, ["pool", "island"]).select("row", "length", "pool", "grouping", "fill")


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, each at most ``max_tokens`` long (column ``length``).

    Pieces of a sequence follow each other without gaps from offset 0. A piece
    of full length is a sequence of its own. Repeated rows are packed one by
    one. Existing columns of the two names are replaced; other columns stay.
    """
    rows = land(pieces.drop("sequence_id", "offset").withColumn("__row", F.monotonically_increasing_id()), "pieces")
    short = rows.where(F.col("length") < max_tokens).select(F.col("__row").alias("row"), "length")
    first = land(_evolved(short, max_tokens, 1), "first")
    good = F.col("fill") >= max_tokens * WELL_FILLED
    again = land(_evolved(first.where(~good).select("row", "length"), max_tokens, 2), "again")
    placed = first.where(good).withColumn("part", F.lit(0)).unionByName(again.withColumn("part", F.lit(1)))
    # Sequences have at most as many pieces as tokens, so a window over one is bounded.
    before = F.sum("length").over(Window.partitionBy("part", "pool", "grouping").orderBy("row").rowsBetween(Window.unboundedPreceding, -1))
    named = placed.select(
        F.col("row").alias("__row"),
        (F.col("part") + 1 + 4 * (F.col("pool").cast("bigint") * (POOL * 16) + F.col("grouping"))).alias("sequence_id"),
        F.coalesce(before, F.lit(0)).cast("bigint").alias("offset"),
    )
    # Both tables have a row per piece, so neither is ever copied to all tasks.
    joined = rows.join(named.hint("merge"), "__row", "left")
    return joined.withColumns(
        {"sequence_id": F.coalesce("sequence_id", F.col("__row") * 4), "offset": F.coalesce("offset", F.lit(0).cast("bigint"))}
    ).drop("__row")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece with its token ``ids``, as :func:`token_pieces` and :func:`pack` return them.

    A training sequence is the ``ids`` of its rows, joined by ``offset``.
    """
    from tokenizers import Tokenizer

    definition = _definition(tokenizer)
    if max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1) >= 2 * MIDDLE:
        return pack(_tokenised(docs, definition, max_tokens, end_id, "int"), max_tokens)
    # Half the bytes to write and to shuffle.
    packed = pack(_tokenised(docs, definition, max_tokens, end_id, "smallint"), max_tokens)
    return packed.withColumn("ids", F.transform("ids", lambda i: i.cast("int") + MIDDLE))
