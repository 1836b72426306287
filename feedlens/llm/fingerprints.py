"""Document fingerprints that tell how many paragraphs two versions share.

The paragraphs are the lines of a text. Long lines are cut further after words
that their own hash picks, so that an edit changes only the pieces around it,
also in a text of one long line.

A fingerprint is an invertible Bloom lookup table over a text's paragraphs:
every paragraph digest is added to one cell of each of three tables. The
fingerprint that is returned has a fixed size. To compare two versions, both
get tables with room for all their digests. These are subtracted cell by cell,
which leaves the paragraphs that differ. A cell with one digest left gives it
away; removing it from its other cells uncovers more, until all differing
digests are recovered. If that gets stuck, the comparison is repeated with
twice the cells.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import land

#: Tables of a fingerprint, and bits that choose a cell in each.
TABLES, BITS = 3, 3
#: Cells in each table for every digest when two versions are compared. Empty cells are not
#: stored, so wide tables cost nothing, and nearly every digest has a cell to itself.
ROOM = 4
#: Digests that one task compares.
TOGETHER = 400_000
#: Lines of more bytes are cut, after one word in so many.
LONG, WORDS = 256, 8
#: Letters of Chinese and Japanese, which put no spaces between words: there, every character is a word.
_UNSPACED = r"[\u3005-\u3007\u3041-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def paragraph_digests(text: Column) -> Column:
    """A 64-bit digest of each different paragraph of ``text``; null counts as empty."""

    def cut(words: Column, between: str) -> Column:
        def ended(word: Column, i: Column) -> Column:
            # A repeated word ends a paragraph too: a run of one word has no other place to cut.
            ends = (F.pmod(F.xxhash64(word), F.lit(WORDS)) == 0) | (word == F.get(words, i - 1))
            return F.when(ends & (i < F.size(words) - 1), F.concat(word, F.lit("\n"))).otherwise(word)

        return F.split(F.array_join(F.transform(words, ended), between), "\n")

    def pieces(line: Column) -> Column:
        # A lambda over an array of one value names it, so that it is computed once.
        spaced = F.get(F.transform(F.array(F.split(line, " ")), lambda words: cut(words, " ")), F.lit(0))
        # Only such lines need the slower pattern.
        unspaced = F.get(F.transform(F.array(F.split(line, f"(?<=[ {_UNSPACED}])")), lambda words: cut(words, "")), F.lit(0))
        return F.when(F.octet_length(line) <= LONG, F.array(line)).when(line.rlike(_UNSPACED), unspaced).otherwise(spaced)

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.array_distinct(F.transform(F.flatten(F.transform(lines, pieces)), lambda p: F.xxhash64(p)))


def _mark(key: Column) -> Column:
    """A second hash that shows whether a cell holds a single digest."""
    return F.xxhash64(key, F.lit(1))


def fingerprint(keys: Column) -> Column:
    """The lookup table of some digests as text; the same for the same set."""
    empty = F.struct(*[F.lit(0).cast("bigint").alias(part) for part in ("n", "key", "mark")])

    def added(cell: Column, key: Column) -> Column:
        return F.struct((cell["n"] + 1).alias("n"), cell["key"].bitwiseXOR(key).alias("key"), cell["mark"].bitwiseXOR(_mark(key)).alias("mark"))

    def cell(table: int, i: int) -> Column:
        # Each table goes by other bits of the digest.
        low, bits = F.lit(i << BITS * table), F.lit((1 << BITS) - 1 << BITS * table)
        return F.aggregate(F.filter(keys, lambda k: k.bitwiseAND(bits) == low), empty, added)

    table = F.array(*[cell(t, i) for t in range(TABLES) for i in range(1 << BITS)])
    return F.base64(F.unhex(F.array_join(F.transform(table, lambda c: F.concat(*[F.lpad(F.hex(c[part]), 16, "0") for part in ("n", "key", "mark")])), "")))


def _place(key: Column, table: int) -> Column:
    """Position among all cells of the one that ``key`` goes to in ``table``; tables have ``width`` cells each."""
    return F.col("width") * table + F.pmod(F.xxhash64(key, F.lit(table), "width"), F.col("width"))


def _cell(place: Column, n: Column, key: Column, mark: Column, found: bool = False) -> Column:
    return F.struct(F.lit(found).alias("found"), place.alias("place"), n.alias("n"), key.alias("key"), mark.alias("mark"))


def subtract(pairs: DataFrame) -> DataFrame:
    """The cells in which the digest sets ``a`` and ``b`` of each (``row``, ``other``) differ.

    Digests of ``a`` are added and those of ``b`` taken away, so common ones cancel out.
    """
    sides = F.explode(F.array(*[F.struct(F.lit(n).cast("bigint").alias("n"), F.col(c).alias("keys")) for c, n in (("a", 1), ("b", -1))]))
    digests = pairs.select("row", "other", "width", sides.alias("side")).select("row", "other", "width", "side.n", F.explode("side.keys").alias("key"))
    digests = digests.withColumn("mark", _mark(F.col("key")))
    cells = F.explode(F.array(*[_place(F.col("key"), t) for t in range(TABLES)]))
    return _summed(digests.select("row", "other", "width", F.lit(False).alias("found"), cells.alias("place"), "n", "key", "mark"))


def _summed(cells: DataFrame) -> DataFrame:
    sums = [F.sum("n").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("mark").alias("mark")]
    return cells.groupBy("row", "other", "width", "found", "place").agg(*sums).where("n != 0 OR key != 0 OR mark != 0")


def peel(cells: DataFrame) -> DataFrame:
    """Replace cells by the digests recovered from them.

    A recovered digest is a row with ``found``: the digest is in ``place``, and
    ``n`` is 1 if only the first set has it, -1 if only the second. Rows
    without ``found`` are cells that could not be resolved.
    """
    n, key, mark = F.col("n"), F.col("key"), F.col("mark")
    nothing = F.lit(0).cast("bigint")
    for table in range(TABLES):
        # A digest has one cell in a table, so taking the tables in turn never removes it twice.
        single = ~F.col("found") & (F.floor(F.col("place") / F.col("width")) == table) & (F.abs(n) == 1) & (mark == _mark(key))
        elsewhere = [_cell(_place(key, t), -n, key, mark) for t in range(TABLES) if t != table]
        recovered = F.array(_cell(key, n, nothing, nothing, found=True), *elsewhere)
        same = F.array(F.struct("found", "place", "n", "key", "mark"))
        cells = _summed(cells.select("row", "other", "width", F.explode(F.when(single, recovered).otherwise(same)).alias("cell")).select("row", "other", "width", "cell.*"))
    return cells


def _differences(read: DataFrame, names: list[str]) -> DataFrame:
    """(row, other, left, right): digests that only the text or only version number ``other`` has, where there are any."""
    done, stuck = [], None
    for level in count():
        if stuck is None:
            sets, versions = read, F.explode(F.array(*[F.struct(F.lit(i).alias("other"), F.col(f"__{n}").alias("b")) for i, n in enumerate(names)]))
        else:
            sets = read.join(stuck.groupBy("row").agg(F.collect_set("other").alias("again")), "row")
            each = F.array(*[F.struct(F.lit(i).alias("other"), F.col(f"__{n}").alias("b")) for i, n in enumerate(names)])
            versions = F.explode(F.filter(each, lambda v: F.array_contains("again", v["other"])))
        total = sets.agg(F.sum(sum((F.size(f"__{n}") for n in names), F.size("__text")))).first()[0] or 0
        sets = sets.repartition(total // TOGETHER + 1, "row")
        pairs = sets.select("row", F.col("__text").alias("a"), versions.alias("version")).select("row", "a", "version.*")
        # Room for every digest of both sets, even if none is common.
        pairs = pairs.withColumn("width", (F.size("a") + F.size("b") + 4).cast("bigint") * (ROOM << level))
        sides = [F.collect_list(F.when(F.col("found") & (F.col("n") == n), F.col("place"))).alias(side) for n, side in ((1, "left"), (-1, "right"))]
        tried = land(peel(subtract(pairs)).groupBy("row", "other").agg(F.every("found").alias("clear"), *sides), f"level-{level}")
        done.append(tried.where("clear").drop("clear"))
        stuck = tried.where("NOT clear").select("row", "other")
        if stuck.isEmpty():
            return reduce(DataFrame.unionByName, done)


def compare_versions(rows: DataFrame, text: str, others: Mapping[str, str]) -> DataFrame:
    """Fingerprint the column ``text`` and compare it with other versions in the same row.

    ``others`` maps a name to a column. The result has the columns of ``rows``
    that are no texts compared here, ``fingerprint``, and for each name:

    - ``<name>_fingerprint``;
    - ``near_<name>``: the share of paragraphs that the two versions have in
      common, 1 for the same set and 0 for none;
    - ``<name>_removed`` and ``<name>_added``: digests, as
      :func:`paragraph_digests` gives them, of the paragraphs that only the
      text has, and that only the other version has.

    Existing columns of these names are replaced. A null text is an empty one,
    which has one empty paragraph. Repeated and reordered paragraphs do not
    change a fingerprint.
    """
    names = list(others)
    made = {"fingerprint", *(column for n in names for column in (f"{n}_fingerprint", f"near_{n}", f"{n}_removed", f"{n}_added"))}
    carried = [c for c in rows.columns if c not in {text, *others.values(), *made}]
    digests = {"__text": text} | {f"__{n}": c for n, c in others.items()}
    read = rows.select(F.monotonically_increasing_id().alias("__row"), *carried, *[paragraph_digests(F.col(c)).alias(n) for n, c in digests.items()])
    read = land(read, "digests")
    different = _differences(read.select(F.col("__row").alias("row"), *digests), names)
    # The row's own columns, worked out before the join so that it moves no digests of whole texts.
    own = [F.size(F.col("__text")).alias("__size"), fingerprint(F.col("__text")).alias("fingerprint")]
    own += [fingerprint(F.col(f"__{n}")).alias(f"{n}_fingerprint") for n in names]
    found = different.groupBy(F.col("row").alias("__found")).agg(
        *[F.first(F.when(F.col("other") == i, F.col(side)), ignorenulls=True).alias(f"__{side}_{n}") for i, n in enumerate(names) for side in ("left", "right")],
        *[F.sum(F.when(F.col("other") == i, F.size(side)).otherwise(0)).alias(f"__{side}s_{n}") for i, n in enumerate(names) for side in ("left", "right")],
    )
    joined = read.select("__row", *carried, *own).join(found, F.col("__row") == F.col("__found"), "left")

    def number(side: str, name: str) -> Column:
        return F.coalesce(F.col(f"__{side}s_{name}"), F.lit(0))

    def listed(side: str, name: str) -> Column:
        return F.coalesce(F.col(f"__{side}_{name}"), F.array().cast("array<bigint>"))

    return joined.select(
        *carried,
        "fingerprint",
        *[f"{n}_fingerprint" for n in names],
        *[((F.col("__size") - number("left", n)) / (F.col("__size") + number("right", n))).alias(f"near_{n}") for n in names],
        *[listed(side, n).alias(f"{n}_{end}") for n in names for side, end in (("left", "removed"), ("right", "added"))],
    )
