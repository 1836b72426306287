"""Token alignment against a brute-force alignment of whole texts, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest

from feedlens.llm.alignment import Vocabularies, align

# Made up for the test: white space of all kinds, control strings, other scripts and a very long text.
TEXTS = [
    None, "", " ", "  a", "a ", "a  ", "a\n b", "a\n  b\n", "x   y z", "tab\t  t", "already a▁ piece mark", "\x00 a b",
    "<|endoftext|> <s> hi</s>", "é日本 語🙂 x", "1 2  3", "don't  we'll", "a\u3000 b", "\n\n  \n a", "a\r\n b", "word \xa0\xa0  x",
    "  \ta  b\x1c c", "a" * 300 + " b", "the same words", "the same words", "unwhitheaeck oftloubt " * 4000,
]


@pytest.fixture(scope="module")
def words() -> Vocabularies:
    folder = Path(os.environ["TOKENIZER_DIR"])
    return Vocabularies((folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes())


def _groups(words: Vocabularies, text: str | None) -> list[tuple[list[int], list[int]]]:
    """The groups of a text that both tokenizers encode whole."""
    if not text:
        return []
    a, b = words.first.encode(" " + text, add_special_tokens=False).ids, words.second.encode(text)
    sides = [(a, [words.first_bytes[i] for i in a]), (b, [words.second_bytes[i] for i in b])]
    if any(b"".join(spelled) != (" " + text).encode() for _, spelled in sides):
        return []
    ends = [{end: i + 1 for i, end in enumerate(accumulate(map(len, spelled)))} for _, spelled in sides]
    cuts = [(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]
    return [(a[i:k], b[j:m]) for (i, j), (k, m) in zip([(0, 0), *cuts], cuts)]


def test_alignment_equals_brute_force(spark, words):
    rows = [(i if i else None, 7, text) for i, text in enumerate([*TEXTS, TEXTS[13]])]
    found = align(spark.createDataFrame(rows, "doc_id bigint, row int, text string"))
    groups = [_groups(words, text) for _, _, text in rows]
    links = Counter((a[-1], b[-1]) for made in groups for a, b in made)
    assert {(r.id_a, r.id_b): r.links for r in found.pairs.collect()} == links
    top = Counter()
    for (_, b), n in links.items():
        top[b] = max(top[b], n)
    want = []
    for (doc_id, _, _), made in zip(rows, groups):
        counts = [(links[a[-1], b[-1]], top[b[-1]]) for a, b in made]
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in made)
        sizes = sum(len(a) for a, _ in made), sum(len(b) for _, b in made), len(made), len(made)
        digest = hashlib.sha256(shown.encode()).hexdigest() if shown else ""
        want.append((doc_id, *sizes, sum(n == most for n, most in counts), sum(n for n, _ in counts), digest))
    assert sorted(map(tuple, found.documents.collect()), key=repr) == sorted(want, key=repr)


def test_no_documents_give_no_rows(spark):
    found = align(spark.createDataFrame([], "doc_id bigint, text string"))
    assert found.documents.count() == 0 and found.pairs.count() == 0
