"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm import chat_format, fingerprints, mixing, packing, quality, recurrent, sharding
from feedlens.llm.exact_copies import drop_exact_copies, exact_copies
from feedlens.llm.jaccard_join import jaccard_join, keep_one_of_each
from feedlens.llm.language_model import text_probabilities
from feedlens.llm.quality import good_documents, quality_scores
from feedlens.llm.toxicity import toxicity_scores

FIELDS = "doc_id bigint, text string, source string, size int, shared int, kept int"
SPACE = r"[\x20\x09-\x0D]+"


def _texts() -> list[str | None]:
    """Random texts with copies, near copies, odd rows and one very long text."""
    rng = random.Random(1)
    base = [" ".join(rng.choice("abcdefgh") * 2 + str(rng.randrange(60)) for _ in range(n)) for n in (3, 40, 60, 90, 200, 9000)]
    near = [t.replace(t.split()[-1], "other") for t in base[1:]]
    return [*base, *near, base[1], base[1].upper(), base[2].replace(" ", "\n "), None, "", " \t", "one", "one"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, 1, 2, 3) for i, t in enumerate(_texts())]
    # A repeated row, and another text under a known id.
    return spark.createDataFrame([*rows, rows[2], (3, "quite another text", "s1", 1, 2, 3), (None, "no id", None, 1, 2, 3)], FIELDS)


def _grams(text: str | None) -> set:
    words = [w for w in re.split(SPACE, (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_join_finds_every_link(docs):
    rows = [(r.doc_id, _grams(r.text)) for r in docs.collect()]
    want = sorted(
        (repr(i), sum(1 for k, (_, b) in enumerate(rows) if k != n and a and b and len(a & b) >= 0.8 * len(a | b))) for n, (i, a) in enumerate(rows)
    )
    assert sorted((repr(r.doc_id), r.links) for r in jaccard_join(docs).collect()) == want


def test_one_near_duplicate_stays(docs):
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    grams = [g for g in (_grams(r.text) for r in kept.collect()) if g]
    assert not any(len(a & b) >= 0.8 * len(a | b) for i, a in enumerate(grams) for b in grams[:i])


def test_exact_copies_equal_brute_force(docs):
    rows = [(r.doc_id, r.text or "", re.sub(SPACE, "", r.text or "")) for r in docs.collect()]
    for r in exact_copies(docs, hash_all=True).collect():
        digests = {hashlib.sha256(p.encode()).hexdigest(): p for _, _, p in rows}
        group = [(-len(t), i is None, i) for i, t, p in rows if p == digests[r.text_sha256]]
        assert (r.group_size, r.keep_id) == (len(group), min(group)[2])
    assert drop_exact_copies(docs).count() == len({p for _, _, p in rows})


def test_fingerprints_recover_the_shared_paragraphs(spark):
    rng = random.Random(2)
    lines = [str(i) for i in range(300)]
    pairs = [("\n".join(rng.sample(lines, n)), "\n".join(rng.sample(lines, m))) for n, m in ((1, 1), (5, 6), (80, 90), (290, 280))]
    pairs += [(None, ""), ("a\nb", "b\na"), ("a", None)]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "doc_id int, text string, other string")
    for r in fingerprints.compare_versions(rows, "text", {"other": "other"}).collect():
        a, b = (set((t or "").split("\n")) for t in pairs[r.doc_id])
        assert r.near_other == pytest.approx(len(a & b) / len(a | b))
        assert (r.fingerprint == r.other_fingerprint) == (a == b)
        assert (len(set(r.other_removed)), len(set(r.other_added))) == (len(a - b), len(b - a))


def test_recovered_digests_are_those_of_the_changed_paragraphs(spark):
    rows = spark.createDataFrame([("a\nb\nc", "a\nd\nc", 7), ("x", "x", 8)], "text string, new string, row int")
    digest = {p: spark.range(1).select(F.xxhash64(F.lit(p))).first()[0] for p in "bd"}
    found = {r.row: (r.new_removed, r.new_added) for r in fingerprints.compare_versions(rows, "text", {"new": "new"}).collect()}
    assert found == {7: ([digest["b"]], [digest["d"]]), 8: ([], [])}


def test_single_lines_with_an_unchanged_half_are_near(spark):
    rng = random.Random(5)
    old, new = (" ".join(str(rng.randrange(10_000)) for _ in range(200)) for _ in range(2))
    han = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(200))
    pairs = [(old, old[: len(old) // 2] + new[len(new) // 2 :]), ("again " * 50, "again " * 25 + new), (han, han[:100] + new), (old, new)]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "doc_id int, text string, other string")
    near = {r.doc_id: r.near_other for r in fingerprints.compare_versions(rows, "text", {"other": "other"}).collect()}
    assert near[0] > 0.2 and near[1] > 0 and near[2] > 0 and near[3] < 0.05


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs).collect()
    assert sum(t for t in {r.source_size: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(r.taken == r["size"] * len(r.draws) <= 3 * r["size"] for r in rows)
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix(docs).collect()))
    assert mixing.targets([10, 90], [9, 1]) == [30, 70]
    quotas = mixing.split_quotas([7, 100, 0], 5, 1)
    assert quotas.sum(axis=0).tolist() == [7, 100, 0]


def test_mixed_documents_keep_columns_of_any_name(docs):
    named = docs.withColumnRenamed("shared", "shard").withColumnRenamed("kept", "draw")
    taken = {(r.doc_id, r.text_hash): len(r.draws) for r in mixing.mix(named).collect()}
    rows = mixing.mixed_documents(named).withColumn("hash", F.xxhash64("text")).collect()
    assert mixing.mixed_documents(named).columns == named.columns
    found = {k: sum((r.doc_id, r.hash) == k for r in rows) for k in taken}
    repeated = {(r.doc_id, r.hash) for r in named.withColumn("hash", F.xxhash64("text")).groupBy("doc_id", "hash").count().where("count > 1").collect()}
    assert all(found[k] == n for k, n in taken.items() if k not in repeated)


def test_the_mix_does_not_depend_on_how_rows_are_dealt(docs):
    drawn = [sorted(map(repr, mixing.mix(d).select("doc_id", "text_hash", "draws").collect())) for d in (docs.coalesce(1), docs.repartition(7))]
    assert drawn[0] == drawn[1]


def test_packing_cuts_only_long_documents_and_leaves_no_gaps(docs):
    rows = packing.pack_documents(docs, max_tokens=512).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 512
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 512) + 1


def test_packed_rows_hold_the_tokens_of_every_text(docs):
    whole = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))
    rows = packing.pack_documents(docs, max_tokens=512).collect()
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) == r.ids_crc32 for r in rows)
    want = [[*whole.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()]
    assert sorted(tuple(r.ids) for r in rows) == sorted(tuple(t[i : i + 512]) for t in want for i in range(0, len(t), 512))


def test_forgotten_words_keep_their_ids(monkeypatch):
    path = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    monkeypatch.setattr(packing, "REMEMBERED", 3)
    texts = [*_texts()[:5], "é\u00a0ü 漢字\n\t x", "", None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    found = pa.Table.from_batches(packing._pieces(batch, packing._Ids(path.read_text(encoding="utf-8")), 1 << 20, 1, "int"))
    whole = Tokenizer.from_file(str(path))
    assert found["ids"].to_pylist() == [[*whole.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def test_new_words_are_tokenised_together():
    path = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    known, whole, handed = packing._Ids(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path)), []
    tokenise = known._tokenise
    known._tokenise = lambda texts: handed.extend(texts) or tokenise(texts)
    plain = {f"word{i}," for i in range(2000)}
    # Made up for this test: words that hold the mark itself, and names of special tokens.
    odd = {"a\x01b", "\x01", "\x02", "<|endoftext|>x", "é\u0301\u00a0"}
    known.learn({w.encode() for w in plain})
    assert len(handed) <= 10
    known.learn({w.encode() for w in odd})
    assert all(np.frombuffer(known[w.encode()], dtype="<u4").tolist() == whole.encode(w, add_special_tokens=False).ids for w in plain | odd)


def test_words_are_looked_up_without_case_and_marks():
    path = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    known, whole = packing._Ids(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))

    def crcs(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
        return [crc for made in packing._pieces(batch, known, 10**6, 1, None) for crc in made["ids_crc32"].to_pylist()]

    def expected(texts):
        return [zlib.crc32(np.array([*whole.encode(t, add_special_tokens=False).ids, 1], dtype="<u4").tobytes()) for t in texts]

    usual = ["Tower tower, TOWER... tower!", "tower. Tower? (tower)", "Été été, été."]
    assert crcs(usual) == expected(usual)
    assert len(known) <= 12
    # Made up for this test: marks, accents, apostrophes and names of special tokens in any order.
    some = ["a", "B", "é", "É", "×", "ß", "'", "'S", "’", ".", "...", "!", "|", "\u0301", "\u0338", "=", "3", " ", "\n", "\x01", "\x85", "İ", "中", "-", "Word"]
    rng = random.Random(5)
    for bits in (some, [*some, "<|endoftext|>", "<|ENDOFTEXT|>"]):
        odd = ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(1000)]
        assert crcs(odd) == expected(odd)


def test_crossover_keeps_every_item_once():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 60, 200)
    best = packing.evolve(lengths, [], 100, 1)
    assert np.bincount(best, weights=lengths).max() <= 100 and (best >= 0).all()


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    table = sharding.fill_table(names, 1009)
    assert max(np.bincount(table)) - min(np.bincount(table)) <= 1
    fewer = sharding.fill_table(names[:-1], 1009)
    assert np.mean([a != b for a, b in zip(table, fewer) if a != 9]) < 0.2


def test_every_document_gets_a_shard(docs):
    placed = sharding.place(docs, ["a", "b"])
    assert placed.where("shard IS NOT NULL").count() == docs.count()


def test_chat_reads_back_what_was_written(spark):
    # Made-up texts that hold the template's own control strings.
    texts = ["<|im_end|>", "<\\|x", "", "a\n<|", None]
    parts = [{"kind": "text", "text": t, "ref": None, "size": None} for t in texts]
    parts.insert(1, {"kind": "image", "text": None, "ref": "p.png", "size": [56.0, 29.0]})
    turns = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id int, turn int, role string, parts {chat_format.PARTS}")
    row = chat_format.format_turns(turns).first()
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [("image", "p.png", 4)]
    told = "".join(chat_format.unescape(row.formatted[s.start : s.end]) for s in row.loss)
    assert told == "".join(t or "" for t in texts)


def test_turns_of_several_lines_keep_their_role():
    # A made-up turn.
    turn = chat_format.Flattener("user", False)
    turn.visit_text({"text": "one\ntwo\n\nthree"})
    assert chat_format.read_turn(turn.close()) == ("user", "one\ntwo\n\nthree")


def test_language_model_is_normalised_and_learns():
    weights = recurrent.train(np.tile([5, 9, 7, 0], 40_000), np.ones(recurrent.UNITS))
    every = np.stack([np.full(recurrent.UNITS, 5), np.arange(recurrent.UNITS)], axis=1).ravel()
    scores = recurrent.log_probability(weights, every, np.arange(0, len(every) + 1, 2))
    first = recurrent.log_probability(weights, np.array([5]), np.array([0, 1]))
    assert np.exp(scores - first).sum() == pytest.approx(1, abs=1e-3)
    assert np.argmax(scores) == 9


def test_text_probabilities_count_all_tokens(docs):
    rows = text_probabilities(docs, F.coalesce(F.col("doc_id") % 2 == 0, F.lit(True))).collect()
    assert len(rows) == docs.count() and all(r.score < 0 and r.base_score < 0 and r.n_tokens >= 1 for r in rows)


def test_the_network_learns_from_long_texts_too(spark):
    # Made-up texts of 40,000 characters in which every word follows from the one before.
    texts = spark.createDataFrame([(i, "red green blue " * 2700) for i in range(12)], "doc_id bigint, text string")
    for row in text_probabilities(texts).collect():
        assert row.score > 0.5 * row.base_score


def test_leading_axes_equal_the_full_decomposition():
    rng = np.random.default_rng(0)
    rows = (rng.random((900, 300)) * 0.9 ** np.arange(300)).astype(np.float32)
    products = rows.T @ rows
    found = quality._leading_axes(products)
    best = np.linalg.eigvalsh(products)[-quality.DIMENSIONS :].sum()
    assert np.trace(found.T @ products @ found) == pytest.approx(best, rel=1e-4)


def test_classifiers_separate_held_out_texts(spark):
    rng = random.Random(3)

    def plain() -> str:
        return " ".join(rng.choice(["river", "stone", "garden", "window", "letter", "bread"]) for _ in range(60))

    rows = [(i, plain() if i % 4 else "### $$$ " * 30, plain() + (" vileword nastyword" * 3 if i % 4 == 0 else "")) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id bigint, a string, b string")
    labels = frame.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"), (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    learn = F.col("doc_id") < 300
    good = quality_scores(frame.select("doc_id", F.col("a").alias("text")), labels, learn).where("doc_id >= 300").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 > 0) for r in good)
    toxic = toxicity_scores(frame.select("doc_id", F.col("b").alias("text")), labels, learn).where("doc_id >= 300").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in toxic]) > 0.9


def test_toxic_words_are_learned_though_long_ordinary_texts_hold_them_once(spark):
    rng = random.Random(4)
    # Made-up texts: one ordinary text in four holds the word once, toxic ones repeat it.
    rows = []
    for i in range(400):
        text = [rng.choice(["river", "stone", "garden", "window", "letter", "bread"]) for _ in range(200)]
        for k in range(0, 200, 20) if i % 4 == 0 else [0] if i % 4 == 1 and i % 3 else []:
            text[k] = "vileword"
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    found = toxicity_scores(frame, frame, F.col("doc_id") < 300).where("doc_id >= 300").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in found]) > 0.95


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    results = [jaccard_join(none), exact_copies(none), mixing.mix(none), packing.pack_documents(none), text_probabilities(none)]
    results += [toxicity_scores(none, labels), quality_scores(none, labels), sharding.place(none, ["a"]), good_documents(none, labels)]
    results += [fingerprints.compare_versions(none.withColumn("b", F.col("text")), "text", {"b": "b"})]
    assert [r.count() for r in results] == [0] * len(results)


def test_a_lookup_table_needs_a_prime_number_of_slots():
    assert sorted(set(sharding.fill_table(["a", "b", "c"], 67))) == [0, 1, 2]
    with pytest.raises(ValueError, match="prime"):
        sharding.fill_table(["a", "b"], 64)
