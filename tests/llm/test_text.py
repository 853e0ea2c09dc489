"""Text operations against plain brute-force versions, over small rows that include odd ones."""

import collections
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrolake.llm import bpe, lattice, mixing, passages, quality, simhash
from agrolake.llm.common import block_of, words

WORD = re.compile("[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, size long, __block string"


def made_up_docs():
    """Invented word soup: copies, shared passages, odd characters, NULLs and a long text."""
    rng = np.random.default_rng(3)
    soup = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 400, n))
    shared, copy = soup(60), soup(90)
    texts = [soup(30) + "\n" + shared + " " + soup(int(n)) for n in rng.integers(0, 50, 12)]
    texts += [copy] * 5 + [copy + " end", shared + " " + shared, None, "", " \t\r\n", "one", "é 漢字\x85x \x1fy", "a b " * 40]
    texts += [soup(9000), "# line\n# line\n\n# line"]
    return [(k, t, [None, "b", "a"][k % 3], None, "x") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS).repartition(5).cache()


def test_quality_measures(docs):
    for row in quality.quality(docs).collect():
        text = row.text or ""
        found, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = collections.Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
        again = {i + k for i in range(len(found) - 4) if runs[tuple(found[i : i + 5])] > 1 for k in range(5)}
        expected = (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
    kept = quality.passing(docs)
    assert kept.columns == docs.columns
    assert kept.count() == quality.quality(docs).where("kept").count()


@pytest.mark.parametrize("block_chars", [500, 10_000_000])
def test_repeated_passages(docs, monkeypatch, block_chars):
    whole = passages.block_count
    monkeypatch.setattr(passages, "block_count", lambda d, t: whole(d, t, block_chars))
    got = {r.doc_id: r for r in passages.cut_repeats(docs).collect()}
    seen = set()
    for doc_id, text, *_ in made_up_docs():
        found, gone = WORD.findall(text or ""), set()
        for i in range(len(found) - 19):
            window = tuple(found[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        row = got[doc_id]
        assert (row.n_words, row.n_removed) == (len(found), len(gone))
        assert WORD.findall(row.text) == [w for k, w in enumerate(found) if k not in gone]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_without_own_ids_spread_over_blocks(spark, docs, monkeypatch, doc_id):
    shared = docs.withColumn("doc_id", F.lit(doc_id).cast("long"))
    assert shared.select(block_of("doc_id", "text", 8)).distinct().count() > 4
    whole = passages.block_count
    monkeypatch.setattr(passages, "block_count", lambda d, t: whole(d, t, 500))
    seen, expected = set(), []
    for row in shared.select("text").orderBy(F.xxhash64("text")).collect():
        found, gone = WORD.findall(row.text or ""), set()
        for i in range(len(found) - 19):
            window = tuple(found[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected.append((len(found), " ".join(w for k, w in enumerate(found) if k not in gone)))
    got = [(r.n_words, " ".join(WORD.findall(r.text))) for r in passages.cut_repeats(shared).collect()]
    assert sorted(got) == sorted(expected)


def test_simhash_groups(spark, docs):
    rows = simhash.near_duplicates(simhash.fingerprints(docs, shingle=4), 4).collect()
    marks = {r.id: r.fingerprint & (1 << 64) - 1 for r in rows}
    group = {k: k for k in marks}
    for _ in marks:
        group = {a: min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 4) for a in marks}
    assert {r.id: r.component for r in rows} == group
    # A ring of fingerprints, each 4 bits from the next, is one group.
    chain = [(k, int(np.uint64((1 << (4 * k)) - 1).view(np.int64))) for k in range(16)]
    rows = simhash.near_duplicates(spark.createDataFrame(chain, "id long, fingerprint long"), 4).collect()
    assert {r.component for r in rows} == {0}


def test_every_fingerprint_meets_its_neighbours():
    """Any two values that differ in one bit share an anchor at which the first is at home."""
    patterns, begin, end = simhash._offsets(simhash.RADIUS + 1)
    value = np.random.default_rng(0).integers(0, 1 << 23, 300)
    for x in value.tolist():
        anchors = lambda v: [(v ^ int(p), int(p).bit_count()) for s in simhash._syndrome(np.array([v])) for p in patterns[begin[s] : end[s]]]
        home = [a for a, bits in anchors(x) if bits <= simhash.RADIUS]
        assert len(home) == 1
        assert all(home[0] in dict(anchors(x ^ 1 << bit)) for bit in range(23))


def test_mix_reaches_targets(docs):
    sized = docs.withColumn("size", F.size(words(F.col("text"))).cast("long"))
    rows = mixing.mix(sized, mixing.cyclic_weights).collect()
    total = sum(r["size"] for r in rows)
    by_source = collections.defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert 0 <= r.copies <= 3
    assert math.isclose(sum(g[0].target for g in by_source.values()), total)
    for group in by_source.values():
        assert group[0].target <= 3 * group[0].source_size
        # The last gap is closed by one document, so half of the largest is the worst case.
        off = sum(r["size"] * r.copies for r in group) - group[0].target
        assert abs(off) <= max(r["size"] for r in group) / 2
        # No document left out would bring the source closer to its target.
        whole = group[0].target // group[0].source_size
        assert all(abs(off + r["size"]) >= abs(off) for r in group if r.copies == whole)
    again = mixing.mix(sized.repartition(3), mixing.cyclic_weights).collect()
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in again}


def test_long_documents_do_not_end_the_draw(spark):
    sizes = [100 + 37 * k % 600 for k in range(400)] + [60_000, 90_000, 2_000, 5_000]
    rows = [(k, "a", n) for k, n in enumerate(sizes)] + [(k + 1000, "b", 100) for k in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    alike = lambda sources: sources.withColumn("weight", F.lit(1.0))
    got = [r for r in mixing.mix(table, alike, seed=2).collect() if r.source == "a"]
    off = abs(sum(r["size"] * r.copies for r in got) - got[0].target)
    assert off <= min(r["size"] for r in got if not r.copies) / 2


@pytest.mark.parametrize("doc_id", [None, 3])
def test_rows_without_own_ids_reach_the_target(spark, doc_id):
    rows = [(doc_id, "a", 100) for _ in range(400)] + [(doc_id, "b", 50) for _ in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weigh = lambda sources: sources.withColumn("weight", F.when(F.col("source") == "a", 3.0).otherwise(1.5))
    mixed = mixing.mix(table, weigh)
    assert mixed.columns == ["doc_id", "source", "size", "source_size", "target", "copies"]
    got = mixed.collect()
    for source in "ab":
        group = [r for r in got if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in group) - group[0].target) <= group[0]["size"] / 2


def test_excess_is_shared_by_weight(spark):
    table = spark.createDataFrame([("a", 10, 6.0), ("b", 100, 1.0), ("c", 100, 2.0)], "source string, words long, weight double")
    got = {r.source: r.target for r in mixing.share_out(table, 3).collect()}
    # 210 words by 6:1:2 would give a 140; it stops at 30, and 180 go 1:2 to the others.
    assert got == {"a": 30.0, "b": 60.0, "c": 120.0}


def test_bpe_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, codec = Tokenizer.from_file(file), bpe.codec(file)
    for row in bpe.decode(bpe.encode(docs, file), file).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    rng = np.random.default_rng(5)
    parts = ["'", "s", "re", " ", "   ", "\n", "a", "é", "漢", "😀", "<|endoftext|>", "<|endof", "12", "!", "x" * 30]
    for _ in range(300):
        text = "".join(rng.choice(parts, rng.integers(0, 80)))
        assert codec.encode(text, 7).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_lattice_sums_all_segmentations():
    pieces = lattice.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    score = dict(zip(pieces.texts, pieces.scores.tolist()))

    def total(text):
        if not text:
            return 1.0
        out = sum(math.exp(score[text[:n]]) * total(text[n:]) for n in range(1, len(text) + 1) if text[:n] in score)
        if text[0] not in score:
            out += math.exp(sum(score[f"<0x{b:02X}>"] for b in text[0].encode())) * total(text[1:])
        return out

    some = ["the", "thandere", "a", "漢x", "😀", "don't"]
    assert np.allclose(pieces.log_probability(some), [math.log(total("▁" + w)) for w in some])


def segmentations(text, score):
    """Every way to cut ``text``: its pieces and its probability; a character without a piece is spelled in bytes."""
    if not text:
        return [((), 1.0)]
    heads = [((text[:n],), text[n:]) for n in range(1, len(text) + 1) if text[:n] in score]
    if text[0] not in score:
        heads.append((tuple(f"<0x{b:02X}>" for b in text[0].encode()), text[1:]))
    return [
        (head + rest, math.exp(sum(score[p] for p in head)) * share)
        for head, tail in heads for rest, share in segmentations(tail, score)
    ]


def test_scores_equal_a_plain_model(spark):
    """The whole model worked out by listing all segmentations, on invented short words."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["the cat sat", "the Cat", "a hat \u6f22x", "then", None, "", "cats and hats", "the unseen zq\x01 hat", "a a a"]
    held = [k % 3 == 1 for k in range(len(texts))]
    table = spark.createDataFrame(list(zip(range(len(texts)), texts, held)), "doc_id long, text string, held boolean")
    got = {r.id: r.score for r in lattice.score_texts(table, F.col("held"), file).collect()}

    tokens = [WORD.findall((t or "").lower()) for t in texts]
    count = collections.Counter(w for ws, h in zip(tokens, held) if not h for w in ws)
    ends = held.count(False)
    total, distinct = sum(count.values()) + ends, len(count) + 1
    pieces = lattice.Pieces.load(file)
    first = dict(zip(pieces.texts, pieces.scores.tolist()))
    uses = dict.fromkeys(first, 0.01)
    for word in count:
        ways = segmentations("\u2581" + word, first)
        whole = sum(share for _, share in ways)
        for parts, share in ways:
            for part in parts:
                uses[part] += share / whole
    everything = sum(uses.values())
    fitted = {piece: math.log(n / everything) for piece, n in uses.items()}

    def log10(n, spelled):
        return math.log10(max(n - lattice.DISCOUNT, 0) / total + lattice.DISCOUNT * distinct / total * spelled)

    for k, found in enumerate(tokens):
        spelled = [sum(share for _, share in segmentations("\u2581" + w, fitted)) * (1 - lattice.END_SHARE) for w in found]
        expected = sum(log10(count[w], p) for w, p in zip(found, spelled)) + log10(ends, lattice.END_SHARE)
        assert math.isclose(got[k], expected, rel_tol=1e-6), texts[k]


def test_text_scores(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = lattice.score_texts(docs, F.col("doc_id") % 5 == 1, file).collect()
    tokens = {k: [w.lower() for w in WORD.findall(t or "")] + [None] for k, t, *_ in made_up_docs()}
    count = collections.Counter(w for k, ws in tokens.items() if k % 5 != 1 for w in ws)
    n, v = sum(count.values()), len(count)
    for r in rows:
        own = tokens[r.id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own), rel_tol=1e-9)
        assert r.score < 0 and math.isfinite(r.score)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert quality.quality(none).count() == 0
    assert passages.cut_repeats(none).count() == 0
    assert simhash.near_duplicates(simhash.fingerprints(none)).count() == 0
    assert mixing.mix(none, mixing.cyclic_weights).count() == 0
    assert lattice.score_texts(none, F.lit(False), file).count() == 0
    codes = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert bpe.decode(bpe.encode(none, codes), codes).count() == 0
