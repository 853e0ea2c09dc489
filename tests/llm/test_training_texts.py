"""Gap filling, shared openings and sketches against plain versions, over small rows that include odd ones."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrolake.llm import infilling, sketches, tries

WORD = re.compile("[^\x20\x09-\x0D]+")
#: Made-up texts: line ends of every kind, marks of the format, text that looks like half a mark.
TEXTS = [
    None, "", "one line", "\n", "\n\n", "a\nb\nc\nd", "a\nb\nc\nd\n", "é 漢\n😀\r\n\nx", "holds <M> itself\nand more",
    "<\nS>\n<P\n>", "\\E.*\n$1\n", "long\n" * 5000,
]


def test_parts_and_restored_texts(spark):
    rows = [(k % 40, t, f"form {k}") for k, t in enumerate(TEXTS * 8)] + [(None, "x\ny", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = infilling.fill_in_middle(docs, seed=7)
    assert made.columns == ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    made = made.withColumn("back", infilling.restore(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows) and {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        text = r.text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert (r.n_units, r.back) == (len(units), text)
        if not text or "<M>" in text:
            assert (r.form, r.output, r.prefix_chars) == ("plain", text, None)
            continue
        digest = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        draw = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(d % (len(units) + 1) for d in draw[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        spm = draw[3] % 100 < 50
        assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.form, r.prefix_chars, r.middle_chars) == ("spm" if spm else "psm", len(prefix), len(middle))
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
    assert {r.form for r in infilling.fill_in_middle(docs, rate=0).collect()} == {"plain"}
    with pytest.raises(ValueError):
        infilling.fill_in_middle(docs, marks=("<P>", "<S>", "<<>"))


TURNS = "conv_id long, turn long, role string, text string, depth string"


def made_up_turns():
    """Invented turns: shared openings, one very long conversation, copies, NULLs and equal numbers."""
    rng = np.random.default_rng(4)
    rows = []
    for c in range(60):
        for t in range(int(rng.integers(0, 6))):
            rows.append((c, t, ["user", "assistant"][t % 2], f"é{rng.integers(0, 2)}", "x"))
    rows += [(70, t, "user", "é1" if t else "é0", "x") for t in range(90)]
    rows += [(c, 0, "user", "copy", "x") for c in range(80, 120)]
    rows += [(130, None, None, None, None), (130, 0, "user", "b", None), (130, 0, "user", "b", None), (None, 0, "user", "a", None)]
    return rows


@pytest.mark.parametrize("block, short", [(7, 10), (50_000, 10_000)])
def test_trie(spark, monkeypatch, block, short):
    monkeypatch.setattr(tries, "BLOCK", block)
    monkeypatch.setattr(tries.list_places, "__defaults__", (short,))
    rows = made_up_turns()
    talks = {c: [] for c in range(60)} | {500: []}
    for c, t, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(c, []).append((role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, talk in sorted(talks.items()):
        ends[tuple(talk)].append(c)
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[k] for k in children[node])
    expected = sorted(
        (len(n), m[0], members[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest() if ends[n] else "")
        for n, m in members.items()
    )
    everyone = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    trie = tries.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), everyone)
    digests = tries.id_digests(trie.ends).select(F.struct("high", "low").alias("node"), "digest")
    got = trie.nodes.join(digests, "node", "left").collect()
    assert expected == sorted(
        (r.depth, r.conv, -1 if r.parent_conv is None else r.parent_conv, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.digest or "")
        for r in got
    )


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert tries.prefix_trie(none).nodes.count() == 0
    [root] = tries.prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).nodes.collect()
    assert (root.conv, root.depth, root.n_convs, root.n_children, root.n_leaves, root.saved_bytes) == (3, 0, 2, 0, 1, 0)


def shingles(text):
    words = WORD.findall(text or "")
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_containment(spark):
    rng = np.random.default_rng(6)
    soup = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 9999, n))
    long, short = soup(30_000), soup(12)
    half = soup(2000)
    pairs = [
        (long, " ".join(long.split()[500:4500])), (half, " ".join(half.split()[:1000]) + " " + soup(1000)), (soup(900), soup(900)),
        (short, short + " " + soup(8)), ("a b", "a b"), ("a b", "a c"), (None, ""), ("", "a"), ("x y " * 50, "x y " * 90), (half, half),
    ]
    table = spark.createDataFrame(pairs, "a string, b string")
    both = table.select("a", "b", *(sketches.sketch(c).alias(f"s{c}") for c in "ab"), sketches.sketch(F.concat_ws(" | ", "a", "b")).alias("ab"))
    merged = sketches.merged(F.col("sa"), F.col("sb"))
    for r in both.select("*", sketches.containment(F.col("sa"), F.col("sb")).alias("near"), merged.alias("union")).collect():
        a, b = shingles(r.a), shingles(r.b)
        expected = 1.0 if a == b else len(a & b) / min(len(a), len(b)) if a and b else 0.0
        assert r.near == pytest.approx(expected, abs=0 if min(len(a), len(b)) < sketches.LEAST else 0.1)
        # One of eight hashes, or the smallest ones.
        assert len(r.sa) == len(a) if len(a) < sketches.LEAST else len(r.sa) >= sketches.LEAST
        # What the union retains is what the text of both would, but for shingles across their border.
        assert len(set(r.union) - set(r.ab)) <= 8
    assert 3400 < len(both.first().sa) < 4100
    assert table.limit(0).select(sketches.sketch("a")).count() == 0
    texts = both.select(sketches.as_text(F.col("sa")).alias("t")).collect()
    assert len({t.t for t in texts}) == len({frozenset(shingles(a)) for a, _ in pairs})
