"""The corpus stages over small rows with missing and repeated ids and columns named like their own."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from agrolake.llm import simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that the operations use inside.
CLASHES = ("size", "odds", "copies", "target", "rank", "id", "component", "kept", "n_words", "n_removed", "block", "ids")


def prose(rng, n):
    """Invented sentences with enough function words to pass the quality rules."""
    return " ".join("the" if k % 5 == 0 else f"word{rng.integers(0, 5000)}" for k in range(n))


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(11)
    passage, copy = prose(rng, 60), prose(rng, 200)
    rows = [(k, prose(rng, 120), "en", ["a", "b", None][k % 3]) for k in range(12)]
    rows += [(k, f"{prose(rng, 150)} {passage} {prose(rng, 150)}", "en", "a") for k in (20, 21)]
    rows += [(k, copy, None, "b") for k in (30, 31, 32)]
    # Different documents that share an id or have none, and rows that occur twice.
    rows += [(40, prose(rng, 100), "en", "a"), (40, prose(rng, 100), "en", "a")]
    rows += [(None, prose(rng, 100), "en", "b"), (None, prose(rng, 100), "en", "b")]
    rows += [rows[0], (50, None, None, None), (51, "", "en", "a"), (52, "too short", "en", "a")]
    rows += [(60, prose(rng, 30_000), "en", "b")]
    return [(i, t, lang, source, len(t or "")) for i, t, lang, source in rows]


@pytest.fixture(scope="module")
def docs(spark, made_up):
    frame = spark.createDataFrame(made_up, SCHEMA)
    return frame.withColumns({c: F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")) for c in CLASHES})


def test_stages_keep_clean_documents_and_columns(spark, docs, made_up):
    stages = dict(corpus_pipeline.STAGES)
    now, texts = docs, {}
    for name in list(stages)[:-1]:
        now = corpus_pipeline.stored(stages[name](spark, now, ""), "tested-stage")
        assert now.schema.simpleString() == docs.schema.simpleString()
        rows = now.collect()
        assert all(r[c] == (None if r.doc_id is None else f"{c} {r.doc_id}") for r in rows for c in CLASHES)
        texts[name] = [(r.doc_id, r.text) for r in rows]
    clean = [(i, t) for i, t, *_ in made_up if t and len(t) > 20]
    by_id = lambda pairs: sorted(pairs, key=lambda p: (p[0] is None, p))
    assert by_id(texts["quality rules"]) == by_id(clean)
    alone = {p for p in clean if p[0] not in (31, 32)}
    assert len(texts["near-duplicates"]) == len(alone) and set(texts["near-duplicates"]) == alone
    lengths = {i: len(t.split()) for i, t in texts["repeated passages"]}
    # Both documents go on with "the", which therefore belongs to the repeated passage.
    assert (lengths[20], lengths[21], lengths[60]) == (360, 299, 30_000)
    assert set(texts["source mix"]) <= set(texts["repeated passages"])
    tokens = stages["tokens"](spark, now, "").collect()
    assert len(tokens) == len(texts["source mix"]) and all(r.exact for r in tokens)


def test_stages_take_an_empty_table(spark):
    now = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, "")
        assert now.count() == 0


def test_paired_anchors_find_the_same_groups(spark):
    rng = np.random.default_rng(2)
    marks = rng.integers(0, 1 << 63, 300).tolist()
    for k in range(600):
        flips = rng.choice(63, rng.integers(0, 7), replace=False).tolist()
        marks.append(marks[k] ^ sum(1 << b for b in flips))
    rows = [(None if k == 5 else k, m) for k, m in enumerate(marks)]
    frame = spark.createDataFrame(rows, "id long, fingerprint long")
    x = np.array(marks).view(np.uint64)
    near = np.bitwise_count(x[:, None] ^ x[None, :]) <= 4
    group = np.arange(len(x))
    while (now := np.where(near, group[None, :], len(x)).min(axis=1)).tolist() != group.tolist():
        group = now
    members = {g: [k for k in np.flatnonzero(group == g).tolist() if k != 5] for g in set(group.tolist())}
    expected = sorted((k, min(members[group[k]])) for k in range(len(x)) if k != 5)
    for large_from in (10, 10_000):
        out = simhash.near_duplicates(frame, 4, large_from).collect()
        assert sorted((r.id, r.component) for r in out if r.id is not None) == expected
