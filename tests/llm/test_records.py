"""Chat, archives, URL rules and vectors: exact round trips and brute force over small rows."""

import hashlib
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrolake.llm import chat, embeddings, queries, urls, warc
from agrolake.session import checkpoint_root, work_dir

CHAT = "conv_id long, turn long, role string, text string"


def test_generated_chat_comes_back(spark):
    """Made-up texts from the pieces that the template consists of."""
    rng = np.random.default_rng(8)
    pieces = ["#", "##", "####", "\\", "<", "</turn>", "/turn>", "\n", " ", "### x: ", "a"]
    texts = ["".join(rng.choice(pieces, rng.integers(0, 9))) for _ in range(600)] + ["#" * n for n in range(12)]
    rows = [(k // 3, k % 3, "assistant" if k % 3 else "user", t) for k, t in enumerate(texts)] + [(None, 0, "user", "#" * k) for k in (4, 4, 5)]
    out = chat.format_chat(spark.createDataFrame(rows, CHAT))
    got = out.select("*", chat.parse(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert all(r.identical for r in got)
    for r in got:
        if r.conv_id is not None:
            source = [(role, text) for c, _, role, text in rows if c == r.conv_id]
            assert [tuple(t) for t in r.turns] == source
            assert r.loss == "".join(text for role, text in source if role == "assistant")
    assert sorted(len(r.turns) for r in got if r.conv_id is None) == [1, 2]


def test_page_archive_rolls_its_files(spark, tmp_path):
    # Made-up pages of hex digits, which pack to about half: 6 MB in one shard.
    html = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1500)), lambda k: F.sha2(F.concat_ws("-", "id", k), 256)), "")
    pages = spark.range(64).select(F.col("id").alias("page_id"), F.lit("http://a.org/").alias("url"), html.alias("html"))
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    before = set(Path(checkpoint_root(spark)).rglob("*-0001.warc.gz"))
    assert queries.page_archive(spark, str(tmp_path)).count() == 64
    assert set(Path(checkpoint_root(spark)).rglob("*-0001.warc.gz")) - before


def test_long_vectors_meet():
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, 500, 1024))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(0.19) * b / np.linalg.norm(b, axis=1, keepdims=True)
    for items in (1000, 2_000_000):
        x, y = (embeddings.probes(v, embeddings.setting_for(items, 1024)) for v in (a, b))
        met = ((x[:, :, :1] == y) | (y[:, :, :1] == x)).any(axis=(1, 2)).mean()
        assert met >= 0.985


def test_chat_comes_back(spark):
    # Made-up turns that look like parts of the template.
    rows = [
        (1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"\### Assistant: </turn> ok"),
        (2, 0, "user", "ends in \\"), (2, 1, "assistant", "\n</turn>\n### x: \\\\###\\"), (2, 2, None, None),
        (3, 0, "as:si%3A#<\n", ""), (3, 1, "assistant", "</turn>\n"), (3, 2, "assistant", "plain 😀"),
    ]
    out = chat.format_chat(spark.createDataFrame(rows, CHAT))
    out = out.select("*", chat.parse(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for r in out.collect():
        source = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert r.identical and [tuple(t) for t in r.turns] == source
        assert r.loss == "".join(text for role, text in source if role == "assistant")
    assert chat.format_chat(spark.createDataFrame([], CHAT)).count() == 0


PAGES = "page_id long, url string, html string"


def test_archives(spark):
    long = "<p>ü</p>" * 50
    rows = [(k, f"http://a.org/{k}", f"{long}{k % 4}") for k in range(40)]
    rows += [(50, None, None), (51, "bad\r\nX: 1", "short"), (52, "u", "short"), (None, "n", "x" * 200)]
    pages = spark.createDataFrame(rows, PAGES)
    made = []
    for parts in (2, 7):
        folder = work_dir(spark, "archive")
        warc.write_archives(pages.repartition(parts), folder, "2025-01-01T00:00:00Z", shard_bytes=4000, roll_bytes=500)
        made.append(sorted(map(tuple, spark.read.parquet(f"{folder}/manifest").collect())))
    assert made[0] == made[1] and len(made[0]) > 3
    got = {r.id: r for r in warc.read_archives(spark, folder, payload=True).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        data, r = (html or "").encode(), got[page_id]
        first = page_id % 4 if page_id is not None and 4 <= page_id < 40 else None
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if first is None else ("revisit", first))
        assert bytes(r.payload) == (data if first is None else b"")
    folder = work_dir(spark, "archive")
    assert warc.write_archives(spark.createDataFrame([], PAGES), folder, "2025-01-01T00:00:00Z").count() == 0
    assert warc.read_archives(spark, folder).count() == 0


def test_longest_url_rule_wins(spark):
    rules = [urls.UrlRule("org/", "allow"), urls.UrlRule("example.org/es/", "block"), urls.UrlRule("com/de/", "block")]
    expected = {
        "http://www.Example.org/es/1?x": ("example.org/es/", "block"), "http://example.org/ES/": ("org/", "allow"),
        "https://notexample.org/es/": ("org/", "allow"), "http://a.com/de/#x": ("com/de/", "block"),
        "http://a.com/de": (None, "allow"), "http://org": (None, "allow"), "org/": (None, "allow"), None: (None, "allow"),
    }
    table = spark.createDataFrame([(u, "x") for u in expected], "url string, host string")
    assert {r.url: (r.rule, r.verdict) for r in urls.url_filter(table, rules).collect()} == expected
    assert urls.url_filter(table.limit(0), rules).count() == 0


def plain_verdict(url, rules):
    """The longest fitting rule, found by trying them all."""
    _, mark, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if mark else ""
    path = re.split("[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule in rules:
        name, _, start = rule.text.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append(rule)
    best = max(fits, key=lambda r: len(r.text), default=urls.UrlRule(None, "allow"))
    return host, path, best.text, best.verdict


def test_generated_urls_are_judged_as_by_trying_all_rules(spark):
    """Invented addresses whose parts often agree with those of the rules."""
    rng = np.random.default_rng(11)
    pick = lambda some, low, high: [str(c) for c in rng.choice(some, rng.integers(low, high))]
    host = lambda high: ".".join(pick(["a", "bb", "org", "com", "x-1"], 1, high))
    path = lambda: "".join(pick(["d", "e", "/", "1", "\u00e9"], 0, 4))
    texts = sorted({f"{host(4)}/{path()}" for _ in range(60)})
    rules = [urls.UrlRule(t, str(rng.choice(["allow", "block"]))) for t in texts]
    some = [None, "", "://", "http://", "a.org/d", "http:///d", "http://.org/", "http://org./", "x://a.org://b"]
    for _ in range(1500):
        name = host(5)
        tail = "".join(pick(["/", "?", "#", "d", "e", "://", "1", "\u00e9", "D"], 0, 6))
        some.append(f"{rng.choice(['http', 'HTTPS', ''])}://{name.upper() if rng.random() < 0.2 else name}{tail}")
    table = spark.createDataFrame([(u,) for u in some], "url string")
    judged = urls.url_filter(table, rules).collect()
    assert len(judged) == len(some) and {r.verdict for r in judged if r.rule} == {"allow", "block"}
    for r in judged:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(r.url, rules), r.url


def test_url_cascade_is_exact(spark):
    keys = [f"k{n}" for n in range(6000)]
    frame = lambda some: spark.createDataFrame([(k,) for k in some], "key string")
    cascade = urls.build_cascade(frame(keys[:200]), frame(keys[200:]), 200, 5800)
    assert len(cascade) > 1
    listed = frame(keys).where(urls.member(F.col("key"), cascade)).collect()
    assert sorted(r.key for r in listed) == sorted(keys[:200])


def test_vectors_that_share_an_id(spark):
    a, b, c = [1.0, 0.0, 0.0], [1.0, 0.05, 0.0], [0.0, 0.0, 1.0]
    rows = [(5, a), (5, b), (3, a), (7, c), (5, c), (9, [0.0, 1.0, 0.0])]
    out = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.id, r.n_links, r.component) for r in out) == [(3, 2, 3), (5, 1, 5), (5, 2, 3), (5, 2, 3), (7, 1, 5), (9, 0, 9)]
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


@pytest.mark.parametrize("large_from", [embeddings.LARGE_FROM, 0])
def test_vector_links(spark, monkeypatch, large_from):
    monkeypatch.setattr(embeddings, "LARGE_FROM", large_from)
    rng = np.random.default_rng(0)
    rows = []
    for _ in range(120):
        centre = rng.normal(size=20)
        rows += [(len(rows) + k, (centre + rng.normal(size=20) * 0.3).tolist()) for k in range(3)]
    odd = [(900, [1.0] * 20), (901, [2.0] * 20), (902, None), (903, []), (904, [0.0] * 20), (905, [float("nan")] * 20), (906, [None] * 20)]
    got = {r.id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    x = np.array([v for _, v in rows + odd[:2]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    found = sum(got[k].n_links for k, _ in rows + odd[:2])
    assert 0.97 * (near.sum() - len(x)) <= found <= near.sum() - len(x)
    assert got[901].component == 900 and got[901].n_links == 1
    group = np.arange(len(x))
    while (now := np.where(near, group[None, :], len(x)).min(axis=1)).tolist() != group.tolist():
        group = now
    ids = [k for k, _ in rows + odd[:2]]
    exact = [(got[k].n_links, got[k].component) == (near[n].sum() - 1, ids[group[n]]) for n, k in enumerate(ids)]
    assert np.mean(exact) >= 0.97
    assert all((got[k].n_links, got[k].component) == (0, k) for k in range(902, 907))
