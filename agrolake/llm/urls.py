"""URL filter: allow and block rules held in a cascade of Bloom filters.

A rule names a host and the start of a path, such as ``example.org/docs/``. It fits its host, all
subdomains, and every path that begins with its own; the longest fitting rule decides. A URL can
therefore only be decided by a few *keys*: its last one, two, ... host labels joined to the first
characters of its path. The filter asks for each key whether it is a rule.

The answer comes from a Bloom filter cascade. Level one holds the rules; the keys of the corpus that
it wrongly accepts go into level two; the rules that level two wrongly accepts go into level three,
and so on until no wrong answer is left. The build sees every key of the corpus, so for these keys
the cascade is exact, and no table is joined to judge a URL.

Bounds: the first level's size is chosen so that it wrongly accepts about as many keys as there are
rules, so all levels grow with the rule list and only with the logarithm of the corpus. The bits are
constants of the query plan, which suits lists up to about a hundred thousand rules.

Defined results for odd input: a NULL URL, or one without ``://``, has an empty host and path and
matches nothing; repeated rows are judged alike; input columns pass through, replaced where an added
column has the same name; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASHES = 3
LEVEL_LIMIT = 40


@dataclass(frozen=True)
class UrlRule:
    """``text`` is host and path start, e.g. ``org/``; ``verdict`` is ``allow`` or ``block``."""

    text: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased, with any port) and the path, without query and fragment."""
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def _shapes(rules: list[UrlRule]) -> list[tuple[int, int]]:
    """The (host labels, path characters) of the rules: all a key can look like."""
    parts = [r.text.partition("/") for r in rules]
    return sorted({(host.count(".") + 1, len(slash + path)) for host, slash, path in parts})


def candidate_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Every key of a URL that could be a rule."""
    keys = [
        F.when(
            (F.length(path) >= chars) & (host != ""),
            F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, chars)),
        )
        for labels, chars in shapes
    ]
    return F.array_distinct(F.array_compact(F.array(*keys)))


def _slots(key: Column, level: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(n_bits)) for i in range(HASHES)]


@dataclass(frozen=True)
class Level:
    n_bits: int
    words: tuple[int, ...]  # 64 bits each, as signed longs


def _level(keys: DataFrame, level: int, n_bits: int) -> Level:
    """A Bloom filter over the column ``key``. Spark hashes and gathers the bits by word."""
    spots = keys.select(F.explode(F.array(*_slots(F.col("key"), level, n_bits))).alias("bit"))
    set_bits = spots.groupBy((F.col("bit") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")
    )
    words = [0] * math.ceil(n_bits / 64)
    for row in set_bits.collect():  # at most n_bits / 64 rows, which the rule list bounds
        words[row["word"]] = row["bits"]
    return Level(n_bits, tuple(words))


def _accepts(key: Column, number: int, level: Level) -> Column:
    table = F.lit(list(level.words)).cast("array<bigint>")
    tests = [
        F.getbit(F.get(table, (slot / 64).cast("int")), (slot % 64).cast("int")) == 1
        for slot in _slots(key, number, level.n_bits)
    ]
    out = tests[0]
    for test in tests[1:]:
        out = out & test
    return out


def member(key: Column, cascade: list[Level]) -> Column:
    """Whether ``key`` is listed: the first level to refuse it tells, by its parity."""
    out = F.lit(len(cascade) % 2 == 1)
    for number in reversed(range(len(cascade))):
        out = F.when(_accepts(key, number, cascade[number]), out).otherwise(F.lit(number % 2 == 1))
    return out


def _column(spark: SparkSession, keys: list[str]) -> DataFrame:
    held = F.array(*map(F.lit, keys)).cast("array<string>")
    return spark.range(1).select(F.explode(held).alias("key"))


def build_cascade(listed: DataFrame, others: DataFrame, n_listed: int, n_others: int) -> list[Level]:
    """Levels that tell the keys of ``listed`` from those of ``others`` without error.

    Both have one distinct ``key`` per row and no key in common. ``others`` is read once, for the
    first level; later levels see only what earlier ones let through.
    """
    cascade: list[Level] = []
    inside, outside = listed, others
    # Wrongly accepted keys should be about as many as listed ones.
    rate = min(0.3, max(n_listed, 1) / max(n_others, 1))
    while True:
        number = len(cascade)
        if number == LEVEL_LIMIT:
            raise RuntimeError("the cascade does not settle: a key is both listed and not listed")
        count = n_listed if number == 0 else inside.count()
        if count == 0:
            return cascade
        share = (rate if number == 0 else 0.3) ** (1 / HASHES)
        n_bits = 64 * math.ceil(HASHES * count / -math.log(1 - share) / 64 + 1)
        cascade.append(_level(inside, number, n_bits))
        wrong = outside.where(_accepts(F.col("key"), number, cascade[-1]))
        # A handful of keys per rule: kept as rows of the next level's plan.
        wrong = _column(wrong.sparkSession, [r["key"] for r in wrong.collect()])
        inside, outside = wrong, inside


def url_filter(
    pages: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (NULL when none fits) and ``verdict``."""
    spark = pages.sparkSession
    shapes = _shapes(rules)
    host, path = host_and_path(F.col(url).cast("string"))
    judged = pages.withColumns({"host": host, "path": path})
    keys = candidate_keys(F.col("host"), F.col("path"), shapes)

    texts = [r.text for r in rules]
    universe = judged.select(F.explode(keys).alias("key")).distinct()
    others = universe.where(~F.col("key").isin(texts))
    blocked, allowed = (_column(spark, [r.text for r in rules if r.verdict == v]) for v in ("block", "allow"))
    n_blocked = sum(r.verdict == "block" for r in rules)
    listed = build_cascade(_column(spark, texts), others, len(rules), others.count())
    blocks = build_cascade(blocked, allowed, n_blocked, len(rules) - n_blocked)

    fits = F.filter(keys, lambda k: member(k, listed))
    longest = F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))
    return judged.withColumn("rule", longest["key"]).withColumn(
        "verdict",
        F.when(F.col("rule").isNull(), F.lit(default))
        .when(member(F.col("rule"), blocks), F.lit("block"))
        .otherwise(F.lit("allow")),
    )
