"""Long word passages that repeat across documents: find them, keep the first, cut the rest.

A *window* is a run of ``WINDOW`` words. A word is cut when some window over it occurs earlier in the
corpus: in a document with a smaller id, or further up in the same one. Words are separated by ASCII
white space and otherwise compared as they are.

The work has four steps, each linear in the corpus and held in blocks of bounded size:

1. *Confirm what recurs.* Every window contains a characteristic phrase: of its eight-word phrases,
   the one with the smallest hash. Equal windows have equal phrases, so only a phrase that occurs
   twice somewhere can belong to a repeated passage. Phrase hashes are shuffled packed into arrays.
2. *Locate.* Each block of documents compiles the recurring phrases it contains into an Aho-Corasick
   automaton, in which a word is two letters, and streams its documents through it. All automata together are the sharded index; none
   is larger than its block, and each document passes through one.
3. *Compare.* Windows around located phrases are compared across blocks by 128-bit hash; the first
   in the corpus stays. Copies within a block are settled there, so a passage that a third of all
   documents share costs one entry per block.
4. *Cut.* The positions to cut return to their blocks.

Defined results for odd input: a NULL or empty text has no words and comes back empty; a text
shorter than a window is never cut; rows with the same id count as one after the other, in the
order of a hash of their texts; rows without an id come last; a very long text stays whole within its
block; an empty table gives an empty result. All other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.llm import common
from agrolake.llm.common import block_of, stored, task_count

WINDOW = 20
PHRASE = 8
#: Text of one block, in bytes. A block's words take about thirty times as much while they are compared.
BLOCK_BYTES = 8_000_000
#: Phrases per window.
SPAN = WINDOW - PHRASE + 1
#: Documents are hashed in slices of about this many bytes, which bounds the tables of powers.
SLICE = 1 << 20
#: Text whose phrases are worked out together when the corpus is scanned.
PASS_BYTES = 8 << 20
#: Words that are streamed through an automaton at once.
STREAM = 1 << 17

_U = np.uint64
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so each has an inverse modulo 2**64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to n; those for very long texts are not held."""
    held = _tables.get(base)
    if held is None or len(held[0]) <= n:
        size = max(n + 1, SLICE * 2)
        pair = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, dtype=_U)
            steps[0] = 1
            pair.append(np.multiply.accumulate(steps))
        held = (pair[0], pair[1])
        if size <= SLICE * 2:
            _tables[base] = held
    return held


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    return x ^ (x >> _U(29))


class Words:
    """The words of a column of texts: byte ranges, hashes, and the document each belongs to."""

    def __init__(self, texts: pa.Array, hashed: bool = True):
        texts = texts.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.bytes = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
        self.text_at = offsets
        starts, ends, docs, hashes = [], [], [], []
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
            low, high = int(offsets[first]), int(offsets[last])
            piece = self.bytes[low:high]
            edge = np.ones(len(piece) + 1, dtype=bool)
            edge[:-1] = _SPACE[piece]
            inner = edge[:-1].copy()
            # A word also starts where its document does.
            begins = ~inner
            begins[1:] &= inner[:-1]
            heads = offsets[first:last] - low
            heads = heads[heads < len(piece)]
            begins[heads] = ~inner[heads]
            finishes = ~inner & edge[1:]
            tails = offsets[first + 1 : last + 1] - low - 1
            tails = tails[tails >= 0]
            finishes[tails] = ~inner[tails]
            s, e = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
            if hashed:
                hashes.append([self._hash(piece, s, e, base) for base in _BASES])
            docs.append(np.searchsorted(offsets[first + 1 : last + 1] - low, s, "right") + first)
            starts.append(s + low)
            ends.append(e + low)
            first = last
        none = np.zeros(0, np.int64)
        self.start = np.concatenate(starts or [none])
        self.end = np.concatenate(ends or [none])
        self.doc = np.concatenate(docs or [none])
        self.hash = [np.concatenate([h[k] for h in hashes] or [np.zeros(0, _U)]) for k in (0, 1)]

    @staticmethod
    def _hash(piece: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
        """Of each byte range: the difference of two running sums, moved to power zero."""
        up, down = _powers(base, len(piece))
        total = np.zeros(len(piece) + 1, dtype=_U)
        np.cumsum((piece.astype(_U) + _U(1)) * up[: len(piece)], out=total[1:])
        return _mix((total[end] - total[start]) * down[start] + (end - start).astype(_U))

    def runs(self, length: int, which: int = 0) -> np.ndarray:
        """A hash for the ``length`` words from each word on; runs may cross documents."""
        n = len(self.start) - length + 1
        if n <= 0:
            return np.zeros(0, _U)
        h, out = self.hash[which], np.zeros(n, dtype=_U)
        for k in range(length):
            out = out * _U(_BASES[which]) + h[k : k + n]
        return _mix(out)

    def window_phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows inside one document (their first word), where the phrase of each starts, and
        the hashes of all phrases."""
        phrases = self.runs(PHRASE)
        n = len(self.start) - WINDOW + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), phrases
        least, at = phrases[:n].copy(), np.zeros(n, dtype=np.int64)
        for k in range(1, SPAN):
            other = phrases[k : k + n]
            less = other < least
            least[less] = other[less]
            at[less] = k
        windows = np.flatnonzero(self.doc[:n] == self.doc[WINDOW - 1 :])
        return windows, windows + at[windows], phrases


def _packed(keys: list[np.ndarray], columns: list[np.ndarray]) -> Iterator[tuple[tuple[int, ...], list[bytes]]]:
    """Rows with equal ``keys`` packed into one: their key and each column's values as bytes."""
    if not len(columns[0]):
        return
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    columns = [c[order] for c in columns]
    new = np.zeros(len(order), dtype=bool)
    new[0] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    cuts = np.append(np.flatnonzero(new), len(order))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield tuple(int(k[a]) for k in keys), [c[a:b].tobytes() for c in columns]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def _unpack(table: pa.Table, name: str, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column, and the row that each came from."""
    cells = table[name].to_pylist()
    size = np.dtype(dtype).itemsize
    lengths = np.array([len(c) // size for c in cells], dtype=np.int64)
    return np.frombuffer(b"".join(cells), dtype=dtype), np.repeat(np.arange(len(cells)), lengths)


PHRASES = pa.schema([("shard", pa.int32()), ("blocks", pa.binary()), ("hashes", pa.binary())])
FOUND = pa.schema([("block", pa.int32()), ("hashes", pa.binary())])
WINDOWS = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32())]
    + [(n, pa.binary()) for n in ("hash", "more", "id", "mark", "start", "at", "known")]
)
CUTS = pa.schema([("block", pa.int32()), ("at", pa.binary())])


def block_count(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    return common.block_count(docs, text, block_bytes)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that their texts have about ``PASS_BYTES``, or are one long text."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch.column("text")).fill_null(0), dtype=np.int64)
        part = np.cumsum(sizes) // PASS_BYTES
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            yield batch.slice(a, b - a)


def _phrases_of(n_blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words = Words(batch.column("text"))
            _, at, phrases = words.window_phrases()
            at = np.unique(at)
            h, block = phrases[at], np.asarray(batch.column("block"))[words.doc[at]]
            # Two of a kind show that a phrase recurs; more would only burden its shard.
            order = np.lexsort((h, block))
            h, block = h[order], block[order]
            keep = np.ones(len(h), dtype=bool)
            keep[2:] = (h[2:] != h[:-2]) | (block[2:] != block[:-2])
            h, block = h[keep], block[keep]
            shard = (h % _U(n_blocks)).astype(np.int32)
            rows = [(*key, *packed) for key, packed in _packed([shard], [block.astype(np.int32), h])]
            yield from _table(rows, PHRASES).to_batches()

    return run


def _recurring(table: pa.Table) -> pa.Table:
    """Phrases of one shard that occur more than once, for each block that has them."""
    (h, _), (block, _) = _unpack(table, "hashes", _U), _unpack(table, "blocks", np.int32)
    order = np.lexsort((block, h))
    h, block = h[order], block[order]
    twice = np.zeros(len(h), dtype=bool)
    same = h[1:] == h[:-1]
    twice[1:] |= same
    twice[:-1] |= same
    first = np.ones(len(h), dtype=bool)
    first[1:] = ~same | (block[1:] != block[:-1])
    chosen = twice & first
    rows = [(*key, packed[0]) for key, packed in _packed([block[chosen]], [h[chosen]])]
    return _table(rows, FOUND)


def _in_order(docs: pa.Table, doc_id: str, text: str) -> pa.Table:
    return docs.sort_by([(doc_id, "ascending"), ("__mark", "ascending"), (text, "ascending")]).combine_chunks()


def _letters(hashes: np.ndarray) -> str:
    """Words as two letters each, taken from their hashes: short paths and few branches in an automaton.

    Phrases that are spelled alike by chance only add windows to the comparison.
    """
    return (hashes >> _U(48)).astype("<u2").tobytes().decode("latin-1")


def _locate(words: Words, at: np.ndarray) -> np.ndarray:
    """Marks every word at which one of the phrases that start at ``at`` stands."""
    found = np.zeros(len(words.start) + 1, dtype=bool)
    phrase = 2 * PHRASE
    automaton = ahocorasick.Automaton()
    spelled = _letters(words.hash[0][at[:, None] + np.arange(PHRASE)].ravel())
    for k in range(0, len(spelled), phrase):
        automaton.add_word(spelled[k : k + phrase], 0)
    automaton.make_automaton()
    for low in range(0, len(words.start), STREAM):
        line = _letters(words.hash[0][low : low + STREAM + PHRASE - 1])
        stops = np.fromiter((stop for stop, _ in automaton.iter(line)), np.int64) + 1
        # A match that begins between the letters of a word is none.
        found[low + stops[stops % 2 == 0] // 2 - PHRASE] = True
    return found


def _windows_of(n_blocks: int, doc_id: str, text: str):
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        if not docs.num_rows or not found.num_rows:
            return _table([], WINDOWS)
        docs = _in_order(docs, doc_id, text)
        block = docs["__block"][0].as_py()
        words = Words(docs[text].chunk(0))
        windows, at, phrases = words.window_phrases()
        recurring, _ = _unpack(found, "hashes", _U)
        own, where = np.unique(phrases[np.unique(at)], return_index=True)
        spots = np.unique(at)[where][np.isin(own, recurring)]
        if not len(spots):
            return _table([], WINDOWS)
        located = _locate(words, spots)
        windows = windows[located[at]]
        h, more = words.runs(WINDOW)[windows], words.runs(WINDOW, 1)[windows]
        order = np.lexsort((windows, more, h))
        windows, h, more = windows[order], h[order], more[order]
        again = np.zeros(len(h), dtype=bool)
        again[1:] = (h[1:] == h[:-1]) & (more[1:] == more[:-1])
        known = windows[again].astype(np.int32)
        first = ~again
        windows, h, more = windows[first], h[first], more[first]
        doc = words.doc[windows]
        ids = np.asarray(docs[doc_id].fill_null(np.iinfo(np.int64).max)).astype(np.int64)[doc]
        mark = np.asarray(docs["__mark"]).astype(np.int64)[doc]
        start = (windows - np.searchsorted(words.doc, doc)).astype(np.int32)
        shard = (h % _U(n_blocks)).astype(np.int32)
        rows = [
            (key[0], block, *packed, b"")
            for key, packed in _packed([shard], [h, more, ids, mark, start, windows.astype(np.int32)])
        ]
        rows.append((block % n_blocks, block, b"", b"", b"", b"", b"", b"", known.tobytes()))
        return _table(rows, WINDOWS)

    return run


def _not_first(table: pa.Table) -> pa.Table:
    """Of the windows of one shard, those with an equal before them, for each block."""
    h, row = _unpack(table, "hash", _U)
    more, ids, marks, start, at = (
        _unpack(table, name, kind)[0]
        for name, kind in (("more", _U), ("id", np.int64), ("mark", np.int64), ("start", np.int32), ("at", np.int32))
    )
    blocks = np.asarray(table["block"])
    order = np.lexsort((start, marks, ids, more, h))
    h, more = h[order], more[order]
    later = np.zeros(len(h), dtype=bool)
    later[1:] = (h[1:] == h[:-1]) & (more[1:] == more[:-1])
    at, block = at[order][later], blocks[row][order][later]
    rows = [(*key, packed[0]) for key, packed in _packed([block], [at])]
    known = zip(blocks.tolist(), table["known"].to_pylist())
    return _table(rows + [(b, k) for b, k in known if k], CUTS)


def _cutter(doc_id: str, text: str, schema: pa.Schema):
    def run(docs: pa.Table, cuts: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return schema.empty_table()
        docs = _in_order(docs, doc_id, text)
        words = Words(docs[text].chunk(0), hashed=False)
        n = len(words.start)
        cover = np.zeros(n + 1, dtype=np.int32)
        at, _ = _unpack(cuts, "at", np.int32)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + WINDOW, -1)
        gone = np.cumsum(cover)[:n] > 0
        n_docs = docs.num_rows
        n_words = np.bincount(words.doc, minlength=n_docs)
        n_removed = np.bincount(words.doc[gone], minlength=n_docs)
        texts = docs[text].fill_null("").to_pylist()
        first = np.searchsorted(words.doc, np.arange(n_docs + 1))
        for doc in np.flatnonzero(n_removed).tolist():
            a, b = first[doc], first[doc + 1]
            low, high = words.text_at[doc], words.text_at[doc + 1]
            # A cut reaches from its first word to the next word that stays.
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone[a:b], [False]))))
            begins = np.append(words.start[a:b], high)
            data, kept, position = words.bytes, [], low
            for x, y in zip(edges[::2].tolist(), edges[1::2].tolist()):
                kept.append(data[position : begins[x]].tobytes())
                position = begins[y]
            kept.append(data[position:high].tobytes())
            texts[doc] = b"".join(kept).decode("utf-8")
        columns = {name: docs[name] for name in docs.column_names}
        columns |= {text: pa.array(texts, pa.string()), "n_words": pa.array(n_words), "n_removed": pa.array(n_removed)}
        return pa.Table.from_arrays([columns[f.name].cast(f.type) for f in schema], schema=schema)

    return run


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the counts ``n_words`` (before) and
    ``n_removed``. ``doc_id`` must be an integer column."""
    from pyspark.sql.pandas.types import to_arrow_schema

    docs = docs.drop("n_words", "n_removed").withColumn(doc_id, F.col(doc_id).cast("long"))
    n_blocks = block_count(docs, text)
    block = block_of(doc_id, text, n_blocks)

    phrases = docs.select(F.col(text).alias("text"), block.alias("block")).mapInArrow(
        _phrases_of(n_blocks), "shard int, blocks binary, hashes binary"
    )
    found = stored(
        phrases.groupBy("shard").applyInArrow(_recurring, "block int, hashes binary"), "recurring-phrases"
    )

    blocks = docs.withColumns({"__block": block, "__mark": F.xxhash64(text)}).repartition(
        task_count(docs.sparkSession, n_blocks), "__block"
    )
    located = (
        blocks.select(doc_id, text, "__block", "__mark")
        .groupBy("__block")
        .cogroup(found.groupBy("block"))
        .applyInArrow(
            _windows_of(n_blocks, doc_id, text),
            "shard int, block int, hash binary, more binary, id binary, mark binary, start binary, at binary, known binary",
        )
    )
    cuts = located.groupBy("shard").applyInArrow(_not_first, "block int, at binary")
    result = docs.withColumn("n_words", F.lit(0).cast("long")).withColumn("n_removed", F.lit(0).cast("long")).schema
    return (
        blocks.groupBy("__block")
        .cogroup(cuts.groupBy("block"))
        .applyInArrow(_cutter(doc_id, text, to_arrow_schema(result)), result)
    )
