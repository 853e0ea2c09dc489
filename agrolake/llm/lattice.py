"""Text probability under a subword model, summed over every way to cut each word into pieces.

The pieces and their first scores come from an existing ``sentencepiece`` vocabulary. Scores that are
ranks, as BPE vocabularies have them, are read as a Zipf law. One pass of expectation-maximisation
over the distinct words of the training part turns them into log probabilities.

Words are independent and pieces never cross white space, so a text's probability is the product of
its words' and of its end. A word that occurs in training is itself one more edge of its lattice: it
keeps its discounted share of the counts, and the discounts are what the subword lattice spreads over
all words. All together is a proper distribution over texts.

The forward recursion runs once per distinct word, not per occurrence. Documents are held in blocks
of bounded size; a block asks for the values of its distinct words, so neither the vocabulary nor any
document-word table has to fit anywhere.

Defined results for odd input: a NULL, empty or blank text has one token, its end; a text or word of
any length is scored whole; repeated rows are counted and scored each; with nothing to train on,
words are scored by the vocabulary alone; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolake.llm.common import block_count, block_of, stored, task_count

WORD_START = "▁"
#: Taken from each training word's count and given to the subword lattice.
DISCOUNT = 0.7
#: Share of the lattice's mass that is kept for the end of a text.
END_SHARE = 1e-3
#: Characters of words whose lattices are computed together.
LATTICE_CHARS = 200_000

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)


class Pieces:
    """Subword pieces with log probabilities, found by the hash of their characters."""

    def __init__(self, texts: list[str], scores: np.ndarray):
        self.texts, self.scores = texts, scores
        self.longest = max(len(t) for t in texts if not t.startswith("<0x"))
        hashes = np.array([self._hash(t) for t in texts], dtype=_U)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.bytes = {t: k for k, t in enumerate(texts) if t.startswith("<0x")}

    @staticmethod
    def load(path: str) -> Pieces:
        """Pieces that lower-cased text can use, from a sentencepiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        held = [(model.id_to_piece(i), model.get_score(i), model.is_byte(i)) for i in range(model.get_piece_size())
                if not (model.is_control(i) or model.is_unknown(i))]
        held = [(t, s) for t, s, is_byte in held if is_byte or (s > -1e8 and not any("A" <= c <= "Z" for c in t))]
        score = np.array([s for _, s in held])
        if score.min() < -1000:  # ranks, not log probabilities
            ranks = np.argsort(np.argsort(-score, kind="stable"), kind="stable")
            score = -np.log(ranks + 10.0)
        return Pieces([t for t, _ in held], score - np.log(np.exp(score).sum()))

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for c in text:
            value = (value * int(_BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
        return value

    def _of_characters(self, codes: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """Scores of single characters; one without a piece of its own is spelled in bytes."""
        scores, spelled = np.zeros(len(codes)), []
        found = self._find(codes.astype(_U) + _U(1))
        for k, (code, piece) in enumerate(zip(codes.tolist(), found.tolist())):
            parts = [piece] if piece >= 0 else [self.bytes[f"<0x{b:02X}>"] for b in chr(code).encode("utf-8", "replace")]
            scores[k] = self.scores[parts].sum()
            spelled.append(parts)
        return scores, spelled

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], -1)

    def log_probability(self, words: list[str], counts: np.ndarray | None = None) -> np.ndarray:
        """Natural logs of each word's probability over all its segmentations.

        ``counts``, if given, gains every piece's expected number of uses, each word counted once.
        """
        out = np.zeros(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        by_length = np.argsort(lengths, kind="stable")
        edges = np.flatnonzero(np.diff(lengths[by_length], prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            n = int(lengths[by_length[a]])
            step = max(1, LATTICE_CHARS // n)
            for k in range(a, b, step):
                rows = by_length[k : min(b, k + step)]
                text = "".join(WORD_START + words[r] for r in rows)
                codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).reshape(len(rows), n)
                out[rows] = self._lattice(codes, counts)
        return out

    def _lattice(self, codes: np.ndarray, counts: np.ndarray | None) -> np.ndarray:
        m, n = codes.shape
        chars, which = np.unique(codes, return_inverse=True)
        which = which.reshape(m, n)
        single, spelled = self._of_characters(chars)
        total = np.zeros((n + 1, m), dtype=_U)
        power = np.array([pow(int(_BASE), k, 1 << 64) for k in range(self.longest + 1)], dtype=_U)
        for j in range(n):
            total[j + 1] = total[j] * _BASE + codes[:, j] + _U(1)
        ahead = np.full((n + 1, m), -np.inf)
        ahead[0] = 0
        steps = []
        for j in range(1, n + 1):
            first = max(0, j - self.longest)
            starts = np.arange(first, j - 1)
            piece = self._find(total[j] - total[starts] * power[j - starts][:, None])
            score = np.where(piece >= 0, self.scores[piece], -np.inf)
            score = np.concatenate((score, single[which[:, j - 1]][None]))
            ahead[j] = _log_sum(ahead[first:j] + score)
            if counts is not None:
                steps.append((first, piece, score))
        if counts is not None:
            self._expect(steps, ahead, which, spelled, counts)
        return ahead[n]

    def _expect(self, steps, ahead, which, spelled, counts) -> None:
        """The backward recursion: what passes through each edge, added to its piece."""
        n = len(steps)
        # In shares of the whole, so that the end has 1.
        share = np.zeros((n + 1, ahead.shape[1]))
        share[n] = 1
        letters = np.zeros(len(spelled))
        for j in range(n, 0, -1):
            first, piece, score = steps[j - 1]
            part = np.exp(ahead[first:j] + score - ahead[j]) * share[j]
            share[first:j] += part
            used = piece >= 0
            counts += np.bincount(piece[used], part[:-1][used], len(counts))
            letters += np.bincount(which[:, j - 1], part[-1], len(letters))
        for weight, parts in zip(letters, spelled):
            np.add.at(counts, parts, weight)


def _log_sum(terms: np.ndarray) -> np.ndarray:
    most = terms.max(axis=0)
    return most + np.log(np.exp(terms - most).sum(axis=0))


def _tokens(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, each token's word, and each token's text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks().fill_null("").cast(pa.large_string())))
    words, owner = lists.flatten(), np.asarray(pc.list_parent_indices(lists))
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    return coded.dictionary, np.asarray(coded.indices), owner[np.asarray(real)]


def _count(docs: pa.Table) -> pa.Table:
    words, token, owner = _tokens(docs["text"])
    trains = ~np.asarray(docs["held_out"])[owner]
    n = np.bincount(token[trains], minlength=len(words))
    block = pa.array(np.full(len(words), docs["block"][0].as_py() if len(docs) else 0, np.int32))
    return pa.table({"block": block, "word": words.cast(pa.string()), "n": pa.array(n, pa.int64())})


def _score(docs: pa.Table, known: pa.Table) -> pa.Table:
    words, token, owner = _tokens(docs["text"])
    at = np.asarray(pc.index_in(words.cast(pa.string()), value_set=known["word"].combine_chunks()).fill_null(0))
    columns = {"id": docs["id"], "held_out": docs["held_out"]}
    columns["n_words"] = pa.array(np.bincount(owner, minlength=len(docs)))
    for name, kind in (("n_known", np.int64), ("base", np.float64), ("score", np.float64)):
        value = np.asarray(known[name]).astype(np.float64)
        per_word = value[at] if len(value) else np.zeros(len(words))
        columns[name] = pa.array(np.bincount(owner, per_word[token], len(docs)).astype(kind))
    return pa.table(columns)


def fit_pieces(vocabulary: DataFrame, pieces: Pieces) -> Pieces:
    """``pieces`` with scores re-estimated on the column ``word``, each word counted once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(pieces.texts))
        for batch in batches:
            pieces.log_probability(batch.column("word").to_pylist(), counts)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "uses"])

    uses = vocabulary.select("word").mapInArrow(run, "piece long, uses double").groupBy("piece").agg(F.sum("uses"))
    total = np.full(len(pieces.texts), 0.01)
    for piece, n in uses.collect():  # one row per piece of the vocabulary file
        total[piece] += n
    return Pieces(pieces.texts, np.log(total / total.sum()))


def score_texts(
    docs: DataFrame, held_out: Column, vocabulary: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Log10 probability of every text, learned from the documents that are not ``held_out``.

    Returns ``id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (of them in training),
    ``train_tokens``, ``base_score`` (a word model with half a count added) and ``score``.
    """
    n_blocks = block_count(docs, text)
    rows = docs.select(
        F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    blocks = rows.withColumn("block", block_of("id", "text", n_blocks)).repartition(
        task_count(docs.sparkSession, n_blocks), "block"
    )
    asked = stored(blocks.groupBy("block").applyInArrow(_count, "block int, word string, n long"), "block-words")
    words = stored(asked.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    n_words, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    ends = rows.where(~F.col("held_out")).count()
    total, distinct = n_words + ends, n_distinct + (ends > 0)

    pieces = fit_pieces(words.where("n > 0"), Pieces.load(vocabulary))
    spread = DISCOUNT * distinct / total if total else 1.0
    floor = math.log10(total + 0.5 * (distinct + 1))

    def base(n):
        return np.log10(n + 0.5) - floor

    def model(n, sub):
        return np.log10(np.maximum(n - DISCOUNT, 0) / max(total, 1) + spread * sub + 1e-300)

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.asarray(batch.column("n")).astype(np.float64)
            log = pieces.log_probability(batch.column("word").to_pylist()) + math.log(1 - END_SHARE)
            # Very long words have probabilities below what a double holds; their logs are exact.
            score = np.where(n > 0, model(n, np.exp(log)), log / math.log(10) + math.log10(spread))
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array((n > 0).astype(np.int64)), pa.array(base(n)), pa.array(score)],
                ["word", "n_known", "base", "score"],
            )

    valued = words.mapInArrow(value, "word string, n_known long, base double, score double")
    answers = asked.select("block", "word").join(valued, "word")
    scored = (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _score,
            "id long, held_out boolean, n_words long, n_known long, base double, score double",
        )
    )
    return scored.select(
        "id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + float(base(ends))).alias("base_score"),
        (F.col("score") + float(model(ends, END_SHARE))).alias("score"),
    )
