"""Byte-pair encoding and decoding of whole texts, exactly as one pass over each text would do it.

Very long texts are encoded as a tree. Their halves, quarters and so on are encoded in parallel; then
neighbours are joined. A cut may have split a word, so the tokens around each join are decoded and
encoded again as one piece. That window grows until its outer tokens are the ones that both sides
had there: from then on the two sides agree, and everything outside the window stands.

The vocabulary file is a ``tokenizers`` JSON file of a byte-level BPE. Every machine reads it from the
path given. Special tokens in a text become their own ids, and decoding writes them out.

Defined results for odd input: a NULL text counts as empty and has no tokens; repeated rows are
encoded alike; a text of any length is encoded whole; an empty table gives an empty result; other
columns pass through, replaced where an added column has the same name.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DataType, StringType, StructField, StructType

#: How byte-level BPE cuts a text into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded as a tree with leaves of at most this many characters.
LEAF_CHARS = 1 << 15
#: Tokens on each side of a window that must be as they were.
AGREE = 8
THREADS = 2


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Codec:
    """A byte-level BPE vocabulary with tree encoding for long texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        signs = _byte_signs()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(signs[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.special = tuple(special)
        self.bpe = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
        if len(text) <= leaf_chars:
            return self._encode(text)
        n = 1 << (len(text) // leaf_chars).bit_length()
        cuts = [len(text) * k // n for k in range(n + 1)]
        leaves = [text[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        parts = [np.array(x, dtype=np.uint32) for x in self.bpe.encode_batch(leaves, num_threads=THREADS, allowed_special="all")]
        while len(parts) > 1:
            parts = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
        return parts[0]

    def _encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.bpe.encode(text, allowed_special="all"), dtype=np.uint32)
        return np.array(self.bpe.encode_ordinary(text), dtype=np.uint32)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens of two neighbouring texts as one text has them."""
        reach = 4 * AGREE
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            window = np.concatenate((left[a:], right[:b]))
            try:
                new = self._encode(self.bpe.decode_bytes(window.tolist()).decode("utf-8"))
            except UnicodeDecodeError:  # an edge inside a character
                reach += 1
                continue
            starts = a == 0 or (len(new) > AGREE and (new[:AGREE] == left[a : a + AGREE]).all())
            stops = b == len(right) or (len(new) > AGREE and (new[-AGREE:] == right[b - AGREE : b]).all())
            if starts and stops:
                return np.concatenate((left[:a], new, right[b:]))
            reach *= 2

    def decode(self, ids: np.ndarray) -> str:
        return self.bpe.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")


@lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    return Codec(path)


def _map(
    df: DataFrame, source: str, added: str, kind: pa.DataType, sql_type: DataType, convert, keep: bool = True
) -> DataFrame:
    """``df`` with ``added``, made from ``source``; without ``source`` unless ``keep``."""
    df = df.drop(added)
    held = [f for f in df.schema if keep or f.name != source]
    names = [f.name for f in held]
    schema = StructType([*held, StructField(added, sql_type)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Small slices keep the tokens of long texts from piling up.
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                values = convert(part.column(source).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.select(names).columns, pa.array(values, kind)], [*names, added])

    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with ``ids``: the text's token ids as little-endian unsigned 32-bit integers."""

    def convert(texts: list) -> list[bytes]:
        c = codec(vocabulary)
        return [c.encode(t or "").astype("<u4").tobytes() for t in texts]

    return _map(docs.withColumn(text, F.col(text).cast("string")), text, ids, pa.binary(), BinaryType(), convert)


def encode_checked(docs: DataFrame, vocabulary: str, text: str = "text", coded: str = "coded") -> DataFrame:
    """``docs`` with ``coded`` in place of the text: its ``ids``, and whether they decode to it (``exact``).

    One pass does both, so no text is sent a second time.
    """

    def convert(texts: list) -> list[dict]:
        c, out = codec(vocabulary), []
        for t in texts:
            ids = c.encode(t or "")
            out.append({"ids": ids.astype("<u4").tobytes(), "exact": c.decode(ids) == (t or "")})
        return out

    kind = pa.struct([("ids", pa.binary()), ("exact", pa.bool_())])
    sql_type = StructType([StructField("ids", BinaryType()), StructField("exact", BooleanType())])
    return _map(docs.withColumn(text, F.col(text).cast("string")), text, coded, kind, sql_type, convert, keep=False)


def decode(tokens: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``tokens`` with the text that its ``ids`` stand for."""

    def convert(cells: list) -> list[str]:
        c = codec(vocabulary)
        return [c.decode(np.frombuffer(x or b"", dtype="<u4")) for x in cells]

    return _map(tokens, ids, text, pa.string(), StringType(), convert)
