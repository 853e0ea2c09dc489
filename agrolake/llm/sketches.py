"""Document fingerprints that tell how much of one text stands in another, however unequal they are.

A text's shingles (runs of five words) are hashed, and every hash below a fixed fraction of all
possible ones is retained. Whether a shingle is retained depends on nothing but itself, so a long text
keeps more hashes than a short one, the share of one text's hashes that another also has estimates the
share of its words found there, and the sketch of two texts together is the union of their sketches.

A short text would often keep nothing. So the smallest ``LEAST`` hashes stay in any case; a text with
fewer shingles keeps them all. A sketch then knows all hashes of its text up to some bound, which can be
read from it, and two sketches are compared up to the lower bound of the two. ``merged`` keeps this exact.

Defined results for odd input: a NULL text counts as empty; a text of fewer than five words has them all
as its one shingle; a text without words has an empty sketch, which is like another empty one (1) and
unlike all others (0); repeated shingles count once; a text that is so short that none of its hashes
lies below the other's bound counts as unlike it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from agrolake.llm.passages import Words

SHINGLE = 5
#: One of so many hashes is retained.
SCALE = 8
#: The smallest hashes that every sketch retains.
LEAST = 32
#: Hashes are below this.
SPACE = 1 << 63
#: Text whose shingles are worked out together, unless one document has more.
PASS_BYTES = 8 << 20


def shingle_hashes(texts: pa.Array, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all shingles and the number of the text that each is from."""
    words = Words(texts)
    count = np.bincount(words.doc, minlength=len(texts))
    first = np.cumsum(count) - count
    whole = np.flatnonzero(words.doc[: max(0, len(words.doc) - length + 1)] == words.doc[length - 1 :])
    hashes, docs = [words.runs(length)[whole]], [words.doc[whole]]
    for n in range(1, length):
        short = np.flatnonzero(count == n)
        if len(short):
            hashes.append(words.runs(n)[first[short]])
            docs.append(short)
    return (np.concatenate(hashes) >> np.uint64(1)).astype(np.int64), np.concatenate(docs)


def sketches(texts: pa.Array, scale: int = SCALE, least: int = LEAST) -> pa.Array:
    """For each text, its retained hashes in ascending order."""
    hashes, docs = shingle_hashes(texts)
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    hashes, docs = hashes[new], docs[new]
    count = np.bincount(docs, minlength=len(texts))
    rank = np.arange(len(docs)) - (np.cumsum(count) - count)[docs]
    kept = (hashes < SPACE // scale) | (rank < least)
    offsets = np.concatenate(([0], np.cumsum(np.bincount(docs[kept], minlength=len(texts)))))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[kept]))


def _in_slices(texts: pa.Array) -> pa.Array:
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // PASS_BYTES, prepend=-1, append=-1))
    parts = [sketches(texts.slice(a, b - a)) for a, b in zip(edges[:-1], edges[1:])]
    return pa.concat_arrays(parts or [sketches(texts)])


#: The sketch of a text column.
sketch = F.arrow_udf(_in_slices, ArrayType(LongType()))


def bound(one: Column, scale: int = SCALE, least: int = LEAST) -> Column:
    """The greatest hash up to which a sketch has all hashes of its text."""
    return F.when(F.size(one) < least, F.lit(SPACE - 1)).otherwise(
        F.greatest(F.lit(SPACE // scale - 1), F.element_at(one, -1))
    )


def containment(one: Column, other: Column, scale: int = SCALE, least: int = LEAST) -> Column:
    """How much of the smaller text stands in the larger one, from 0 to 1, by their sketches."""
    # The common bound goes through an array of one, so that it is worked out once and not per hash.
    limit = F.least(bound(one, scale, least), bound(other, scale, least))
    sides = F.transform(
        F.array(limit),
        lambda top: F.struct(
            F.filter(one, lambda h: h <= top).alias("a"), F.filter(other, lambda h: h <= top).alias("b")
        ),
    )
    share = F.transform(
        sides,
        lambda s: F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0)
        .when((F.size(s["a"]) == 0) | (F.size(s["b"]) == 0), 0.0)
        .otherwise(F.size(F.array_intersect(s["a"], s["b"])) / F.least(F.size(s["a"]), F.size(s["b"]))),
    )
    return share[0]


def merged(one: Column, other: Column, scale: int = SCALE, least: int = LEAST) -> Column:
    """The sketch of two texts taken together, from their sketches."""
    both = F.array_sort(F.array_union(one, other))
    return F.filter(both, lambda h, rank: (h < F.lit(SPACE // scale)) | (rank < least))


def as_text(one: Column) -> Column:
    """A sketch as text (Base64 of its hashes, eight bytes each); equal sketches give equal texts."""
    return F.base64(F.unhex(F.array_join(F.transform(one, lambda h: F.lpad(F.hex(h), 16, "0")), "")))
