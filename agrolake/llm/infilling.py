"""Fill-in-middle training texts: a document's lines dealt to a prefix, a middle and a suffix.

A model learns to fill gaps from texts whose middle comes last. Cuts fall between lines, which keep
their line ends. Two orders are in use: ``psm`` (prefix, suffix, middle) and ``spm`` (suffix, prefix,
middle); each part follows its mark. Some documents stay ``plain``.

Whole batches are rearranged with Arrow's compute functions: texts become lists of lines, the lists
one long column with the number of their document, every line gets its place in the document and from
that its part, and the lines of each part are gathered into lists again and joined.

The cuts and the form come from a hash of the seed and the document's id, so reruns agree and do not
depend on how rows are spread over tasks.

Defined results for odd input: a NULL or empty text is plain and empty; so is, unchanged, a text that
holds one of the marks; a text of one line puts it in one of the parts; rows without an id, or with a
shared one, are cut by the same random numbers; an empty table gives an empty result. Other columns
pass through, replaced where an added column has the same name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Text that is rearranged at once, unless one document has more.
PASS_BYTES = 8 << 20

ADDED = "n_units long, form string, prefix_chars long, middle_chars long, output string"


def _slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch.column(text)).fill_null(0), dtype=np.int64)
        part = np.cumsum(sizes) // PASS_BYTES
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            yield batch.slice(a, b - a)


def lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of ``texts`` with their line ends, and the number of the text that each is from."""
    pieces = pc.split_pattern(texts, "\n")
    parent = np.asarray(pc.list_parent_indices(pieces))
    flat = pc.list_flatten(pieces)
    # What follows the last line break is a line only if there is something.
    last = pa.array(np.append(parent[1:] != parent[:-1], True)[: len(parent)])
    end, nothing = (pa.scalar(sign, flat.type) for sign in ("\n", ""))
    flat = pc.if_else(last, flat, pc.binary_join_element_wise(flat, end, nothing))
    real = pc.or_(pc.invert(last), pc.not_equal(flat, nothing))
    return flat.filter(real), parent[np.asarray(real)]


def gathered(units: pa.Array, parent: np.ndarray, chosen: np.ndarray, n: int) -> pa.Array:
    """For each of ``n`` texts, its ``chosen`` units joined."""
    offsets = np.concatenate(([0], np.cumsum(np.bincount(parent[chosen], minlength=n))))
    lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), units.filter(pa.array(chosen)))
    return pc.binary_join(lists, pa.scalar("", units.type))


def rearrange(texts: pa.Array, draws: np.ndarray, marks: tuple[str, str, str], rate: int, spm_rate: int) -> dict[str, pa.Array]:
    """The added columns for ``texts``; ``draws`` has four random numbers for each."""
    texts = texts.fill_null("").cast(pa.large_string())
    n_texts = len(texts)
    units, parent = lines(texts)
    n = np.bincount(parent, minlength=n_texts)
    place = np.arange(len(parent)) - (np.cumsum(n) - n)[parent]
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    role = (place >= cuts[parent, 0]).astype(np.int8) + (place >= cuts[parent, 1])
    prefix, middle, suffix = (gathered(units, parent, role == k, n_texts) for k in range(3))

    plain = (n == 0) | (draws[:, 2] % 100 >= rate)
    for mark in marks:
        plain |= np.asarray(pc.match_substring(texts, mark))
    spm = draws[:, 3] % 100 < spm_rate
    before, between, after = (pa.scalar(mark, texts.type) for mark in marks)
    join = lambda *parts: pc.binary_join_element_wise(*parts, pa.scalar("", texts.type))
    mixed = pc.if_else(
        pa.array(spm),
        join(between, suffix, before, prefix, after, middle),
        join(before, prefix, between, suffix, after, middle),
    )
    plain, chars = pa.array(plain), lambda part: pc.utf8_length(part).cast(pa.int64())
    none = pa.scalar(None, pa.int64())
    return {
        "n_units": pa.array(n, pa.int64()),
        "form": pc.if_else(plain, "plain", pc.if_else(pa.array(spm), "spm", "psm")),
        "prefix_chars": pc.if_else(plain, none, chars(prefix)),
        "middle_chars": pc.if_else(plain, none, chars(middle)),
        "output": pc.if_else(plain, texts, mixed),
    }


def fill_in_middle(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    rate: int = 100,
    spm_rate: int = 50,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """``docs`` with ``output``, its ``form``, ``n_units`` (lines) and the code points of two parts.

    Of a hundred documents about ``rate`` are rearranged, and of those ``spm_rate`` start with the
    suffix. A mark's first character must not occur again in any mark, so that marks are found
    wherever texts end.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    if len(set(marks)) < 3 or any(mark[0] in other[1:] for mark in marks for other in marks):
        raise ValueError(f"marks must differ and be recognisable by their first character: {marks}")
    added = StructType.fromDDL(ADDED)
    kept = [c for c in docs.columns if c == text or c not in added.names]
    result = StructType([docs.schema[c] for c in kept] + [f for f in added if f.name not in kept])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"__draw{k}") for k in range(4)]
    schema = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, text):
            numbers = np.stack([np.asarray(batch.column(f"__draw{k}")) for k in range(4)], axis=1)
            new = rearrange(batch.column(text), numbers, marks, rate, spm_rate)
            columns = [batch.column(c) for c in kept] + [new[f.name] for f in result[len(kept) :]]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(*kept, *draws).mapInArrow(run, result)


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The document's text, from ``output`` and ``form`` alone."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in marks))
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "plain", output).when(form == "spm", spm).otherwise(psm)
