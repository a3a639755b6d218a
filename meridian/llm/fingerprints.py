"""Digests of texts that stay alike when a text is edited.

Triplets of the bytes in a sliding window are counted in buckets.  The digest holds, for each
bucket, in which quartile of all buckets its count lies, and a code for the length.  Two digests are
compared bucket by bucket: the further apart the quartiles, the larger the difference, which is
bounded and becomes a likeness from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.text import whole

BUCKETS = 1024
# Places of the three bytes of each triplet in a window of seven bytes.
TRIPLETS = ((0, 2, 4), (0, 3, 6))
# Differences of one, two and three quartiles; a bucket counts for at most the last.
STEPS = np.array([0, 1, 3, 6])
# Added for each step that the length codes differ, up to the limit.
LENGTH_STEP, LENGTH_LIMIT = 8, 96


def digest(text: str) -> tuple[int, np.ndarray]:
    """The length code and the quartile (0 to 3) of each bucket; all 0 for texts below three bytes."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for salt, (a, b, c) in enumerate(TRIPLETS):
        n = len(data) - c
        if n > 0:
            mixed = (data[a:a + n] << 16 | data[b:b + n] << 8 | data[c:c + n]) * np.uint32(2654435761) + np.uint32(salt * 0x9E3779B9 & 0xFFFFFFFF)
            counts += np.bincount((mixed ^ mixed >> 15) * np.uint32(2246822519) >> 22, minlength=BUCKETS)
    limits = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4])[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quartiles = (counts[:, None] > limits).sum(1).astype(np.uint8)
    return int(np.log(max(len(data), 1)) / np.log(1.25)), quartiles


def likeness(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> float:
    """1 for equal digests, 0 for the largest difference."""
    apart = STEPS[np.abs(a[1].astype(np.int8) - b[1].astype(np.int8))].sum() / (BUCKETS * STEPS[-1])
    length = min(abs(a[0] - b[0]) * LENGTH_STEP, LENGTH_LIMIT) / (BUCKETS * STEPS[-1])
    return float(max(0.0, 1.0 - apart - length))


def written(d: tuple[int, np.ndarray]) -> str:
    """The digest as hexadecimal text: length code, then two bits for each bucket."""
    q = d[1].reshape(-1, 4)
    return f"{d[0]:02x}" + (q[:, 0] << 6 | q[:, 1] << 4 | q[:, 2] << 2 | q[:, 3]).astype(np.uint8).tobytes().hex()


def fingerprint_texts(df: DataFrame, text_col: str = "text", others: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the texts replaced by digests, and the likeness of the first text to each other one.

    ``text_col`` becomes ``fingerprint``; each column ``x`` of ``others`` becomes ``x_fingerprint``
    and ``near_x``.  Further columns stay, but for those with one of these names.  Null texts count as
    empty, and equal texts have equal digests.
    """
    texts = [text_col, *others]
    made = ["fingerprint", *[f"{c}_fingerprint" for c in others], *[f"near_{c}" for c in others]]
    rest = [f for f in df.schema if f.name not in texts and f.name not in made]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [[digest(text.as_py()) for text in batch.column(len(rest) + i)] for i in range(len(texts))]
            near = [pa.array([likeness(a, b) for a, b in zip(digests[0], other)], pa.float64()) for other in digests[1:]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(rest)], *[pa.array(map(written, d), pa.string()) for d in digests], *near],
                [*[f.name for f in rest], *made])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest]
    kinds += [f"`{c}` {'string' if i < len(texts) else 'double'}" for i, c in enumerate(made)]
    return df.select(*[F.col(f"`{f.name}`") for f in rest], *[whole(c).alias(c) for c in texts]).mapInArrow(compare, ", ".join(kinds))
