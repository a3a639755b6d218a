"""Which languages a text is written in, and in what shares.

A language is known by how often each letter occurs between its two neighbours.  A text counts as
a mixture: every letter comes from one of its languages.  Expectation-maximisation estimates their shares.
The set of languages starts with the likeliest one.  The one that promises the most joins it for as long as
the likelihood grows by more than a penalty, which is larger for longer texts.  The likelihood is concave in the
shares, so its slope shows without a fit when no language can earn the penalty; most texts end there.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.text import read_documents, whole

UNKNOWN = "und"
# Cells that letters with their neighbours are hashed to.
CELL_BITS = 16
# Share of a language's letters that may be anything, such as names and loan words.
NOISE = 0.02
# A letter takes part in three neighbourhoods, so a likelihood overstates what is known by as much.
OVERLAP = 3
EM_STEPS = 30
# Code points read at once, and entries of the matrix of likelihoods held at once.
READ_CHARS, MATRIX_ENTRIES = 1 << 20, 1 << 22


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: what it counts as within a word (0 outside), and whether it is a letter."""
    size = 0x32400  # no letters are assigned from here on
    value, letter = np.zeros(size, np.uint32), np.zeros(size, bool)
    for code in range(size):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LM":
            lower = chr(code).lower()
            value[code] = ord(lower) if len(lower) == 1 else code
            letter[code] = kind == "L"
    return value, letter


def _cells(text: str, start: int, end: int) -> tuple[np.ndarray, bool]:
    """A cell for every letter in a part of ``text``, by its neighbours too, and whether there is a letter at all."""
    value, letter = _letters()
    around = " " * (start == 0) + text[max(start - 1, 0):end + 1] + " " * (end >= len(text))
    codes = np.frombuffer(around.encode("utf-32-le"), np.uint32)
    codes = np.where(codes < len(value), codes, 0)
    inside = value[codes]
    mixed = inside[:-2] * np.uint32(0x9E3779B1) + inside[1:-1] * np.uint32(0x85EBCA77) + inside[2:] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    return (mixed >> np.uint32(32 - CELL_BITS))[inside[1:-1] > 0], bool(letter[codes[1:-1]].any())


def letter_counts(text: str) -> np.ndarray | None:
    """How many letters of ``text`` fall in each cell; none for a text without letters."""
    counts, any_letter = np.zeros(1 << CELL_BITS, np.int64), False
    for start in range(0, len(text), READ_CHARS):
        cells, found = _cells(text, start, start + READ_CHARS)
        counts += np.bincount(cells, minlength=len(counts))
        any_letter |= found
    return counts if any_letter else None


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``(lang, cell, n)``: the letters of each language by cell, over all rows that name one.

    The result has at most 65,536 rows for each language, whatever the number of texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = letter_counts(text.as_py())
                if counts is not None:
                    totals[lang] = totals[lang] + counts if lang in totals else counts
        for lang, counts in totals.items():
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cells), pa.string()), pa.array(cells.astype(np.int32)),
                                              pa.array(counts[cells])], ["lang", "cell", "n"])

    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    return (known.select(F.col(lang_col).cast("string"), text_col).mapInArrow(count, "lang string, cell int, n bigint")
            .groupBy("lang", "cell").agg(F.sum("n").alias("n")))


class LanguageMixtures:
    """Finds the languages of texts, given the counts that ``learn_languages`` returns."""

    def __init__(self, lang: np.ndarray, cell: np.ndarray, n: np.ndarray):
        self.names, row = np.unique(lang.astype(object), return_inverse=True) if len(lang) else (np.array([], object), lang)
        shares = np.zeros((1 << CELL_BITS, len(self.names)), np.float64)
        if len(self.names):
            shares[cell, row] = n
            shares /= shares.sum(axis=0)
            anything = (shares.mean(axis=1, keepdims=True) + 1 / len(shares)) / 2
            shares = (1 - NOISE) * shares + NOISE * anything
        self.chances = shares.astype(np.float32)

    def _fit(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The share of each language in each text, given as cells and their counts."""
        starts = np.cumsum([0, *[len(cells) for cells, _ in texts[:-1]]])
        chances = self.chances[np.concatenate([cells for cells, _ in texts])]
        counts = np.concatenate([counts for _, counts in texts]).astype(np.float32)
        owner = np.repeat(np.arange(len(texts)), [len(cells) for cells, _ in texts])
        letters = np.add.reduceat(counts, starts, dtype=np.float64)
        alone = np.add.reduceat(np.log(chances) * counts[:, None], starts, axis=0, dtype=np.float64)
        best = alone.argmax(axis=1)
        shares = np.zeros(alone.shape)
        shares[np.arange(len(texts)), best] = 1
        likelihood = alone.max(axis=1)
        penalty = OVERLAP * np.log(letters + 1)
        open_texts = np.arange(len(texts))
        while len(open_texts):
            # Rows of the texts still open, numbered anew.
            keep = np.isin(owner, open_texts)
            chances, counts, owner = chances[keep], counts[keep], owner[keep]
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            place = np.searchsorted(open_texts, owner)

            def slope(current: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                mixed = np.einsum("ij,ij->i", chances, current.astype(np.float32)[place])
                return np.add.reduceat(chances * (counts / mixed)[:, None], starts, axis=0, dtype=np.float64), mixed

            current, n = shares[open_texts], letters[open_texts, None]
            gain = slope(current)[0] - n
            gain[current > 0] = -np.inf
            newcomer = gain.argmax(axis=1)
            hopeful = gain.max(axis=1) > penalty[open_texts]
            if not hopeful.any():
                break
            trial = current * 0.8
            trial[np.arange(len(trial)), newcomer] = 0.2
            for _ in range(EM_STEPS):
                trial = trial * slope(trial)[0] / n
            value = np.add.reduceat(np.log(slope(trial)[1]) * counts, starts, dtype=np.float64)
            better = hopeful & (value - likelihood[open_texts] > penalty[open_texts])
            shares[open_texts[better]] = trial[better]
            likelihood[open_texts[better]] = value[better]
            open_texts = open_texts[better]
        return shares

    def of(self, texts: list[str]) -> Iterator[list[dict]]:
        """For each text its languages and their shares, the largest first; an empty list where there is none.

        The shares lean towards an even split over all languages as if three more letters said so.
        """
        waiting: list[tuple[np.ndarray, np.ndarray] | None] = []
        entries = 0

        def finished() -> Iterator[list[dict]]:
            known = [text for text in waiting if text is not None]
            fitted = iter(self._fit(known)) if known else iter(())
            for text in waiting:
                if text is None:
                    yield []
                    continue
                shares, n = next(fitted), text[1].sum()
                held = (shares * n + OVERLAP / len(shares)) / (n + OVERLAP)
                yield [{"lang": self.names[i], "share": float(held[i])} for i in np.argsort(-shares, kind="stable") if shares[i] > 0]

        for text in texts:
            counts = letter_counts(text) if len(self.names) else None
            cells = None if counts is None else np.flatnonzero(counts)
            waiting.append(None if counts is None else (cells, counts[cells]))
            entries += 0 if counts is None else len(cells) * len(self.names)
            if entries >= MATRIX_ENTRIES:
                yield from finished()
                waiting, entries = [], 0
        yield from finished()


def find_languages(docs: DataFrame, learned: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``languages``: an array of ``(lang, share)``, the main language first.

    ``learned`` comes from ``learn_languages``; it alone goes to the driver, with a size that depends on
    the number of languages only.  Texts that are null or have no letter get an empty array, as do all
    texts when no language was learned.  Repeated rows stay; an input column named ``languages`` is replaced.
    """
    table = learned.toArrow()
    model = docs.sparkSession.sparkContext.broadcast(
        LanguageMixtures(*[table.column(c).to_numpy() for c in ("lang", "cell", "n")]))
    docs = docs.drop("languages")
    at = docs.columns.index(text_col)
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(list(model.value.of([text or "" for text in batch.column(at).to_pylist()])), kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "languages"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(find, f"{schema}, languages array<struct<lang: string, share: double>>")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every row of ``documents``, learned from three quarters of them.

    ``held_out`` marks the other quarter, chosen by a checksum of the id.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_documents(spark, data_dir).select("doc_id", held_out.alias("held_out"), "lang", "text")
    found = find_languages(docs.select("doc_id", "held_out", whole("text").alias("text")), learn_languages(docs.where("not held_out")))
    main = F.get("languages", F.lit(0))
    return found.select("doc_id", "held_out", F.coalesce(main["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
                        F.coalesce(main["share"], F.lit(0.0)).alias("score"))
