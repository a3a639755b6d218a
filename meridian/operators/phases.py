"""Hidden Markov models fitted to many sequences of small numbers by expectation-maximisation.

Sequences are cut into parts of bounded length that lie in order over the tasks.  A step of the fit runs forward and backward over
all parts at once.  What a part needs to know of the rest of its sequence is one vector from either side; these come
from the products of transition matrices that sum up each part, so a sequence of any length is shared by many
tasks.  Only the expected counts of the model's parameters return to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import materialize

# Observations in one part of a sequence at most, and in one task about.
PART_LENGTH, TASK_LENGTH = 1 << 16, 1 << 20
# The fit ends when a step gains less than this, per observation.
TOLERANCE = 2e-5
MAX_STEPS = 1000


@dataclass(frozen=True)
class PhaseModel:
    initial: np.ndarray      # per state
    transitions: np.ndarray  # from state, to state
    emissions: np.ndarray    # state, label


def sequence_parts(rows: DataFrame, key: str, order: list[str], label: str, n_rows: int, part: int = PART_LENGTH, task: int = TASK_LENGTH) -> DataFrame:
    """``(key, place, labels, first, last)``: the sequences of ``rows`` in parts; ``key`` is a string, ``label`` a small int."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, name, held = TaskContext.get().partitionId() << 32, None, []

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([number]), pa.array([np.concatenate(held).astype(np.int8).tobytes()])],
                                              ["key", "place", "labels"])

        for batch in batches:
            keys, labels = batch.column(0), batch.column(1).to_numpy()
            starts = np.flatnonzero(np.append(True, keys[1:].to_numpy(zero_copy_only=False) != keys[:-1].to_numpy(zero_copy_only=False))) if len(batch) else []
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                for at in range(start, end, part):
                    new = keys[int(start)].as_py()
                    piece = labels[at:min(at + part, end)]
                    if held and (new != name or sum(map(len, held)) + len(piece) > part):
                        yield flush()
                        number, held = number + 1, []
                    name = new
                    held.append(piece)
        if held:
            yield flush()

    ranges = -(-n_rows // task) or 1
    parts = (rows.select(F.col(key).alias("key"), *order, F.col(label).cast("int").alias("label")).repartitionByRange(ranges, "key", *order)
             .sortWithinPartitions("key", *order).select("key", "label").mapInArrow(cut, "key string, place bigint, labels binary"))
    whole = Window.partitionBy("key")
    parts = materialize(parts, as_table=True)
    return materialize(parts.withColumn("first", F.col("place") == F.min("place").over(whole))
                       .withColumn("last", F.col("place") == F.max("place").over(whole)), as_table=True)


def _scaled(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


class _Parts:
    """Parts of sequences, the longest first, so that those still going are always at the front."""

    def __init__(self, labels: list[bytes]):
        sizes = np.array([len(x) for x in labels])
        self.order = np.argsort(-sizes, kind="stable")
        self.sizes = sizes[self.order]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.labels = np.frombuffer(b"".join(labels[i] for i in self.order), np.int8).astype(np.int64)
        # How many parts have a label at each place.
        self.going = np.searchsorted(-self.sizes, -np.arange(1, self.sizes[0] + 1), "right")

    def at(self, t: int) -> np.ndarray:
        return self.starts[:self.going[t]] + t


def _products(model: PhaseModel, labels: list[bytes], first: np.ndarray) -> np.ndarray:
    """For each part, the matrix that takes the state before it to the one at its end; scaled."""
    parts, n = _Parts(labels), len(model.initial)
    state = np.tile(np.eye(n), (len(labels), 1, 1))
    for t in range(len(parts.going)):
        at = parts.at(t)
        step = state[:len(at)] @ model.transitions if t else np.where(first[parts.order][:, None, None], state, state @ model.transitions)
        step = step * model.emissions.T[parts.labels[at]][:, None, :]
        state[:len(at)] = step / step.sum(axis=(1, 2), keepdims=True)
    out = np.empty_like(state)
    out[parts.order] = state
    return out


def _expected(model: PhaseModel, labels: list[bytes], first: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected counts (initial, transitions, emissions, log-likelihood, in one array), and the states at the end of each part.

    ``before`` are the states at the end of the part before, ``after`` what the parts behind say of the states at the end.
    """
    parts, (n, n_labels) = _Parts(labels), model.emissions.shape
    first, before, after = first[parts.order], before[parts.order], after[parts.order]
    seen = model.emissions.T[parts.labels]
    forward = np.empty((len(parts.labels), n))
    current, likelihood = np.where(first[:, None], model.initial, before @ model.transitions), 0.0
    for t in range(len(parts.going)):
        at = parts.at(t)
        current = (current[:len(at)] @ model.transitions if t else current) * seen[at]
        likelihood += np.log(current.sum(axis=1)).sum()
        forward[at] = current = _scaled(current)
    initial, moves, emitted = np.zeros(n), np.zeros((n, n)), np.zeros((n_labels, n))
    back = after.copy()
    for t in range(len(parts.going) - 1, -1, -1):
        at = parts.at(t)
        here = back[:len(at)]
        states = _scaled(forward[at] * here)
        np.add.at(emitted, parts.labels[at], states)
        ahead = seen[at] * here
        source = forward[at - 1] if t else before[~first]
        if not t:
            initial += states[first].sum(axis=0)
        pairs = source[:, :, None] * model.transitions * (ahead if t else ahead[~first])[:, None, :]
        moves += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back[:len(at)] = _scaled(ahead @ model.transitions.T)
    ends = np.empty((len(labels), n))
    ends[parts.order] = forward[parts.starts + parts.sizes - 1]
    return np.concatenate([initial, moves.ravel(), emitted.T.ravel(), [likelihood]]), ends


def _with_neighbours(parts: DataFrame, model: PhaseModel) -> DataFrame:
    """The parts with ``before`` and ``after``, null at the ends of a sequence."""
    alone = F.col("first") & F.col("last")
    vectors = "before array<double>, after array<double>"

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = _products(model, batch.column(2).to_pylist(), np.array(batch.column(3).to_pylist()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([m.ravel() for m in found], pa.list_(pa.float64()))], ["key", "place", "product"])

    def pass_on(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        products = [np.array(m).reshape(len(model.initial), -1) for m in table["product"].to_pylist()]
        before, after = [None], [None]
        state, back = model.initial, np.ones(len(model.initial))
        for one, two in zip(products[:-1], products[:0:-1]):
            state, back = _scaled(state @ one), _scaled(two @ back)
            before.append(state)
            after.append(back)
        kind = pa.list_(pa.float64())
        return pa.table({"key": table["key"], "place": table["place"], "before": pa.array(before, kind), "after": pa.array(after[::-1], kind)})

    split = parts.where(~alone)
    said = (split.select("key", "place", "labels", "first").mapInArrow(multiply, "key string, place bigint, product array<double>")
            .groupBy("key").applyInArrow(pass_on, f"key string, place bigint, {vectors}"))
    nothing = F.lit(None).cast("array<double>")
    return (parts.where(alone).select("key", "labels", "first", "last", nothing.alias("before"), nothing.alias("after"))
            .unionByName(split.join(said, ["key", "place"]).select("key", "labels", "first", "last", "before", "after")))


def _inputs(batch: pa.RecordBatch, n: int) -> tuple:
    labels, first, before, after = (batch.column(c).to_pylist() for c in ("labels", "first", "before", "after"))
    return labels, np.array(first), np.array([x or [1 / n] * n for x in before]), np.array([x or [1.0] * n for x in after])


def expectation_step(parts: DataFrame, model: PhaseModel, any_split: bool) -> tuple[PhaseModel, float]:
    """The model after one more step, and the log-likelihood of the given one."""
    n, n_labels = model.emissions.shape

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_expected(model, *_inputs(batch, n))[0] for batch in batches if len(batch)), np.zeros(n + n * n + n * n_labels + 1))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["slot", "value"])

    ready = _with_neighbours(parts, model) if any_split else parts.selectExpr("*", "cast(null as array<double>) before", "cast(null as array<double>) after")
    rows = ready.mapInArrow(expect, "slot int, value double").groupBy("slot").agg(F.sum("value").alias("value")).collect()
    total = np.array([r["value"] for r in sorted(rows)])
    initial, moves, emitted = total[:n], total[n:n + n * n].reshape(n, n), total[n + n * n:-1].reshape(n, n_labels)
    # A state that nothing leaves keeps its old probabilities.
    return PhaseModel(_scaled(initial), np.where(moves.sum(axis=1, keepdims=True) > 0, moves / np.maximum(moves.sum(axis=1, keepdims=True), 1e-300), model.transitions),
                      np.where(emitted.sum(axis=1, keepdims=True) > 0, emitted / np.maximum(emitted.sum(axis=1, keepdims=True), 1e-300), model.emissions)), float(total[-1])


def fit_phases(parts: DataFrame, shares: np.ndarray, states: int, tolerance: float = TOLERANCE) -> PhaseModel:
    """The likeliest model found from a start in which the states lean from low to high labels.

    ``shares`` are those of the labels over all sequences.  States come in the order of their mean label.
    """
    n_rows = parts.agg(F.sum(F.octet_length("labels"))).first()[0]
    any_split = not parts.where("not (first and last)").isEmpty()
    label = np.arange(len(shares))
    spread = max(np.sqrt(shares @ (label - shares @ label) ** 2), 1e-9)
    lean = np.linspace(-1, 1, states)[:, None] if states > 1 else np.zeros((1, 1))
    model = PhaseModel(np.full(states, 1 / states), _scaled(np.eye(states) * 4 * states + 1), _scaled(shares * np.exp(lean * label / spread)))
    last = -np.inf
    for _ in range(MAX_STEPS):
        following, likelihood = expectation_step(parts, model, any_split)
        if likelihood - last < tolerance * n_rows:
            break
        model, last = following, likelihood
    order = np.argsort(model.emissions @ label, kind="stable")
    return PhaseModel(model.initial[order], model.transitions[np.ix_(order, order)], model.emissions[order])


def next_label_chances(parts: DataFrame, model: PhaseModel) -> DataFrame:
    """``(key, chances)``: for each sequence, the probability of every label to come next."""
    def foresee(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                chances = _expected(model, *_inputs(batch, len(model.initial)))[1] @ model.transitions @ model.emissions
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(list(chances), pa.list_(pa.float64()))], ["key", "chances"])

    return _with_neighbours(parts, model).where("last").mapInArrow(foresee, "key string, chances array<double>")
