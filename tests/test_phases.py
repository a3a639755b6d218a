"""Hidden Markov models: planted phases, long sequences in parts, and the job on the events table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.operators import phases
from meridian.plans import events


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(1)
    emissions = [[.6, .3, .1, 0, 0], [0, 0, .1, .3, .6]]
    rows = []
    for key in range(12):
        state = int(rng.random() < .25)
        for t in range(int(rng.integers(100, 300)) if key else 1):
            rows.append((str(key), t, int(rng.choice(5, p=emissions[state]))))
            state = int(rng.random() < (.1, .8)[state])
    return spark.createDataFrame(rows, "key string, t int, label int"), len(rows)


def _shares(rows, n):
    return np.array([rows.where(F.col("label") == i).count() for i in range(5)]) / n


def test_planted_phases_are_recovered(planted):
    rows, n = planted
    parts = phases.sequence_parts(rows, "key", ["t"], "label", n)
    model = phases.fit_phases(parts, _shares(rows, n), 2)
    assert np.abs(model.transitions - [[.9, .1], [.2, .8]]).max() < 0.06
    assert np.abs(model.emissions - [[.6, .3, .1, 0, 0], [0, 0, .1, .3, .6]]).max() < 0.06
    following, likelihood = phases.expectation_step(parts, model, False)
    assert 0 <= phases.expectation_step(parts, following, False)[1] - likelihood < 1e-4 * n


def test_parts_of_a_sequence_count_like_the_whole(planted):
    rows, n = planted
    model = phases.PhaseModel(np.array([.3, .7]), np.array([[.6, .4], [.3, .7]]), np.array([[.3, .3, .2, .1, .1], [.1, .1, .2, .3, .3]]))
    found = []
    for part, task in ((1 << 16, 1 << 20), (40, 300)):
        parts = phases.sequence_parts(rows, "key", ["t"], "label", n, part, task)
        after, likelihood = phases.expectation_step(parts, model, task < n)
        chances = {r.key: r.chances for r in phases.next_label_chances(parts, model).collect()}
        found.append([after.initial, after.transitions, after.emissions, likelihood, [chances[k] for k in sorted(chances)]])
    assert parts.count() > 30
    for one, two in zip(*found):
        assert np.allclose(one, two)


def test_phases_between_countries(spark, tiny, tmp_path):
    rows = events.hidden_conflict_phases(spark, tiny, output_dir=str(tmp_path)).orderBy("state").collect()
    assert [r.state for r in rows] == [0, 1, 2] and abs(sum(r.initial for r in rows) - 1) < 1e-9
    assert all(abs(sum(x) - 1) < 1e-9 for r in rows for x in (r.transitions, r.emissions))
    means = [np.dot(r.emissions, range(7)) for r in rows]
    assert means == sorted(means)
    written = spark.read.parquet(str(tmp_path / "next_event"))
    assert written.count() == written.select("country", "other_country").distinct().count() > 0
