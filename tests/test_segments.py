"""Listeners divided by taste: every segment is used, and nearly all listeners are nearest to their own centre."""

from __future__ import annotations

import os

import numpy as np
import pytest

from encore.operators.enrich import CONTINUOUS_FEATURES
from encore.operators.segments import listener_segments
from encore.plans import recommend
from encore.plans.enriched import average_audio_features
from tests.support import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listeners_are_nearest_to_their_own_segment(spark, scale):
    folder = os.path.join(data_root(), scale)
    means = {}
    for r in average_audio_features(spark, folder).collect():
        means.setdefault(r.listener_id, {})[r.feature] = r.weighted_avg
    expected = {k: [v[c] for c in CONTINUOUS_FEATURES] for k, v in means.items() if None not in v.values()}
    rows = recommend.listener_segments(spark, folder).collect()
    assert {r.listener_id: [r[c] for c in CONTINUOUS_FEATURES] for r in rows} == {k: pytest.approx(v) for k, v in expected.items()}
    assert len(rows) == len(expected)
    values = np.array([[r[c] for c in CONTINUOUS_FEATURES] for r in rows])
    values = values[:, np.ptp(values, axis=0) > 1e-9]
    values = (values - values.mean(axis=0)) / values.std(axis=0)
    own = np.array([r.segment for r in rows])
    assert set(own) == set(range(min(5, len(np.unique(values, axis=0)))))
    centres = np.array([values[own == k].mean(axis=0) for k in sorted(set(own))])
    away = np.linalg.norm(values[:, None] - centres, axis=2)
    assert np.mean(away[np.arange(len(own)), own] <= away.min(axis=1) + 1e-9) >= 0.99


def _profiles(spark, energies):
    rows = [(i, *[e if c == "energy" else 0.1 for c in CONTINUOUS_FEATURES]) for i, e in enumerate(energies)]
    return spark.createDataFrame(rows, "listener_id long, " + ", ".join(f"{c} double" for c in CONTINUOUS_FEATURES))


@pytest.mark.parametrize("energies", [[], [0.5], [0.5] * 4, [0.1, 0.9, 0.9], [0.5] * 200 + [0.1, 0.2, 0.3, 0.4], [0.1 * k for k in range(7)]])
def test_few_different_profiles(spark, energies):
    rows = listener_segments(_profiles(spark, energies)).collect()
    assert len(rows) == len(energies)
    assert len({r.segment for r in rows}) == min(5, len(set(energies)))
