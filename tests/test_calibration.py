"""Calibration of probabilities, on scores made up for the tests."""

from __future__ import annotations

import random

import pytest

from panelcast.operators.calibration import calibration_errors, with_calibrated

PAIRS = "probability double, actual int"


def _overconfident(rng, n):
    """Scores whose true share of ones moves only a quarter as far from a half."""
    scores = [rng.random() for _ in range(n)]
    return [(p, int(rng.random() < 0.5 + (p - 0.5) / 4)) for p in scores]


def test_calibration_lowers_the_error_on_unseen_rows_and_keeps_the_order(spark):
    rng = random.Random(4)
    known, unseen = (spark.createDataFrame(_overconfident(rng, 4000), PAIRS) for _ in range(2))
    rows = with_calibrated(unseen, known)
    by_score = [r.calibrated for r in rows.orderBy("probability").collect()]
    assert by_score == sorted(by_score) and 0 <= by_score[0] and by_score[-1] <= 1
    raw, calibrated = calibration_errors(rows, ["probability", "calibrated"]).orderBy("version", ascending=False).collect()
    assert raw.calibration_error > 0.15 and calibrated.calibration_error < 0.05
    assert calibrated.brier < raw.brier and calibrated.n == raw.n == 4000


def test_errors_of_few_rows_match_their_definition(spark):
    rows = [(0.0, 0), (0.05, 1), (0.1, 0), (0.95, 1), (1.0, 0)]
    (got,) = calibration_errors(spark.createDataFrame(rows, PAIRS), ["probability"]).collect()
    assert (got.n, got.actual_up) == (5, 2)
    assert got.brier == pytest.approx(sum((p - a) ** 2 for p, a in rows) / 5)
    assert got.calibration_error == pytest.approx((0.95 + 0.1 + 0.95) / 5)


def test_without_rows_every_version_is_listed_without_errors(spark):
    empty = spark.createDataFrame([], PAIRS)
    rows = with_calibrated(empty, empty)
    got = calibration_errors(rows, ["probability", "calibrated"]).collect()
    assert sorted(tuple(r) for r in got) == [("calibrated", 0, 0, None, None), ("probability", 0, 0, None, None)]
