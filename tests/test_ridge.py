"""Ridge regression by evidence: no other pair of precisions may make the data more likely."""

import numpy as np

from kiln.operators.ridge import evidence_ridge


def log_likelihood(x, y, noise, weight):
    cov = np.eye(len(y)) / noise + x @ x.T / weight
    return -(np.linalg.slogdet(cov)[1] + y @ np.linalg.solve(cov, y)) / 2


def test_precisions_maximise_the_likelihood():
    rng = np.random.default_rng(2)
    x = rng.standard_normal((80, 4))
    x[:, 3] = 0
    y = x @ [0.5, -1.0, 0.1, 0] + 0.7 * rng.standard_normal(80)
    coef, noise, weight = evidence_ridge(x.T @ x, x.T @ y, y @ y, len(y))
    best = log_likelihood(x, y, noise, weight)
    for a in (0.5, 0.99, 1, 1.01, 2):
        for b in (0.5, 0.99, 1, 1.01, 2):
            assert log_likelihood(x, y, noise * a, weight * b) <= best + 1e-9
    want = np.linalg.solve(x.T @ x + weight / noise * np.eye(4), x.T @ y)
    np.testing.assert_allclose(coef, want, rtol=1e-9, atol=1e-12)
