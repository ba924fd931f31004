"""Vectorised CDF and quantile function of the beta distribution."""

import math

import numpy as np

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def beta_quantile(probability: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the Beta(a, b) quantile at ``probability`` by bisection, to within 1e-9."""
    log_beta = _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)
    x = np.full(len(a), 0.5)
    for step in range(2, 32):
        x += np.where(_beta_cdf(x, a, b, log_beta) < probability, 1, -1) * 0.5**step
    return x


def _beta_cdf(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, log_beta: np.ndarray
) -> np.ndarray:
    """Evaluate the CDF by continued fraction (DLMF 8.17.22), using symmetry to converge quickly."""
    is_reflected = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(is_reflected, [1 - x, b, a], [x, a, b])
    cdf = np.exp(a * np.log(x) + b * np.log1p(-x) - log_beta) / a
    # Lentz's method: c and d are ratios of successive numerators and denominators, tracked only
    # for rows that have not converged.
    rows, c, d, m = np.arange(len(x)), np.ones(len(x)), np.zeros(len(x)), 0
    while len(rows):
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        m += 1
        for term in (odd_term, m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))):
            c, d = 1 + term / c, 1 / (1 + term * d)
            cdf[rows] /= c * d
        unconverged = np.abs(c * d - 1) > 1e-11
        rows, x, a, b, c, d = (array[unconverged] for array in (rows, x, a, b, c, d))
    return np.where(is_reflected, 1 - cdf, cdf)
