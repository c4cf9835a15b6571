"""Eigenvalues and eigenvectors of an integer matrix from its exact characteristic polynomial.

For symmetric matrices without negative eigenvalues, such as a scatter matrix, up to some
hundred rows. The polynomial is computed modulo many primes and put together exactly; its
roots are then isolated and narrowed down in integer arithmetic, so close eigenvalues stay
apart. An eigenvector is what the matrix less its eigenvalue maps to nothing.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

#: Binary digits kept of an eigenvalue relative to the trace, and of an eigenvector's entries.
PRECISION, ENTRY = 128, 100
#: Eigenvalues closer than this, relative to the trace, share a null space.
TOGETHER = 1e-11


def primes_below(limit: int, count: int) -> list[int]:
    """The largest ``count`` primes below ``limit``."""
    root = math.isqrt(limit) + 1
    small = np.ones(root + 1, bool)
    small[:2] = False
    for n in range(2, math.isqrt(root) + 1):
        if small[n]:
            small[n * n :: n] = False
    found: list[int] = []
    while len(found) < count:
        first = max(2, limit - 50 * count - 1000)
        free = np.ones(limit - first, bool)
        for p in np.flatnonzero(small).tolist():
            free[max(p * p, -(-first // p) * p) - first :: p] = False
        found += (np.flatnonzero(free)[::-1] + first).tolist()
        limit = first
    return found[:count]


def primes_for(size: int, trace: int) -> list[int]:
    """Primes whose product exceeds any coefficient of the polynomial and its sign."""
    mean = trace // max(size, 1) + 1
    largest = 2 * max(math.comb(size, k) * mean**k for k in range(size + 1)) + 1
    return primes_below(1 << 31, largest.bit_length() // 30 + 1)


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """The characteristic polynomial modulo a prime below 2**31, highest power first."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for m in range(1, size - 1):  # to Hessenberg form
        pivots = np.flatnonzero(h[m:, m - 1])
        if not len(pivots):
            continue
        if (i := m + int(pivots[0])) != m:
            h[[m, i]] = h[[i, m]]
            h[:, [m, i]] = h[:, [i, m]]
        factor = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, prime) % prime
        h[m + 1 :] = (h[m + 1 :] - factor[:, None] * h[m] % prime) % prime
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factor % prime).sum(1)) % prime
    # Polynomials of the leading blocks, lowest power first.
    found = np.zeros((size + 1, size + 2), np.int64)
    found[0, 0] = 1
    for k in range(1, size + 1):
        weights, below = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * below % prime
            below = below * int(h[i, i - 1]) % prime if i else 0
        found[k, 1:] = found[k - 1, :-1]
        found[k] = (found[k] - (weights[:, None] * found[:k] % prime).sum(0)) % prime
    return found[size, size::-1].tolist()


def combine(residues: dict[int, list[int]]) -> list[int]:
    """Signed integers from their residues modulo each prime."""
    modulus = math.prod(residues)
    basis = {p: modulus // p * pow(modulus // p, -1, p) for p in residues}
    totals = [sum(basis[p] * r for p, r in zip(residues, column)) % modulus for column in zip(*residues.values())]
    return [t - modulus if t > modulus // 2 else t for t in totals]


def _roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``: with real roots only, the changes of sign after a shift."""
    shifted = list(polynomial)
    for last in range(len(shifted), 1, -1):
        for i in range(1, last):
            shifted[i] += at * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The largest positive roots, falling, with repeated ones, of a polynomial whose roots are
    all real and not negative."""
    trace = -polynomial[1] if len(polynomial) > 1 else 0
    if trace <= 0:
        return []
    shift = max(0, PRECISION - trace.bit_length())
    scaled = [c << (shift * k) for k, c in enumerate(polynomial)]
    top = trace << shift
    roots: list[Fraction] = []
    todo = [(0, top, _roots_above(scaled, 0), 0)]  # (from, to] and the roots above either end
    while todo and len(roots) < count:
        low, high, above_low, above_high = todo.pop()
        if above_low == above_high:
            continue
        while above_low - above_high == 1 and high - low > 1:
            middle = (low + high) // 2
            value = 0
            for c in scaled:
                value = value * middle + c
            if value == 0:
                low, high = middle - 1, middle
            elif (value > 0) == (above_low % 2 == 0):
                low = middle
            else:
                high = middle
        if high - low == 1:
            roots += [Fraction(high, 1 << shift)] * (above_low - above_high)
            continue
        middle = (low + high) // 2
        above = _roots_above(scaled, middle)
        todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return roots[:count]


def null_vectors(matrix: np.ndarray, values: list[Fraction]) -> np.ndarray:
    """A unit eigenvector for each of the falling eigenvalues, as columns."""
    size, trace = len(matrix), int(np.trace(matrix))
    near = (matrix / trace).astype(float)
    found, first = np.zeros((size, len(values))), 0
    while first < len(values):
        last = first + 1
        while last < len(values) and float((values[last - 1] - values[last]) / trace) < TOGETHER:
            last += 1
        shifted = near - float(values[first] / trace) * np.eye(size)
        # Inverse iteration; a trace of noise keeps the matrix from being singular.
        rng = np.random.default_rng(first)
        inverse = np.linalg.inv(shifted + 1e-15 * np.diag(rng.uniform(1, 2, size)))
        own = rng.normal(size=(size, last - first))
        for _ in range(4):
            own = np.linalg.qr(inverse @ own)[0]
        found[:, first:last] = own if last - first > 1 else _refined(matrix, values[first], shifted, own)
        first = last
    return found


def _refined(matrix: np.ndarray, value: Fraction, shifted: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """A simple eigenvector to double precision, from exact residuals."""
    size, trace = len(matrix), int(np.trace(matrix))
    solver = np.linalg.inv(np.block([[shifted, vector], [vector.T, np.zeros((1, 1))]]))[:size, :size]
    entries = np.array([int(x * 2.0**53) << (ENTRY - 53) for x in vector[:, 0]], object)
    for _ in range(4):
        residual = matrix.dot(entries) * value.denominator - entries * value.numerator
        small = np.array([float(Fraction(int(r), value.denominator * trace << ENTRY)) for r in residual])
        entries = entries - np.array([int(x * 2.0**ENTRY) for x in solver @ small], object)
    result = np.array([float(Fraction(int(x), 1 << ENTRY)) for x in entries])
    return (result / np.linalg.norm(result))[:, None]
