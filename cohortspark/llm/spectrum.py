"""Eigenvalues and eigenvectors of an integer covariance, from its exact characteristic polynomial.

The polynomial's coefficients are found modulo many primes, each by reduction to Hessenberg form,
and put together by Chinese remaindering.  All roots of a symmetric matrix are real, so the sign
changes of the shifted polynomial count exactly how many lie above any number: bisection isolates
them, repeated ones included.  Inverse iteration in long fixed-point numbers then gives the vectors.
"""

from __future__ import annotations

import math

import numpy as np

#: Fractional bits of eigenvalues and of the elimination that finds their vectors.
BITS = 128
#: Bits to which an eigenvalue is refined; roots closer than that count as one repeated root.
PRECISION = 100


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit`` (at most 2**31), by sieving a short range."""
    small = np.ones(math.isqrt(limit) + 1, bool)
    small[:2] = False
    for p in range(2, math.isqrt(len(small)) + 1):
        if small[p]:
            small[p * p :: p] = False
    length = min(limit - len(small), 60 * count + 2000)
    start = limit - length
    prime = np.ones(length, bool)
    for p in np.flatnonzero(small).tolist():
        prime[-start % p :: p] = False
    return (start + np.flatnonzero(prime)[::-1][:count]).tolist()


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x I - matrix) modulo the prime ``p``, the constant one first."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        if pivot != k + 1:
            h[[pivot, k + 1]] = h[[k + 1, pivot]]
            h[:, [pivot, k + 1]] = h[:, [k + 1, pivot]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % p).sum(1)) % p
    # Row k holds the polynomial of the leading k x k block.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(size):
        leading[k + 1, 1:] = leading[k, :-1]
        weight, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weight[i] = h[i, k] * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else chain
        leading[k + 1] = (leading[k + 1] - (leading[: k + 1] * weight[:, None] % p).sum(0)) % p
    return leading[size]


def primes_needed(matrix: np.ndarray) -> list[int]:
    """Enough primes for the coefficients: of eigenvalues >= 0 with a given sum, equal ones have the largest products."""
    size, trace = len(matrix), max(int(np.trace(matrix)), 1)
    bits = max(math.log2(math.comb(size, k)) + k * (math.log2(trace) - math.log2(size)) for k in range(size + 1))
    return primes_below(2**31, int(max(bits, 0)) // 30 + 2)


def combine(residues: list[tuple[int, np.ndarray]]) -> list[int]:
    """The polynomial from its coefficients modulo each prime; signs alternate, as no eigenvalue is negative."""
    size = len(residues[0][1]) - 1
    signs = [(-1) ** (size - k) for k in range(size + 1)]
    found, product = [0] * (size + 1), 1
    for p, rest in residues:
        inverse = pow(product, -1, p)
        found = [c + product * ((s * int(r) - c) * inverse % p) for c, r, s in zip(found, rest, signs)]
        product *= p
    return [s * c for s, c in zip(signs, found)]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed ``x``, repeated ones counted each time; exact where all roots are real."""
    c = list(polynomial)
    for start in range(len(c) - 1):
        for k in range(len(c) - 2, start - 1, -1):
            c[k] += x * c[k + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """(root times 2**BITS, how often it repeats) of the ``count`` largest positive roots, falling."""
    size = len(polynomial) - 1
    scaled = [c << BITS * (size - k) for k, c in enumerate(polynomial)]
    top = (-scaled[size - 1] if size else 0) + 1  # beyond the sum of all roots
    out: list[tuple[int, int]] = []
    open_ranges = [(0, top, roots_above(scaled, 0), 0)]
    while open_ranges:
        low, high, above_low, above_high = open_ranges.pop()
        inside = above_low - above_high
        if not inside or above_high >= count:
            continue
        if high - low <= max(1, high >> PRECISION):
            out.append((high, inside))
        elif inside == 1:
            out.append((_refined(scaled, low, high), 1))
        else:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            open_ranges += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return out


def _refined(polynomial: list[int], low: int, high: int) -> int:
    """The only root in (low, high], by bisection on the polynomial's sign."""

    def value(x: int) -> int:
        total = 0
        for c in reversed(polynomial):
            total = total * x + c
        return total

    if value(high) == 0:
        return high
    rising = value(high) > 0
    while high - low > max(1, high >> PRECISION):
        middle = (low + high) // 2
        at = value(middle)
        if at == 0:
            return middle
        low, high = (low, middle) if (at > 0) == rising else (middle, high)
    return high


def null_vectors(matrix: np.ndarray, root: int, repeats: int) -> list[np.ndarray]:
    """``repeats`` orthonormal eigenvectors of the integer ``matrix`` for ``root`` (times 2**BITS)."""
    size = len(matrix)
    a = matrix.astype(object) * (1 << BITS)
    a[np.diag_indices(size)] -= root
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        if a[k, k] == 0:
            a[k, k] = 1
        factor = (a[k + 1 :, k] << BITS) // a[k, k]
        a[k + 1 :, k:] -= (factor[:, None] * a[k, k:]) >> BITS
    random = np.random.default_rng(size)
    found: list[np.ndarray] = []
    for _ in range(repeats):
        v = np.zeros(size, object)
        for k in range(size - 1, -1, -1):
            v[k] = ((int(random.integers(1, 1 << 30)) << 3 * BITS) - int((a[k, k + 1 :] * v[k + 1 :]).sum())) // a[k, k]
        v = (v << BITS) // math.isqrt(int((v * v).sum()))
        for _ in range(2):
            for u in found:
                v = v - ((int((u * v).sum()) * u) >> 2 * BITS)
            v = (v << BITS) // math.isqrt(int((v * v).sum()))
        found.append(v)
    return [np.array([int(c) / (1 << BITS) for c in v]) for v in found]
