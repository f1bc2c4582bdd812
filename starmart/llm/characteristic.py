"""Eigenvalues and eigenvectors of symmetric integer matrices from the exact characteristic polynomial.

All arithmetic is exact or far finer than double precision, so close eigenvalues
are told apart where floating-point solvers mix their vectors. The matrix must have no negative
eigenvalue, as a scatter matrix has none.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from functools import cache
from math import comb, prod

import numpy as np

#: Binary places of an eigenvalue, and decimal digits of the arithmetic for its vector.
ROOT_BITS, DIGITS = 160, 90


def primes(count: int) -> list[int]:
    """The largest primes below 2**31, descending."""
    found, n = [], (1 << 31) - 1
    small = [p for p in range(3, 46341, 2) if all(p % q for q in range(3, int(p**0.5) + 1, 2))]
    divisors = np.array(small)
    while len(found) < count:
        if (n % divisors).all():
            found.append(n)
        n -= 2
    return found


def polynomial_bound(trace: int, size: int) -> int:
    """No coefficient of the characteristic polynomial has a greater absolute value."""
    return max(comb(size, k) * trace**k // size**k + 1 for k in range(size + 1))


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """The characteristic polynomial modulo a prime below 2**31, highest power first: the matrix
    is brought to Hessenberg form, whose leading minors obey a recurrence."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, size - 1):
        pivot = k + int(np.argmax(h[k:, k - 1] != 0))
        if not h[pivot, k - 1]:
            continue
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(1)) % p
    minors = [np.ones(1, np.int64)]  # lowest power first
    for k in range(size):
        minor = np.concatenate(([0], minors[k]))
        minor[:-1] -= h[k, k] * minors[k] % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            if not below:
                break
            minor[:i + 1] -= int(h[i, k]) * below % p * minors[i] % p
        minors.append(minor % p)
    return minors[size][::-1].tolist()


def combined(moduli: list[int], residues: list[list[int]]) -> list[int]:
    """The integers of smallest absolute value with these residues, one list for each modulus."""
    whole = prod(moduli)
    weights = [whole // p * pow(whole // p, -1, p) for p in moduli]
    values = [sum(r * w for r, w in zip(column, weights)) % whole for column in zip(*residues)]
    return [v - whole if 2 * v > whole else v for v in values]


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest roots, repeated ones included, in units of 2**-ROOT_BITS and rounded up.

    All roots are real and not negative. By Descartes' rule the sign changes of the polynomial moved by
    ``a`` then are exactly the roots above ``a``. Halving an interval by them isolates a root; from
    there the polynomial's sign suffices."""
    scaled = [c << ROOT_BITS * k for k, c in enumerate(polynomial)]
    size = len(scaled) - 1

    @cache
    def above(a: int) -> int:
        moved = list(scaled)
        for end in range(size, 0, -1):
            for i in range(1, end + 1):
                moved[i] += a * moved[i - 1]
        signs = [c > 0 for c in moved if c]
        return sum(x != y for x, y in zip(signs, signs[1:]))

    def parity(a: int) -> int | None:
        value = 0
        for c in scaled:
            value = value * a + c
        return None if value == 0 else int(value < 0)

    roots = []
    for k in range(1, min(count, size) + 1):
        low, high, above_low, above_high = -1, (1 - polynomial[1]) << ROOT_BITS, size, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high > 1:
                n = above(middle)
            else:
                odd = parity(middle)
                n = above_high if odd is None or odd == above_high % 2 else above_high + 1
            if n >= k:
                low, above_low = middle, n
            else:
                high, above_high = middle, n
        roots.append(high)
    return roots


def null_vector(matrix: np.ndarray, root: int, seed: int) -> np.ndarray:
    """A unit vector that ``matrix`` minus this root takes to nearly zero, by inverse iteration.

    Another seed gives another vector where the root is repeated. The entry of largest size is positive."""
    with localcontext() as context:
        context.prec = DIGITS
        size = len(matrix)
        value, tiny = Decimal(root) / (1 << ROOT_BITS), Decimal(10) ** -DIGITS
        rows = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        rows[np.diag_indices(size)] -= value
        starts = np.random.default_rng(seed).integers(1, 1 << 30, (size, 1))
        rows = np.hstack([rows, np.array([[Decimal(int(x))] for x in starts[:, 0]], object)])
        swapped: list[tuple[int, np.ndarray, int]] = []
        for k in range(size):
            pivot = k + int(np.argmax(abs(rows[k:, k])))
            rows[[k, pivot]] = rows[[pivot, k]]
            rows[k, k] = rows[k, k] or tiny
            factors = rows[k + 1:, k] / rows[k, k]
            rows[k + 1:, k + 1:] -= np.outer(factors, rows[k, k + 1:])
            swapped.append((k, factors, pivot))
        vector = rows[:, size]
        for step in range(2):
            if step:
                for k, factors, pivot in swapped:
                    vector[[k, pivot]] = vector[[pivot, k]]
                    vector[k + 1:] -= factors * vector[k]
            for k in range(size - 1, -1, -1):
                vector[k] = (vector[k] - (rows[k, k + 1:size] @ vector[k + 1:] if k + 1 < size else 0)) / rows[k, k]
            vector = vector / (vector @ vector).sqrt()
        return (vector if vector[np.argmax(abs(vector))] > 0 else -vector).astype(float)
