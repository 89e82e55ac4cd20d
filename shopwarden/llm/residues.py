"""Exact integer inner products from float32 matrix multiplication, using a residue number system.

Modulo a prime below 256, a centered residue has magnitude at most 125. A sum of 1,024 products of such residues stays
below 2**24, where float32 is exact. Given enough primes, the Chinese remainder theorem recovers the true inner products.
"""

from __future__ import annotations

import math

import numpy as np

PRIMES = [
    number
    for number in range(251, 2, -1)
    if all(number % factor for factor in range(2, number))
]
MAX_SCORE = np.iinfo(np.int64).max

_COMPONENT_BATCH_SIZE = 1024


def select_primes(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the fewest primes needed to uniquely represent all signed inner products of the two matrices' rows."""
    bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) + 1 for matrix in (left, right)
    )
    return next(
        PRIMES[:count]
        for count in range(1, len(PRIMES) + 1)
        if math.prod(PRIMES[:count]) > 2.01 * bound
    )


def _centered_residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce 32-bit integers modulo `prime` to the residues closest to zero."""
    return values - (values + prime // 2) // prime * prime


def to_residues(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Convert an integer-valued float64 matrix into one float32 residue matrix per prime."""
    return np.array(
        [
            _centered_residues(np.fmod(matrix, prime).astype(np.int32), prime)
            for prime in primes
        ],
        np.float32,
    )


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    total = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, left.shape[1], _COMPONENT_BATCH_SIZE):
        batch = slice(start, start + _COMPONENT_BATCH_SIZE)
        total = _centered_residues(
            total + (left[:, batch] @ right[:, batch].T).astype(np.int32), prime
        )
    return total


def _from_mixed_radix(
    digits: list[np.ndarray], primes: list[int], dtype: type
) -> np.ndarray:
    value = digits[-1].astype(dtype)
    for digit, prime in zip(digits[-2::-1], primes[-2::-1], strict=True):
        value *= prime
        value += digit
    return value


def inner_products(
    left: np.ndarray, right: np.ndarray, primes: list[int]
) -> np.ndarray:
    """Compute pairwise inner products of the rows of two `to_residues` outputs, saturating at +/-`MAX_SCORE`.

    Garner's algorithm converts the residues to mixed-radix digits. The digits are centered, so the sign needs no extra step.
    """
    digits = []
    for left_residues, right_residues, prime in zip(left, right, primes, strict=True):
        digit = _matmul_mod(left_residues, right_residues, prime)
        for prev_digit, radix in zip(digits, primes, strict=False):
            digit = _centered_residues(
                (digit - prev_digit) * pow(radix, -1, prime), prime
            )
        digits.append(digit)
    exact = _from_mixed_radix(digits, primes, np.int64)
    if math.prod(primes) <= 2 * MAX_SCORE:
        return exact
    approx = _from_mixed_radix(digits, primes, np.float64)
    overflowed = np.abs(approx - exact) > 2.0**62
    return np.where(
        overflowed, np.where(approx > 0, MAX_SCORE, -MAX_SCORE), exact
    ).clip(-MAX_SCORE)
