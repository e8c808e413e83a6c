"""Exact integer matrix multiplication using float32 products in a residue number system.

Operands are reduced modulo a few small primes so that every sum of products fits in the 24-bit significand of a
float32. The explicit Chinese remainder theorem (Montgomery and Silverman, 1990) then reconstructs the signed
integer result from its residues.
"""

import math

import numpy as np

PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
# A sum of this many residue products stays below 2**24, so it is exact in float32.
COMPONENTS_PER_PRODUCT = 256
MAX_INNER_PRODUCT = 2**62


class ResidueMatrix:
    """Integer matrix stored modulo enough primes for exact inner products with vectors up to `max_query_norm`."""

    def __init__(self, rows: np.ndarray, max_query_norm: float):
        bound = max_row_norm(rows) * max_query_norm
        if not bound < MAX_INNER_PRODUCT:
            raise OverflowError(
                "the vectors are too long for their inner products to fit in 64 bits"
            )
        num_primes = next(
            count
            for count in range(1, len(PRIMES) + 1)
            if math.prod(PRIMES[:count]) > 4 * bound
        )
        int_rows = rows.astype(np.int64)
        self.residues = {
            prime: (int_rows % prime).astype(np.float32)
            for prime in PRIMES[:num_primes]
        }

    def inner_products(
        self, queries: np.ndarray, row_slice: slice = slice(None)
    ) -> np.ndarray:
        """Return the exact inner products of `queries` with the rows in `row_slice`, one output row per query."""
        modulus = math.prod(self.residues)
        int_queries = queries.astype(np.int64)
        shape = len(queries), len(self.residues[PRIMES[0]][row_slice])
        # `total` is the result plus a multiple of the modulus. Any int64 overflow cancels out in the final subtraction.
        total = np.zeros(shape, np.int64)
        quotient = np.zeros(shape)
        for prime, residues in self.residues.items():
            cofactor = modulus // prime
            weighted = (int_queries % prime * pow(cofactor, -1, prime) % prime).astype(
                np.float32
            )
            for start in range(0, queries.shape[1], COMPONENTS_PER_PRODUCT):
                col_slice = slice(start, start + COMPONENTS_PER_PRODUCT)
                product = weighted[:, col_slice] @ residues[row_slice, col_slice].T
                total += product.astype(np.int64) * _wrap_int64(cofactor)
                quotient += product * np.float64(1 / prime)
        return total - np.rint(quotient).astype(np.int64) * _wrap_int64(modulus)


def max_row_norm(rows: np.ndarray) -> float:
    """Return the largest L2 row norm, or 1 if that is larger. The product of two such norms bounds inner products."""
    return float(np.linalg.norm(rows, axis=1).max(initial=1))


def _wrap_int64(value: int) -> np.int64:
    return np.int64((value + 2**63) % 2**64 - 2**63)
