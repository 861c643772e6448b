"""Compute exact cross-products of integer vectors using bit slicing (based on O'Neil and Quass, "Improved Query
Performance with Variant Indexes", 1997).

A *bit plane* stores one bit of one dimension for many rows, packed 64 rows per word. The popcount of the AND of two
planes is the number of rows with both bits set. The sum of x[i] * x[j] over all rows is the sum of these counts, each
weighted by the place values of its two bits. Entries are never multiplied directly, so there is no rounding error.
"""

import numpy as np

_WORD_BITS = 64


def scatter_matrix(vectors: np.ndarray) -> np.ndarray:
    """Return the sums of x[i] * x[j] as Python integers, where x is a row of 64-bit integers with a 1 prepended.

    Entry [0, 0] is therefore the row count, and the rest of the first row holds the per-dimension sums.
    """
    minimums = vectors.min(axis=0)
    # Subtract the minimum so the number of bit planes depends on a dimension's range, not its magnitude.
    shifted = np.column_stack(
        [np.ones(len(vectors), np.uint64), (vectors - minimums).view(np.uint64)]
    )
    products = _weighted_popcounts(to_bit_planes(shifted))
    shift = np.array([0, *minimums.tolist()], object)
    sums = products[0]
    return (
        products
        + np.outer(shift, sums)
        + np.outer(sums, shift)
        + len(vectors) * np.outer(shift, shift)
    )


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack unsigned `values` into bit planes indexed by (dimension, bit, word). The last word is zero-padded."""
    num_rows, num_dims = values.shape
    columns = np.zeros(
        (num_dims, num_rows + -num_rows % _WORD_BITS), np.min_scalar_type(values.max())
    )
    columns[:, :num_rows] = values.T
    bits = range(int(values.max()).bit_length())
    return np.stack(
        [np.packbits((columns >> bit & 1).astype(bool), axis=1) for bit in bits], axis=1
    ).view(np.uint64)


def _weighted_popcounts(planes: np.ndarray) -> np.ndarray:
    num_dims, num_bits, num_words = planes.shape
    dtype = (
        np.int64
        if 2 * num_bits + (num_words * _WORD_BITS).bit_length() < _WORD_BITS
        else object
    )
    weights = np.array([1 << bit for bit in range(num_bits)], dtype)
    products = np.zeros((num_dims, num_dims), object)
    for dim, dim_planes in enumerate(planes):
        popcounts = np.stack(
            [
                np.bitwise_count(plane & planes[dim:]).sum(axis=2, dtype=np.int64)
                for plane in dim_planes
            ]
        )
        products[dim, dim:] = products[dim:, dim] = (
            weights @ (popcounts.astype(dtype) @ weights)
        ).tolist()
    return products
