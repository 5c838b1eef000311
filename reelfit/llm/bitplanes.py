"""Bit-sliced arithmetic on many small counters in parallel.

Counters are stored as a list of bit planes: bit ``j`` of an element in plane ``i`` is bit ``i`` of
that element's counter ``j``. A single bitwise operation therefore processes 64 counters.
"""

import numpy as np

BitPlanes = list[np.ndarray]


def carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits per counter and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def add(left: BitPlanes, right: BitPlanes, max_sum: int) -> BitPlanes:
    """Add bit-sliced counters whose sums are known not to exceed ``max_sum``."""
    sum_planes, carries = [], []
    for bit in range(max_sum.bit_length()):
        terms = [*left[bit : bit + 1], *right[bit : bit + 1], *carries]
        if len(terms) == 3:
            plane, *carries = carry_save_add(*terms)
        elif len(terms) == 2:
            plane = terms[0] ^ terms[1]
            carries = [terms[0] & terms[1]] if max_sum >> (bit + 1) else []
        else:
            plane, carries = terms[0], []
        sum_planes.append(plane)
    return sum_planes


def exceeds(counters: BitPlanes, threshold: int) -> np.ndarray:
    """Return a bitmask of the counters that are greater than ``threshold``."""
    mask = None
    for bit, plane in enumerate(counters):
        if not threshold >> bit & 1:
            mask = plane if mask is None else mask | plane
        elif mask is not None:
            mask = mask & plane
    return (
        np.zeros_like(counters[0])
        if mask is None or threshold >> len(counters)
        else mask
    )


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        np.ascontiguousarray(values).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of 64 bits into 64-bit integers. Inverse of ``unpack_bits``."""
    return np.packbits(bits.ravel(), bitorder="little").view(np.uint64)


def bitwise_majority(values: np.ndarray) -> np.uint64:
    """Return an integer with each bit set if it is set in more than half of ``values``."""
    chunk_size = 2**15
    counts = np.zeros(64, np.int64)
    for start in range(0, len(values), chunk_size):
        counts += unpack_bits(values[start : start + chunk_size]).sum(
            axis=0, dtype=np.uint16
        )
    return pack_bits(2 * counts > len(values))[0]
