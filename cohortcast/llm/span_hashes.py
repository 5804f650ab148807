"""Vectorized XXH64 hashing of many spans of a single buffer."""

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
PRIME_1 = np.uint64(0x9E3779B185EBCA87)
PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME_3 = np.uint64(0x165667B19E3779F9)
PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
PRIME_5 = np.uint64(0x27D4EB2F165667C5)
STRIPE_BYTES = 32


def hash_spans(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each span.

    Spans shorter than a stripe, which includes nearly all shingles, are bucketed by length and hashed with vectorized
    NumPy operations. Longer spans use the ``xxhash`` library, since per-call overhead matters less for them.
    """
    hashes = np.empty(len(starts), np.uint64)
    bucket_ids = np.minimum(lengths, STRIPE_BYTES).astype(np.uint8)
    bucket_ends = np.bincount(bucket_ids, minlength=STRIPE_BYTES + 1).cumsum()
    *short_buckets, long_indices = np.split(
        bucket_ids.argsort(kind="stable"), bucket_ends[:-1]
    )
    lanes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    for length, indices in enumerate(short_buckets):
        hashes[indices] = _hash_short_spans(lanes, starts[indices], length, seed)
    bounds = zip(
        starts[long_indices].tolist(),
        (starts[long_indices] + lengths[long_indices]).tolist(),
        strict=True,
    )
    hashes[long_indices] = np.fromiter(
        (xxhash.xxh64_intdigest(data[start:end], seed) for start, end in bounds),
        np.uint64,
    )
    return hashes


def _hash_short_spans(
    lanes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    """Hash spans of equal length. ``lanes[i]`` is the little-endian 64-bit word starting at byte offset ``i``."""
    state = np.full(len(starts), seed, np.uint64) + PRIME_5 + length
    for offset in range(0, length - 7, 8):
        state = (
            _rotate_left(
                state ^ _rotate_left(lanes[starts + offset] * PRIME_2, 31) * PRIME_1, 27
            )
            * PRIME_1
            + PRIME_4
        )
    if length & 4:
        state = (
            _rotate_left(
                state ^ (lanes[starts + (length & ~7)] & 0xFFFFFFFF) * PRIME_1, 23
            )
            * PRIME_2
            + PRIME_3
        )
    for offset in range(length & ~3, length):
        state = (
            _rotate_left(state ^ (lanes[starts + offset] & 0xFF) * PRIME_5, 11)
            * PRIME_1
        )
    state = (state ^ state >> 33) * PRIME_2
    state = (state ^ state >> 29) * PRIME_3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, n_bits: int) -> np.ndarray:
    return values << n_bits | values >> (64 - n_bits)
