"""SHA-256 for many messages at once, with hash states that can be kept and resumed.

A message is a run of 64-byte blocks, as hex digests are.  ``absorb`` carries a whole array
of states over one block each, so a state taken between two blocks can be stored and
continued later with other blocks; hashlib's states can't leave their process.
"""

from __future__ import annotations

from itertools import count, islice
from math import isqrt

import numpy as np

BLOCK = 64


def _primes(n: int) -> list[int]:
    return list(islice((p for p in count(2) if all(p % q for q in range(2, isqrt(p) + 1))), n))


def _root(value: int, power: int) -> int:
    """The whole part of the ``power``-th root."""
    low, high = 0, 1 << (value.bit_length() // power + 1)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if middle**power <= value else (low, middle - 1)
    return low


# The first 32 bits behind the point of the primes' square roots and cube roots.
START = np.array([_root(p << 64, 2) & 0xFFFFFFFF for p in _primes(8)], np.uint32)
_ADDED = np.array([_root(p << 96, 3) & 0xFFFFFFFF for p in _primes(64)], np.uint32)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x >> np.uint32(bits)) | (x << np.uint32(32 - bits))


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The states (8, n) after one block each; ``blocks`` is (n, 64) bytes."""
    w = list(np.ascontiguousarray(np.ascontiguousarray(blocks).view(">u4").T, dtype=np.uint32))
    a, b, c, d, e, f, g, h = states
    for t in range(64):
        if t >= 16:
            near, far = w[t - 15], w[t - 2]
            near = _turn(near, 7) ^ _turn(near, 18) ^ (near >> np.uint32(3))
            far = _turn(far, 17) ^ _turn(far, 19) ^ (far >> np.uint32(10))
            w.append(w[t - 16] + near + w[t - 7] + far)
        one = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ (e & (f ^ g))) + _ADDED[t] + w[t]
        two = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = one + two, a, b, c, d + one, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h])


def finish(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The hex digests, as (n, 64) bytes, of messages that had ``blocks`` blocks each."""
    tail = np.zeros((len(blocks), BLOCK), np.uint8)
    tail[:, 0] = 0x80
    tail[:, 56:] = (blocks.astype(np.uint64) * np.uint64(8 * BLOCK)).astype(">u8")[:, None].view(np.uint8)
    raw = np.ascontiguousarray(absorb(states, tail).T).astype(">u4").view(np.uint8)
    halves = np.stack([raw >> 4, raw & 15], axis=2).reshape(len(blocks), BLOCK)
    return np.frombuffer(b"0123456789abcdef", np.uint8)[halves]


def fresh(n: int) -> np.ndarray:
    """``n`` states before any block."""
    return np.repeat(START[:, None], n, axis=1)
