"""CRC-32C checksums of many records at once.

Without its first and last inversion, a CRC is linear: zeros in front of a record don't
change it, and the checksum of a record is the sum (by exclusive or) of those of its
blocks, each carried over the bytes that follow it.  So all blocks of all records are
checked side by side."""

from __future__ import annotations

import numpy as np

POLYNOMIAL = np.uint32(0x82F63B78)  # Castagnoli's, lowest bit first
INVERTED = np.uint32(0xFFFFFFFF)
BLOCK_BYTES = 64
LEVELS = 32


def after_zeros(state: np.ndarray, bits: int) -> np.ndarray:
    """Checksum states after so many more bits, all zero."""
    for _ in range(bits):
        state = state >> np.uint32(1) ^ (state & np.uint32(1)) * POLYNOMIAL
    return state


def carried(state: np.ndarray, by_byte: np.ndarray) -> np.ndarray:
    """States carried over as many zeros as the table `by_byte` stands for."""
    return np.bitwise_xor.reduce([by_byte[i][state >> np.uint32(8 * i) & np.uint32(255)] for i in range(4)])


def carry_tables() -> list[np.ndarray]:
    """For each level, what a state's four bytes become over 2**level blocks of zeros."""
    bytes_in_place = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [after_zeros(bytes_in_place, 8 * BLOCK_BYTES)]
    while len(tables) < LEVELS:
        tables.append(carried(tables[-1], tables[-1]))
    return tables


def opening() -> bytes:
    """Four bytes that bring a state of zeros to the inverted one that a CRC starts from."""
    state = int(INVERTED)
    for _ in range(32):
        high = state >> 31
        state = (state ^ high * int(POLYNOMIAL)) << 1 & int(INVERTED) | high
    return state.to_bytes(4, "little")


TWO_BYTES = after_zeros(np.arange(1 << 16, dtype=np.uint32), 16)
CARRY = carry_tables()
OPENING = opening()


def crc32c(records: list[bytes]) -> np.ndarray:
    """The CRC-32C of each record."""
    if not records:
        return np.zeros(0, np.uint32)
    blocks = np.array([-(-(len(r) + len(OPENING)) // BLOCK_BYTES) for r in records])
    padded = b"".join((OPENING + r).rjust(n * BLOCK_BYTES, b"\0") for r, n in zip(records, blocks.tolist()))
    state = np.zeros(blocks.sum(), np.uint32)
    for column in np.ascontiguousarray(np.frombuffer(padded, "<u2").reshape(len(state), -1).T):
        state ^= column
        state = TWO_BYTES[state & np.uint32(0xFFFF)] ^ state >> np.uint32(16)
    ends = np.cumsum(blocks)
    behind = np.repeat(ends, blocks) - 1 - np.arange(len(state))
    for level in range(int(behind.max()).bit_length()):
        some = np.flatnonzero(behind >> level & 1)
        state[some] = carried(state[some], CARRY[level])
    return np.bitwise_xor.reduceat(state, ends - blocks) ^ INVERTED
