"""Vectorised CRC-32C (Castagnoli) for batches of byte strings.

The checksum is linear, so messages are split into equal-length lanes that NumPy processes together.
Each lane's remainder is then advanced past the remaining lanes of its message.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

POLYNOMIAL = 0x82F63B78
LANE_DOUBLINGS = 5
LANE_BYTES = 4 << LANE_DOUBLINGS
# The four bytes that take the register from zero to its initial value of all ones.
_INIT_PREFIX = bytes.fromhex("54641f64")


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the checksum of each message as an unsigned 32-bit integer."""
    if not messages:
        return np.zeros(0, np.uint32)
    padded = [
        (bytes(-(len(m) + len(_INIT_PREFIX)) % LANE_BYTES), _INIT_PREFIX, m)
        for m in messages
    ]
    lane_counts = np.array([sum(map(len, parts)) // LANE_BYTES for parts in padded])
    lanes = np.frombuffer(b"".join(part for parts in padded for part in parts), "<u4")
    registers = np.zeros(lane_counts.sum(), np.uint32)
    for words in lanes.reshape(len(registers), -1).T.copy():
        registers = _advance_registers(registers ^ words, 0)
    ends = np.cumsum(lane_counts)
    remaining_lanes = np.repeat(ends, lane_counts) - np.arange(len(registers)) - 1
    for bit in range(int(remaining_lanes.max()).bit_length()):
        mask = (remaining_lanes >> bit & 1).astype(bool)
        registers[mask] = _advance_registers(registers[mask], LANE_DOUBLINGS + bit)
    return ~np.bitwise_xor.reduceat(registers, ends - lane_counts)


def _advance_registers(registers: np.ndarray, doublings: int) -> np.ndarray:
    """Return the registers advanced by ``4 * 2**doublings`` zero bytes."""
    low, high = _build_lookup_tables(doublings)
    return low.take(registers & 0xFFFF) ^ high.take(registers >> 16)


@cache
def _build_lookup_tables(doublings: int) -> np.ndarray:
    halfwords = np.arange(1 << 16, dtype=np.uint32)
    registers = np.stack([halfwords, halfwords << 16])
    if doublings:
        return _advance_registers(
            _advance_registers(registers, doublings - 1), doublings - 1
        )
    for _ in range(32):
        registers = registers >> 1 ^ (registers & 1) * np.uint32(POLYNOMIAL)
    return registers
