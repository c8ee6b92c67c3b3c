"""CRC-32 of any stretch of bytes from two running values of one scan.

The register of a CRC is linear over GF(2): what the bytes before a stretch leave in it can be moved
on by the length of the stretch and cancelled. One scan therefore gives the checksum of every
n-gram, however long and however much they overlap.
"""

from __future__ import annotations

import numpy as np

#: The reflected polynomial of CRC-32.
POLYNOMIAL = 0xEDB88320
_ALL = np.uint32(0xFFFFFFFF)
#: Bytes that one lane of the scan reads; a power of two.
_LANE = 256


def _one_byte() -> np.ndarray:
    """What each value of the lowest byte turns into when one zero byte is read."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(POLYNOMIAL), np.uint32(0))
    return table


_STEP = _one_byte()


def _apply(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given by what it makes of each of their four bytes."""
    low, high = values & np.uint32(0xFFFF), values >> np.uint32(16)
    return (
        tables[0][low & np.uint32(255)]
        ^ tables[1][low >> np.uint32(8)]
        ^ tables[2][high & np.uint32(255)]
        ^ tables[3][high >> np.uint32(8)]
    )


def _moves() -> list[np.ndarray]:
    """Maps that move a register on by 1, 2, 4, ... zero bytes."""
    values = np.arange(256, dtype=np.uint32)[None, :] << (np.arange(4, dtype=np.uint32) * np.uint32(8))[:, None]
    moves = [_STEP[values & np.uint32(255)] ^ (values >> np.uint32(8))]
    while len(moves) < 40:
        moves.append(np.stack([_apply(moves[-1], row) for row in moves[-1]]))
    return moves


_MOVES = _moves()


def moved_on(registers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Registers after as many zero bytes as ``lengths`` says, one for each."""
    registers = registers.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(lengths >> bit & 1)
        registers[chosen] = _apply(_MOVES[bit], registers[chosen])
    return registers


def running_registers(data: np.ndarray) -> np.ndarray:
    """The register before the first byte (zero) and after each byte of ``data``.

    Lanes of ``data`` are read side by side: once to see what each adds, then from what the lanes
    before it left.
    """
    lanes = -(-len(data) // _LANE) or 1
    columns = np.zeros(lanes * _LANE, np.uint8)
    columns[: len(data)] = data
    columns = np.ascontiguousarray(columns.reshape(lanes, _LANE).T)
    left = np.zeros(lanes, np.uint32)
    for column in columns:
        left = _STEP[(left ^ column) & np.uint32(255)] ^ (left >> np.uint32(8))
    reach = 1
    while reach < lanes:
        lane_bits = (reach * _LANE).bit_length() - 1
        left[reach:] ^= _apply(_MOVES[lane_bits], left[:-reach])
        reach *= 2
    register = np.concatenate([np.zeros(1, np.uint32), left[:-1]])
    running = np.empty((_LANE, lanes), np.uint32)
    for column, row in zip(columns, running, strict=True):
        register = _STEP[(register ^ column) & np.uint32(255)] ^ (register >> np.uint32(8))
        row[:] = register
    return np.concatenate([np.zeros(1, np.uint32), running.T.ravel()[: len(data)]])


def crc32_between(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for each start and end, from the running registers of ``data``."""
    return moved_on(running[starts] ^ _ALL, ends - starts) ^ running[ends] ^ _ALL
