"""MD5 for many short messages at once.

``hashlib`` takes one message a call, which costs more than the hash itself. Here each
step of the algorithm (RFC 1321) runs over an array of messages that fit one block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The longest message that fits one block with its end mark and length.
LONGEST = 55
#: Messages hashed at a time, so that what a step touches stays in the processor's cache.
_AT_ONCE = 1 << 15

_START = [np.uint32(x) for x in (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)]
_ADDED = [np.uint32(int(abs(math.sin(i + 1)) * 2**32)) for i in range(64)]
_TURNS = [x for four in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for x in four * 4]
_WORDS = [(i, 5 * i + 1, 3 * i + 5, 7 * i)[i // 16] % 16 for i in range(64)]


def _steps(state: list[np.ndarray], words: dict[int, np.ndarray], start: int, stop: int) -> list[np.ndarray]:
    """``state`` after the steps from ``start`` up to ``stop``; it is overwritten. ``words`` are those of a block's 16 that are not zero."""
    a, b, c, d = state
    f, high = np.empty_like(a), np.empty_like(a)
    for i in range(start, stop):
        if i < 16:  # d ^ (b & (c ^ d))
            np.bitwise_xor(c, d, out=f)
            f &= b
            f ^= d
        elif i < 32:  # c ^ (d & (b ^ c))
            np.bitwise_xor(b, c, out=f)
            f &= d
            f ^= c
        elif i < 48:
            np.bitwise_xor(b, c, out=f)
            f ^= d
        else:
            np.invert(d, out=f)
            f |= b
            f ^= c
        f += a
        f += _ADDED[i]
        if _WORDS[i] in words:
            f += words[_WORDS[i]]
        np.left_shift(f, np.uint32(_TURNS[i]), out=high)
        f >>= np.uint32(32 - _TURNS[i])
        f |= high
        f += b
        a, b, c, d, f = d, f, b, c, a
    return [a, b, c, d]


def md5_starts(heads: pa.StringArray, tails: list[str]) -> np.ndarray:
    """For each of ``tails`` a row with the first 8 hex digits, as a number, of the MD5 of every head followed by it.

    Heads are ASCII; a head and a tail have up to ``LONGEST`` characters together, and a tail up to 4.
    """
    found = np.empty((len(tails), len(heads)), np.uint32)
    for low in range(0, len(heads), _AT_ONCE):
        part = heads.slice(low, _AT_ONCE)
        sizes = pc.binary_length(part).to_numpy(zero_copy_only=False).astype(np.int64)
        n = len(sizes)
        used = int(sizes.max()) // 4 + 2
        padded = pc.ascii_rpad(part, 4 * used, "\0")
        plain = np.ascontiguousarray(np.frombuffer(padded.buffers()[2], "<u4", n * used, 4 * used * padded.offset).reshape(n, used).T)
        word, shift = sizes // 4, (8 * (sizes % 4)).astype(np.uint64)
        first = int(word.min())
        ends_in = {i: np.where(word == i, np.uint32(0xFFFFFFFF), np.uint32(0)) for i in range(first - 1, used)}
        # Tails do not reach the words before the first end of a head, so all share the steps that read these.
        shared = _steps([np.full(n, x) for x in _START], dict(enumerate(plain)), 0, first)
        for i, tail in enumerate(tails):
            # The tail and the end mark start within one word and reach into the next at most.
            end = np.uint64(int.from_bytes(tail.encode() + b"\x80", "little")) << shift
            here, after = end.astype(np.uint32), (end >> np.uint64(32)).astype(np.uint32)
            words = dict(enumerate(plain)) | {14: (8 * (sizes + len(tail))).astype(np.uint32)}
            for j in range(first, used):
                words[j] = plain[j] | here & ends_in[j] | after & ends_in[j - 1]
            # The digest's first word is made by step 60; the last three steps make the others.
            found[i, low : low + n] = (_steps([x.copy() for x in shared], words, first, 61)[1] + _START[0]).byteswap()
    return found
