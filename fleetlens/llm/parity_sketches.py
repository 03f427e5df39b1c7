"""Parity sketches of sets: bounds on how much two sets differ, and keys that similar sets share.

A sketch is a bitmap in which every element of a set flips one bit.  An element that
two sets share flips the same bit in both, so their sketches differ in no more bits
than the sets differ in elements.  Sets that share ``percent`` of their union differ in
few elements for their size.

Cut into more parts than there may be differing elements, the sketches of such sets agree
in some parts (pigeonhole).  Parts of few odd bits would agree by chance.  There are
therefore so many parts that two others still agree if either set has no more than
``spare`` such weak parts.  A set that has more of them is sketched once more with
another hash, which its partners with too many weak parts do as well.  So no similar
pair is missed, and sets need not be compared because of weak parts.

The number of parts depends on the size of the smaller set.  Sizes fall into bands so
narrow that the larger set lies in the same band or in the next one: each set has keys
for its own band and for the one below.
"""

from __future__ import annotations

import functools
import math
from typing import NamedTuple

import numpy as np

#: Bits of a part.  Only the odd ones are held.
PART_BITS = 20
#: Sketches with another hash before weak parts are used after all.
TRIES = 8
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Band(NamedTuple):
    """Set sizes from ``smallest`` on, and how their sketches are cut."""

    smallest: int
    most_differing: int
    parts: int
    weak_bits: int
    spare: int


def _cut(smallest: int, differing: int) -> tuple[int, int]:
    """Parts, and the odd bits up to which a part is weak, so that most sets have no more weak parts than are spare."""
    for weak_bits in (2, 1, 0):
        for parts in range(differing + 2, 3 * (differing + 2) // 2 + 2):
            mean = smallest / parts
            weak = math.exp(-mean) * sum(mean ** k / math.factorial(k) for k in range(weak_bits + 1))
            if parts - differing - 2 >= parts * weak + math.sqrt(parts * weak * (1 - weak)):
                return parts, weak_bits
    return differing + 3, 0


@functools.lru_cache(maxsize=8)
def size_bands(percent: int, largest: int = 1 << 40) -> tuple[Band, ...]:
    """Bands of set sizes; a set shares ``percent`` of a union only with sets of its own and the neighbouring bands."""
    bands, smallest = [], 1
    while smallest <= largest:
        following = smallest * 100 // percent + 1
        differing = (following - 1) * (100 - percent) // percent
        parts, weak_bits = _cut(smallest, differing) if smallest < 1 << 20 else (2 * differing, 0)
        bands.append(Band(smallest, differing, parts, weak_bits, parts - differing - 2))
        smallest = following
    return tuple(bands)


def _band_keys(elements: np.ndarray, number: int, band: Band) -> np.ndarray:
    keys = []
    for attempt in range(TRIES):
        hashed = mix(elements ^ mix(np.full(1, attempt, np.uint64) + STEP))
        part = (hashed >> np.uint64(32)) * np.uint64(band.parts) >> np.uint64(32)
        places, times = np.unique(part << np.uint64(PART_BITS) | hashed & np.uint64((1 << PART_BITS) - 1), return_counts=True)
        odd = places[times % 2 == 1]
        parts, first, bits = np.unique(odd >> np.uint64(PART_BITS), return_index=True, return_counts=True)
        strong = bits > band.weak_bits
        enough = band.parts - np.count_nonzero(strong) <= band.spare
        content = np.zeros(band.parts, np.uint64)
        if len(parts):
            content[parts.astype(np.int64)] = np.bitwise_xor.reduceat(mix(odd), first)
        chosen = parts[strong] if enough or attempt < TRIES - 1 else np.arange(band.parts, dtype=np.uint64)
        place = np.uint64((number << 3 | attempt) << 32) | chosen
        keys.append(mix(content[chosen.astype(np.int64)] ^ mix(place + STEP)))
        if enough:
            break
    return np.concatenate(keys)


def sketch_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set of distinct 64-bit hashes.

    Two different sets that share at least ``percent`` of their union have two
    keys in common at least.
    """
    bands = size_bands(percent)
    own = np.searchsorted([b.smallest for b in bands], len(elements), side="right") - 1
    keys = [_band_keys(elements, i, bands[i]) for i in (own - 1, own) if i >= 0 and bands[i].most_differing]
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """Whole sketches of ``bits`` bits, a power of two, as rows of 64-bit words."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    places = (mix(np.concatenate([np.empty(0, np.uint64), *sets])) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(owner * bits + places, minlength=len(sets) * bits) & 1).astype(np.uint8)
    return np.packbits(odd).reshape(len(sets), -1).view(np.int64)
