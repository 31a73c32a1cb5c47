"""Shingle sets and their SuperMinHash signatures (Ertl, 2017).

Each element ranks the signature slots with its own random permutation. Its hash value for a slot is
that rank plus a random fraction, and each slot keeps the minimum. An element with a low value in
one slot must have higher values in the others, so the slots sample a set almost without
replacement. This roughly halves the variance of MinHash for small sets. It also allows early
termination: once every slot is filled, later ranks cannot change the signature.
"""

from collections.abc import Sequence

import numpy as np
import xxhash

# The constants of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_FRACTION_BITS = 40
_EMPTY_HASH = np.iinfo(np.uint64).max
# Limits permutation memory, in bytes, to this value times the signature size.
_ELEMENTS_PER_BATCH = 50_000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MULTIPLIERS[1])
    return values ^ (values >> 31)


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a UTF-8 text's word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(shingle_words, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, width):
        hashes = mix64(hashes) + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def draw_swaps_and_hashes(
    elements: np.ndarray, rank: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index and hash value at step ``rank``."""
    bits = mix64(elements + np.uint64((rank + 1) * _INCREMENT % 2**64))
    swap_indices = rank + (
        (bits >> _FRACTION_BITS) * (size - rank) >> (64 - _FRACTION_BITS)
    )
    return swap_indices.astype(np.intp), (bits & (2**_FRACTION_BITS - 1)) + (
        rank << _FRACTION_BITS
    )


def compute_signatures(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Return ``size`` hashes per set. The fraction of matching slots estimates Jaccard similarity."""
    signatures = [np.empty((0, size), np.uint64)]
    batch = []
    num_elements = 0
    for i, members in enumerate(sets):
        batch.append(members)
        num_elements += len(members)
        if num_elements >= _ELEMENTS_PER_BATCH or i == len(sets) - 1:
            signatures.append(_compute_signatures_by_rank(batch, size))
            batch, num_elements = [], 0
    return np.concatenate(signatures)


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return a signed 64-bit key per LSH band of each signature. Keys differ across bands."""
    num_signatures, size = signatures.shape
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (num_signatures, 1))
    for hashes in signatures.reshape(num_signatures, bands, size // bands).transpose(
        2, 0, 1
    ):
        keys = mix64(keys) + hashes
    return mix64(keys).view(np.int64)


def _compute_signatures_by_rank(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute signatures with vectorised Fisher-Yates shuffles, dropping completed sets early."""
    signatures = np.full((len(sets), size), _EMPTY_HASH, np.uint64)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])

    # Rank 0 needs no permutation and completes the large sets, so only small sets allocate one.
    slots, hashes = draw_swaps_and_hashes(elements, 0, size)
    np.minimum.at(signatures.reshape(-1), set_ids * size + slots, hashes)
    is_active = (signatures == _EMPTY_HASH).any(axis=1)[set_ids]
    elements = elements[is_active]
    set_ids = set_ids[is_active]
    slots = slots[is_active]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
    )
    offsets = np.arange(len(elements)) * size
    permutations[offsets + slots] = 0

    for rank in range(1, size):
        if not len(elements):
            break
        swap_indices, hashes = draw_swaps_and_hashes(elements, rank, size)
        slots = permutations[offsets + swap_indices]
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        np.minimum.at(signatures.reshape(-1), set_ids * size + slots, hashes)
        if rank < 8 or rank % 8 == 0:
            is_active = (signatures == _EMPTY_HASH).any(axis=1)[set_ids]
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            offsets = offsets[is_active]
    return signatures
