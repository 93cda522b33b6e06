"""Build sorted sets of 64-bit shingle hashes and cluster a tile's sets by Jaccard similarity."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelshelf.llm.arrays import WHITESPACE, split_words

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_SHINGLE = 8


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of `shingle_size` words.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. A text shorter
    than `shingle_size` words yields one shingle, and a text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts), WHITESPACE)
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)
    word_hashes = word_hashes[words.indices.to_numpy()]
    shingle_hashes = _hash_shingles(word_hashes, shingle_size)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start < shingle_size:
            sets.append(_hash_shingles(word_hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return sets


def signature(shingles: np.ndarray) -> bytes:
    """Return a set's bitmap signature, whose power-of-two width can be folded to a smaller one."""
    n_bits = 1 << max(_BITS_PER_SHINGLE * len(shingles) - 1, 63).bit_length()
    bitmap = np.zeros(n_bits, bool)
    bitmap[shingles & n_bits - 1] = True
    return np.packbits(bitmap).tobytes()


def cluster_similar_sets(
    sets: list[np.ndarray], n_probes: int, threshold_pct: int
) -> np.ndarray:
    """Label each set with the lowest index in its connected component of similar sets.

    The first `n_probes` sets are compared with all sets. Only pairs that pass the bitmap filter
    are intersected. Already connected pairs are skipped, so a cluster of near-duplicates takes
    linear time.
    """
    bounds = _OverlapBounds(
        list(map(signature, sets)), np.array(list(map(len, sets))), threshold_pct
    )
    roots = np.arange(len(sets))
    for probe in range(n_probes):
        for candidate in bounds.allowed(
            probe, probe + np.flatnonzero(roots[probe:] != roots[probe])
        ):
            min_root, max_root = sorted((roots[probe], roots[candidate]))
            if min_root != max_root and bounds.is_enough(
                _intersection_size(sets[probe], sets[candidate]), probe, candidate
            ):
                roots[roots == max_root] = min_root
    return roots


def find_candidate_clusters(
    signatures: list[bytes], sizes: np.ndarray, n_probes: int, threshold_pct: int
) -> list[np.ndarray]:
    """Return clusters of potentially similar sets, using only their signatures and sizes.

    The first `n_probes` sets are compared with the rest, or with each other if all are probes.
    """
    bounds = _OverlapBounds(signatures, sizes, threshold_pct)
    roots = np.arange(len(sizes))
    for probe in range(n_probes):
        start = n_probes if n_probes < len(sizes) else probe
        candidates = bounds.allowed(
            probe, start + np.flatnonzero(roots[start:] != roots[probe])
        )
        if len(candidates):
            roots[np.isin(roots, roots[candidates])] = roots[probe]
    return [
        np.flatnonzero(roots == root) for root in np.flatnonzero(np.bincount(roots) > 1)
    ]


class _OverlapBounds:
    """Bitmap filter giving upper bounds on set overlap (Sandes, Teodoro and Melo, 2020).

    Each bit that differs between two signatures implies a shingle found in only one of the sets.
    """

    def __init__(self, signatures: list[bytes], sizes: np.ndarray, threshold_pct: int):
        width = min(map(len, signatures)) // 8
        chunked = (
            np.frombuffer(bitmap, np.uint64).reshape(-1, width) for bitmap in signatures
        )
        self._bitmaps = np.array([np.bitwise_or.reduce(chunks) for chunks in chunked])
        self._sizes, self._percent = sizes, threshold_pct

    def allowed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose similarity to `probe` could meet the threshold."""
        xor_counts = np.bitwise_count(
            self._bitmaps.take(candidates, axis=0) ^ self._bitmaps[probe]
        )
        probe_size = self._sizes[probe]
        sizes = self._sizes[candidates]
        min_distance = np.maximum(
            xor_counts.sum(axis=1, dtype=np.int32), abs(sizes - probe_size)
        )
        return candidates[
            self.is_enough((probe_size + sizes - min_distance) // 2, probe, candidates)
        ]

    def is_enough(self, overlap, left, right):
        return 100 * overlap >= self._percent * (
            self._sizes[left] + self._sizes[right] - overlap
        )


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    shingle_hashes = word_hashes[: max(len(word_hashes) - shingle_size + 1, 0)].copy()
    for offset in range(1, shingle_size):
        shingle_hashes *= _ODD_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> np.uint64(29)
        shingle_hashes += word_hashes[offset : offset + len(shingle_hashes)]
    return shingle_hashes.view(np.int64)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
