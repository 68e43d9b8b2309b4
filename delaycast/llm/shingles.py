"""Compute each text's set of word shingles as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from delaycast.llm.blocks import (
    TextBlock,
    extend,
    is_first,
    mix64,
    concat_ranges,
    iter_block_slices,
    hash_spans,
)

SHINGLE_WORDS = 5


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than
    ``width`` words yields a single shingle of all its words, and a text with no words yields none.
    """
    return [
        hashes
        for block_slice in iter_block_slices(texts)
        for hashes in _block_shingle_sets(texts[block_slice], width)
    ]


def _block_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    block = TextBlock.of(pc.ascii_lower(texts))
    starts, ends = block.words()
    word_counts = np.diff(np.searchsorted(starts, block.offsets))
    # Zero-pad each text to complete short shingles and prevent shingles from spanning two texts.
    shingle_starts = np.cumsum(word_counts + width) - word_counts - width
    word_hashes = np.zeros((word_counts + width).sum(), np.uint64)
    word_hashes[concat_ranges(shingle_starts, word_counts)] = hash_spans(
        block.data, starts, ends
    )
    shingles = mix64(word_hashes)
    for offset in range(1, width):
        shingles = extend(shingles[:-1], word_hashes[offset:])
    shingle_ends = shingle_starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(shingle_starts.tolist(), shingle_ends.tolist())
    )
    return [hashes[is_first(hashes)] for hashes in sorted_shingles]
