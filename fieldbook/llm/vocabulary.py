"""The spelling of words in a block of texts, as exact codes instead of hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fieldbook.llm.text import Block


def spelled(data: np.ndarray, inside: np.ndarray, first: np.ndarray) -> pa.DictionaryArray:
    """The words of ``data``, whose bytes are those ``inside`` a word; each begins at a ``first`` byte.

    Without the bytes between them, every word ends where the next one begins.
    """
    kept = np.cumsum(inside, dtype=np.int32 if len(inside) < 1 << 31 else np.int64)
    ends = np.append(kept[first] - 1, kept[-1:]).astype(np.int64) if len(first) else np.zeros(1, np.int64)
    letters = np.ascontiguousarray(data[inside])
    return pa.Array.from_buffers(
        pa.large_string(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(letters)]
    ).dictionary_encode()


def first_bytes(block: Block, inside: np.ndarray) -> np.ndarray:
    """Where runs of bytes ``inside`` a word begin; a text's first byte never goes on with the text before."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = block.offsets[:-1][np.diff(block.offsets) > 0]
    first[begins] = inside[begins]
    return first


def word_codes(block: Block, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Where the words of ``kind`` begin, one code for each, and the spellings that the codes stand for."""
    inside = kind[block.data]
    first = np.flatnonzero(first_bytes(block, inside))
    words = spelled(block.data, inside, first)
    return first, words.indices.to_numpy(zero_copy_only=False).astype(np.int64), words.dictionary


def column_codes(column: pa.Array, missing: str) -> tuple[np.ndarray, pa.Array]:
    """One code per row of a text column and the values they stand for; nulls read as ``missing``."""
    coded = column.cast(pa.large_string()).fill_null(missing).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
