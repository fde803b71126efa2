"""Split, count and hash words delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from blotter.llm.arrays import (
    HASH_MULTIPLIER,
    from_list_array,
    lengths_to_offsets,
    mix_hashes,
)

SPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Count the words in a text. Returns 0 for null."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(f"{NON_SPACE_PATTERN}+")
    ).cast("bigint")


def first_words(text: Column, count: Column) -> Column:
    """Truncate a text to its first `count` words, preserving the original whitespace."""
    words = F.split(text, f"(?<={NON_SPACE_PATTERN})(?={SPACE_PATTERN})")
    return F.array_join(F.slice(words, 1, count.cast("int")), "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Returns an empty string for null."""
    irregular_whitespace = rf"{SPACE_PATTERN}{{2,}}|[\x09-\x0D]"
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), irregular_whitespace, " ")
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and the offsets that delimit each text."""
    parts, offsets = from_list_array(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(is_word), lengths_to_offsets(is_word)[offsets]


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in a text."""
    codes = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word that is deterministic across tasks."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` words starting at each word. Windows may cross text boundaries."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    window_hashes = np.zeros(len(hashes), np.uint64)
    for shift in range(width):
        window_hashes *= HASH_MULTIPLIER
        window_hashes += padded[shift : shift + len(hashes)]
    return mix_hashes(window_hashes)


def remaining_word_counts(offsets: np.ndarray) -> np.ndarray:
    """For each word, count the words remaining in its text, including itself."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
