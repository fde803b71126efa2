"""Byte-pair encoding and decoding, using an inverted index from pairs to positions.

Each task encodes the distinct words of its partition together, in blocks of bounded size.
Merges are applied in ascending rank order, each at all its positions at once, and only the
position lists of newly created pairs are updated. No shuffle is required.
"""

import heapq
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    to_list_array,
    iter_block_slices,
    from_list_array,
    lengths_to_offsets,
)
from blotter.llm.corpus import BLOCK_BYTES, Columns, with_computed_columns
from blotter.llm.vocabulary import Vocabulary
from blotter.llm.words import split_words

INDEX_BYTES = 4 << 20
NO_POSITION = -1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` and `n_tokens`, without adding special tokens, truncating or padding.

    Each text is encoded independently, so null ids and duplicate rows don't affect the result. A
    null or empty text has no tokens. A special token that appears in a text maps to its own id.
    """
    encoded_df = with_computed_columns(
        docs,
        lambda texts: {"token_ids": encode_texts(texts, vocabulary)},
        "token_ids array<int>",
        block_size=INDEX_BYTES,
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`: the vocabulary tokens for `token_ids`, joined with spaces.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    return with_computed_columns(
        df,
        lambda token_ids: {"decoded": decode_ids(token_ids, vocabulary)},
        "decoded string",
        source=F.col("token_ids"),
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, keep_ids: bool = True
) -> DataFrame:
    """Like `encode`, but decode in the same task and add `ids_sha256` and `decoded_sha256`.

    Ids are hashed as little-endian 32-bit integers and the decoded text as UTF-8. Set
    `keep_ids=False` to audit a tokenization without moving the ids out of the task.
    """

    def compute_digests(texts: pa.Array) -> Columns:
        encoded = encode_texts(texts, vocabulary)
        ids, offsets = from_list_array(encoded)
        ids_per_text = np.split(ids.to_numpy().astype("<i4", copy=False), offsets[1:-1])
        decoded = (
            decode_ids(encoded[block], vocabulary)
            for block in iter_block_slices(encoded, BLOCK_BYTES)
        )
        return {
            "token_ids": encoded,
            "n_tokens": np.diff(offsets),
            "ids_sha256": [sha256(token_ids).hexdigest() for token_ids in ids_per_text],
            "decoded_sha256": [
                sha256(t.as_buffer()).hexdigest() for batch in decoded for t in batch
            ],
        }

    schema_ddl = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        schema_ddl += ", token_ids array<int>"
    return with_computed_columns(
        docs, compute_digests, schema_ddl, block_size=INDEX_BYTES
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a block of texts, splitting each distinct word and merging each piece only once."""
    words, word_offsets = split_words(texts)
    words = words.dictionary_encode()
    word_pieces = map(
        vocabulary.word_splitter(), words.dictionary.to_numpy(zero_copy_only=False)
    )
    pieces, piece_offsets = split_words(
        pa.array(map(" ".join, word_pieces), pa.string())
    )
    pieces = pieces.dictionary_encode()
    ids_per_piece = _encode_pieces(pieces.dictionary, vocabulary)
    ids_per_word = _gather_and_concat(ids_per_piece, pieces.indices, piece_offsets)
    return _gather_and_concat(ids_per_word, words.indices, word_offsets)


def decode_ids(token_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to a string."""
    values, offsets = from_list_array(token_ids)
    ids = values.fill_null(NO_POSITION).to_numpy()
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    known = tokens.is_valid().to_numpy(zero_copy_only=False)
    return pc.binary_join(
        to_list_array(tokens.drop_null(), lengths_to_offsets(known)[offsets]), " "
    )


class PairIndex:
    """Index of mergeable pair positions, with each piece's symbols in a doubly linked list."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: np.ndarray):
        self.merges = merges
        keys = self._keys(merges[:, 0], merges[:, 1])
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.ranks]
        # Append a sentinel symbol for NO_POSITION (-1) links to resolve to.
        self.symbols = np.append(symbols, np.int32(NO_POSITION))
        self.after = np.arange(1, len(symbols) + 2, dtype=np.int32)
        self.before = np.arange(-1, len(symbols), dtype=np.int32)
        self.after[offsets - 1] = self.before[offsets] = NO_POSITION
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for start in range(0, len(symbols), BLOCK_BYTES):
            self._enter(
                np.arange(start, min(start + BLOCK_BYTES, len(symbols)), dtype=np.int32)
            )

    def merge_all(self) -> np.ndarray:
        """Apply pending merges in ascending rank order. Removed symbols become `NO_POSITION`."""
        while self.active:
            rank = heapq.heappop(self.active)
            left, right, merged_id = self.merges[rank]
            pos = np.concatenate(self.positions.pop(rank))
            pos = pos[
                (self.symbols[pos] == left) & (self.symbols[self.after[pos]] == right)
            ]
            if len(pos):
                self._merge(
                    self._leftmost_first(pos) if left == right else pos, merged_id
                )
        return self.symbols[:-1]

    def _merge(self, pos: np.ndarray, merged_id: int) -> None:
        right_pos = self.after[pos]
        self.symbols[pos], self.symbols[right_pos] = merged_id, NO_POSITION
        self.after[pos] = self.after[right_pos]
        self.before[self.after[pos]] = pos
        self._enter(np.concatenate([self.before[pos], pos]))

    def _enter(self, pos: np.ndarray) -> None:
        """Index the mergeable pairs starting at these positions by merge rank."""
        keys = self._keys(self.symbols[pos], self.symbols[self.after[pos]])
        slots = np.searchsorted(self.keys[:-1], keys)
        mergeable = self.keys[slots] == keys
        ranks = self.ranks[slots[mergeable]]
        pos = pos[mergeable]
        if not len(pos):
            return
        order = ranks.argsort()
        ranks, pos = ranks[order], pos[order]
        splits = (np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()
        for start, end in pairwise([0, *splits, len(pos)]):
            rank = int(ranks[start])
            if rank not in self.positions:
                heapq.heappush(self.active, rank)
            self.positions.setdefault(rank, []).append(pos[start:end])

    def _leftmost_first(self, pos: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, left to right, in each run of a repeated symbol."""
        pos = np.sort(pos)
        pos = pos[np.diff(pos, prepend=NO_POSITION) != 0]
        indices = np.arange(len(pos))
        is_run_start = np.concatenate([[True], self.after[pos[:-1]] != pos[1:]])
        return pos[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
    joined = pc.binary_join(to_list_array(pieces, [0, len(pieces)]), "")[0]
    raw_bytes = np.frombuffer(joined.as_buffer(), np.uint8)
    symbols = vocabulary.byte_ids[raw_bytes]
    symbols[offsets[1:] - 1] = vocabulary.last_byte_ids[raw_bytes[offsets[1:] - 1]]
    for token, token_id in vocabulary.special_ids.items():
        if (piece_idx := pieces.index(token).as_py()) >= 0:
            symbols[offsets[piece_idx] : offsets[piece_idx + 1]] = NO_POSITION
            symbols[offsets[piece_idx]] = token_id
    symbols = PairIndex(symbols, offsets, vocabulary.merges).merge_all()
    is_token = symbols != NO_POSITION
    return to_list_array(symbols[is_token], lengths_to_offsets(is_token)[offsets])


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by each row of `indices`."""
    values, inner_offsets = from_list_array(lists.take(indices))
    return to_list_array(values, inner_offsets[offsets])
