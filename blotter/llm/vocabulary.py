"""Load a BPE vocabulary with end-of-word suffixes and pre-tokenize words for encoding."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from blotter.errors import RefusedInputError

DEFAULT_FILE = "word_bpe_49k.json"
# Byte-level BPE maps these bytes to themselves and all others to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
PRE_TOKENIZERS = ["Split", "ByteLevel"]
# Beyond visible Latin characters, case, composition and categories vary with the Unicode version.
VERSION_DEPENDENT_PATTERN = r"[^\x21-\x7E\xA1-ɏ]"


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables from a tokenizer file. `merges` holds (left, right, merged) ids by rank."""

    tokens: pa.Array
    merges: np.ndarray
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    special_ids: dict[str, int]
    piece_pattern: str
    text_rules: str

    def word_splitter(self) -> Callable[[str], list[str]]:
        """Return a function that normalizes and pre-tokenizes a word, preserving special tokens.

        Non-Latin words are normalized and split with the Unicode tables bundled with `tokenizers`,
        so that token ids don't depend on the Python version.
        """
        tokenizer = Tokenizer.from_str(self.text_rules)
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = "|".join(map(regex.escape, longest_first)) or "(?!)"
        split_on_special_tokens = regex.compile(f"({special_pattern})").split
        needs_slow_path = regex.compile(
            f"{VERSION_DEPENDENT_PATTERN}|{special_pattern}"
        ).search
        split_latin = regex.compile(self.piece_pattern).findall

        def split_word(word: str) -> list[str]:
            if word.isascii() and word.isalpha():
                return [word.lower()]
            if not needs_slow_path(word):
                return split_latin(word.lower())
            pieces = []
            for part in split_on_special_tokens(word):
                if part in self.special_ids:
                    pieces.append(part)
                else:
                    pieces.extend(piece for piece, _ in pre_tokenize(normalize(part)))
            return pieces

        return split_word


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a `tokenizers` JSON file, by default `word_bpe_49k.json` in `$TOKENIZER_DIR`.

    Raises `RefusedInputError` unless it is a lowercasing byte-level BPE with an end-of-word suffix.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE)
    spec = json.loads(file.read_text(encoding="utf-8"))
    model = spec["model"]
    suffix = spec["model"].get("end_of_word_suffix")
    normalizers = (spec["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    steps = [step["type"] for step in normalizers + pre_tokenizers]
    if not suffix or spec["decoder"] or steps != NORMALIZERS + PRE_TOKENIZERS:
        raise RefusedInputError(
            f"{file} is not a lower-casing BPE vocabulary with word ends"
        )

    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ids = model["vocab"] | special_ids
    id_to_token = {token_id: token for token, token_id in ids.items()}
    merge_pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    substitute_code_points = iter(range(0x100, 0x200))
    byte_symbols = [
        chr(b if b in PRINTABLE_BYTES else next(substitute_code_points))
        for b in range(256)
    ]
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    preprocessing_spec = spec | {
        "model": empty_model,
        "added_tokens": [],
        "pre_tokenizer": pre_tokenizers[0],
    }
    return Vocabulary(
        tokens=pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        ),
        merges=np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merge_pairs], np.int32
        ),
        byte_ids=np.array([ids[symbol] for symbol in byte_symbols], np.int32),
        last_byte_ids=np.array(
            [ids[symbol + suffix] for symbol in byte_symbols], np.int32
        ),
        special_ids=special_ids,
        piece_pattern=pre_tokenizers[0]["pattern"]["Regex"],
        text_rules=json.dumps(preprocessing_spec),
    )
