"""Vectorized byte-pair encoding (BPE) for tokenizers that pre-tokenize into letters, digits and punctuation.

A large corpus keeps producing unseen words, and the overhead of calling ``tokenizers`` for each far exceeds the
cost of the merges. Instead, each character's encoding is looked up once and merges are applied to arrays of words.
"""

import json
import sys
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marmita.llm.arrays import (
    changes,
    lengths_to_offsets,
    pack_records,
    runs,
    unpack_records,
)

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_UNSEEN, _LETTER, _DIGIT, _SIGN, _CONTEXTUAL = range(5)
_HANGUL_JAMO = range(0x1100, 0x1200)
_CHARACTER_BYTES = 4
# Vectorized merging is quadratic in pre-token length, so the library is faster above this size.
_LONG_PRE_TOKEN_BYTES = 96
_NO_ID = -1


class WordMerges:
    """Vectorized BPE encoder for words whose characters normalize and pre-tokenize independently of context."""

    def __init__(self, tokenizer: Tokenizer, model: dict):
        self._tokenizer = tokenizer
        self._vocabulary = model["vocab"]
        self._contextual = {
            "'",
            *(
                token.content[0]
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        }
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self._spellings = np.zeros((sys.maxunicode + 1, _CHARACTER_BYTES), np.int32)
        self._suffix, self._size = (
            model["end_of_word_suffix"] or "",
            max(self._vocabulary.values()) + 1,
        )
        self._closing = np.zeros(self._size, np.int32)
        merges = [
            self._vocabulary[token]
            for left, right in model["merges"]
            for token in (left, right, left + right)
        ]
        left, right, self._merged = np.array(merges, np.int32).reshape(-1, 3).T.copy()
        self._pairs = pd.Index(self._pair_keys(left, right))

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "WordMerges | None":
        """Build an encoder, or return None if the tokenizer's pipeline is unsupported or its model is not plain BPE."""
        definition = json.loads(tokenizer.to_str())
        model = definition["model"]
        is_supported = (
            definition["normalizer"]
            == {"type": "Sequence", "normalizers": _NORMALIZERS}
            and definition["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
            and not any(token["normalized"] for token in definition["added_tokens"])
            and model["type"] == "BPE"
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and any(isinstance(merge, list) for merge in model["merges"])
        )
        return cls(tokenizer, model) if is_supported else None

    def covers(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that :meth:`encode` supports."""
        code_points, offsets = _to_code_points(words)
        for code_point in np.unique(
            code_points[self._kinds.take(code_points) == _UNSEEN]
        ).tolist():
            self._kinds[code_point] = self._learn(chr(code_point))
        contextual_idx = np.flatnonzero(self._kinds.take(code_points) == _CONTEXTUAL)
        return np.diff(np.searchsorted(contextual_idx, offsets)) == 0

    def encode(self, words: pa.Array, id_type: np.dtype) -> pa.Array:
        """Return each word's token IDs packed into one binary value. All words must first pass :meth:`covers`."""
        code_points, offsets = _to_code_points(words)
        char_types = self._kinds.take(code_points)
        padded = self._spellings.take(code_points, axis=0).ravel()
        is_start = changes(char_types) | (char_types == _DIGIT)
        is_start[offsets[offsets < len(is_start)]] = True
        valid = np.flatnonzero(padded != _NO_ID)
        symbols = padded[valid]
        char_offsets = np.append(
            np.flatnonzero(valid % _CHARACTER_BYTES == 0), len(valid)
        )
        char_starts, char_counts = runs(is_start)
        starts = char_offsets[char_starts]
        ends = char_offsets[char_starts + char_counts]
        symbols[ends - 1] = self._closing[symbols[ends - 1]]
        is_short = ends - starts <= _LONG_PRE_TOKEN_BYTES
        ids = self._merge(symbols, starts[is_short], (ends - starts)[is_short])
        for idx in np.flatnonzero(~is_short):
            pre_token = (
                code_points[char_starts[idx] :][: char_counts[idx]]
                .astype("<u4")
                .tobytes()
                .decode("utf-32-le")
            )
            fallback_ids = self._tokenizer.encode(
                pre_token, add_special_tokens=False
            ).ids
            ids[starts[idx] :][: len(fallback_ids)] = fallback_ids
        token_idx = np.flatnonzero(ids != _NO_ID)
        return pack_records(
            ids[token_idx].astype(id_type),
            np.diff(np.searchsorted(token_idx, char_offsets[offsets])),
        )

    def _merge(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges and return each pre-token's IDs at its start offset, padded with ``_NO_ID``.

        Pre-tokens of equal length form the rows of a matrix. Each row merges its leftmost lowest-rank pair and
        moves to the batch that is one symbol shorter. A row is finished when it has no mergeable pair.
        """
        ids = np.full(len(symbols), _NO_ID, np.int32)
        no_rank = len(self._merged)
        offsets = np.empty(0, np.int64)
        rows = np.empty(0, np.int32)
        ranks = np.empty(0, np.uint32)
        initial_ranks = self._ranks(symbols, np.roll(symbols, -1))
        for width in range(lengths.max(initial=0), 0, -1):
            new_offsets = starts[lengths == width]
            columns = np.arange(width)
            symbol_idx = (new_offsets[:, None] + columns).ravel()
            offsets = np.concatenate([offsets, new_offsets])
            rows = np.concatenate([rows, symbols[symbol_idx]])
            ranks = np.concatenate([ranks, initial_ranks[symbol_idx]])
            ranks[width - 1 :: width] = no_rank
            best = ranks.reshape(-1, width).argmin(axis=1)
            pair_idx = np.arange(0, len(rows), width) + best
            done = ranks[pair_idx] == no_rank
            ids[offsets[done, None] + columns] = rows.reshape(-1, width)[done]

            offsets = offsets[~done]
            best = best[~done]
            pair_idx = pair_idx[~done]
            keep_mask = (~done).repeat(width)
            rows[pair_idx], keep_mask[pair_idx + 1] = (
                self._merged.take(ranks[pair_idx]),
                False,
            )
            rows, ranks = rows[keep_mask], ranks[keep_mask]
            merged_idx = np.arange(len(offsets)) * (width - 1) + best
            changed_idx = np.concatenate([merged_idx - 1, merged_idx])
            ranks[changed_idx] = self._ranks(
                rows[changed_idx], rows.take(changed_idx + 1, mode="clip")
            )
        return ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Unmergeable pairs get -1, which wraps to the uint32 maximum and sorts last."""
        return self._pairs.get_indexer(self._pair_keys(left, right)).astype(np.uint32)

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right

    def _learn(self, character: str) -> int:
        """Cache a character's byte-level symbol IDs and return its character type."""
        may_compose = (
            unicodedata.category(character).startswith(("M", "Cn"))
            or ord(character) in _HANGUL_JAMO
        )
        encoded = "".join(self._pieces(character))
        symbols = [
            self._vocabulary.get(symbol)
            for symbol in (*encoded, encoded[-1:] + self._suffix)
        ]
        if (
            may_compose
            or character in self._contextual
            or None in symbols
            or not 0 < len(encoded) <= _CHARACTER_BYTES
        ):
            return _CONTEXTUAL
        self._spellings[ord(character)] = symbols[:-1] + [_NO_ID] * (
            _CHARACTER_BYTES - len(encoded)
        )
        self._closing[symbols[-2]] = symbols[-1]
        char_type_by_split = {
            (f"a{encoded}{encoded}", "."): _LETTER,
            ("a", encoded, encoded, "."): _DIGIT,
            ("a", f"{encoded}{encoded}."): _SIGN,
        }
        return char_type_by_split.get(
            self._pieces(f"a{character}{character}."), _CONTEXTUAL
        )

    def _pieces(self, text: str) -> tuple[str, ...]:
        normalized = self._tokenizer.normalizer.normalize_str(text)
        return tuple(
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        )


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words and the word boundary offsets."""
    code_points = np.frombuffer(
        unpack_records(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points.astype(np.intp), lengths_to_offsets(
        pc.utf8_length(words).to_numpy()
    )
