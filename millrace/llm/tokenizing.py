"""Exact token ids for a corpus, with each distinct pre-token encoded once per worker.

A pre-token is a span of text that the tokenizer never merges with its neighbours: a run of spaces
and everything up to the next space. If the tokenizer file does not guarantee this, each text is
encoded whole, which is slower but still produces the same ids as the tokenizer's library.
Pre-tokens are identified by 64-bit hashes.
"""

import json
import os
import re
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from millrace.llm.arrays import HashTable, lengths_to_offsets, concat_ranges
from millrace.llm.texts import to_binary_array, hash_spans, decode_strings, utf8_bytes

SPACE_MARK = "▁"

# Text that changes under every normalisation that a tokenizer may apply.
_NORMALISATION_PROBE = "  Aﬁ \tＡ\xa0é  \x01\n "
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001)))) + "\u180e"
_IDS_PER_ENTRY = 5

# The pre-tokenization regex used by byte-level tokenizers.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def read_tokenizer(name: str, directory: str | None = None) -> tuple[str, bytes]:
    """Return the suffix and content of a tokenizer file, for broadcasting to the workers.

    A relative ``name`` is resolved against ``directory``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
    if path.suffix not in (".json", ".model"):
        raise ValueError(
            f"{name} is neither a tokenizers .json nor a SentencePiece .model file"
        )
    return path.suffix, path.read_bytes()


def has_identity_normalizer(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Return whether normalisation only replaces spaces with ``SPACE_MARK`` and prepends one."""
    expected = f" {_NORMALISATION_PROBE}".replace(" ", SPACE_MARK)
    return model.normalize(_NORMALISATION_PROBE) == expected


def _find_pretoken_offsets(
    data: np.ndarray, offsets: np.ndarray, whitespace: str | None
) -> np.ndarray:
    """Return pre-token offsets, splitting at each space not preceded by one of ``whitespace``."""
    is_boundary = np.zeros(len(data) + 1, bool)
    if whitespace is not None:
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
        after_multibyte = np.flatnonzero(is_boundary[1:-1] & (data[:-1] >= 0x80)) + 1
        for char_bytes in (char.encode() for char in whitespace if not char.isascii()):
            positions = after_multibyte[after_multibyte >= len(char_bytes)]
            for lookback, byte in enumerate(reversed(char_bytes), 1):
                positions = positions[data[positions - lookback] == byte]
            is_boundary[positions] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class _SentencePieceModel:
    """SentencePiece backend. Prepends a space to each text so every pre-token starts with one."""

    def __init__(self, content: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = model.id_to_piece(list(range(len(model))))
        spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
        can_split = (
            has_identity_normalizer(model) and not spans_words and SPACE_MARK in pieces
        )
        self.blanks = SPACE_MARK if can_split else None

    def prepare(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        non_empty = offsets[:-1] < offsets[1:]
        return np.insert(
            data, offsets[:-1][non_empty], ord(" ")
        ), offsets + lengths_to_offsets(non_empty)

    def encode(self, pretokens: list[str]) -> list[list[int]]:
        space_ids = [self._model.piece_to_id(SPACE_MARK)]
        encoded = self._model.encode(
            [pretoken[1:] for pretoken in pretokens], num_threads=1
        )
        return [
            space_ids if text == " " else ids for text, ids in zip(pretokens, encoded)
        ]


class _HuggingFaceModel:
    """Hugging Face backend. Plain byte-level tokenizers split at every space after a word."""

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        spec = json.loads(content)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        can_split = (
            spec["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                t["rstrip"] or " " in t["content"] for t in spec["added_tokens"]
            )
        )
        self.blanks = _WHITE_SPACE if can_split else None
        self._by_rank = (
            _build_tiktoken_encoder(spec["model"], self._model) if can_split else None
        )
        # The tiktoken fast path only takes short text with no added tokens, in scripts whose
        # character classes are stable across Unicode versions.
        special_chars = "".join(
            re.escape(token["content"][0]) for token in spec["added_tokens"]
        )
        self._is_ordinary = re.compile(
            f"[^{special_chars}\u0500-\U0010ffff]{{1,256}}"
        ).fullmatch

    def prepare(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return data, offsets

    def encode(self, pretokens: list[str]) -> list[list[int]]:
        fast_encode = self._by_rank
        is_ordinary = self._is_ordinary
        return [
            (
                fast_encode(text)
                if fast_encode and is_ordinary(text)
                else self._model.encode(text, add_special_tokens=False).ids
            )
            for text in pretokens
        ]


def _build_tiktoken_encoder(
    spec: dict, tokenizer: tokenizers.Tokenizer
) -> Callable | None:
    """Build a faster tiktoken encoder for a byte-level BPE, or return None if ids could differ.

    tiktoken orders merges by the rank of the merged token rather than of the pair. The two are
    equivalent if the ids follow the merge order and every token encodes to its own id.
    """
    if (
        spec.get("type") != "BPE"
        or spec["continuing_subword_prefix"]
        or spec["end_of_word_suffix"]
    ):
        return None
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    merged = ["".join(merge).replace(" ", "") for merge in spec["merges"]]
    ids = {token: spec["vocab"].get(token) for token in alphabet + merged}
    if any(
        [t.id for t in tokenizer.model.tokenize(token)] != [n]
        for token, n in ids.items()
    ):
        return None
    if any(ids[first] >= ids[second] for first, second in pairwise(merged)):
        return None
    # Printable bytes map to themselves; the rest map, in order, to code points from U+0100.
    unprintable = [byte for byte in range(256) if chr(byte) not in alphabet]
    byte_decoder = dict(enumerate(unprintable, 0x100))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): n for token, n in ids.items()
    }
    options = {
        "pat_str": _BYTE_LEVEL_SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("by_rank", **options).encode_ordinary


def hash_pretokens(pretokens: pa.Array) -> np.ndarray:
    """Return the 64-bit hashes used as lookup keys for the pre-tokens."""
    data, offsets = utf8_bytes(pretokens)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


class CachingTokenizer:
    """A tokenizer that caches about ``cache_size`` pre-tokens and clears the cache when full."""

    def __init__(self, suffix: str, content: bytes, cache_size: int = 2**21):
        self._model = (
            _SentencePieceModel(content)
            if suffix == ".model"
            else _HuggingFaceModel(content)
        )
        self._cache_size = cache_size
        self._clear(0, 0)

    def pretokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and each text's offsets into it."""
        data, text_offsets = self._model.prepare(*utf8_bytes(texts))
        split_offsets = _find_pretoken_offsets(data, text_offsets, self._model.blanks)
        return to_binary_array(data, split_offsets), np.searchsorted(
            split_offsets, text_offsets
        )

    def lengths_of(self, pretokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return self._look_up(pretokens)[1].astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as a ragged array of token ids, without adding special tokens."""
        pretokens, text_offsets = self.pretokens(texts)
        starts, lengths = self._look_up(pretokens)
        return (
            self._ids.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[text_offsets],
        )

    def _clear(self, min_entries: int, extra_ids: int) -> None:
        """Reset the cache, with room for at least ``min_entries`` and ``extra_ids`` more ids."""
        self._entries = HashTable.empty(max(self._cache_size, min_entries), np.int32)
        self._bounds = np.zeros(max(self._cache_size, min_entries) + 1, np.int32)
        self._ids = np.zeros(_IDS_PER_ENTRY * self._cache_size + extra_ids, "<u4")
        self._used = 0

    def _look_up(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offset and token count of each pre-token, encoding any cache misses."""
        keys = hash_pretokens(pretokens)
        entries = self._entries.get(keys)
        misses = np.flatnonzero(entries < 0)
        new_keys, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        uncached = pretokens.take(misses[first_idx])
        encoded = self._model.encode(decode_strings(uncached))
        offsets = (
            lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
            + self._bounds[self._used]
        )
        if self._used + len(uncached) >= len(self._bounds) or offsets[-1] > len(
            self._ids
        ):
            self._clear(len(keys), int(offsets[-1]) if not self._used else 0)
            return self._look_up(pretokens)
        self._ids[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), "<u4"
        )
        self._bounds[self._used : self._used + len(offsets)] = offsets
        self._entries.add(new_keys, self._used + np.arange(len(uncached)))
        entries[misses] = self._used + inverse
        self._used += len(uncached)
        starts = self._bounds.take(entries)
        return starts, self._bounds.take(entries + 1) - starts
