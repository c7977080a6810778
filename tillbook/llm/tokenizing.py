"""Encode batches of texts as token ids, using a ``tokenizers`` tokenizer file."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, pre_tokenizers

from tillbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    top_bits,
)
from tillbook.llm.words import Texts

TOKEN_ID_DTYPE = np.dtype("<u4")

# The concatenated token ids of several texts, and the token count of each text.
EncodedTexts = tuple[np.ndarray, np.ndarray]

_CACHE_BITS = 22
_CACHED_IDS = 1 << 23
_WORDS_PER_CALL = 256

# Normalization and pre-tokenization settings of a lowercasing, word-level BPE tokenizer.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKENIZER_PATTERN},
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
# Printable Latin-1, which is stable under NFC normalization and across Unicode versions.
# Excludes "<" because it starts special tokens.
_PLAIN_WORD_PATTERN = regex.compile(r"[!-;=-~\xa1-\xff]+")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode_documents(texts: pa.Array, tokenizer_path: str, end_id: int) -> EncodedTexts:
    """Tokenize each text and append ``end_id``. No other special tokens are added."""
    ids, counts = _get_encoder(tokenizer_path)(texts)
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def get_smallest_id_dtype(tokenizer_path: str, end_id: int) -> np.dtype:
    """Return little-endian uint16 if every token id fits in it, otherwise uint32."""
    max_id = max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
    return np.dtype("<u2") if max_id < 1 << 16 else TOKEN_ID_DTYPE


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> Callable[[pa.Array], EncodedTexts]:
    """Return this Python worker's encoder, memoized so its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_word_level(json.loads(tokenizer.to_str())):
        return _CachedWordEncoder(tokenizer)
    return lambda texts: _encode_texts(tokenizer, texts.to_pylist())


def _is_word_level(config: dict) -> bool:
    """Check whether encoding word by word is guaranteed to match encoding the whole text."""
    model = config["model"]
    suffixes = ("", model.get("end_of_word_suffix") or "")
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_PRETOKENIZERS
        and all(
            regex.fullmatch(r"<\S+", token["content"])
            for token in config["added_tokens"]
        )
        and model["type"] == "BPE"
        and not (model["dropout"] or model["continuing_subword_prefix"])
        and all(
            byte + suffix in model["vocab"]
            for byte in pre_tokenizers.ByteLevel.alphabet()
            for suffix in suffixes
        )
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> EncodedTexts:
    id_lists = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE), np.fromiter(
        map(len, id_lists), np.int64
    )


class _CachedWordEncoder:
    """Encoder with a fixed-size word cache that calls the tokenizer only on cache misses.

    Words are keyed by a 64-bit hash.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._byte_characters = _byte_characters()
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix or ""
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(token.removesuffix(suffix))

        entry_dtype = [("hash", np.uint64), ("start", np.int32), ("count", np.int32)]
        self._entries = np.zeros(1 << _CACHE_BITS, entry_dtype)
        self._ids = np.empty(_CACHED_IDS, TOKEN_ID_DTYPE)
        self._used = 0

    def __call__(self, column: pa.Array) -> EncodedTexts:
        texts = Texts.of(column)
        if self._used + len(texts.data) > _CACHED_IDS:
            self._entries.fill(0)
            self._used = 0

        starts, ends = texts.runs(texts.in_word())
        hashes = texts.hash_slices(starts, ends)
        entries = self._entries.take(top_bits(hashes, _CACHE_BITS))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        data = texts.data.tobytes()
        unique_misses = misses[first_idx]
        words = [
            data[a:b].decode()
            for a, b in zip(
                starts[unique_misses].tolist(), ends[unique_misses].tolist()
            )
        ]
        entries[misses] = self._learn(words, new_hashes)[inverse]

        ids = self._ids.take(concat_ranges(entries["start"], entries["count"]))
        return ids, segment_sums(
            entries["count"], np.searchsorted(starts, texts.bounds)
        )

    def _learn(self, words: list[str], hashes: np.ndarray) -> np.ndarray:
        """Encode new words, cache them and return their cache entries."""
        entries = np.zeros(len(words), self._entries.dtype)
        entries["hash"] = hashes
        is_plain = np.fromiter(
            map(bool, map(_PLAIN_WORD_PATTERN.fullmatch, words)), bool
        )
        word_array = np.array(words, object)
        for mask, (ids, counts) in (
            (is_plain, self._encode_plain(word_array[is_plain].tolist())),
            (~is_plain, _encode_texts(self._tokenizer, word_array[~is_plain].tolist())),
        ):
            entries["start"][mask] = self._used + lengths_to_offsets(counts)[:-1]
            entries["count"][mask] = counts
            end = self._used + len(ids)
            if end > len(self._ids):
                self._ids = np.resize(self._ids, end)
            self._ids[self._used : end] = ids
            self._used = end
        self._entries[top_bits(hashes, _CACHE_BITS)] = entries
        return entries

    def _encode_plain(self, words: list[str]) -> EncodedTexts:
        """Pre-tokenize plain words in Python and use ``tokenizers`` only for the BPE merges.

        The library would otherwise spend most of its time tracking character offsets. Tokens are
        mapped back to their words by byte length.
        """
        pre_tokens = regex.findall(_PRETOKENIZER_PATTERN, " ".join(words).lower())
        lines = [
            " ".join(chunk).encode().decode("latin-1").translate(self._byte_characters)
            for chunk in batched(pre_tokens, _WORDS_PER_CALL)
        ]
        ids, _ = _encode_texts(self._merger, lines)
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, map(str.encode, words)), np.int64)
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets)
        )


def _byte_characters() -> str:
    """Return the byte-to-character table used by byte-level BPE.

    Printable bytes map to themselves and the rest to code points from U+0100 onwards. The space
    is left unchanged because here it only delimits pre-tokens.
    """
    printable = set(pre_tokenizers.ByteLevel.alphabet())
    substitutes = map(chr, range(256, 512))
    table = [
        chr(byte) if chr(byte) in printable else next(substitutes)
        for byte in range(256)
    ]
    table[ord(" ")] = " "
    return "".join(table)
