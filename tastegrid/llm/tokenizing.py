"""Encode whole texts as token ids, using a tokenizer file from the `tokenizers` library."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from tokenizers import Tokenizer

from tastegrid.llm.arrays import (
    binary_column,
    counts_to_offsets,
    get_byte_buffers,
    list_column,
)
from tastegrid.llm.batches import map_text_chunks, iter_chunk_slices

# Each distinct word is encoded once per chunk, so larger chunks save time.
PORTION_BYTES, PORTION_ROWS = 64 << 20, 100_000
WORDS_PER_CALL = 256
# Bytes that can start a UTF-8 whitespace or control character.
MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The tiktoken fast path only handles short Latin text, where both libraries agree regardless of Unicode version.
NON_LATIN_PATTERN = "[^\x00-\u024f]"
MAX_FAST_PATH_CHARS = 1 << 14


class TextEncoder:
    """Encodes texts without special tokens, truncation or padding. Only the driver reads the tokenizer file."""

    def __init__(self, tokenizer_file: str):
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._goes_by_word = _is_plain_byte_level_bpe(json.loads(config_json))
        self._shortcut = (
            _to_tiktoken_encoding(json.loads(config_json)["model"])
            if self._goes_by_word
            else None
        )
        added_token_patterns = (
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._bars_shortcut = re.compile(
            "|".join([NON_LATIN_PATTERN, *added_token_patterns])
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 1 << 16 else "<u4")

    def ids(self, text: Column | str) -> Column:
        """Return a binary column of each text's token ids, packed as `id_type`. Null text is treated as empty."""
        return map_text_chunks(
            self.encode, "BINARY", text, max_bytes=PORTION_BYTES, max_rows=PORTION_ROWS
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a chunk of texts in the format described by `ids`."""
        if not self._goes_by_word:
            return binary_column(*self._encode_each(texts))
        words, text_offsets = zip(
            *(_split_words(texts[rows]) for rows in iter_chunk_slices(texts))
        )
        dict_chunks = pa.chunked_array(words).dictionary_encode().chunks
        unique_words = dict_chunks[-1].dictionary
        encoded_words = pa.concat_arrays(
            [
                self._encode_words(unique_words[rows])
                for rows in iter_chunk_slices(unique_words, max_rows=1 << 16)
            ]
        )
        id_chunks = (encoded_words.take(chunk.indices) for chunk in dict_chunks)
        return pa.concat_arrays(
            [
                binary_column(ids.values.to_numpy(), ids.offsets.to_numpy()[offsets])
                for ids, offsets in zip(id_chunks, text_offsets)
            ]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are concatenated only where the pre-tokenizer would split them again."""
        data, offsets = get_byte_buffers(words)
        can_concat = np.isin(offsets, _word_breaks(data)) & (
            np.diff(offsets, append=0) > 1
        )
        can_concat[::WORDS_PER_CALL] = False
        ids, _ = self._encode_each(
            binary_column(data, offsets[~can_concat]).cast(pa.string())
        )
        return list_column(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(self._encode_one(text.as_py()), self.id_type) for text in texts
        ]
        return np.concatenate(ids_per_text), counts_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_one(self, text: str) -> list[int]:
        if (
            self._shortcut
            and len(text) <= MAX_FAST_PATH_CHARS
            and not self._bars_shortcut.search(text)
        ):
            return self._shortcut.encode_ordinary(text)
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def load_default_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the 50,257-token byte-level BPE from `tokenizer_dir`, which defaults to the TOKENIZER_DIR env var."""
    return TextEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for a plain byte-level BPE: encoding is lossless and no token crosses the space before a word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _to_tiktoken_encoding(model: dict) -> tiktoken.Encoding | None:
    """Convert a byte-level BPE to the faster `tiktoken`.

    Returns None unless the token ids list the 256 bytes first, followed by the merges in order.
    """
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if [model["vocab"][token] for token in merged_tokens] != list(
        range(256, 256 + len(merged_tokens))
    ):
        return None
    non_printable = sorted(set(range(256)).difference(PRINTABLE_BYTES))
    char_to_byte = {chr(value): value for value in PRINTABLE_BYTES} | {
        chr(256 + i): value for i, value in enumerate(non_printable)
    }
    ranks = {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces. Return the words and each text's offsets into them."""
    data, text_offsets = get_byte_buffers(texts)
    word_offsets = np.sort(
        np.concatenate([text_offsets, _word_breaks(data)]), kind="stable"
    )
    return binary_column(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _word_breaks(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces followed by a byte that cannot start whitespace."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[~MAY_BEGIN_SPACE[data[1:][spaces]]]
