"""Encode texts to token IDs using a tokenizer defined in the `tokenizers` library's JSON format."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from boxwatch.llm.words import decode_utf8, sizes_to_offsets

ID = np.dtype("<u4")

_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 256
_CALLS_PER_BATCH = 64

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """Encodes whole texts to token IDs, without added special tokens, padding or truncation.

    A byte-level BPE tokenizer never merges across a space that precedes a word. For such tokenizers,
    texts are split at those spaces and only words missing from this task's cache are encoded, which
    gives the same IDs several times faster. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if not self._by_word:
            return self._encode_each(texts)
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(data[1:])] = (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE[
            data[1:]
        ]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, word_offsets)
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        # A text's first word may lack the leading space that delimits the others, so encode it separately.
        non_empty_idx = np.flatnonzero(np.diff(first_word_idx))
        is_non_initial = np.ones(len(words), bool)
        is_non_initial[first_word_idx[non_empty_idx]] = False
        ids, id_offsets = self._encode_words(words.filter(is_non_initial))
        id_offsets = id_offsets[sizes_to_offsets(is_non_initial)[first_word_idx]]
        encoded = [np.empty(0, ID)] * len(texts)
        for i, first_word_ids in zip(
            non_empty_idx,
            self._encode_each(words.take(first_word_idx[non_empty_idx]).to_pylist()),
        ):
            encoded[i] = np.concatenate(
                [first_word_ids, ids[id_offsets[i] : id_offsets[i + 1]]]
            )
        return encoded

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of space-prefixed words, and each word's offsets into them."""
        if self._words.nbytes > _CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.large_binary())
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        n_cached, self._words = len(self._words), dict_encoded.dictionary
        new_words = self._words[n_cached:].to_pylist()
        if new_words:
            chunks = [
                b"".join(new_words[start : start + _WORDS_PER_CALL])
                for start in range(0, len(new_words), _WORDS_PER_CALL)
            ]
            ids = np.concatenate(self._encode_each(chunks))
            new_offsets = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]),
                sizes_to_offsets([len(word) for word in new_words]),
            )
            self._ids = pa.concat_arrays(
                [self._ids, _to_binary_array(ids, new_offsets * ID.itemsize)]
            )
        encoded_words = self._ids.take(dict_encoded.indices[n_cached:])
        id_offsets = (
            sizes_to_offsets(pc.binary_length(encoded_words).to_numpy()) // ID.itemsize
        )
        return np.frombuffer(encoded_words.buffers()[2], ID, id_offsets[-1]), id_offsets

    def _encode_each(self, texts: list[bytes]) -> list[np.ndarray]:
        encoded = []
        for start in range(0, len(texts), _CALLS_PER_BATCH):
            batch = [
                decode_utf8(text) for text in texts[start : start + _CALLS_PER_BATCH]
            ]
            results = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            encoded += [np.array(result.ids, ID) for result in results]
        return encoded


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", [])
        )
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
