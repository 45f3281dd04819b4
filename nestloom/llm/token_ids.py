"""Batch text encoding from a ``tokenizers`` definition, with a cache so that each distinct word is encoded once."""

import json
import re
import string
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from nestloom.llm.batches import (
    downcast_unsigned,
    concat_ranges,
    release_memory,
    utf8_bytes,
)

CACHED_BYTES = 16 << 20
CACHED_CHUNKS = 512
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ſ]+$"
# Punctuation that cannot be part of a contraction or an added token.
MARKS = "".join(mark for mark in string.punctuation if mark not in "'<|>_")
# This byte never occurs in UTF-8 text or, therefore, in a BPE merge, so it can delimit words within one model call.
SEPARATOR = 0xFF
WORDS_PER_CALL = 48


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster on prose.

    A byte-level tokenizer never merges across certain boundaries, such as before a word's leading space. Texts are
    split into segments at these boundaries, and only uncached segments are sent to the tokenizer. For other
    tokenizer types, each text is a single segment.
    """

    def __init__(self, definition: str):
        self._cuts_words = _is_plain_byte_level(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare_model = Tokenizer(self._tokenizer.model)
        self._forget()
        release_memory()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        if self._pieces.nbytes > CACHED_BYTES:
            self._forget()
        segments, text_offsets = self._cut(texts)
        encoded = segments.dictionary_encode()
        codes = self._numbers(encoded.dictionary)[encoded.indices.to_numpy()]
        starts = self._bounds[codes].astype(np.int64)
        lengths = self._bounds[codes + 1].astype(np.int64) - starts
        return self._ids[concat_ranges(starts, lengths)], np.diff(
            np.append(0, np.cumsum(lengths))[text_offsets]
        )

    def _numbers(self, unique_segments: pa.Array) -> np.ndarray:
        """Return the cache index of each segment, encoding and caching any misses.

        The hash table is built from the current batch only, to keep it small.
        """
        batch_indices = pc.index_in(self._pieces, unique_segments)
        cache_indices = np.full(len(unique_segments), -1, np.int32)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid().to_numpy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            unique_segments.take(misses), PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        word_misses = misses[is_word & self._cuts_words]
        other_misses = misses[~(is_word & self._cuts_words)]
        for indices, encode in (
            (word_misses, self._encode_words),
            (other_misses, self._encode_others),
        ):
            if len(indices):
                segments = unique_segments.take(indices)
                cache_indices[indices] = len(self._pieces) + np.arange(len(segments))
                self._remember(segments, *encode(segments))
        return cache_indices

    def _forget(self) -> None:
        self._pieces = pa.chunked_array([], pa.large_string())
        self._ids, self._bounds = np.empty(0, np.uint8), np.zeros(1, np.uint8)

    def _remember(
        self, segments: pa.Array, ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        chunks = (
            self._pieces.chunks
            if self._pieces.num_chunks < CACHED_CHUNKS
            else [self._pieces.combine_chunks()]
        )
        self._pieces = pa.chunked_array([*chunks, segments])
        self._bounds = np.concatenate(
            [self._bounds, downcast_unsigned(len(self._ids) + np.cumsum(lengths))]
        )
        self._ids = np.concatenate([self._ids, downcast_unsigned(ids)])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words in batches directly with the BPE model, since they need no pre-tokenization."""
        ids, _ = _encode_each(self._bare_model, _as_byte_symbols(words))
        is_separator = ids == self._bare_model.token_to_id(chr(SEPARATOR))
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def _encode_others(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _encode_each(self._tokenizer, segments.to_numpy(zero_copy_only=False))

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments. Also return each text's first segment index, followed by the total count."""
        data, offsets = utf8_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        if self._cuts_words:
            is_letter = _latin_letter_mask(data)
            is_punct = _byte_mask(data, MARKS)
            is_newline = data == ord("\n")
            is_whitespace = is_newline | (data == ord(" "))
            next_is_letter = is_letter[1:] & ~is_start[1:-1]
            is_start[1:-1] |= (
                is_letter[:-1] & is_punct[1:]
                | (is_letter | is_punct)[:-1] & is_whitespace[1:]
            )
            is_start[1:-1] |= is_newline[:-1] & next_is_letter
            is_start[:-2] |= is_whitespace[:-1] & next_is_letter
        bounds = np.flatnonzero(is_start)
        segments = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        return segments, np.searchsorted(bounds, offsets)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the worker process's shared encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)


def release_encoder() -> None:
    """Release the worker's cached encoder, if any, before long-running work that needs the memory."""
    if worker_encoder.cache_info().currsize:
        worker_encoder.cache_clear()
        release_memory()


def _encode_each(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the token count of each text.

    Single-item batches skip offset tracking and keep the work on the task's own core.
    """
    ids, offsets = array("I"), array("q", [0])
    for text in texts:
        ids.fromlist(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )
        offsets.append(len(ids))
    return np.array(ids, np.uint32), np.diff(offsets)


def _as_byte_symbols(words: pa.Array) -> list[str]:
    """Join words into one string per batch, with ``SEPARATOR`` after each word.

    The strings use the byte-level alphabet: visible bytes map to themselves, and the rest to U+0100 and above.
    """
    symbols = np.arange(256, dtype="<u2")
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    symbols[remapped_bytes] = 256 + np.arange(len(remapped_bytes))
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    sep = bytes([SEPARATOR])
    lines = b"\n".join(
        sep.join(encoded[i : i + WORDS_PER_CALL]) + sep
        for i in range(0, len(words), WORDS_PER_CALL)
    )
    return (
        symbols[np.frombuffer(lines, np.uint8)]
        .tobytes()
        .decode("utf-16-le")
        .split(chr(symbols[ord("\n")]))
    )


def _byte_mask(data: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(bytearray(data).translate(table), bool)


def _latin_letter_mask(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ``PLAIN_WORD`` letters: ASCII, and U+00C0 to U+017F except the two arithmetic signs."""
    mask = _byte_mask(data, string.ascii_letters)
    lead_offsets = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xC5))
    code_points = (data[lead_offsets].astype(int) & 0x1F) << 6 | data[
        lead_offsets + 1
    ] & 0x3F
    lead_offsets = lead_offsets[(code_points != ord("×")) & (code_points != ord("÷"))]
    mask[lead_offsets] = mask[lead_offsets + 1] = True
    return mask


def _is_plain_byte_level(definition: dict) -> bool:
    """Check for standard byte-level BPE with no normalization and no token that could span a segment boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return bool(
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if chr(SEPARATOR) in token]
        == [chr(SEPARATOR)]
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", [])
        )
    )
