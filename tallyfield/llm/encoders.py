"""Batch encoding of texts to token ids using a ``tokenizers`` JSON definition."""

import json
from collections.abc import Callable
from itertools import batched
from operator import itemgetter
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallyfield.llm.batches import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    concat_by_offsets,
    split_words,
    to_python_list,
)

CACHE_BYTES = 40 * 2**20
CACHE_SLOT_BITS = 22
CALL_SIZE = 256

# A plain word is a stem of Latin-1 letters plus optional trailing punctuation; neither part can be split further.
_MARKS = '!"#$%&()*+,./:;<=>?@'
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_LETTER, _MARK = f"[{_LETTERS}]", f"[{_MARKS}]"

_SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_ID_DTYPE,
    )


class TextEncoder:
    """Encodes whole texts with any tokenizer. Special tokens are not added; any in the input are treated as text."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed into one binary value."""
        return pa.array(
            [
                _encode_text(self.tokenizer, text).tobytes()
                for text in to_python_list(texts)
            ],
            pa.binary(),
        )


def _cache_slots(parts: pa.Array) -> np.ndarray:
    """Hash each string to a cache slot using its length and its first and last eight bytes."""
    offsets = np.frombuffer(
        parts.buffers()[1], np.int32, len(parts) + 1, 4 * parts.offset
    ).astype(np.int64)
    data = b"".join([parts.buffers()[2], bytes(8)])
    byte_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = np.diff(offsets).view(np.uint64)
    hashes = lengths
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    for start in (offsets[:-1], np.maximum(offsets[1:] - 8, offsets[:-1])):
        hashes = (
            hashes ^ hashes >> 29 ^ byte_windows[start] << excess_bits >> excess_bits
        ) * _SCRAMBLE
    return (hashes >> 64 - CACHE_SLOT_BITS).view(np.int64)


class TokenIdCache:
    """Direct-mapped cache of token ids for short strings, with bounded memory and constant-time lookups."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.entry_in = np.zeros(2**CACHE_SLOT_BITS, np.int32)
        self.parts, self.ids = pa.array([""]), pa.array([b""])

    def ids_of(
        self, parts: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each part, calling ``encode`` once on the distinct cache misses."""
        if self.parts.nbytes + self.ids.nbytes > CACHE_BYTES:
            self._forget()
        slots = _cache_slots(parts)
        entries = self.entry_in.take(slots)
        miss_indices = np.flatnonzero(
            pc.not_equal(self.parts.take(entries), parts).to_numpy(zero_copy_only=False)
        )
        new_parts = parts.take(miss_indices).dictionary_encode()
        self.entry_in[slots[miss_indices]] = entries[miss_indices] = (
            new_parts.indices.to_numpy() + len(self.parts)
        )
        self.parts = pa.concat_arrays([self.parts, new_parts.dictionary])
        self.ids = pa.concat_arrays([self.ids, encode(new_parts.dictionary)])
        return self.ids.take(entries)


class WordEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` several times faster by caching the ids of each stem.

    Requires a tokenizer that drops whitespace, lowercases, splits letters from punctuation and uses an
    end-of-word suffix.
    """

    _PROBE = "One  two,\nTHREE's 45 <b>naïve!! ΟΔΟΣ"

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        model_config, pre_tokenizer_config = itemgetter("model", "pre_tokenizer")(
            json.loads(tokenizer_json)
        )
        if not (suffix := model_config.get("end_of_word_suffix")):
            raise ValueError("this tokenizer marks no word ends; use TextEncoder")
        self.ends_word = np.zeros(max(model_config["vocab"].values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in model_config["vocab"].items()
                if token.endswith(suffix)
            ]
        ] = True
        # Stems and punctuation are already normalised and split, so they only need a minimal pre-tokenizer.
        steps = [pre_tokenizers.CharDelimiterSplit(" ")]
        if "ByteLevel" in str(pre_tokenizer_config):
            steps.append(
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            )
        self.bare = Tokenizer(self.tokenizer.model)
        self.cache = TokenIdCache()
        self.bare.pre_tokenizer = pre_tokenizers.Sequence(steps)
        if self.encode(pa.array([self._PROBE])) != super().encode(
            pa.array([self._PROBE])
        ):
            raise ValueError(
                "this tokenizer does not treat words independently; use TextEncoder"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed into one binary value."""
        words = split_words(texts)
        is_plain = pc.match_substring_regex(words.distinct, f"^{_LETTER}+{_MARK}*$")
        stems = pc.if_else(
            is_plain,
            pc.utf8_lower(pc.ascii_rtrim(words.distinct, _MARKS)),
            words.distinct,
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words.distinct, _LETTERS), "")
        ids = self.cache.ids_of(
            pa.concat_arrays([stems, punctuation]), self._encode_parts
        )
        word_token_ids = pc.binary_join_element_wise(
            ids[: len(stems)], ids[len(stems) :], b""
        )
        return concat_by_offsets(word_token_ids.take(words.codes), words.offsets)

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        """Encode stems and punctuation in batches, and all other words individually."""
        is_simple = pc.match_substring_regex(
            parts, f"^({_LETTER}+|{_MARK}+)$"
        ).to_numpy(zero_copy_only=False)
        id_arrays = [super().encode(parts.filter(~is_simple))]
        for batch in batched(to_python_list(parts.filter(is_simple)), CALL_SIZE):
            ids = _encode_text(self.bare, " ".join(batch))
            id_arrays.append(
                to_binary_array(
                    ids, np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)
                )
            )
        return pa.concat_arrays(id_arrays).take(
            np.argsort(is_simple, kind="stable").argsort()
        )
