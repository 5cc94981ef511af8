"""Encode texts as token ids, with a cache so each distinct word is tokenized only once."""

import os
from array import array
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barcast.llm.arrays import from_binary, to_binary
from barcast.llm.words import hash_spans

TOKEN_ID = np.dtype("<u4")
# Per-worker memory budget for cached words and their token ids: about two million words.
CACHE_BYTES = 64 << 20

_ID = attrgetter("id")
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(128), *range(0xC0, 0x100)]))
)
_PLAIN_WORD = f"^ ?[{_LATIN_LETTERS}]+$"
# UTF-8 lead bytes of all non-ASCII whitespace. Other characters also start with these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3\xef"
_BYTES = np.arange(256)
_IS_VISIBLE = (_BYTES > ord(" ")) & ~np.isin(_BYTES, list(_UNICODE_SPACE_LEAD_BYTES))
_ENDS_LETTER = np.isin(_BYTES, [letter.encode()[-1] for letter in _LATIN_LETTERS])
_PROBE_TEXT = "It's a  test,\tisn't it?\n\nYes.\nWe've 12 345 é ΟΔΟΣ. 中文   x!!\n y: z; a1 b-c#d  "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts on executors, appending ``end_id`` to each. Null texts are treated as empty.

    The tokenizer file is read on the driver and broadcast; its size is bounded by the vocabulary.
    No special tokens are added, but any that appear literally in a text are mapped to their ids.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._end = array("I", [end_id]).tobytes()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        # Workers reuse broadcast values across tasks, so a word cache stored there is reused too.
        worker_state = self._shared.value
        if "words" not in worker_state:
            worker_state["words"] = WordCache(
                Tokenizer.from_str(worker_state["definition"])
            )
        return worker_state["words"].encode(texts, self._end)


class WordCache:
    """Caches each word's token ids as bytes, for tokenizers that never merge across words.

    This is verified on a sample text. Tokenizers that fail the check are given whole texts instead.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._clear()
        self._spelling = [self._spelled(chr(code)) for code in range(0x100)]
        self._spelling[ord(" ")] = self._spelled(" a").removesuffix(self._spelled("a"))
        self._spelling[ord("\n")] = "\n"
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, _LATIN_LETTERS, *added_tokens, _PROBE_TEXT])
        self.by_word = True
        self.by_word = self.encode(pa.array([probe]), b"")[0].tolist() == self._whole(
            probe
        )
        self._clear()

    def encode(self, texts: pa.Array, suffix: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``suffix`` after each text, and text offsets."""
        data, offsets = from_binary(texts, np.uint8)
        boundaries = (
            _word_boundaries(data, offsets) if self.by_word else np.unique(offsets)
        )
        if self.by_word and self._spelling[ord("A")] == self._spelling[ord("a")]:
            data = _lowercase_initials(data, boundaries[:-1])
        words = to_binary(data, boundaries).view(pa.string()).dictionary_encode()
        lookup = pa.concat_arrays([self._look_up(words.dictionary), pa.array([suffix])])
        first_word = np.searchsorted(boundaries, offsets)
        indices = np.insert(words.indices.to_numpy(), first_word[1:], len(lookup) - 1)
        ids, word_offsets = from_binary(lookup.take(indices), TOKEN_ID)
        return ids, word_offsets[first_word + np.arange(len(offsets))]

    def _clear(self) -> None:
        # The empty word is a sentinel with the maximum hash, which keeps binary searches in bounds.
        self._words, self._ids = pa.array([""]), pa.array([b""])
        self._hashes, self._slots = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        data, offsets = from_binary(distinct_words, np.uint8)
        hashes = hash_spans(data.tobytes() + bytes(8), offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(self._hashes, hashes.take(order))
        slots = self._slots.take(positions)
        misses = order[
            np.asarray(pc.not_equal(self._words.take(slots), distinct_words))[order]
        ]

        words = distinct_words.take(misses)
        is_plain = (
            np.asarray(pc.match_substring_regex(words, _PLAIN_WORD)) & self.by_word
        )
        plain_first = np.argsort(~is_plain, kind="stable")
        slots[misses[plain_first]] = len(self._words) + np.arange(len(misses))
        words = words.take(plain_first)
        ids = pa.concat_arrays([self._ids, self._tokenise(words, is_plain.sum())])
        # A full cache never evicts, since the words seen first tend to be the most frequent.
        if self._words.nbytes + self._ids.nbytes < CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, words]), ids
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._slots = np.insert(self._slots, positions[misses], slots[misses])
        return ids.take(slots)

    def _tokenise(self, words: pa.Array, num_plain: int) -> pa.Array:
        """Tokenize words; the first ``num_plain`` need only per-letter normalization and merges."""
        words = words.to_numpy(zero_copy_only=False)
        normalized = (
            "\n".join(words[:num_plain])
            .translate(self._spelling)
            .split("\n")[:num_plain]
        )
        ids, offsets = array("I"), [0]
        for tokens in map(self._tokenizer.model.tokenize, normalized):
            ids.extend(map(_ID, tokens))
            offsets.append(len(ids))
        for word in words[num_plain:]:
            ids.extend(self._whole(word))
            offsets.append(len(ids))
        return to_binary(np.asarray(ids, TOKEN_ID), np.array(offsets))

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spelled(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        return text


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets that leave tokenization unchanged, never inside a run of whitespace."""
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
    candidates = np.flatnonzero(data < ord("A"))
    prev2_byte, prev_byte, current_byte, next_byte = (
        padded[shift:].take(candidates) for shift in range(4)
    )
    next_is_visible = _IS_VISIBLE.take(next_byte)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (current_byte == ord(" ")) & next_is_visible
    is_boundary[offsets - 1] = False
    follows_letter = _ENDS_LETTER.take(prev_byte) & (
        (prev_byte < 0x80) | (prev2_byte == 0xC3)
    )
    is_boundary[candidates.compress(follows_letter)] = True
    is_single_newline = (
        (current_byte == ord("\n"))
        & (prev_byte > ord(" "))
        & (prev_byte < 0x80)
        & next_is_visible
    )
    is_boundary[candidates.compress(is_single_newline) + 1] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _lowercase_initials(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Lowercase each word's first letter (ASCII only) to reduce the number of distinct words."""
    initials = np.minimum(starts + (data.take(starts) == ord(" ")), len(data) - 1)
    data = data.copy()
    data[initials.compress(data.take(initials) - ord("A") < 26)] += ord("a") - ord("A")
    return data
