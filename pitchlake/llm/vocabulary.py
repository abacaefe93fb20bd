"""Vocabulary loading and pre-tokenisation for BPE tokenizers in the ``tokenizers`` JSON format.

The ``tokenizers`` package is used only for normalisation and pre-tokenisation, so that its Unicode
tables define what counts as a letter. The operators apply all BPE merges.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pitchlake.llm.arrays import GOLDEN_RATIO_64, RaggedArray, lengths_to_offsets
from pitchlake.llm.texts import is_space

# Number of words a worker caches results for before clearing its cache.
MAX_CACHED_WORDS = 1 << 19

# Bytes of text per batch when deduplicating words.
BATCH_BYTES = 4 << 20

# Sentinel for a symbol removed by a merge, or for the end of a piece. It is never merged.
NO_SYMBOL = -1

# Odd, so multiplication keeps keys distinct while spreading them across a hash table.
_HASH_MULTIPLIER = GOLDEN_RATIO_64.astype(np.int64)

# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(
        (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=0x100
    )
)

# Letters of the Latin, Greek and Cyrillic blocks. No pair composes under Unicode normalisation.
_LETTERS = [char for char in map(chr, range(0x530)) if char.isalpha()]

# The final UTF-8 byte of each whitespace character. U+3000 is the highest such code point.
_WHITESPACE_FINAL_BYTES = sorted(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def read_vocabulary(path: str) -> str:
    """Return a tokenizer file's JSON text, raising ``ValueError`` on unsupported features."""
    text = Path(path).read_text(encoding="utf-8")
    config = json.loads(text)
    model = config["model"]
    pre_tokenizer_json = json.dumps(config["pre_tokenizer"])
    unsupported_options = [
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "ignore_merges",
    ]
    unsupported_flags = ["single_word", "lstrip", "rstrip", "normalized"]
    if (
        model["type"] != "BPE"
        or '"ByteLevel"' not in pre_tokenizer_json
        or '"add_prefix_space": true' in pre_tokenizer_json
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        or any(
            re.search(r"[\s.,]", token["content"]) for token in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
    return text


def split_words_with_whitespace(texts: RaggedArray) -> tuple[list[bytes], RaggedArray]:
    """Return the distinct words, including leading whitespace, and each text as word indices.

    Byte-level pre-tokenizers never join a word to the whitespace, full stop or comma after it,
    so each distinct word can be tokenised once, independently of its context.
    """
    is_whitespace_final_byte = np.zeros(256, bool)
    is_whitespace_final_byte[_WHITESPACE_FINAL_BYTES] = True
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    spaces = np.flatnonzero(is_space(texts.values))
    is_boundary[spaces] = ~is_whitespace_final_byte[texts.values[spaces - 1]]
    punctuation = np.flatnonzero(
        (texts.values == ord(".")) | (texts.values == ord(","))
    )
    is_boundary[punctuation] = (texts.values[punctuation - 1] >= ord("a")) & (
        texts.values[punctuation - 1] <= ord("z")
    )
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    words = RaggedArray(texts.values, offsets).as_binary().dictionary_encode()
    indices = RaggedArray(
        words.indices.to_numpy(), np.searchsorted(offsets, texts.offsets)
    )
    return words.dictionary.to_numpy(zero_copy_only=False).tolist(), indices


class WordCache[T]:
    """Memoise ``compute`` over batches of distinct words, calling it only for cache misses.

    The cache is cleared once it exceeds ``most_words`` entries or ``most_bytes`` of word text.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], list[T]],
        most_words: int = MAX_CACHED_WORDS,
        most_bytes: int = 8 << 20,
    ):
        self._compute = compute
        self._most_words = most_words
        self._most_bytes = most_bytes
        self._known: dict[bytes, T] = {}
        self._n_bytes = 0

    def __call__(self, words: list[bytes]) -> list[T]:
        if len(self._known) > self._most_words or self._n_bytes > self._most_bytes:
            self._known, self._n_bytes = {}, 0
        cache = self._known
        if misses := [word for word in words if word not in cache]:
            cache.update(zip(misses, self._compute(misses)))
            self._n_bytes += sum(map(len, misses))
        return [cache[word] for word in words]


class Vocabulary:
    """BPE merge tables: ``ranks[left_id][right_id]`` is a rank, ``merged[rank]`` its token ID."""

    def __init__(self, text: str):
        config = json.loads(text)
        tokenizer = Tokenizer.from_str(text)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._ids = ids = config["model"]["vocab"]
        self._word_end = config["model"]["end_of_word_suffix"] or ""
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_by_length = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, added_by_length)) or '(?!)'})"
        )
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        max_id = max([*ids.values(), *self._added.values()])
        self.ranks: list[dict[int, int]] = [{} for _ in range(max_id + 2)]
        for rank, (left, right) in enumerate(merges):
            self.ranks[ids[left]][ids[right]] = rank
        self.merged = [ids[left + right] for left, right in merges]
        self.merged_ids = np.array(self.merged, np.int64)

        pair_ranks = {
            (ids[left] << 32) + ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = pd.Index(list(pair_ranks), np.int64) * _HASH_MULTIPLIER
        self._pair_ranks = np.array([*pair_ranks.values(), len(merges)])

        byte_to_code_point = {
            byte: code for code, byte in NON_PRINTABLE_BYTE_MAP.items()
        }
        byte_chars = [chr(byte_to_code_point.get(byte, byte)) for byte in range(256)]
        self._inner_ids = np.array([ids.get(char, NO_SYMBOL) for char in byte_chars])
        self._end_ids = np.array(
            [ids.get(char + self._word_end, NO_SYMBOL) for char in byte_chars]
        )
        self._drops_space = self._reads_as(" a", "a")
        space_pattern = " ?" if self._drops_space or self._reads_as(" a", " a") else ""
        letters = "".join(c for c in _LETTERS if self._reads_as(f"a{c}a", f"a{c}a"))
        has_fast_path = letters and not any(map(str.isalpha, self._added))
        self._plain_word = (
            rf"\A{space_pattern}[{letters}]+\z" if has_fast_path else r"\z."
        )

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each ID pair's merge rank, or the number of merges if it has no merge rule."""
        return self._pair_ranks[
            self._pairs.get_indexer(((left << 32) + right) * _HASH_MULTIPLIER)
        ]

    def split(self, words: list[bytes]) -> tuple[RaggedArray, np.ndarray]:
        """Pre-tokenise ``words``, returning all pieces and each word's offset into them.

        Most words are *plain*: an optional space followed by letters that the tokenizer neither
        changes nor splits. These take a vectorised fast path that maps bytes directly to symbols.
        """
        word_array = pa.array(words, pa.large_binary()).view(pa.large_string())
        plain_indices = np.flatnonzero(
            pc.match_substring_regex(word_array, self._plain_word)
        )
        plain_words = RaggedArray.of_bytes(
            pc.ascii_ltrim(word_array.take(plain_indices), " " * self._drops_space)
        )
        fallback_indices = np.delete(np.arange(len(words)), plain_indices).tolist()
        fallback_pieces = [
            (index, piece)
            for index in fallback_indices
            for piece in self.pieces(words[index])
        ]

        word_indices = np.append(
            plain_indices,
            np.fromiter((index for index, _ in fallback_pieces), np.int64),
        )
        lengths = np.append(
            plain_words.lengths,
            np.fromiter((len(piece) for _, piece in fallback_pieces), np.int64),
        )
        symbols = np.fromiter(
            chain.from_iterable(piece for _, piece in fallback_pieces), np.int64
        )
        pieces = RaggedArray(
            np.append(self._symbols_of(plain_words), symbols),
            lengths_to_offsets(lengths),
        )
        word_offsets = lengths_to_offsets(
            np.bincount(word_indices, minlength=len(words))
        )
        return pieces.take(np.argsort(word_indices, kind="stable")), word_offsets

    def pieces(self, word: bytes) -> Iterator[list[int]]:
        """Yield the initial symbol IDs of each piece of a word. Merges never span pieces."""
        ids = self._ids
        for part in self._added_pattern.split(word.decode(errors="replace")):
            if part in self._added:
                yield [self._added[part]]
                continue
            if self._normalizer is not None:
                part = self._normalizer.normalize_str(part)
            for piece, _ in self._splitter.pre_tokenize_str(part):
                symbols = [ids[char] for char in piece]
                symbols[-1] = ids[piece[-1] + self._word_end]
                yield symbols

    def _symbols_of(self, pieces: RaggedArray) -> np.ndarray:
        symbols = self._inner_ids[pieces.values]
        end_indices = pieces.offsets[1:] - 1
        symbols[end_indices] = self._end_ids[pieces.values[end_indices]]
        return symbols

    def _reads_as(self, word: str, expected_piece: str) -> bool:
        symbols = self._symbols_of(RaggedArray.of_bytes(pa.array([expected_piece])))
        return list(self.pieces(word.encode())) == [symbols.tolist()]
