"""Token counting with vectorised, rank-synchronous BPE merges.

Each batch of texts is split into words, and each distinct word is normalised and pre-tokenised once, as
configured in the tokenizer file. The pre-tokens are stored in one ragged array and merged together (see
``merging``). A text's token count is the number of symbols left in its words after merging. No shuffle is needed.
"""

from __future__ import annotations

import json
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import slice_by_weight, lengths_to_offsets, segment_sums
from tallyhouse.llm.batches import (
    to_python_strings,
    binary_array,
    byte_lengths,
    flatten_bytes,
    make_text_udf,
)
from tallyhouse.llm.merging import BPEMergeTable

# Larger text batches have a lower share of distinct words. The distinct words are then merged in smaller batches.
_TEXT_BATCH_BYTES = 16 << 20
_WORD_BATCH_BYTES = 256 << 10
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``: the length of each whole text under a byte-level BPE file of the ``tokenizers`` library.

    No begin or end token is added, and the string of a special token inside a text counts as one token.
    A null or empty text has none. Rows are counted one by one, so ids and repeats do not matter.
    The file is read once, here, and raises ``ValueError`` if it is of another kind.
    """
    counter = TokenCounter(Path(tokenizer_path).read_text(encoding="utf-8"))
    return documents.withColumn(
        "n_tokens",
        make_text_udf(counter.count, "bigint", _TEXT_BATCH_BYTES)(F.col("text")),
    )


class TokenCounter:
    """Counts tokens using the JSON definition from a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _validate_byte_level_bpe(config)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        sample_words = ["It's", " 42,\n", " or", " (so)."]
        if self._pre_tokens("".join(sample_words)) != list(
            chain(*map(self._pre_tokens, sample_words))
        ):
            raise ValueError(
                "the tokenizer must begin a new pre-token at the space before a word"
            )
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_tokens = re.compile(
            "|".join(map(re.escape, added_tokens)) or "(?!)"
        )

        model = config["model"]
        alphabet = sorted(ByteLevel.alphabet())
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids, self._final_ids = np.zeros(
            (2, ord(alphabet[-1]) + 1), np.int32
        )
        for char in alphabet:
            self._inner_ids[ord(char)], self._final_ids[ord(char)] = (
                vocab[char],
                vocab[char + suffix],
            )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = BPEMergeTable(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        words, words_per_text = _split_before_words(texts)
        encoded = words.dictionary_encode()
        counts = np.zeros(len(encoded.dictionary), np.int64)
        for batch in slice_by_weight(
            byte_lengths(encoded.dictionary), _WORD_BATCH_BYTES
        ):
            counts[batch] = self._count_words(
                to_python_strings(encoded.dictionary[batch])
            )
        return pa.array(
            segment_sums(counts[encoded.indices.to_numpy()], words_per_text)
        )

    def _count_words(self, words: list[str]) -> np.ndarray:
        parts = list(map(self._added_tokens.split, words))
        pre_tokens = list(map(self._pre_tokens, chain.from_iterable(parts)))
        pieces = list(chain.from_iterable(pre_tokens))
        code_points = np.frombuffer("".join(pieces).encode("utf-16-le"), np.uint16)
        lengths = _lengths(pieces)
        symbols = self._inner_ids[code_points]
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        _, merged_lengths = self._merges.merge(symbols, lengths)
        added_counts = _lengths(parts) - 1
        return (
            segment_sums(
                segment_sums(merged_lengths, _lengths(pre_tokens)), added_counts + 1
            )
            + added_counts
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    if model.get("type", "BPE") != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("the tokenizer must be a byte-level BPE")
    unsupported = {option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)}
    for token in config["added_tokens"]:
        unsupported.update(
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]
        )
        if " " in token["content"] or token["normalized"] and config["normalizer"]:
            unsupported.add(f"the added token {token['content']!r}")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses {', '.join(sorted(unsupported))}, which is not supported"
        )


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts before each space that is followed by non-whitespace. No pre-token spans such a boundary."""
    data = flatten_bytes(texts)
    offsets = lengths_to_offsets(byte_lengths(texts))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_WHITESPACE[data[1:]]
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, np.diff(boundaries)), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _lengths(sequences: list) -> np.ndarray:
    return np.fromiter(map(len, sequences), np.int64, len(sequences))
