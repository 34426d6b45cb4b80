"""Byte-level BPE encoding by overlapping chunks, and decoding.

A long text is cut into chunks that overlap, and the chunks are pre-tokenised side by side on the cluster. A scan
that begins in mid-text can be wrong at first, but once it shares a boundary with the scan before it, the two agree
for good. The scans are stitched there, and the pieces between the boundaries are encoded. A text that fits one
chunk needs no stitching and no shuffle.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import batches
from tallyhouse.llm.arrays import lots, offsets_of, owners_of, ranges, sums
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.merging import MergeTable

# The usual split of byte-level vocabularies: English contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNKS = "doc_id bigint, text_hash bigint, start bigint, chunk string"
_ENCODED = "doc_id bigint, token_ids array<int>"
# Cutting a text short can change its last two pre-tokens: 'll becomes ' and l.
_UNSURE_PIECES = 2


class Vocabulary:
    """A file of ranks in ``tiktoken`` format, with the pattern that splits texts into pre-tokens.

    The pattern must cover every character, and must not look behind or further than one pre-token ahead.
    """

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN):
        entries = (
            line.split(b" ")
            for line in Path(ranks_path).read_bytes().splitlines()
            if line
        )
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self._tokens = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        halves = (
            (token[:cut], token[cut:], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
        )
        merges = {
            (ranks[a], ranks[b]): (rank, rank)
            for a, b, rank in halves
            if a in ranks and b in ranks
        }
        self._merges = MergeTable(merges)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text, from a single scan."""
        pieces = list(map(self.pattern.findall, batches.as_strings(texts)))
        ids, counts = self.encode_pieces(list(chain.from_iterable(pieces)))
        return batches.list_array(
            ids, sums(counts, np.fromiter(map(len, pieces), np.int64))
        )

    def encode_pieces(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of pre-tokens end to end, and how many each has. A piece that is a token is not merged."""
        coded = pa.array(pieces, pa.large_binary()).dictionary_encode()
        whole = pc.index_in(coded.dictionary, self._tokens).fill_null(-1).to_numpy()
        compound = coded.dictionary.filter(whole < 0)
        merged, lengths = self._merges.merge(
            self._byte_ids[batches.flat_bytes(compound)], batches.byte_lengths(compound)
        )
        starts = len(merged) + np.arange(len(whole))
        counts = np.ones(len(whole), np.int64)
        starts[whole < 0], counts[whole < 0] = offsets_of(lengths)[:-1], lengths
        used = coded.indices.to_numpy()
        return (
            np.concatenate([merged, whole])[ranges(starts[used], counts[used])],
            counts[used],
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """The bytes of each list of token ids."""
        decoded = []
        counts = batches.list_lengths(token_ids)
        for lot in lots(counts, batches.LOT_BYTES // 4):
            tokens = self._tokens.take(token_ids[lot].flatten())
            if tokens.null_count:
                raise ValueError("a token id is null or not in the vocabulary")
            lengths = sums(batches.byte_lengths(tokens), counts[lot])
            decoded.append(
                batches.binary_array(batches.flat_bytes(tokens), lengths).cast(
                    pa.binary()
                )
            )
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
    decoded: bool = False,
) -> DataFrame:
    """One row of ``doc_id`` and ``token_ids`` for each row of the documents, repeated ones too.

    No token is special, and a null or empty text has no ids. A chunk starts every ``chunk_chars`` characters and
    reaches ``overlap`` characters into the next. Neither figure affects the result. With ``decoded``, a column of
    that name has what ``decode`` gives for the ids, which then need no second Python process.
    """
    schema = _ENCODED + ", decoded binary" * decoded
    arrow_schema = batches.arrow_schema_of(schema)

    def rows(doc_ids: pa.Array, ids: pa.Array) -> dict:
        return {"doc_id": doc_ids, "token_ids": ids} | (
            {"decoded": vocabulary.decode(ids)} if decoded else {}
        )

    def encode_whole(texts: pa.Array, doc_ids: pa.Array) -> dict:
        return rows(doc_ids, vocabulary.encode_texts(texts))

    def encode_chunks(table: pa.Table) -> pa.Table:
        table = table.sort_by("start")
        text = "".join(chunk[:chunk_chars] for chunk in table["chunk"].to_pylist())
        scans = (
            start + found
            for start, found in zip(
                table["start"].to_numpy(), table["boundaries"].to_numpy()
            )
        )
        ids = _encode_between(vocabulary, text, stitch(vocabulary.pattern, text, scans))
        row = pa.table(
            rows(table["doc_id"][:1], batches.list_array(ids, [len(ids)])), arrow_schema
        )
        return pa.concat_tables([row] * table["count"][0].as_py())

    texts = documents.select(
        text_or_empty().alias("text"), F.col("doc_id").cast("bigint")
    )
    fits = F.octet_length("text") <= chunk_chars + overlap
    long = texts.filter(~fits).withColumn("text_hash", F.xxhash64("text"))
    chunks = batches.map_texts(long, partial(_cut, chunk_chars, overlap), _CHUNKS)
    scan = batches.text_function(partial(_boundaries, vocabulary.pattern), "array<int>")
    scanned = (
        chunks.groupBy(chunks.columns)
        .count()
        .withColumn("boundaries", scan(F.col("chunk")))
    )
    stitched = scanned.groupBy("doc_id", "text_hash").applyInArrow(
        encode_chunks, schema
    )
    return batches.map_texts(texts.filter(fits), encode_whole, schema).unionByName(
        stitched
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The raw bytes of the tokens, end to end. They need not be whole characters, so the result is binary.

    A null list gives no bytes. An id that the vocabulary lacks fails the job.
    """

    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return F.arrow_udf(decode_ids, "binary")(token_ids)


def stitch(
    pattern: regex.Pattern, text: str, scans: Iterable[np.ndarray]
) -> np.ndarray:
    """The pre-token boundaries of a text, from those that the scans of its chunks found.

    Where a scan does not share the last certain boundary, as after a pre-token longer than the overlap,
    the text is scanned on from there until they meet.
    """
    certain, position = [[0]], 0
    for scan in scans:
        sure = scan if scan[-1] == len(text) else scan[:-_UNSURE_PIECES]
        while len(sure) and position < sure[-1]:
            place = np.searchsorted(sure, position)
            certain.append(
                sure[place + 1 :]
                if sure[place] == position
                else [pattern.match(text, position).end()]
            )
            position = int(certain[-1][-1])
    return np.concatenate(certain)


def _cut(
    chunk_chars: int,
    overlap: int,
    texts: pa.Array,
    doc_ids: pa.Array,
    text_hashes: pa.Array,
) -> dict:
    strings = batches.as_strings(texts)
    counts = -(-np.fromiter(map(len, strings), np.int64) // chunk_chars)
    rows = owners_of(counts)
    starts = ranges(0, counts) * chunk_chars
    chunks = [
        strings[row][start : start + chunk_chars + overlap]
        for row, start in zip(rows, starts)
    ]
    return {
        "doc_id": doc_ids.take(rows),
        "text_hash": text_hashes.take(rows),
        "start": starts,
        "chunk": chunks,
    }


def _boundaries(pattern: regex.Pattern, chunks: pa.Array) -> pa.Array:
    pieces = map(pattern.findall, batches.as_strings(chunks))
    return pa.array(
        [offsets_of(np.fromiter(map(len, found), np.int64)) for found in pieces]
    )


def _encode_between(
    vocabulary: Vocabulary, text: str, boundaries: np.ndarray
) -> np.ndarray:
    ids = []
    for lot in lots(np.diff(boundaries), batches.LOT_BYTES):
        spans = pairwise(boundaries[lot.start : lot.stop + 1].tolist())
        ids.append(
            vocabulary.encode_pieces([text[start:end] for start, end in spans])[0]
        )
    return np.concatenate(ids)
