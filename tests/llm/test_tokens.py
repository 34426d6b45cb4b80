"""Token counts and byte-level BPE, against the libraries that define the vocabularies."""

import random
from base64 import b64decode
from hashlib import sha256
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer, models

from tallyhouse.llm import byte_bpe, queries
from tallyhouse.llm.merging import BPEMergeTable
from tallyhouse.llm.token_counts import count_tokens
from tests.llm import corpora
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary(queries.get_tokenizer_path(queries.BPE_RANKS_FILENAME))


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(queries.get_tokenizer_path(queries.BPE_RANKS_FILENAME))
        .read_bytes()
        .splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def rows():
    """Return the mixed corpus plus random strings built from its edge-case characters."""
    rng = random.Random(1)
    characters = "".join(corpora.EDGE_CASE_TEXTS[1:12]) + " '" * 20
    random_texts = [
        "".join(rng.choices(characters, k=rng.randrange(120))) for _ in range(400)
    ]
    return corpora.generate_mixed_corpus() + [
        (10_000 + i, text, None, None) for i, text in enumerate(random_texts)
    ]


def reference_bpe_merge(symbols, merges):
    while candidates := [
        (*merges[pair], pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]:
        _, merged, pos = min(candidates)
        symbols = [*symbols[:pos], merged, *symbols[pos + 2 :]]
    return symbols


def test_vectorized_merge_matches_sequential_merge_for_any_rank_order():
    rng = random.Random(0)
    for _ in range(200):
        ranks = range(rng.randrange(14))
        merges = {
            (rng.randrange(5), rng.randrange(5)): (rank, rng.randrange(6))
            for rank in ranks
        }
        sequences = [
            rng.choices(range(2), k=rng.randrange(25)) for _ in range(rng.randrange(12))
        ]
        expected = [reference_bpe_merge(sequence, merges) for sequence in sequences]
        lengths = np.array(list(map(len, sequences)), np.int64)
        symbols, counts = BPEMergeTable(merges).merge(
            np.array(list(chain(*sequences))), lengths
        )
        assert (symbols.tolist(), counts.tolist()) == (
            list(chain(*expected)),
            list(map(len, expected)),
        )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_tokenizers_library(spark, rows, file):
    path = queries.get_tokenizer_path(file)
    tokenizer = Tokenizer.from_file(path)
    result = count_tokens(
        corpora.with_conflicting_columns(corpora.documents(spark, rows)), path
    ).collect()
    corpora.assert_extra_columns_preserved(result)
    expected = [
        (row[0], len(tokenizer.encode(row[1] or "", add_special_tokens=False)))
        for row in rows
    ]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in result], expected)


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(corpora.documents(spark, []), str(tmp_path / "words.json"))


def test_token_counts_query(spark, sample_tables):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.TOKENIZER_FILENAME)
    )
    rows = corpora.read_rows(sample_tables)
    result = queries.token_counts(spark, sample_tables)
    counts = map(
        len, tokenizer.encode_batch([row[1] for row in rows], add_special_tokens=False)
    )
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
    assert_same_rows(
        result,
        [
            (row[0], len(row[1].encode()), count, count > 2048)
            for row, count in zip(rows, counts)
        ],
    )


@pytest.mark.parametrize("chunk_chars, overlap", [(32_768, 256), (50, 12), (7, 0)])
def test_encoding_is_independent_of_chunk_size_and_round_trips(
    spark, rows, vocabulary, expected_ids, chunk_chars, overlap
):
    documents = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    encoded_df = byte_bpe.encode(documents, vocabulary, chunk_chars, overlap)
    expected = [(row[0], expected_ids(row[1]), (row[1] or "").encode()) for row in rows]
    assert_same_rows(
        encoded_df.withColumn("decoded", byte_bpe.decode("token_ids", vocabulary)),
        expected,
    )


def test_decode_returns_raw_bytes_for_partial_character(
    spark, vocabulary, expected_ids
):
    ids = expected_ids("𝒳")
    ids_df = spark.createDataFrame([(ids[:1],), (ids[1:],), (None,)], "ids array<int>")
    head, tail, decoded_null = (
        row[0] for row in ids_df.select(byte_bpe.decode("ids", vocabulary)).collect()
    )
    assert head and tail and (head + tail, decoded_null) == ("𝒳".encode(), b"")


def test_round_trip_query(spark, sample_tables, expected_ids):
    expected = []
    for doc_id, text, *_ in corpora.read_rows(sample_tables):
        ids = expected_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, sample_tables), expected)
