"""Tests for the edit distance join used in line deduplication, checked against all-pairs Levenshtein distance."""

import random
import time
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse import session
from tallyhouse.llm import corpus, line_dedup
from tallyhouse.llm.corpus import WHITESPACE
from tallyhouse.llm.edit_distance import (
    MAX_EDITS,
    bigram_parity,
    passes_parity_filter,
    within_edit_distance,
    within_variable_edit_distance,
)
from tallyhouse.llm.line_dedup import (
    LineDedupConfig,
    deduplicate_lines,
    deduplicate_lines_with_stats,
)
from tests.llm import corpora
from tests.support import assert_same_rows, get_physical_plan


def expected_near_duplicates(lines, config):
    """Return the lines that are near-duplicates of an earlier line, given distinct lines in order.

    DuckDB compares bytes, so each character is first mapped to a single byte.
    """
    lines = [line for line in lines if len(line) >= config.min_chars]
    char_map = {
        ord(char): 1 + i % 127 for i, char in enumerate(dict.fromkeys("".join(lines)))
    }
    with duckdb.connect() as conn:
        conn.register(
            "lines",
            pa.table(
                {
                    "place": range(len(lines)),
                    "line": [x.translate(char_map) for x in lines],
                }
            ),
        )
        max_length = "greatest(length(a.line), length(b.line))"
        limit = (
            f"greatest({config.max_edits}, {max_length} * {config.edit_percent} // 100)"
        )
        matches = conn.sql(
            f"""SELECT b.place FROM lines a JOIN lines b ON a.place < b.place
            WHERE if(abs(length(a.line) - length(b.line)) <= {limit}, levenshtein(a.line, b.line) <= {limit}, false)"""
        )
        return {lines[index] for (index,) in matches.fetchall()}


def expected_lines(rows, config):
    documents = corpora.sorted_distinct_documents(rows)
    trimmed_lines = [
        line.strip(WHITESPACE)
        for _, text in documents
        for line in (text or "").split("\n")
    ]
    near_duplicates = expected_near_duplicates(dict.fromkeys(trimmed_lines), config)
    seen = set()
    results = {}
    for doc_id, text in documents:
        kept_lines, labels = [], []
        for line in (text or "").split("\n"):
            trimmed = line.strip(WHITESPACE)
            labels.append(
                "blank"
                if not trimmed
                else (
                    "exact"
                    if trimmed in seen
                    else "near" if trimmed in near_duplicates else "new"
                )
            )
            kept_lines += [line] * (labels[-1] in ("blank", "new"))
            seen.add(trimmed)
        counts = (
            len(labels) - labels.count("blank"),
            labels.count("exact"),
            labels.count("near"),
        )
        results[doc_id, text] = doc_id, text and "\n".join(kept_lines), *counts
    return [results[row[:2]] for row in rows]


def test_banded_bit_parallel_distance_matches_levenshtein(spark):
    rng = random.Random(0)
    generator = corpora.TextGenerator(0)
    pairs = []
    for _ in range(3000):
        left = "".join(rng.choices("aeé😀", k=rng.randint(1, 14)))
        pairs.append(
            {"a": left, "b": generator.misspelt(left, rng.randrange(min(len(left), 7)))}
        )
    a, b, checks = F.col("a"), F.col("b"), []
    for edits in range(MAX_EDITS + 1):
        is_match = F.levenshtein(a, b) <= edits
        passes_filter = passes_parity_filter(bigram_parity(a), bigram_parity(b), edits)
        checks += [
            within_edit_distance(a, b, edits) == is_match,
            within_variable_edit_distance(a, b, F.lit(edits)) == is_match,
            ~is_match | passes_filter,
        ]
    assert all(
        spark.createDataFrame(pa.Table.from_pylist(pairs))
        .select(*map(F.bool_and, checks))
        .first()
    )


@pytest.mark.parametrize(
    "matching",
    [LineDedupConfig(), LineDedupConfig(max_edits=3, min_chars=8, block_lines=2)],
)
def test_removes_exact_and_near_duplicate_lines(spark, matching):
    generator = corpora.TextGenerator(3)
    rows = corpora.generate_mixed_corpus()
    for i, length in enumerate(range(8, 68)):
        line = generator.words(30)[:length]
        variants = "\n".join(
            generator.misspelt(line, generator.random.randint(0, 3)) for _ in range(6)
        )
        rows.append((5000 + i, variants, None, None))
    result = deduplicate_lines_with_stats(
        corpora.with_conflicting_columns(corpora.documents(spark, rows)), matching
    ).collect()
    corpora.assert_extra_columns_preserved(result)
    actual = [
        (row.doc_id, row.text, row.n_lines, row.n_exact_lines, row.n_near_lines)
        for row in result
    ]
    assert sum(row.n_near_lines for row in result) > 100
    assert_same_rows(actual, expected_lines(rows, matching))


def test_long_line_with_one_word_replaced_is_near_duplicate(spark):
    # Synthetic data: a paragraph and a copy with a different word in the middle.
    generator = corpora.TextGenerator(5)
    prefix = generator.words(70)
    suffix = generator.words(70)
    texts = [f"{prefix} {word} {suffix}" for word in ("that", "unquestionably")]
    result = deduplicate_lines_with_stats(corpora.documents(spark, texts)).select(
        "doc_id", "text", "n_near_lines"
    )
    assert_same_rows(result, [(0, texts[0], 0), (1, "", 1)])


@pytest.mark.parametrize("percent", [0, 5, 10])
def test_lines_match_only_within_edit_threshold(spark, monkeypatch, percent):
    # Synthetic data: random lines and copies where each edit inserts or substitutes a character not in the original.
    rng = random.Random(percent)
    texts = []
    expected_counts = []
    for length in [*range(40, 1000, 7), 2500, 9000]:
        for extra_edits in (0, 1):
            edits = max(2, length * percent // 100) + extra_edits
            insert_prob = rng.choice([0, 0.5, 1])
            original = rng.choices("abcdefghé😀", k=length)
            edited = list(original)
            step = min(length // edits, rng.choice([7, 14, 16, 20]))
            for pos in range(0, edits * step, step):
                edited[pos], original[pos] = "#", (
                    "" if rng.random() < insert_prob else original[pos]
                )
            direction = rng.choice([1, -1])
            texts += rng.sample(
                ["".join(original[::direction]), "".join(edited[::direction])], 2
            )
            expected_counts += [0, 1 - extra_edits]
    monkeypatch.setattr("tallyhouse.llm.line_dedup._TURN_CHARS", 200_000)
    result = deduplicate_lines_with_stats(
        corpora.documents(spark, texts), LineDedupConfig(edit_percent=percent)
    )
    assert_same_rows(
        result.select("doc_id", "n_near_lines"), list(enumerate(expected_counts))
    )


def test_drops_emptied_documents_and_uses_no_python_udfs(spark, monkeypatch):
    line = "Sign up for our weekly newsletter"
    documents = corpora.documents(
        spark, [f"One\n{line}", f" {line}!\n", f"{line}\n\nTwo", None]
    )
    plans, original_write = [], type(documents).write
    spy_write = property(
        lambda df: plans.append(get_physical_plan(df)) or original_write.fget(df)
    )
    monkeypatch.setattr(type(documents), "write", spy_write)
    deduped_df = deduplicate_lines(documents.withColumn("n_chars", F.lit(0))).select(
        "doc_id", "text", "n_chars"
    )
    assert_same_rows(deduped_df, [(0, f"One\n{line}", 37), (2, "\nTwo", 4)])
    assert plans and not any(
        keyword in plan
        for plan in [*plans, get_physical_plan(deduped_df)]
        for keyword in ("Python", "Arrow")
    )


def generate_equal_length_pairs(spark, count, length):
    """Generate random lines of equal length, each followed by a copy with a different last character."""
    rng = random.Random(0)
    prefixes = ["".join(rng.choices("abcdefgh", k=length - 1)) for _ in range(count)]
    return corpora.documents(
        spark, [prefix + suffix for prefix in prefixes for suffix in ".!"]
    )


def test_probes_for_equal_length_lines_are_joined_in_batches(spark, monkeypatch):
    probe_counts = []
    original_join = corpus.join_sparse

    def spy_join(left_df, right_df, keys, how):
        probe_counts.append(left_df.count() if keys == ["key"] else 0)
        return original_join(left_df, right_df, keys, how)

    monkeypatch.setattr(corpus, "join_sparse", spy_join)
    monkeypatch.setattr("tallyhouse.llm.line_dedup._TURN_CHARS", 120_000)
    result = deduplicate_lines_with_stats(generate_equal_length_pairs(spark, 50, 400))
    assert_same_rows(
        result.select("doc_id", "n_near_lines"), [(i, i % 2) for i in range(100)]
    )
    assert max(probe_counts) < sum(probe_counts) / 2


def test_texts_are_compared_in_batches_after_materialized_lines_are_deleted(
    spark, monkeypatch
):
    line_files = []
    comparisons = []
    original_stored = session._stored

    def spy_stored(df, directory):
        stored_df = original_stored(df, directory)
        if {"line", "number"} <= set(stored_df.columns):
            line_files.extend(
                Path(urlparse(file).path) for file in stored_df.inputFiles()
            )
        if stored_df.columns == ["place"]:
            comparisons.append(
                (stored_df.count(), any(file.exists() for file in line_files))
            )
        return stored_df

    monkeypatch.setattr(session, "_stored", spy_stored)
    monkeypatch.setattr("tallyhouse.llm.line_dedup._TURN_CHARS", 10_000)
    result = deduplicate_lines_with_stats(generate_equal_length_pairs(spark, 100, 50))
    assert_same_rows(
        result.select("doc_id", "n_near_lines"), [(i, i % 2) for i in range(200)]
    )
    assert (
        line_files
        and comparisons
        and all(
            match_count < 60 and not files_exist
            for match_count, files_exist in comparisons
        )
    )


def generate_threshold_pairs(lengths, percent):
    """Generate random lines, each paired with a copy exactly at the edit threshold or one edit over it.

    Returns the texts and the expected near-duplicate line count for each.
    """
    rng = random.Random(percent)
    texts = []
    expected_counts = []
    for length in lengths:
        for extra_edits in (0, 1):
            edits = max(2, length * percent // 100) + extra_edits
            insert_prob = rng.choice([0, 0.5, 1])
            original, marker = rng.choices(
                rng.choice(["abcdefghij", "abcdefghé😀"]), k=length
            ), rng.choice("#§")
            edited = list(original)
            step = min(length // edits, rng.choice([1, 7, 16, 19, 20]))
            for pos in range(0, edits * step, step):
                edited[pos], original[pos] = marker, (
                    "" if rng.random() < insert_prob else original[pos]
                )
            direction = rng.choice([1, -1])
            texts += rng.sample(
                ["".join(original[::direction]), "".join(edited[::direction])], 2
            )
            expected_counts += [0, 1 - extra_edits]
    return texts, expected_counts


@pytest.fixture
def shuffled_probes(monkeypatch):
    probe_dfs, original_join = [], corpus.join_sparse

    def spy_join(left_df, right_df, keys, how):
        probe_dfs.extend([left_df] if keys == ["key"] else [])
        return original_join(left_df, right_df, keys, how)

    monkeypatch.setattr(corpus, "join_sparse", spy_join)
    return probe_dfs


def test_probes_are_not_shuffled(spark, monkeypatch, shuffled_probes):
    texts, expected_counts = generate_threshold_pairs(
        [*range(40, 1000, 3), 2500, 9000], 5
    )
    plans, original_stored = [], session._stored

    def spy_stored(df, directory):
        plans.extend([get_physical_plan(df)] if "head" in df.columns else [])
        return original_stored(df, directory)

    monkeypatch.setattr(session, "_stored", spy_stored)
    result = deduplicate_lines_with_stats(corpora.documents(spark, texts))
    assert_same_rows(
        result.select("doc_id", "n_near_lines"), list(enumerate(expected_counts))
    )
    assert (
        plans
        and not shuffled_probes
        and not any("hashpartitioning" in plan for plan in plans)
    )


@pytest.mark.parametrize("percent", [5, 10])
def test_oversized_zones_fall_back_to_shuffle_and_find_all_duplicates(
    spark, monkeypatch, shuffled_probes, percent
):
    texts, expected_counts = generate_threshold_pairs(
        [*range(40, 1000, 5), 2500, 9000], percent
    )
    monkeypatch.setattr("tallyhouse.llm.line_dedup._FEW_SEGMENTS", 0)
    monkeypatch.setattr("tallyhouse.llm.line_dedup._TASK_SEGMENTS", 200)
    result = deduplicate_lines_with_stats(
        corpora.documents(spark, texts), LineDedupConfig(edit_percent=percent)
    )
    assert_same_rows(
        result.select("doc_id", "n_near_lines"), list(enumerate(expected_counts))
    )
    assert shuffled_probes


def test_distance_bounds_do_not_change_results(spark):
    # Synthetic data: prose and periodic lines with misspelt copies, some of which have a substring deleted.
    rng, generator, pairs = random.Random(1), corpora.TextGenerator(1), []
    for _ in range(150):
        left = rng.choice([generator.words(300), "abé😀" * 400, "a" * 1600])[
            : rng.randint(700, 1200)
        ]
        right = generator.misspelt(left, rng.randrange(60))
        cut_pos = rng.randrange(600)
        pairs.append(
            {
                "a": left,
                "b": right[:cut_pos] + "#" + right[cut_pos + rng.choice([0, 0, 90]) :],
            }
        )
    pairs += [{"a": pair["b"], "b": pair["a"]} for pair in pairs]
    a = F.col("a")
    b = F.col("b")
    distance = F.col("distance")
    pairs = spark.createDataFrame(pa.Table.from_pylist(pairs)).withColumn(
        "distance", F.levenshtein(a, b)
    )
    checks = (
        within_variable_edit_distance(a, b, distance),
        within_variable_edit_distance(a, b, distance + 9),
        ~within_variable_edit_distance(a, b, distance - 1),
    )
    assert all(pairs.select(*map(F.bool_and, checks)).first())


def test_accepts_long_near_duplicate_faster_than_levenshtein(spark):
    # Synthetic data: a random line and a copy with a character inserted after every 500 characters.
    line = "".join(random.Random(0).choices("abcdefgh", k=50_000))
    edited = "#".join(line[start : start + 500] for start in range(0, len(line), 500))
    pair_df = spark.createDataFrame(pa.table({"a": [line], "b": [edited]}))

    def time_predicate(predicate):
        result_df = pair_df.select(predicate.alias("close"))
        start = time.perf_counter()
        assert result_df.first().close
        return time.perf_counter() - start

    bounded_seconds = min(
        time_predicate(within_variable_edit_distance(pair_df.a, pair_df.b, F.lit(200)))
        for _ in range(2)
    )
    assert 3 * bounded_seconds < time_predicate(
        F.levenshtein(pair_df.a, pair_df.b, 200) >= 0
    )


@pytest.mark.parametrize("bounds_above", [0, 8000])
def test_edit_distance_check_is_exact_at_threshold(spark, monkeypatch, bounds_above):
    # Synthetic data: random strings with edits at both ends. Some use characters that share the same low byte.
    rng, generator, pairs = (
        random.Random(2),
        corpora.TextGenerator(2),
        [("", ""), ("", "ab"), ("a", "š")],
    )
    for _ in range(1500):
        alphabet = rng.choice(["a", "ab", "aš\0Ā😀", "abcdefghé"])
        left, prefix, suffix = (
            "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
            for length_limit in (160, 3, 6)
        )
        pairs.append(
            (
                left,
                prefix
                + generator.misspelt(left, rng.randint(0, len(left) // 8))
                + suffix,
            )
        )
    pairs = [
        {"a": left, "b": right} for pair in pairs for left, right in (pair, pair[::-1])
    ]
    monkeypatch.setattr("tallyhouse.llm.edit_distance._BOUNDS_ABOVE", bounds_above)
    a = F.col("a")
    b = F.col("b")
    distance = F.col("distance")
    pairs = spark.createDataFrame(pa.Table.from_pylist(pairs)).withColumn(
        "distance", F.levenshtein(a, b)
    )
    checks = (
        within_variable_edit_distance(a, b, distance),
        within_variable_edit_distance(a, b, distance + 9),
        ~within_variable_edit_distance(a, b, distance - 1),
    )
    assert all(
        pairs.select(*(F.bool_and(check.eqNullSafe(True)) for check in checks)).first()
    )


def test_rejects_long_near_miss_faster_than_levenshtein(spark):
    # Synthetic data: a random line and a copy with two characters transposed after every 400 characters.
    rng = random.Random(0)
    chunks = ["".join(rng.choices("abcdefgh", k=400)) for _ in range(151)]
    pair_df = spark.createDataFrame(
        pa.table({"a": ["<>".join(chunks)], "b": ["><".join(chunks)]})
    )

    def time_predicate(predicate):
        result_df = pair_df.select(predicate.alias("close"))
        start = time.perf_counter()
        assert result_df.first().close is False
        return time.perf_counter() - start

    bounded_seconds = min(
        time_predicate(within_variable_edit_distance(pair_df.a, pair_df.b, F.lit(299)))
        for _ in range(2)
    )
    assert 3 * bounded_seconds < time_predicate(
        F.levenshtein(pair_df.a, pair_df.b, 299) >= 0
    )


def test_expensive_block_is_split_and_finds_all_duplicates(spark, monkeypatch):
    # Synthetic data: misspelt copies of one line, only some of which are within the edit threshold of another.
    generator = corpora.TextGenerator(4)
    config = LineDedupConfig(block_lines=30)
    split_counts = []
    original_compare = line_dedup._with_earlier_match
    line = f"{generator.words(25)} ж😀é {generator.words(25)}"
    texts = [
        generator.misspelt(line, generator.random.randint(3, 24)) for _ in range(90)
    ]

    def spy_compare(probes, entries, config):
        split_counts.append(probes.agg(F.max("lanes")).first()[0])
        return original_compare(probes, entries, config)

    monkeypatch.setattr(line_dedup, "_with_earlier_match", spy_compare)
    monkeypatch.setattr(line_dedup, "_LANE_CELLS", 1_000_000)
    result = deduplicate_lines_with_stats(
        corpora.documents(spark, texts), config
    ).select("doc_id", "n_near_lines")
    near_duplicates = expected_near_duplicates(texts, config)
    assert_same_rows(
        result, [(i, int(text in near_duplicates)) for i, text in enumerate(texts)]
    )
    assert (
        0 < len(near_duplicates) < 80
        and len(split_counts) > 1
        and min(split_counts) > 1
    )


def test_sparse_zones_share_a_partition(spark, monkeypatch):
    texts, expected_counts = generate_threshold_pairs(
        [*range(40, 1000, 5), 2500, 9000], 5
    )
    documents = corpora.documents(spark, texts)
    partition_counts = []
    original_repartition = type(documents).repartitionById

    def spy_repartition(df, num_partitions, column):
        partition_counts.append(num_partitions)
        return original_repartition(df, num_partitions, column)

    monkeypatch.setattr(type(documents), "repartitionById", spy_repartition)
    assert_same_rows(
        deduplicate_lines_with_stats(documents).select("doc_id", "n_near_lines"),
        list(enumerate(expected_counts)),
    )
    assert 0 < sum(partition_counts) < 10
