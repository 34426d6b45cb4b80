"""Tests for benchmark contamination detection, checked against a reference edit distance implementation."""

import random

import pyarrow as pa
import pytest
import regex

from tallyhouse.llm import queries
from tallyhouse.llm.cgk import substring_edit_distance
from tallyhouse.llm.decontamination import (
    BenchmarkIndex,
    ContaminationConfig,
    decontaminate,
    find_contamination,
)
from tests.llm import corpora
from tests.support import assert_same_rows


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def test_substring_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern = rng.choices(range(3), k=rng.randint(1, 80))
        text = rng.choices(range(3), k=rng.randrange(100))
        assert substring_edit_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize("words", [5, 9, 14, 33, 59, 200])
def test_meets_target_recall_at_max_edits(words):
    generator = corpora.TextGenerator(words)
    items = [generator.words(words) for _ in range(300)]
    index = BenchmarkIndex(
        pa.table({"item_id": range(300), "text": items}), ContaminationConfig()
    )
    variants = [generator.reworded(item, words // 5) for item in items]
    texts = [
        f"{generator.words(i % 7)} {variant} {generator.words(i % 5)}"
        for i, variant in enumerate(variants)
    ]
    matches = pa.table(
        index.matches(
            pa.array(texts, pa.large_binary()),
            pa.array(range(300)),
            pa.array(range(300)),
        )
    )
    assert (
        sum(match["doc_order"] == match["item_id"] for match in matches.to_pylist())
        >= 0.98 * 300
    )
    for match in matches.to_pylist()[:30]:
        distance = reference_edit_distance(
            items[match["item_id"]].split(), texts[match["doc_order"]].split()
        )
        assert match["edits"] == distance <= words // 5


@pytest.mark.parametrize(
    "matching", [ContaminationConfig(), ContaminationConfig(bytes_per_pass=300)]
)
def test_detects_and_removes_contamination_in_mixed_corpus(spark, matching):
    generator = corpora.TextGenerator(5)
    first = generator.words(30)
    second = generator.words(16)
    null_id_item = generator.words(20)
    cjk_item = "世界で一番高い山はどこにありますか"
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "la la"),
        (6, cjk_item),
    ]
    cases = [
        (f"{generator.text(300)} {first}", [1], 0),
        (f"«{first.upper().replace(' ', ',\n')}» and {second}", [1, 2], 0),
        (first.replace(" ", " extra ", 1), [1], 1),
        (f"{null_id_item} " * 50, [None], 0),
        ("質問：世界で一番高い川はどこにありますか。", [6], 1),
        (first[: len(first) // 2], [], None),
        (first[len(first) // 2 :], [], None),
    ]
    clean_rows = corpora.generate_mixed_corpus()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = clean_rows + [
        (5000 + i, text, None, None) for i, (text, *_) in enumerate(cases)
    ]
    documents = corpora.with_conflicting_columns(
        spark.createDataFrame(corpora.to_arrow_table(rows))
    )
    result = find_contamination(documents, benchmark, matching).collect()
    corpora.assert_extra_columns_preserved(result)
    expected_matches = [([], None)] * len(clean_rows) + [case[1:] for case in cases]
    expected = [
        (row[0], bool(ids), ids, edits)
        for row, (ids, edits) in zip(rows, expected_matches)
    ]
    assert_same_rows(
        [(row.doc_id, row.contaminated, row.item_ids, row.min_edits) for row in result],
        expected,
    )
    decontaminated_df = decontaminate(documents, benchmark, matching)
    assert decontaminated_df.columns == documents.columns
    assert_same_rows(
        decontaminated_df.select("doc_id"), [row[:1] for row in expected if not row[1]]
    )
    assert decontaminate(documents, benchmark.limit(0), matching).count() == len(rows)


def test_query_finds_all_verbatim_matches_and_respects_edit_threshold(
    spark, sample_tables
):
    def read_normalized_texts(table):
        words_by_id = {
            row[0]: regex.findall(r"[\pL\pN]+", row[1].lower())
            for row in corpora.read_rows(sample_tables, table)
        }
        return {key: f" {' '.join(words)} " for key, words in words_by_id.items()}

    texts = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    verbatim = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    result = queries.decontamination(spark, sample_tables).collect()
    matches = {(row.doc_id, item_id) for row in result for item_id in row.item_ids}
    assert len(result) == len(texts) and verbatim and verbatim <= matches
    for doc_id, item_id in matches - verbatim:
        assert (
            reference_edit_distance(items[item_id].split(), texts[doc_id].split())
            <= len(items[item_id].split()) // 5
        )
