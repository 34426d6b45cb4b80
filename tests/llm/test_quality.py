"""Tests for the quality rules, checked against hand-computed results."""

from tallyhouse.llm.quality import QualityRules, filter_documents, evaluate_quality
from tests.llm import corpora
from tests.support import assert_same_rows


def test_quality_metrics_and_base_rules(spark):
    def make_numbered_words(count):
        return " ".join(f"w{i:02}" for i in range(count))

    nine_words = "a b c d e f g h i"
    texts = [
        None,
        "é\xa0#  <b>\n\n \nx\n \nx\nx ",
        make_numbered_words(19),
        make_numbered_words(20),
    ]
    texts += [
        f"{nine_words} {make_numbered_words(42)} {nine_words}",
        f"{nine_words} {make_numbered_words(41)} {nine_words}",
    ]
    assert_same_rows(
        evaluate_quality(corpora.documents(spark, texts)).drop(
            "n_removed_lines", "n_removed_words", "removed_lines"
        ),
        [
            (0, 0, 0, 0, 0, 0, True, False),
            (1, 5, 9, 3, 1, 0, True, False),
            (2, 19, 57, 0, 0, 0, True, False),
            (3, 20, 60, 0, 0, 0, False, True),
            (4, 60, 144, 0, 0, 18, False, True),
            (5, 59, 141, 0, 0, 18, True, False),
        ],
    )


def test_removes_per_host_boilerplate_and_drops_mostly_boilerplate_documents(spark):
    generator = corpora.TextGenerator(0)
    terms = generator.words(68)
    duplicate_text = generator.text()
    bodies = [generator.words(count) for count in (80, 80, 80, 30, 29, 80, 80, 80, 80)]
    notices = [
        f"Terms {2020 + i}: {terms.upper() if i % 2 else terms}" for i in range(9)
    ]
    rows = [
        (i, f"{notices[i]}\n\n{bodies[i]}", None, None if i < 5 else "b")
        for i in range(9)
    ]
    rows += [
        rows[0],
        rows[8],
        *((doc_id, duplicate_text, None, "b") for doc_id in (*range(10, 20), None)),
    ]
    documents = corpora.with_conflicting_columns(
        corpora.documents(spark, rows)
    ).selectExpr("*", "0 AS n_chars")
    result = filter_documents(documents).collect()
    corpora.assert_extra_columns_preserved(result)
    expected = [
        (row[0], row[1] if row[3] else f"\n{bodies[row[0]]}")
        for row in rows
        if row[0] != 4
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_chars) for row in result],
        [(*row, len(row[1])) for row in expected],
    )
    assert filter_documents(documents, QualityRules(max_line_share=1)).count() == len(
        rows
    )
