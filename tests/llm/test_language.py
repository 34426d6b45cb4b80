"""Tests for language identification, including accuracy on held-out documents."""

from zlib import crc32

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language import (
    fit_dictionaries,
    identify_language,
    select_lowest_hashes,
)
from tests.llm import corpora
from tests.support import assert_same_rows


def test_held_out_accuracy(spark, sample_tables):
    labels = {row[0]: row[2] for row in corpora.read_rows(sample_tables)}
    result = queries.languages(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in result
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_classifies_on_full_text_and_rejects_low_margins(spark):
    north = corpora.TextGenerator(0, "ström björ kvi hjal sky")
    south = corpora.TextGenerator(1, "ra mo le chi ta")
    labelled = [
        (i, generator.text(), lang, None)
        for i in range(30)
        for lang, generator in (("n", north), ("s", south))
    ]
    labelled += [labelled[0]] * 200 + [
        (None, None, "x", None),
        (1, "123", "y", None),
        (2, north.text(), None, None),
    ]
    training_df = corpora.with_conflicting_columns(corpora.documents(spark, labelled))
    dictionaries = fit_dictionaries(
        training_df, dictionary_bytes=8000, sample_documents=20
    )
    assert {lang: len(dictionary) for lang, dictionary in dictionaries.items()} == {
        "n": 8000,
        "s": 8000,
    }
    with pytest.raises(ValueError, match="languages"):
        fit_dictionaries(training_df, max_languages=1)

    texts = [
        north.words(6).upper(),
        f"{north.text(20)} {south.text(900)}",
        "Ελληνικά",
        None,
        "",
        "12 + 3 …",
    ]
    documents = corpora.with_conflicting_columns(corpora.documents(spark, texts))
    result = identify_language(documents, dictionaries).orderBy("doc_id").collect()
    corpora.assert_extra_columns_preserved(result)
    assert [row.closest_lang for row in result] == ["n", "s", "n", "und", "und", "und"]
    assert [row.detected_lang for row in result] == [
        "n",
        "s",
        "und",
        "und",
        "und",
        "und",
    ]
    assert {
        (row.closest_lang, row.margin)
        for row in identify_language(documents, {}).collect()
    } == {("und", 0)}


def test_samples_lowest_hashes_of_common_language_and_all_rows_of_rare_language(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 7, 'rare', 'common') AS lang", "xxhash64(id % 20000) AS draw"
    )
    distinct_rows = sorted(set(map(tuple, df.collect())))
    assert_same_rows(
        select_lowest_hashes(df, 50), distinct_rows[:50] + distinct_rows[-7:]
    )
