"""Tests for the built-in queries, checked against their reference SQL in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallyhouse.llm import queries, sql
from tests.llm import corpora
from tests.support import assert_same_rows

QUERIES_WITH_SQL = {
    queries.quality_rules: sql.QUALITY_VERDICTS,
    queries.near_duplicates: sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_passages: sql.WORDS_WITHOUT_REPEATED_PASSAGES,
}
QUERIES_WITHOUT_SQL = "token_counts decontamination bpe_round_trip repeated_bytes main_texts languages repeated_lines".split()


def write_corpus(output_dir, rows=(), items=()):
    pages_schema = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    )
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(corpora.to_arrow_table(rows), output_dir / "documents.parquet")
    pq.write_table(pa.table(benchmark), output_dir / "benchmark.parquet")
    pq.write_table(pages_schema.empty_table(), output_dir / "pages.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_tables, tmp_path, query):
    rows = corpora.read_rows(sample_tables) + corpora.generate_mixed_corpus()
    data_dir = write_corpus(
        tmp_path, [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)]
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(QUERIES_WITH_SQL[query]).to_arrow_table()
    result = query(spark, data_dir).toArrow()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)
