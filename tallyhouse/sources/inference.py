"""Schema inference for text exports, based on a full scan of their values.

The jobs themselves read with declared schemas. Inference is used to detect schema drift and to
generate an initial schema for a new export.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.sources.delimited import split_fields
from tallyhouse.sources.dropfolder import read_text_chunks
from tallyhouse.sources.feeds import TEXT_FEEDS, Feed, Field
from tallyhouse.sources.fields import NUMBER

_VALUE_CLASSES = ("empty", "integer", "decimal", "instant", "text")
_SPARK_TYPES = {
    "integer": "bigint",
    "decimal": "double",
    "timestamp": "timestamp",
    "string": "string",
}
_MAX_COLUMNS = 1_000


def infer_export_schema(
    text_chunks: DataFrame, feeds: Sequence[Feed] = TEXT_FEEDS
) -> DataFrame:
    """Classify every field of all complete records and infer a type per feed and header name.

    ``leading_zero_count`` counts values, such as zip codes, that would lose leading zeros if cast to an integer.
    """
    # Discard the cells of an incomplete record but keep the row, so its file still counts for each header name.
    cells = F.when(F.size("cells") == F.size("header"), F.col("cells")).otherwise(
        F.array()
    )
    has_leading_zero = (F.col("class") == "integer") & F.col("value").rlike(r"^-?0\d")
    file_stats = (
        text_chunks.select(
            "feed", "file_id", "header", F.explode_outer("records").alias("record")
        )
        .withColumn("cells", split_fields(F.col("record"), feeds))
        .select(
            "feed",
            "file_id",
            F.inline(F.arrays_zip("header", cells)).alias("header_name", "value"),
        )
        .withColumn("class", _classify_value(F.col("value")))
        .groupBy("feed", "header_name", "file_id")
        .agg(
            *(
                F.count_if(F.col("class") == name).alias(f"{name}_count")
                for name in _VALUE_CLASSES
            ),
            F.count_if(has_leading_zero).alias("leading_zero_count"),
        )
    )
    count_aggs = [
        F.sum(name).alias(name)
        for name in file_stats.columns
        if name.endswith("_count")
    ]
    column_stats = file_stats.groupBy("feed", "header_name").agg(
        F.count("*").alias("file_count"), *count_aggs
    )
    return column_stats.withColumn("inferred_type", _inferred_type())


def infer_feed(
    spark: SparkSession, paths: Sequence[str], name: str, separator: str = ","
) -> Feed:
    """Infer a ``Feed`` definition from CSV or TSV files, for use with ``read_export``.

    Columns are sorted by header name. Columns with leading zeros are typed as strings.
    """
    feed = Feed(name, fields=(), separator=separator)
    columns = infer_export_schema(read_text_chunks(spark, paths, feed), [feed]).take(
        _MAX_COLUMNS + 1
    )
    if len(columns) > _MAX_COLUMNS:
        raise ValueError(
            f"over {_MAX_COLUMNS} different header names: do the files have a header at all?"
        )
    fields = {}
    for column in sorted(columns, key=lambda column: column.header_name):
        identifier = (
            "_".join(re.findall("[a-z][a-z0-9]*", column.header_name.lower()))
            or "unnamed"
        )
        while identifier in (*fields, "file_id", "loaded_at", "malformed"):
            identifier += "_"
        spark_type = (
            "string"
            if column.leading_zero_count
            else _SPARK_TYPES[column.inferred_type]
        )
        fields[identifier] = Field(column.header_name, identifier, spark_type)
    return replace(feed, fields=tuple(fields.values()))


def _classify_value(value: Column) -> Column:
    return (
        F.when(value == "", "empty")
        .when(
            value.rlike(NUMBER),
            F.when(value.contains("."), "decimal").otherwise("integer"),
        )
        .when(dates.parse_instant(value).isNotNull(), "instant")
        .when(value.isNotNull(), "text")
    )


def _inferred_type() -> Column:
    numeric_count = F.expr("integer_count + decimal_count")
    instant_count = F.col("instant_count")
    text_count = F.col("text_count")
    return (
        F.when(
            (numeric_count > 0) & (instant_count + text_count == 0),
            F.expr("if(decimal_count = 0, 'integer', 'decimal')"),
        )
        .when((instant_count > 0) & (numeric_count + text_count == 0), "timestamp")
        .otherwise("string")
    )
