import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import batches
from tests.support import settings

TEXT_BYTES, TEXTS = 100_000, 300


def held_by_column_function(texts):
    def get_batch_bytes(batch):
        return pa.array(np.full(len(batch), batch.buffers()[2].size))

    return texts.select(
        batches.make_text_udf(get_batch_bytes, "bigint")(F.col("text")).alias("held")
    )


def held_by_mapping(texts):
    return batches.map_texts(
        texts,
        lambda batch: {"held": np.full(len(batch), batch.buffers()[2].size)},
        "held bigint",
    )


@pytest.mark.parametrize("own_limit", [None, 1 << 20])
@pytest.mark.parametrize("bytes_held", [held_by_column_function, held_by_mapping])
def test_batch_size_is_bounded_for_large_partition(spark, bytes_held, own_limit):
    text = F.rpad(F.col("id").cast("string"), TEXT_BYTES, "x")
    texts = spark.range(TEXTS, numPartitions=1).select(text.alias("text"))
    with settings(spark, {batches.MAX_BATCH_BYTES_CONF: own_limit or 1}):
        if own_limit is None:
            spark.conf.unset(batches.MAX_BATCH_BYTES_CONF)
        row_count, max_batch_bytes = (
            bytes_held(texts).agg(F.count("held"), F.max("held")).first()
        )
    assert row_count == TEXTS
    assert max_batch_bytes <= (own_limit or batches.MAX_BATCH_BYTES) + 2 * TEXT_BYTES
