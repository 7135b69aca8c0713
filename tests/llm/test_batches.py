import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from footfall.llm.batches import (
    BATCH_BYTES,
    BATCH_LIMIT,
    split_batch_by_bytes,
    configure_python_tasks,
)


def test_limits_arrow_batch_size_without_truncating_texts(spark):
    spark.conf.unset(BATCH_LIMIT)
    configure_python_tasks(spark)
    texts = spark.range(200, numPartitions=1).select(
        repeat(lit("x"), 100_000).alias("text")
    )

    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [sum(map(len, batch["text"].to_pylist()))]})

    max_bytes, total_bytes = (
        texts.mapInArrow(measure_batch_sizes, "bytes long")
        .agg(F.max("bytes"), F.sum("bytes"))
        .first()
    )
    assert max_bytes <= BATCH_BYTES + 100_000 and total_bytes == 200 * 100_000


def test_preserves_existing_session_batch_limit(spark, configure):
    configure({BATCH_LIMIT: "1m"})
    configure_python_tasks(spark)
    assert spark.conf.get(BATCH_LIMIT) == "1m"


def test_batch_slices_cover_each_text_once_and_exceed_limit_by_at_most_one_text():
    texts = ["", "a" * 30, "bb", "", "c" * 9, "d", "e" * 10, ""]
    batches = [
        texts[batch_slice] for batch_slice in split_batch_by_bytes(pa.array(texts), 10)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[:-1])) <= 10 for batch in batches)
