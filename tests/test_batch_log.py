"""Appended batches are stored as compressed Parquet."""

import pyarrow.parquet as pq

from tunemill.sources.batch_log import BatchLog


def test_batches_are_compressed_with_zstd(spark, tmp_path):
    BatchLog(spark, str(tmp_path), {"id": "bigint"}).write(
        spark.range(10, numPartitions=1), 0
    )
    (parquet_file,) = tmp_path.glob("*/*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"
