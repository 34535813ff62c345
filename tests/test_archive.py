"""The archive preserves all rows of every batch."""

from tests.support import collect_sorted_rows
from tunemill.sources.archive import Archive


def test_preserves_row_counts_of_interleaved_batches(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.store(
        spark.range(1000).selectExpr(
            "id AS user_id", "repeat('a', int(id % 4)) AS batch_file"
        )
    )
    assert dict(collect_sorted_rows(archive.row_counts())) == {
        "a" * length: 250 for length in range(4)
    }
