"""Synthetic corpora and helpers for testing the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cache
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tunemill.llm.tokens import DEFAULT_VOCABULARY

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_COMMON_WORDS = "the of and a to in is it".split()


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], clashing: str = ""
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding a dummy column for each space-separated name in ``clashing``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.select(
        "*", *(F.lit("junk").alias(name) for name in clashing.split())
    ).coalesce(2)


def random_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_prose(rng: Random, count: int) -> str:
    """Generate about ``count`` random words formatted as sentences."""
    words = [
        rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else word
        for word in random_words(rng, count)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    )


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def reference_token_ids(
    text: str | None, end_id: int, name: str = DEFAULT_VOCABULARY
) -> list[int]:
    """Encode the full text directly with the tokenizer and append ``end_id``."""
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def run_corpus_sql(sql: str, data_dir: str, name: str) -> pa.Table:
    """Run DuckDB SQL over one corpus table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
