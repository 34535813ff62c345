"""Turn raw documents into packed training sequences: filter by quality, drop near duplicates, mix sources, pack.

Every stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last return
input rows with their columns unchanged, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemill.llm.mixing import apply_mix, cyclic_weights, plan_mix
from tunemill.llm.near_duplicates import drop_near_duplicates
from tunemill.llm.packing import checksummed_pieces, pack
from tunemill.llm.quality import co_train
from tunemill.llm.tables import read_corpus_table
from tunemill.sources.workspace import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the co-trained classifier rejects, including null and empty texts. Rows are scored independently."""
    model, _ = co_train(docs, read_corpus_table(spark, sf_dir, "labels"))
    return model.keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the first document in each near-duplicate group, plus all rows with no words or a null ID."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times, preserving its ID, so that every source (including null) meets its target."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs and sequence position of each document chunk. A null text yields only the EOS token."""
    return pack(checksummed_pieces(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next to read."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, sf_dir))
    return docs
