"""Build training sequences from raw documents: filter toxic text, remove near duplicates, decontaminate, then pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. `sf_dir` is the directory
containing the `documents`, `labels` and `benchmark` tables. The three filters preserve every column of `docs`. Null and
empty texts pass all filters and are packed as a single end token. The near-duplicate stage also drops rows with a null
id and deduplicates by id. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.llm.decontamination import Benchmark
from coppice.llm.frames import stored
from coppice.llm.jaccard import drop_near_duplicates
from coppice.llm.packing import pack_documents
from coppice.llm.queries import END_ID, SEQUENCE_LENGTH, read_corpus_table
from coppice.llm.tokenizing import default_tokenizer
from coppice.llm.toxicity import train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the weakly supervised toxicity classifier on `docs` and drop the documents it flags."""
    return train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels")).remove_from(
        docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of pairs with Jaccard similarity >= 0.8."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or approximate match of a benchmark item."""
    return Benchmark(read_corpus_table(spark, sf_dir, "benchmark")).remove_from(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with its token ids and position."""
    return pack_documents(docs, default_tokenizer(), END_ID, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = stored(stage(spark, df, sf_dir))
    return df
