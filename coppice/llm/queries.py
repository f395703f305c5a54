"""Predefined corpus queries with production settings. Each takes `(spark, data_dir)` and scans full tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.llm.counts import Blocks
from coppice.llm.decontamination import Benchmark
from coppice.llm.frames import documents
from coppice.llm.jaccard import JaccardJoin
from coppice.llm.packing import pack_documents
from coppice.llm.ppm import train_ppm
from coppice.llm.style_tree import extract_main_text
from coppice.llm.token_files import write_token_files
from coppice.llm.tokenizing import default_tokenizer
from coppice.llm.top_k import top_k
from coppice.llm.toxicity import train_toxicity
from coppice.llm.unigram import train_unigram
from coppice.llm.warc import read_chunks, resolve_records, write_archives
from coppice.runtime import create_scratch_folder

END_ID = 1
SEQUENCE_LENGTH = 2048
FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `embeddings`, `pages` or `conversations` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold out of five. The assignment is reproducible across engines."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM (`score`) and under a unigram baseline (`base_score`).

    Both models use the same lowercased words and are trained on the four fifths of the documents that are not held out.
    """
    docs = documents(read_corpus_table(spark, data_dir, "documents"))
    train_docs = docs.filter(~in_fold(1))
    blocks = Blocks.of(docs)
    unigram = train_unigram(train_docs)
    scores = unigram.score_blocks(blocks).join(
        train_ppm(train_docs, by_words=True).score_blocks(blocks), "doc_id"
    )
    return scores.select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram.tokens).cast("long").alias("train_tokens"),
        F.col("log10_probability").alias("base_score"),
        (-math.log10(2) * F.col("bits")).alias("score"),
        (F.col("bits") / F.col("n_symbols")).alias("bits_per_byte"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), width=5, threshold=0.8
    ).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Labels for one fifth of the documents are held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~in_fold(0))
    )
    scored = docs.select(
        "doc_id", in_fold(0).alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    folder = create_scratch_folder(spark, "tokens").discard_at_exit()
    token_files = write_token_files(docs, folder.path, default_tokenizer(), END_ID)
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, allowing up to a quarter of the item's words to differ."""
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    return benchmark.report(read_corpus_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for every 50th embedding, with values quantized to 1/256."""
    quantize_expr = """transform(embedding, x -> CASE
        WHEN double(x) >= -pow(2, 55) AND double(x) < pow(2, 55) THEN floor(256 * double(x))
        WHEN abs(double(x)) < double('inf') THEN raise_error('In steps of 1/256, an embedding does not fit a long.')
    END) AS embedding"""
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantize_expr
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        default_tokenizer(),
        END_ID,
        SEQUENCE_LENGTH,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, storing duplicate payloads as revisit records, then read back each record."""
    folder = create_scratch_folder(spark, "archives").discard_at_exit()
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder.path)
    records = resolve_records(read_chunks(spark, folder.path)).filter(
        "page_id IS NOT NULL"
    )
    return records.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )
