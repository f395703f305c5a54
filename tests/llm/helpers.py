"""Small test corpora and helpers. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from coppice.runtime import create_local_df

_SYLLABLES = "ba de ki lo mu na re si to vu".split()
_CONFLICTING_COLUMNS = "id value row block part score label count size rank host shard component_id representative a.b".split()


def prose(seed, n_words):
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


LONG_TEXT = prose("long", 30_000)
# Null, empty, blank and duplicate texts, a very long text, a very long word, duplicate rows and ids, and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, prose(5, 60)),
    (6, prose(5, 60)),
    (7, LONG_TEXT),
    (8, "Ünïcödé 漢字 🙂\N{NO-BREAK SPACE}a\x00b <|endoftext|> ^ " + "x" * 3000),
    (9, prose(9, 20)),
    (9, prose(9, 20)),
    (10, "a lesser text"),
    (10, "the greater text"),
    (None, prose(11, 20)),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]
# Expected texts for operators that deduplicate these rows to one document per id.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def make_docs_df(spark, rows):
    return create_local_df(
        spark,
        rows.items() if isinstance(rows, dict) else rows,
        "doc_id long, text string",
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_document_texts(data_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(data_dir, "documents")
    }


def run_corpus_sql(sql, data_dir, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def words_of(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def collect_by_key(df, key="doc_id"):
    """Collect a DataFrame into a dict of rows by `key`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
