"""Unigram language model with additive smoothing, used as a baseline for other language models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.counts import Blocks, CountTable, look_up
from coppice.llm.frames import documents
from coppice.llm.words import as_words, word_hashes

_END_TOKEN = 0


class _TokenReader:
    """Tokenizes each text into ASCII-lowercased words followed by an end token."""

    uneven = False

    def read(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes, bounds = word_hashes(as_words(texts))
        yield np.insert(hashes, bounds[1:], _END_TOKEN), bounds + np.arange(len(bounds))

    def stem(self, keys: np.ndarray) -> np.ndarray:
        return keys


@dataclass(frozen=True)
class UnigramModel:
    """Token counts for a corpus. `tokens` is the total token count and `kinds` is the vocabulary size."""

    counts: CountTable
    tokens: int
    kinds: int

    def score_blocks(self, blocks: Blocks, smoothing: float = 0.5) -> DataFrame:
        """Return each document's `n_tokens`, `n_known` (tokens seen in training) and `log10_probability`.

        `smoothing` is added to the count of every known token, and of one bucket shared by out-of-vocabulary tokens.
        """
        smoothed_total = self.tokens + smoothing * (self.kinds + 1)
        metrics = {
            "n_tokens": np.ones_like,
            "n_known": np.sign,
            "log10_probability": lambda counts: np.log10(
                (counts + smoothing) / smoothed_total
            ),
        }
        scores = self.counts.score(
            blocks, lambda keys, counts: partial(look_up, keys, counts), metrics
        )
        return scores.withColumns(
            {name: F.col(name).cast("long") for name in ("n_tokens", "n_known")}
        )


def train_unigram(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> UnigramModel:
    """Count the tokens of all documents. A null or empty text yields only the end token; empty input gives no counts.

    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    """
    counts = CountTable.of(documents(docs, id_col, text_col), _TokenReader())
    shard_totals = counts.map_shards(
        lambda keys, counts: [(int(counts.sum()), len(keys))], "tokens long, kinds long"
    )
    num_tokens, vocab_size = shard_totals.agg(F.sum("tokens"), F.sum("kinds")).first()
    return UnigramModel(counts, num_tokens or 0, vocab_size or 0)
