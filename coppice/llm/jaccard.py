"""Exact Jaccard similarity self-join on word n-grams using vertical partitioning (based on Rong et al., ICDE 2017).

Shingles are globally ordered by their 64-bit hashes. The hash space is split into equal ranges called *fragments*, and
a document's shingles within one fragment form a *segment*. Overlaps are computed per fragment and summed per pair, so
full shingle sets are never joined. Three filters prune candidate pairs without introducing false negatives:

1. Documents with identical sets are represented by the one with the smallest ID.
2. Shingles exclusive to one document are counted per fragment. A document with too many cannot match any other.
3. With each set ordered from rarest to most frequent, a similar pair must share a shingle in both prefixes (prefix,
   length and positional filters, as in Xiao et al., WWW 2008). Common passages sort last and generate no candidates.

Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle width yields one shingle.
Null texts and texts without words have an empty set and match nothing. Texts are never truncated. Rows with a null ID
are dropped, and duplicate IDs keep the lexicographically greatest text. Empty input produces empty output.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coppice.functions.sql_text import aliased_exprs
from coppice.llm.batches import map_batches, map_slices, batches_to_rows, slice_batches
from coppice.llm.components import connected_components, relabel_with_roots
from coppice.llm.frames import (
    column,
    default_parallelism,
    documents,
    join_side,
    deduplicate_by_id,
    stored,
)
from coppice.llm.words import (
    as_words,
    splitmix64,
    owners,
    shingle_sets,
    run_start_mask,
    segment_sums,
)

# Exclusive shingles are counted in a fraction of the hash space: the fraction needed to rule out a match, plus this
# margin. A larger margin would prune very few additional documents.
_PROBE_MARGIN = Fraction(3, 20)
_PROBES_PER_FRAGMENT = 1 << 20
_MIN_PROBED_FRAGMENTS = 1024
_PROBE_SLICE_BYTES = 16 << 20
# Narrow intermediate tables get one file per this many corpus shingles, regardless of the shuffle partition count.
_SHINGLES_PER_FILE = 1 << 26


class JaccardJoin:
    """Find documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    `members` holds each document's `doc_id`, `n_shingles` and `representative`, the smallest ID with the same set.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        n_fragments: int = 8,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        if not 0 < threshold <= 1 or width < 1 or n_fragments < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and width and fragments positive."
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        docs = documents(docs, id_col, text_col)
        digests = stored(_shingle_set_digests(docs, width))
        total_shingles = digests.agg(F.sum("n_shingles")).first()[0] or 0
        self._files = max(
            total_shingles // _SHINGLES_PER_FILE, default_parallelism(docs)
        )
        self.members = self._stored(self._members(digests))
        candidate_ids = join_side(
            self._suspects(docs, width, total_shingles).coalesce(self._files)
        )
        self._segments = stored(
            _segments(
                docs.join(candidate_ids, "doc_id", "left_semi"), width, n_fragments
            )
        )
        self._prefixes = stored(self._prefix_entries().repartition(self._files))

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives: `doc_id`, a greater `other_id`, `overlap` and `jaccard`.

        Unlike `components`, the output grows quadratically with the size of each near-duplicate cluster.
        """
        return self._links(
            self._pairs_across(self._prefixes.withColumn("component", F.col("doc_id")))
        )

    def components(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest ID in its connected component.

        The first pass compares each set with one central document per prefix shingle, which connects a near-duplicate
        cluster in linear time. The second pass verifies every pair that could still merge two components.
        """
        roots = connected_components(
            self._links(self._pairs_with_centres()).select("doc_id", "other_id")
        )
        prefixes = relabel_with_roots(
            self._prefixes.withColumn("component", F.col("doc_id")), "component", roots
        )
        edges = self._links(self._pairs_across(self._stored(prefixes))).select(
            "doc_id", "other_id"
        )
        merged = connected_components(
            relabel_with_roots(
                relabel_with_roots(edges, "doc_id", roots), "other_id", roots
            )
        )

        members = self.members.withColumnRenamed("representative", "component_id")
        return relabel_with_roots(
            relabel_with_roots(members, "component_id", roots), "component_id", merged
        )

    def _reaches(self, numerator: str, denominator: str) -> str:
        """Build a SQL predicate for `numerator / denominator >= threshold` using integer arithmetic."""
        return f"({numerator}) * {self._threshold.denominator} >= ({denominator}) * {self._threshold.numerator}"

    def _stored(self, df: DataFrame) -> DataFrame:
        """Coalesce and materialize `df`. Doing so before joining an aggregate back lets AQE split skewed partitions."""
        return stored(df.coalesce(self._files))

    def _members(self, digests: DataFrame) -> DataFrame:
        keys = ["n_shingles", "digest_low", "digest_high"]
        groups = (
            digests.filter("n_shingles > 0")
            .groupBy(keys)
            .agg(*aliased_exprs(first="min(doc_id)", n="count(*)"))
        )
        members = digests.join(self._stored(groups.filter("n > 1")), keys, "left")
        return members.selectExpr(
            "doc_id", "n_shingles", "coalesce(first, doc_id) AS representative"
        )

    def _suspects(self, docs: DataFrame, width: int, total_shingles: int) -> DataFrame:
        """Return the IDs of representatives that the exclusive-shingle filter cannot rule out."""
        probe_fraction = min(1 - self._threshold + _PROBE_MARGIN, 1)
        n_probed = max(
            math.ceil(total_shingles * probe_fraction / _PROBES_PER_FRAGMENT),
            _MIN_PROBED_FRAGMENTS,
        )
        exclusive_counts = _count_exclusive_shingles(
            docs, width, n_probed, math.floor(n_probed / probe_fraction)
        )
        sets = self.members.filter("doc_id = representative AND n_shingles > 0").join(
            exclusive_counts, "doc_id", "left"
        )
        return sets.filter(
            self._reaches("n_shingles - coalesce(alone, 0)", "n_shingles")
        ).select("doc_id")

    def _prefix_entries(self) -> DataFrame:
        """Build the prefix index: `shingle`, `doc_id`, the set's `size` and the entry's `reach`.

        If an entry is the rarest shingle two sets share, their overlap is at most the length of either set's suffix
        starting at that entry. `reach` is the largest size of the other set for which this bound meets the threshold.
        """
        postings = self._segments.select(
            F.explode("shingles").alias("shingle"), "doc_id", "size"
        )
        doc_freqs = self._stored(
            postings.groupBy("shingle").count().filter("count > 1")
        )
        freq_window = Window.partitionBy("doc_id").orderBy(
            F.desc("count"), F.desc("shingle")
        )
        ranked = postings.join(doc_freqs, "shingle").withColumn(
            "rest", F.row_number().over(freq_window).cast("long")
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        return ranked.filter(self._reaches("rest", "size")).selectExpr(
            "shingle",
            "doc_id",
            "size",
            f"rest * {numerator + denominator} DIV {numerator} - size AS reach",
        )

    def _pairs_with_centres(self) -> DataFrame:
        """For each prefix shingle, pair its documents with the one that has the smallest fraction of rarer shingles."""
        agg_exprs = aliased_exprs(
            centre="max(struct(reach / size, doc_id, size, reach))", n="count(*)"
        )
        centres = self._stored(
            self._prefixes.groupBy("shingle").agg(*agg_exprs).filter("n > 1")
        )
        pairs = self._prefixes.join(centres, "shingle")
        return pairs.filter(
            "doc_id != centre.doc_id AND size <= centre.reach AND centre.size <= reach"
        ).selectExpr("doc_id", "centre.doc_id AS other_id")

    def _pairs_across(self, prefixes: DataFrame) -> DataFrame:
        """Return all cross-component pairs that pass the filters, without generating pairs within a component.

        The smaller set in a pair needs `reach >= size`, which holds only for its earliest entries. These are aggregated
        per shingle and component, and an entry is joined to a component's members only if it satisfies those bounds.
        """
        flags = prefixes.groupBy("shingle").agg(
            *aliased_exprs(
                open="min(component) < max(component) AND any(reach >= size)"
            )
        )
        cross_entries = self._stored(
            prefixes.join(self._stored(flags.filter("open")), "shingle", "left_semi")
        )
        others = cross_entries.filter("reach >= size").withColumnsRenamed(
            {
                "doc_id": "other_id",
                "size": "other_size",
                "reach": "other_reach",
                "component": "other_component",
            }
        )
        agg_exprs = aliased_exprs(
            least_size="min(other_size)", most_reach="max(other_reach)"
        )
        component_bounds = self._stored(
            others.groupBy("shingle", "other_component").agg(*agg_exprs)
        )
        probes = cross_entries.join(component_bounds, "shingle").filter(
            "component != other_component AND least_size <= least(size, reach) AND size <= most_reach"
        )
        pairs = probes.join(others, ["shingle", "other_component"]).filter(
            "other_size <= reach AND size <= other_reach"
        )
        return pairs.filter("(other_size, other_id) < (size, doc_id)").select(
            "doc_id", "other_id"
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the similarity threshold."""
        pairs = candidates.selectExpr(
            "least(doc_id, other_id) AS doc_id",
            "greatest(doc_id, other_id) AS other_id",
        )
        others = self._segments.toDF(
            "other_id", "other_size", "fragment", "other_shingles"
        )
        joined = (
            self._stored(pairs.distinct())
            .join(self._segments, "doc_id")
            .join(others, ["other_id", "fragment"])
        )
        partial_overlap = F.size(F.array_intersect("shingles", "other_shingles"))
        totals = joined.groupBy("doc_id", "other_id", "size", "other_size").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        union_size = "size + other_size - overlap"
        return totals.filter(self._reaches("overlap", union_size)).selectExpr(
            "doc_id", "other_id", "overlap", f"overlap / ({union_size}) AS jaccard"
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the lowest-ID document in each component, preserving all columns. Texts without words are always kept."""
    components = JaccardJoin(
        docs, width, threshold, id_col=id_col, text_col=text_col
    ).components()
    duplicates = join_side(
        components.filter("doc_id != component_id").select("doc_id")
    ).toDF(id_col)
    return (
        deduplicate_by_id(docs, id_col, text_col)
        .join(duplicates, id_col, "left_anti")
        .select(*map(column, docs.columns))
    )


def _assign_fragments(shingles: np.ndarray, n_fragments: int) -> np.ndarray:
    return (
        ((shingles >> np.uint64(32)) * np.uint64(n_fragments)) >> np.uint64(32)
    ).astype(np.int32)


def _shingle_set_digests(docs: DataFrame, width: int) -> DataFrame:
    def compute_digests(batch):
        shingles, bounds = shingle_sets(as_words(batch["text"]), width)
        digest = (
            segment_sums(values, bounds).view(np.int64)
            for values in (shingles, splitmix64(shingles))
        )
        return batch["doc_id"], np.diff(bounds), *digest

    return map_slices(
        docs,
        compute_digests,
        "doc_id long, n_shingles long, digest_low long, digest_high long",
    )


def _segments(docs: DataFrame, width: int, n_fragments: int) -> DataFrame:
    def split_into_segments(batch):
        shingles, bounds = shingle_sets(as_words(batch["text"]), width)
        doc_idx = owners(bounds)
        fragment = _assign_fragments(shingles, n_fragments)
        starts = np.flatnonzero(run_start_mask(doc_idx) | run_start_mask(fragment))
        segments = pa.ListArray.from_arrays(
            np.append(starts, len(shingles)), shingles.view(np.int64)
        )
        return (
            batch["doc_id"].take(doc_idx[starts]),
            np.diff(bounds)[doc_idx[starts]],
            fragment[starts],
            segments,
        )

    return map_slices(
        docs,
        split_into_segments,
        "doc_id long, size long, fragment int, shingles array<long>",
    )


def _count_exclusive_shingles(
    docs: DataFrame, width: int, n_probed: int, n_fragments: int
) -> DataFrame:
    """Return `doc_id` and `alone`, a lower bound on its number of exclusive shingles in the first `n_probed` fragments.

    Each slice of documents emits a shingle once, with its document ID or as `shared`, so common shingles cause no skew.
    The low 32 bits of a hash are enough within a fragment, since collisions can only lower the count.
    """

    def build_postings(batch):
        keys, doc_ids = [], []
        for chunk in slice_batches([batch]):
            shingles, bounds = shingle_sets(as_words(chunk["text"]), width)
            is_probed = _assign_fragments(shingles, n_fragments) < n_probed
            keys.append(shingles[is_probed])
            doc_ids.append(
                np.repeat(chunk["doc_id"].to_numpy(), np.diff(bounds))[is_probed]
            )
        keys = np.concatenate(keys)
        doc_ids = np.concatenate(doc_ids)
        order = np.argsort(keys)
        keys, doc_ids = keys[order], doc_ids[order]
        is_first = run_start_mask(keys)
        fragment = _assign_fragments(keys, n_fragments)
        low32 = keys.astype(np.uint32)
        is_unique = is_first & np.roll(is_first, -1)
        fragment_ids = fragment[run_start_mask(fragment)]

        def pack(values, mask):
            ends = np.searchsorted(fragment[mask], fragment_ids, "right")
            return [run.tobytes() for run in np.split(values[mask], ends)[:-1]]

        return (
            fragment_ids,
            pack(low32, is_unique),
            pack(doc_ids, is_unique),
            pack(low32, is_first & ~is_unique),
        )

    def count_exclusive(batches):
        for _, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            unique_keys, doc_ids, shared_keys = (
                b"".join(parts) for parts in list(zip(*rows))[1:]
            )
            keys = np.frombuffer(unique_keys + shared_keys, np.uint32)
            doc_ids = np.frombuffer(doc_ids, np.int64)
            order = np.argsort(keys)
            is_first = run_start_mask(keys[order])
            unique_idx = order[is_first & np.roll(is_first, -1)]
            doc_counts = np.unique(
                doc_ids[unique_idx[unique_idx < len(doc_ids)]], return_counts=True
            )
            yield pa.record_batch(list(doc_counts), names=["doc_id", "alone"])

    postings = map_slices(
        docs,
        build_postings,
        "fragment int, single binary, holders binary, shared binary",
        _PROBE_SLICE_BYTES,
    )
    by_fragment = postings.repartition("fragment").sortWithinPartitions("fragment")
    return (
        map_batches(by_fragment, count_exclusive, "doc_id long, alone long")
        .groupBy("doc_id")
        .agg(*aliased_exprs(alone="sum(alone)"))
    )
