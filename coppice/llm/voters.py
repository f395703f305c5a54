"""Cheap, noisy labeling functions that each vote for one class (1 toxic, 0 clean) on matching texts, or abstain."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.llm.words import as_terms, owners, run_start_mask


@dataclass(frozen=True)
class Lexicon:
    """Matches texts with at least `min_hits` total occurrences of `terms` (case-folded words without punctuation)."""

    name: str
    terms: Sequence[str]
    vote: int = 1
    min_hits: int = 1


@dataclass(frozen=True)
class Pattern:
    """Matches texts that contain the regular expression (RE2 syntax)."""

    name: str
    expression: str
    vote: int = 1


Voter = Lexicon | Pattern

# Common abusive and polite English terms, plus writing patterns correlated with abuse.
DEFAULT_VOTERS = (
    Lexicon(
        "insults",
        "idiot idiots moron morons imbecile cretin dumbass jerk loser losers clown scumbag".split(),
    ),
    Lexicon(
        "contempt",
        "stupid dumb idiotic brainless pathetic worthless despicable disgusting repulsive".split(),
    ),
    Lexicon(
        "dehumanising",
        "scum trash filth vermin subhuman degenerate degenerates".split(),
    ),
    Lexicon(
        "profanity",
        "fuck fucking fucker motherfucker shit bullshit asshole bastard bitch cunt wanker".split(),
    ),
    Pattern(
        "personal_attack",
        r"(?i)\b(you(['’]re| are) (such|nothing but|a piece of)|shut up|nobody likes you)\b",
    ),
    Pattern(
        "threat",
        r"(?i)\b(kill yourself|go die|go to hell|drop dead|(kill|hurt|strangle|shoot) you)\b",
    ),
    Pattern(
        "masked_profanity",
        r"(?i)\b(f[*#@]+c?k|f[*#@]{3}|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    ),
    Pattern("shouting", r"(\p{Lu}{2,}!+ ){3}"),
    Lexicon(
        "courtesy",
        "please thanks thank grateful appreciate welcome kindly regards".split(),
        vote=0,
    ),
    Pattern(
        "formal_notice",
        r"(?i)\b(licensed under|all rights reserved|et al\.|doi:)",
        vote=0,
    ),
)


class Terms:
    """A tokenized batch of texts, stored as a flat array of terms with the text index of each term."""

    def __init__(self, texts: pa.Array):
        self.texts, self.spaced = texts, as_terms(texts)
        tokens = pc.ascii_split_whitespace(
            pa.array(self.spaced, pa.binary()).view(pa.string())
        )
        self.values = tokens.values
        self.owners = owners(tokens.offsets.to_numpy())

    def lengths(self) -> np.ndarray:
        """Return the number of terms in each text."""
        return np.bincount(
            self.owners[pc.binary_length(self.values).to_numpy() > 0],
            minlength=len(self.texts),
        )

    def hits(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and vocabulary index of every occurrence of a `vocabulary` term."""
        term_indices = pc.index_in(self.values, vocabulary).fill_null(-1).to_numpy()
        return self.owners[term_indices >= 0], term_indices[term_indices >= 0]

    def found(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, vocabulary index) pairs for the `vocabulary` terms in each text."""
        return distinct_pairs(*self.hits(vocabulary))

    def all(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the batch's vocabulary and the index pairs that `found` would return for it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, *distinct_pairs(
            self.owners, encoded.indices.to_numpy()
        )


class VoterEnsemble:
    """Evaluates multiple voters on a batch of texts. All lexicons share a single term lookup."""

    def __init__(self, voters: Sequence[Voter]):
        self.voters = tuple(voters)
        lexicons = [
            (
                {term.casefold() for term in voter.terms}
                if isinstance(voter, Lexicon)
                else ()
            )
            for voter in voters
        ]
        terms = sorted(set().union(*lexicons))
        self._terms = pa.array(terms, pa.string())
        self._listed = np.array(
            [[term in lexicon for term in terms] for lexicon in lexicons], bool
        )

    def fired(self, terms: Terms) -> np.ndarray:
        """Return a boolean match matrix with one row per text and one column per voter."""
        matches = np.zeros((len(terms.texts), len(self.voters)), bool)
        text_idx, term_idx = terms.hits(self._terms)
        for i, voter in enumerate(self.voters):
            if isinstance(voter, Lexicon):
                matches[:, i] = (
                    np.bincount(
                        text_idx[self._listed[i, term_idx]], minlength=len(matches)
                    )
                    >= voter.min_hits
                )
            else:
                matches[:, i] = pc.match_substring_regex(
                    terms.texts, voter.expression
                ).to_numpy(zero_copy_only=False)
        return matches


def distinct_pairs(
    texts: np.ndarray, term_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (text index, term index) pairs and return them sorted by text, then term."""
    pairs = np.sort(texts << 32 | term_indices)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
