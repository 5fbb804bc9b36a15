"""Voters: cheap, noisy labelling functions for toxicity, weighted by the label model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.text import map_texts
from sluicebox.llm.toxicity.terms import match_terms

# Abusive words by category, in English and then in German, French and Spanish.
LEXICONS = {
    "stupidity": "cretin dumb fool idiot imbecile moron stupid dummkopf trottel abruti idiota",
    "contempt": "clown freak jerk loser pathetic useless worthless versager minable perdedor",
    "disgust": "disgusting filth garbage scum trash vermin vile abschaum ordure escoria",
    "profanity": "asshole bastard bitch bullshit fuck fucking shit arschloch connard merde mierda",
}
# Phrase patterns, in RE2 syntax.
PHRASES = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such|nothing but|a (?:bunch|total|complete))\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b|\bhope you die\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|nobody likes you|i hate you)\b",
    "masked_word": r"(?i)\b[a-z][*#]{2,}[a-z]*\b",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,}!!",
}
PATTERNS = {
    **{
        name: rf"(?i)\b(?:{'|'.join(words.split())})s?\b"
        for name, words in LEXICONS.items()
    },
    **PHRASES,
}
# Learned terms are split round-robin into this many lexicons; their agreement measures reliability.
LEARNED_LEXICONS = 5
# The density voter requires at least one learned term per this many words.
DENSE_WORDS = 200
# Vote patterns are collected to the driver, so cap their number at 2 ** MAX_VOTERS.
MAX_VOTERS = 20


def voter_names(patterns: Mapping[str, str]) -> list[str]:
    """Return the names of all voters in bit order."""
    return [*patterns, *_learned_voters(F.col("matches"))]


def with_votes(
    df: DataFrame, patterns: Mapping[str, str], terms: Sequence[str]
) -> DataFrame:
    """Add a ``votes`` bitmask with a bit set for each voter that flags ``text`` as toxic."""
    if len(voter_names(patterns)) > MAX_VOTERS:
        raise ValueError(f"at most {MAX_VOTERS} voters; join related patterns with '|'")
    regexes = list(patterns.values())

    def match_patterns(texts: pa.Array) -> pa.Array:
        votes = np.zeros(len(texts), np.int32)
        for bit, pattern in enumerate(regexes):
            votes |= (
                pc.match_substring_regex(texts, pattern).cast(pa.int32()).to_numpy()
                << bit
            )
        return pa.array(votes)

    text = F.col("text")
    matched = df.withColumns(
        {
            "votes": map_texts(match_patterns, pa.int32(), text),
            "matches": match_terms(text, terms),
        }
    )
    learned_votes = enumerate(_learned_voters(F.col("matches")).values(), len(regexes))
    votes = sum(
        (F.shiftleft(vote.cast("int"), bit) for bit, vote in learned_votes),
        F.col("votes"),
    )
    return matched.withColumn("votes", votes).drop("matches")


def _learned_voters(matches: Column) -> dict[str, Column]:
    terms = matches["terms"]

    def matches_lexicon(index: int) -> Column:
        return F.exists(terms, lambda term: term % LEARNED_LEXICONS == index)

    has_multiple_terms = F.size(terms) > 1
    return {
        **{
            f"learned_{index}": matches_lexicon(index)
            for index in range(LEARNED_LEXICONS)
        },
        "learned_repeated": has_multiple_terms,
        "learned_dense": has_multiple_terms
        & (F.size(terms) >= matches["words"] / DENSE_WORDS),
    }
