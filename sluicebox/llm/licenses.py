"""Detect license texts and notices using the Dice coefficient of word bigrams.

For bigram sets A and B the coefficient is 2 |A & B| / (|A| + |B|). Reaching threshold t requires
an overlap of at least t / (2 - t) of the larger set, which allows three lossless filters:

* Length filter: a passage is compared only with templates within that ratio of its size.
* Prefix filter: a match can miss only a limited number of a template's bigrams, so it must contain
  one of a few *key* bigrams. Documents and passages with none cost only one set lookup per word.
* Overlap filter: a template-length window is scored only if enough of its bigrams are in that
  template.

The scan is a single SQL expression with the templates as a literal: no shuffle and no Python UDFs.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import named, fill_null
from sluicebox.llm.license_templates import LicenseTemplate, load_standard_templates

# Spellings that license texts use interchangeably.
SPELLING_VARIANTS = {"licence": "license", "https": "http"}
# Paragraph, line and sentence delimiters.
PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s|\n")
# Maximum number of consecutive non-template bigrams allowed within a candidate span.
MAX_SPAN_GAP = 8
TEMPLATES_TYPE = "array<struct<license: string, kind: string, bigrams: array<string>, words: int, needed: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with the licenses its text names or quotes.

    Candidate passages are the full text and each paragraph, line, sentence and span of license
    wording. Each template is also compared with every sliding window of the same word count.
    Windows that reach ``min_dice`` are selected greedily by score, skipping any that are at least
    half covered by earlier selections, so one quotation does not also match similar licenses.

    A passage matches its most similar template if the score is at least ``min_dice``.
    ``matches`` lists the distinct normalized matching passages, best first, and ``licenses`` their
    sorted identifiers. ``license``, ``kind`` and ``dice`` describe the best match. Ties are broken
    by template size, then identifier, both descending.

    If nothing matches, as with null or empty text, the arrays are empty and the best-match columns
    are null. IDs are passed through unchanged and may be null or duplicated.
    """
    matcher = _TemplateMatcher(
        load_standard_templates() if templates is None else templates, min_dice
    )
    text = fill_null(named(text_column), "")
    scanned = docs.select(
        named(id_column).alias("doc_id"), matcher.matches(text).alias("matches")
    )
    best_match = F.get("matches", 0)
    return scanned.select(
        "doc_id",
        *(best_match[field].alias(field) for field in ("license", "kind", "dice")),
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


class _TemplateMatcher:
    """Build match expressions for a list of templates and a similarity threshold."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float):
        tokenized = [_tokenize_template(template.text) for template in templates]
        bigram_sets = [
            {" ".join(pair) for pair in pairwise(words)} for words in tokenized
        ]
        if not 0 < min_dice <= 1 or not bigram_sets or not all(bigram_sets):
            raise ValueError(
                "min_dice must be in (0, 1], and every template needs two words"
            )
        self.min_dice = min_dice
        # Subtract an epsilon so rounding never prunes a pair exactly at the threshold.
        self.min_ratio = min_dice / (2 - min_dice) - 1e-9
        self.known = set().union(*bigram_sets)
        # Exclude long forms: their many common English bigrams extend spans past a short notice.
        self.brief = set().union(
            *(bigrams for bigrams, x in zip(bigram_sets, templates) if not x.long_form)
        )
        self.keys = set().union(*map(self._key_bigrams, bigram_sets))
        entries = [
            {
                "license": template.license,
                "kind": template.kind,
                "bigrams": sorted(bigrams),
                "words": len(words),
                "needed": self._needed(bigrams),
            }
            for template, words, bigrams in zip(templates, tokenized, bigram_sets)
        ]
        self.templates = F.from_json(F.lit(json.dumps(entries)), TEMPLATES_TYPE)

    def matches(self, text: Column) -> Column:
        segments = F.concat(
            F.array(text),
            *(F.split(text, delimiter) for delimiter in PASSAGE_DELIMITERS),
        )
        passages = F.concat(
            F.transform(segments, _tokenize), _let(_tokenize(text), self._excerpts)
        )
        candidates = F.transform(
            F.filter(passages, self._has_key), lambda x: F.array_join(x, " ")
        )
        best_matches = F.array_compact(
            F.transform(F.array_distinct(candidates), self._best_match)
        )
        matches = F.when(
            _let(_tokenize(text), self._has_key), F.sort_array(best_matches, asc=False)
        )
        return F.coalesce(matches, F.array())

    def _needed(self, bigrams: set[str]) -> int:
        """Return the minimum bigram overlap required to match a template."""
        return max(1, math.ceil(self.min_ratio * len(bigrams)))

    def _key_bigrams(self, bigrams: set[str]) -> list[str]:
        """Select one more bigram than a match can miss, preferring longer ones as they are rarer."""
        max_missing = len(bigrams) - self._needed(bigrams)
        return sorted(bigrams, key=lambda bigram: (-len(bigram), bigram))[
            : max_missing + 1
        ]

    def _has_key(self, words: Column) -> Column:
        return F.call_function(
            "exists", _bigrams(words), F.expr(f"bigram -> {_bigram_in_sql(self.keys)}")
        )

    def _excerpts(self, words: Column) -> Column:
        """Extract passages not delimited by punctuation: candidate spans and sliding windows."""

        def find_excerpts(bigrams: Column) -> Column:
            def extract_passages(hits: Column) -> Column:
                windows = _select_best_windows(words, self._windows(bigrams, hits))
                short_spans = _let(
                    _bigram_positions(bigrams, self.brief),
                    lambda x: _candidate_spans(words, x),
                )
                return F.concat(short_spans, _candidate_spans(words, hits), windows)

            return _let(_bigram_positions(bigrams, self.known), extract_passages)

        return _let(_bigrams(words), find_excerpts)

    def _windows(self, bigrams: Column, hits: Column) -> Column:
        """Return all windows scoring at least ``min_dice`` against a template of the same length."""

        def find_windows(hit_bigrams: Column) -> Column:
            def match_template(template: Column) -> Column:
                def score_windows(overlap: Column) -> Column:
                    positions = F.filter(
                        hits, lambda pos: F.array_contains(overlap, bigrams[pos])
                    )
                    starts = _let(
                        positions,
                        lambda x: _window_starts(x, template, F.size(bigrams) + 1),
                    )
                    windows = F.transform(
                        starts, lambda start: _score_window(bigrams, start, template)
                    )
                    matches = F.filter(
                        windows, lambda window: window["dice"] >= self.min_dice
                    )
                    return F.when(F.size(overlap) >= template["needed"], matches)

                return _let(
                    F.array_intersect(hit_bigrams, template["bigrams"]), score_windows
                )

            candidates = F.filter(
                self.templates, lambda x: x["needed"] <= F.size(hit_bigrams)
            )
            return F.flatten(F.array_compact(F.transform(candidates, match_template)))

        return _let(
            F.array_distinct(F.transform(hits, lambda pos: bigrams[pos])), find_windows
        )

    def _best_match(self, passage: Column) -> Column:
        def find_best_match(bigrams: Column) -> Column:
            def passes_length_filter(template: Column) -> Column:
                sizes = F.size(bigrams), F.size(template["bigrams"])
                return F.least(*sizes) >= F.greatest(*sizes) * self.min_ratio

            def score_template(template: Column) -> Column:
                return F.struct(
                    _dice_coefficient(bigrams, template["bigrams"]).alias("dice"),
                    F.size(template["bigrams"]).alias("template_size"),
                    template["license"].alias("license"),
                    template["kind"].alias("kind"),
                    passage.alias("passage"),
                )

            scores = F.transform(
                F.filter(self.templates, passes_length_filter), score_template
            )
            return F.array_max(
                F.filter(scores, lambda score: score["dice"] >= self.min_dice)
            )

        return _let(
            F.array_distinct(_let(F.split(passage, " "), _bigrams)), find_best_match
        )


def _candidate_spans(words: Column, hits: Column) -> Column:
    """Group the bigrams at ``hits`` into word spans, splitting at gaps over ``MAX_SPAN_GAP``."""

    def find_boundaries(offset: int) -> Column:
        def is_boundary(pos: Column, index: Column) -> Column:
            return fill_null(
                F.abs(F.get(hits, index + offset) - pos) > MAX_SPAN_GAP + 1, True
            )

        return F.filter(hits, is_boundary)

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda a, b: _slice_array(words, a, b - a + 2),
    )


def _window_starts(places: Column, template: Column, word_count: Column) -> Column:
    """Return start offsets of windows covering enough template bigram positions (``places``)."""
    last_start = F.greatest(word_count - template["words"], F.lit(0))

    def get_starts_for_first_hit(pos: Column, index: Column) -> Column:
        required_pos = F.get(places, index + template["needed"] - 1)
        low = F.greatest(
            fill_null(F.get(places, index - 1) + 1, 0),
            required_pos + 2 - template["words"],
        )
        high = F.least(pos, last_start)
        return F.when(required_pos.isNotNull() & (low <= high), F.sequence(low, high))

    return F.flatten(F.array_compact(F.transform(places, get_starts_for_first_hit)))


def _score_window(bigrams: Column, start: Column, template: Column) -> Column:
    """Score a window against a template, using the full text if it is shorter than the template."""
    length = F.least(template["words"], F.size(bigrams) + 1)
    window_bigrams = F.array_distinct(_slice_array(bigrams, start, length - 1))
    return F.struct(
        _let(window_bigrams, lambda x: _dice_coefficient(x, template["bigrams"])).alias(
            "dice"
        ),
        F.size(template["bigrams"]).alias("template_size"),
        start.alias("start"),
        length.alias("length"),
    )


def _select_best_windows(words: Column, windows: Column) -> Column:
    """Return each window's words, best score first, skipping any already at least half covered."""

    def build_state(free_mask: Column, selected: Column) -> Column:
        return F.struct(free_mask.alias("free"), selected.alias("taken"))

    def build_mask(flag: str, count: Column) -> Column:
        # One byte per word. Unlike strings, binary values can be sliced without scanning to the offset.
        return F.repeat(F.lit(flag), count).cast("binary")

    def merge_window(acc: Column, window: Column) -> Column:
        start, length = window["start"], window["length"]
        window_mask = F.substring(acc["free"], start + 1, length).cast("string")
        updated = build_state(
            F.overlay(acc["free"], build_mask("0", length), start + 1),
            F.array_union(
                acc["taken"],
                F.array(F.array_join(_slice_array(words, start, length), " ")),
            ),
        )
        return F.when(
            2 * F.length(F.replace(window_mask, F.lit("0"))) > length, updated
        ).otherwise(acc)

    initial_state = build_state(
        build_mask("1", F.size(words)), F.array().cast("array<string>")
    )
    selected = F.aggregate(
        F.sort_array(windows, asc=False), initial_state, merge_window
    )["taken"]
    return F.transform(selected, lambda passage: F.split(passage, " "))


def _dice_coefficient(left: Column, right: Column) -> Column:
    return 2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))


def _tokenize_template(text: str) -> list[str]:
    text = text.lower()
    for variant, canonical in SPELLING_VARIANTS.items():
        text = text.replace(variant, canonical)
    return re.findall(r"[^\W\d_]+|\d+", text)


def _tokenize(text: Column) -> Column:
    """Split into lowercase letter or digit tokens, dropping punctuation and comment markers."""
    text = F.lower(text)
    for variant, canonical in SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_extract_all(text, F.lit(r"\p{L}+|\p{Nd}+"), 0)


def _bigrams(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    first_words = F.slice(words, 1, count)
    second_words = F.slice(words, 2, count)
    return F.zip_with(
        first_words, second_words, lambda first, second: F.concat_ws(" ", first, second)
    )


def _slice_array(items: Column, start: Column, count: Column) -> Column:
    """Return ``count`` items from ``start``. Avoids ``slice``, which copies the whole array in a lambda."""
    return F.transform(F.sequence(start, start + count - 1), lambda index: items[index])


def _bigram_positions(bigrams: Column, vocabulary: set[str]) -> Column:
    position_expr = F.expr(
        f"(bigram, place) -> IF({_bigram_in_sql(vocabulary)}, place, NULL)"
    )
    return F.array_compact(F.call_function("transform", bigrams, position_expr))


def _bigram_in_sql(bigrams: set[str]) -> str:
    """Build a SQL IN predicate, as ``isin`` calls the JVM per value. Bigrams have no quotes to escape."""
    return "bigram IN ('" + "', '".join(sorted(bigrams)) + "')"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]
