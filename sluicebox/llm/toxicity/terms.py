"""Term extraction, and selection of the terms that discriminate toxic texts from clean ones.

A term is a lowercase word, or a prefix followed by '*' that matches all its inflections and
compounds. Tasks split only the distinct tokens of a slice, not every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.text import map_texts, iter_slices

STEM_LENGTHS = (4, 5, 6, 7)
MATCHES_TYPE = pa.struct([("terms", pa.list_(pa.int32())), ("words", pa.int64())])
# Cap on a term's count per text, so no single text can make a term look discriminative.
MAX_TERM_FREQUENCY = 3
# Minimum ratio of a term's frequency in toxic texts to its frequency in clean ones.
MIN_LIFT = 20
# Minimum G statistic; about one term in 250,000 exceeds it by chance.
MIN_EVIDENCE = 20


def select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the top ``max_terms`` toxic terms by G statistic, sorted by descending lift.

    ``examples`` has a ``text`` and its ``label``, the probability that it is toxic.
    """
    toxic_total, clean_total = examples.agg(
        F.sum("label"), F.sum(1 - F.col("label"))
    ).first()
    if not toxic_total or not clean_total:
        return []
    term_counts = (
        examples.select("text", "label")
        .mapInArrow(_count_terms, "term string, toxic double, clean double")
        .groupBy("term")
        # Round the sums so task completion order cannot reorder tied terms.
        .agg(*(F.round(F.sum(name), 6).alias(name) for name in ("toxic", "clean")))
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")

    def g_contribution(observed: Column, class_size: float) -> Column:
        expected = (
            (toxic_count + clean_count) * class_size / (toxic_total + clean_total)
        )
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    lift = (toxic_count / toxic_total) / ((clean_count + 0.5) / clean_total)
    g_statistic = g_contribution(toxic_count, toxic_total) + g_contribution(
        clean_count, clean_total
    )
    top_terms = (
        term_counts.filter((lift >= MIN_LIFT) & (g_statistic >= MIN_EVIDENCE))
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return [term for _, term in sorted(top_terms.select(-lift, "term").collect())]


def match_terms(text: Column, terms: Sequence[str]) -> Column:
    """Return a struct of ``terms`` (each word's first matching term) and ``words`` (word count).

    Terms are returned as indices, and unmatched words are omitted from the list.
    """
    term_list = list(terms)

    def match_slice(texts: pa.Array) -> pa.Array:
        row_indices, word_ids, words = _tokenize(texts)
        vocabulary = pa.array(term_list, pa.string())
        no_match = len(term_list)
        ids_by_form = [
            pc.index_in(form, vocabulary).fill_null(no_match).to_numpy()
            for form in _words_and_stems(words)
        ]
        term_ids = np.minimum.reduce(ids_by_form)[word_ids]
        offsets = np.searchsorted(
            row_indices[term_ids < no_match], np.arange(len(texts) + 1)
        )
        matches = pa.ListArray.from_arrays(offsets, term_ids[term_ids < no_match])
        word_counts = pa.array(np.bincount(row_indices, minlength=len(texts)))
        return pa.StructArray.from_arrays(
            [matches, word_counts], fields=list(MATCHES_TYPE)
        )

    return map_texts(match_slice, MATCHES_TYPE, text)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and dictionary id of each word occurrence, and the word dictionary."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten().dictionary_encode()
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+")
    words = parts.flatten().dictionary_encode()
    ids_by_token = pa.ListArray.from_arrays(parts.offsets, words.indices).take(
        tokens.indices
    )

    row_indices = (
        pc.list_parent_indices(token_lists)
        .take(pc.list_parent_indices(ids_by_token))
        .to_numpy()
    )
    word_ids = ids_by_token.flatten().to_numpy()
    is_word = word_ids != pc.index(words.dictionary, "").as_py()
    return row_indices[is_word], word_ids[is_word], words.dictionary


def _words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length, with null where a word is too short."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's expected occurrence counts in toxic and clean texts, per slice."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            row_indices, word_ids, words = _tokenize(batch["text"][row_slice])
            labels = batch["label"][row_slice].to_numpy()
            for form in _words_and_stems(words):
                terms = form.dictionary_encode("encode")
                packed = row_indices << 32 | terms.indices.to_numpy()[word_ids]
                pairs, counts = np.unique(packed, return_counts=True)
                text_indices, term_ids, counts = *np.divmod(
                    pairs, 2**32
                ), counts.clip(max=MAX_TERM_FREQUENCY)
                weights = (
                    counts * probs[text_indices] for probs in (labels, 1 - labels)
                )
                sums = (
                    np.bincount(term_ids, x, len(terms.dictionary)) for x in weights
                )
                columns = [terms.dictionary, *(pa.array(x, pa.float64()) for x in sums)]
                yield pa.record_batch(columns, ["term", "toxic", "clean"]).drop_null()
