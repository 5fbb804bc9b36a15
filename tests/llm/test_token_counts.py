"""Test the compiled transducer's token counts against the tokenizers library."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluicebox.llm import token_counts, transducer
from sluicebox.llm.queries import TOKENIZER_FILE
from sluicebox.llm.token_counts import count_tokens, tokens_per_text
from sluicebox.llm.transducer import Transducer, read_rules
from tests.llm.corpus import physical_plan
from tests.support.compare import assert_rows_equal

# Fragments that combine into edge cases: contractions, casing, Unicode composition,
# special tokens and unusual whitespace.
TEXT_FRAGMENTS = [
    *"''strevlmdaA  \n!?1²İΣéß中😀",
    *["\u0301", "\u0338", "\u1100", "\u1161", "\x00", "\x1c", "\x85", "\u200b", "</w>"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module")
def library(path):
    encode = Tokenizer.from_file(str(path)).encode
    return lambda texts: [len(encode(text, add_special_tokens=False)) for text in texts]


@pytest.fixture(scope="module")
def machine(path):
    return Transducer(**read_rules(path.read_text(encoding="utf-8")))


def generate_edge_case_texts(count):
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(400))) for _ in range(count)
    ]


def test_counts_tokens_in_edge_case_rows_without_shuffle(docs, rows, path, library):
    texts = [text or "" for _, text, _ in rows]
    expected = zip(
        (row[0] for row in rows), (len(x.encode()) for x in texts), library(texts)
    )
    counts_df = count_tokens(docs, str(path))
    assert_rows_equal(counts_df, expected)
    assert "Exchange" not in physical_plan(counts_df)


def test_counts_match_tokenizer_on_edge_case_texts(machine, library):
    texts = generate_edge_case_texts(500)
    assert tokens_per_text(machine, texts).tolist() == library(texts)


def test_counts_match_tokenizer_when_lookback_cannot_predict_chunk_state(
    machine, library
):
    texts = [
        "x" + "a" * 30_001,
        "ha" * 9000,
        "." + "!" * 20_000,
        "abc" * 7000,
        "!" + "'s" * 5000,
    ]
    assert tokens_per_text(machine, texts).tolist() == library(texts)


def test_counts_match_tokenizer_with_small_window_and_cache(path, library, monkeypatch):
    monkeypatch.setattr(token_counts, "WINDOW_CHUNKS", 3)
    monkeypatch.setattr(transducer, "MAX_STATES", 5)
    monkeypatch.setattr(transducer, "TABLE_BITS", 3)
    small_cache_transducer = Transducer(**read_rules(path.read_text(encoding="utf-8")))
    texts = [*generate_edge_case_texts(20), "unbroken" * 300]
    assert tokens_per_text(small_cache_transducer, texts).tolist() == library(texts)


@example_settings(deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=1))
def test_counts_match_tokenizer_on_arbitrary_unicode(machine, library, texts):
    assert tokens_per_text(machine, texts).tolist() == library(texts)


def test_rejects_unsupported_tokenizer(path):
    with pytest.raises(ValueError, match="can be compiled"):
        read_rules(path.with_name("byte_bpe_50k.json").read_text(encoding="utf-8"))
