"""Count tokens for an end-of-word BPE tokenizer with a deterministic finite-state transducer.

A state holds the kind of word being read and the pending bytes whose tokens may still change. No
merge crosses a final token boundary, so everything before one can be counted and discarded, which
keeps the state space finite. It is far too large to enumerate, so transitions are compiled lazily
and cached in a fixed-size table.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import pairwise

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
# Character classes, also used as state kinds. APOSTROPHE is the state for a possible contraction.
SPACE, LETTER, NUMBER, MARK, APOSTROPHE = "SLNMA"
# Sentinel for special tokens: a lone surrogate, which cannot occur in valid text.
SPECIAL = "\ud800"
START = 0

TABLE_BITS = 21
MAX_STATES = 400_000
NO_MERGE = 2**31


def read_rules(definition: str) -> dict:
    """The merges and special tokens of a ``tokenizers`` JSON definition that can be compiled."""
    config = json.loads(definition)
    model = config["model"]
    added_tokens = config["added_tokens"]
    steps = [
        *(config["normalizer"] or {}).get("normalizers", []),
        *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
        model,
        *added_tokens,
    ]
    expected = [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {"type": "Split", "pattern": {"Regex": WORD_PATTERN}, "behavior": "Removed"},
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        {
            "type": "BPE",
            "dropout": None,
            "continuing_subword_prefix": None,
            "ignore_merges": False,
        },
        *[{"normalized": False, "single_word": False}] * len(added_tokens),
    ]
    word_end = model.get("end_of_word_suffix") or ""
    all_bytes = pre_tokenizers.ByteLevel.alphabet()
    alphabet = {byte + suffix for byte in all_bytes for suffix in ("", word_end)}
    is_supported = len(steps) == len(expected) and all(
        a | b == a for a, b in zip(steps, expected)
    )
    if not is_supported or not alphabet <= model["vocab"].keys():
        raise ValueError(
            "only lower-casing byte BPE that drops white space can be compiled"
        )
    specials = [token["content"] for token in added_tokens]
    return {"merges": model["merges"], "word_end": word_end, "specials": specials}


class Transducer:
    """A vectorised token counter over the code points of preprocessed texts."""

    def __init__(self, merges: list[list[str]], word_end: str, specials: list[str]):
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._word_end = word_end
        tokens = ("".join(pair).removesuffix(word_end) for pair in merges)
        self._token_starts = {
            token[: end + 1] for token in tokens for end in range(len(token))
        }
        longest_first = sorted(specials, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._splitter = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(WORD_PATTERN), "removed", invert=True),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self._characters = lru_cache(2**16)(self._characters)
        self._boundaries = lru_cache(2**17)(self._boundaries)
        self._forget()

    def prepare(self, text: str) -> str:
        """Replace special tokens with the sentinel and NFC-normalize the text between them."""
        # Python's check is fast, but normalization must use the tokenizer's older Unicode tables
        # to match its output.
        normalize = normalizers.NFC().normalize_str
        return SPECIAL.join(
            part if unicodedata.is_normalized("NFC", part) else normalize(part)
            for part in self._specials.split(text)
        )

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of code points from its start state; return end states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states << 32 | symbols
            slots = (keys * 0x61C8864680B583EB) >> (64 - TABLE_BITS)
            cached_keys, transitions = self._table.take(slots, axis=0).T
            if len(misses := np.flatnonzero(cached_keys != keys)):
                new_keys, inverse = np.unique(keys[misses], return_inverse=True)
                transitions[misses] = np.array(
                    [self._compile(key) for key in new_keys.tolist()]
                )[inverse]
                self._table[slots[misses]] = np.column_stack(
                    [keys[misses], transitions[misses]]
                )
            states = transitions >> 32
            token_counts += transitions & 0xFFFFFFFF
        return states, token_counts

    def make_room(self, state: int) -> int:
        """Reset the cache if it exceeds ``MAX_STATES`` and return the current id of ``state``."""
        name = self._names[state]
        if len(self._names) > MAX_STATES:
            self._forget()
        return self._number(name)

    def _forget(self) -> None:
        self._names, self._numbers = [SPACE], {SPACE: START}
        self._table = np.full((2**TABLE_BITS, 2), -1, np.int64)

    def _number(self, name: str) -> int:
        state_id = self._numbers.setdefault(name, len(self._names))
        if state_id == len(self._names):
            self._names.append(name)
        return state_id

    def _compile(self, key: int) -> int:
        """Compile a packed (state, code point) key into a packed (next state, token count)."""
        name = self._names[key >> 32]
        character = chr(key & 0xFFFFFFFF)
        kind, pending, token_count = name[0], name[1:], 0
        if character == SPECIAL:
            return START << 32 | self._finish(pending) + 1
        for char_info in self._characters(character):
            kind, pending, emitted = self._read(kind, pending, *char_info)
            token_count += emitted
        return self._number(kind + pending) << 32 | token_count

    def _characters(self, character: str) -> list[tuple[str, str]]:
        """Lowercase with the tokenizer's Unicode tables and return (kind, bytes) per character."""
        split = self._splitter.pre_tokenize_str
        result = []
        for char in normalizers.Lowercase().normalize_str(character):
            pair_pieces = split(char * 2)
            kind = (SPACE, LETTER if len(split("a" + char)) == 1 else MARK, NUMBER)[
                len(pair_pieces)
            ]
            result.append((kind, "".join(piece for piece, _ in split(char))))
        return result

    def _read(
        self, state: str, pending: str, kind: str, data: str
    ) -> tuple[str, str, int]:
        """Consume one character; return the next state kind, pending bytes and token count."""
        if state == kind:
            return kind, *self._settle(pending + data)
        if state == APOSTROPHE:
            if pending + data in CONTRACTIONS:
                return SPACE, "", self._finish(pending + data)
            if kind == LETTER and any(
                word.startswith(pending + data) for word in CONTRACTIONS
            ):
                return APOSTROPHE, pending + data, 0
            if pending == "'":
                return self._read(MARK, pending, kind, data)
            state, pending, token_count = self._read(LETTER, pending[1:], kind, data)
            return state, pending, self._finish("'") + token_count

        token_count = self._finish(pending)
        if kind == NUMBER:
            return SPACE, "", token_count + self._finish(data)
        return APOSTROPHE if data == "'" else kind, data, token_count

    def _settle(self, pending: str) -> tuple[str, int]:
        """Emit tokens that further input cannot change; return the remaining bytes and token count.

        For each possible start of the token covering the last byte, the preceding bytes are
        tokenized independently. A boundary common to all of those tokenizations is final.
        """
        final_boundaries = self._boundaries(pending[:-1])
        for start in range(len(pending) - 1):
            if final_boundaries and pending[start:] in self._token_starts:
                final_boundaries &= self._boundaries(pending[:start])
        return pending[final_boundaries.bit_length() :], final_boundaries.bit_count()

    def _boundaries(self, data: str) -> int:
        """Return a bitmask with a bit set for each byte that ends a token."""
        mask = 0
        for token in self._merge(list(data)):
            mask |= 1 << mask.bit_length() + len(token) - 1
        return mask

    def _finish(self, pending: str) -> int:
        return (
            len(self._merge([*pending[:-1], pending[-1] + self._word_end]))
            if pending
            else 0
        )

    def _merge(self, parts: list[str]) -> list[str]:
        get_rank = self._ranks.get
        ranks = [get_rank(pair, NO_MERGE) for pair in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < NO_MERGE:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((parts[i - 1], parts[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((parts[i], parts[i + 1]), NO_MERGE)
        return parts
