"""Token counting without materializing tokens, using a tokenizer compiled to a transducer.

Texts are split into fixed-width chunks regardless of word boundaries, and all chunks in a slice are
processed together. Each chunk gets a state map from candidate entry states to the exit state and
token count. Maps compose, so a parallel prefix scan resolves each chunk's actual entry state and
therefore its count. The plan has no shuffle, and long texts are processed in bounded windows.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import named, fill_null
from sluicebox.llm.text import map_texts, sanitize_text
from sluicebox.llm.transducer import START, Transducer, read_rules

CHUNK_WIDTH = 256
WINDOW_CHUNKS = 2**15
# Number of preceding code points used to predict a chunk's entry state.
LOOK_BACK = 32
# A misprediction indicates repetitive text, so the missing state is tried on this many chunks.
LOOK_AHEAD = 16


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    Counts match the ``tokenizers`` library for the given JSON file, without added special tokens;
    a special token that appears literally in a text counts as one. Null text has 0 bytes and 0
    tokens. Ids are passed through, so they may be null or duplicated. Executors do not need the file.
    """
    rules = read_rules(Path(tokenizer_path).read_text(encoding="utf-8"))
    broadcast = docs.sparkSession.sparkContext.broadcast({"rules": rules})

    def count_slice(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so this also caches the compiled transitions.
        if "transducer" not in broadcast.value:
            broadcast.value["transducer"] = Transducer(**broadcast.value["rules"])
        return pa.array(
            tokens_per_text(broadcast.value["transducer"], texts.to_pylist())
        )

    text = named(text_column)
    return docs.select(
        named(id_column).alias("doc_id"),
        fill_null(F.octet_length(text), 0).cast("bigint").alias("n_bytes"),
        map_texts(count_slice, pa.int64(), sanitize_text(text)).alias("n_tokens"),
    )


def tokens_per_text(transducer: Transducer, texts: list[str]) -> np.ndarray:
    """Return the token count of each text in a non-empty list."""
    # Pad so each text starts on a chunk boundary. Spaces end the last word and emit no tokens.
    prepared = map(transducer.prepare, texts)
    padded = [text + " " * (CHUNK_WIDTH - len(text) % CHUNK_WIDTH) for text in prepared]
    chunk_offsets = np.cumsum([0, *map(len, padded[:-1])]) // CHUNK_WIDTH
    stream = "".join(padded)
    window_size = WINDOW_CHUNKS * CHUNK_WIDTH

    state, chunk_counts = START, []
    for start in range(0, len(stream), window_size):
        encoded = stream[start : start + window_size].encode(
            "utf-32-le", "surrogatepass"
        )
        chunks = np.frombuffer(encoded, np.uint32).reshape(-1, CHUNK_WIDTH)
        entries, exits, token_counts = _build_state_maps(transducer, chunks, state)
        entry_indices = _prefix_scan(entries, exits, len(chunks))
        chunk_counts.append(token_counts[entry_indices])
        state = transducer.make_room(exits[entry_indices[-1]] & 0xFFFFFFFF)
    return np.add.reduceat(np.concatenate(chunk_counts), chunk_offsets)


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> np.ndarray:
    """Return the chunks' state maps as three rows: sorted entries, their exits, and token counts.

    An entry packs a chunk index with a state, and an exit is an entry of the next chunk. The maps
    grow until they cover every exit, so a misprediction costs time but never changes a count.
    """
    look_back = chunks[:-1, -LOOK_BACK:]
    before_last_word = np.maximum.accumulate(look_back[:, ::-1] == ord(" "), axis=1)[
        :, ::-1
    ]
    last_words = np.where(before_last_word, ord(" "), look_back)
    predicted_states, _ = transducer.run(np.full(len(look_back), START), last_words)

    state_maps = np.empty((3, 0), np.int64)
    pending = np.arange(len(chunks)) << 32 | np.append(initial_state, predicted_states)
    while len(pending):
        chunk_indices = pending >> 32
        states, token_counts = transducer.run(
            pending & 0xFFFFFFFF, chunks[chunk_indices]
        )
        exits = (chunk_indices + 1) << 32 | states
        state_maps = np.hstack([state_maps, [pending, exits, token_counts]])
        missing = np.setdiff1d(exits, state_maps[0])
        candidates = (missing[:, None] + (np.arange(LOOK_AHEAD) << 32)).ravel()
        pending = np.setdiff1d(
            candidates[candidates >> 32 < len(chunks)], state_maps[0]
        )
    return state_maps[:, np.argsort(state_maps[0])]


def _prefix_scan(entries: np.ndarray, exits: np.ndarray, num_chunks: int) -> np.ndarray:
    """Return the index of each chunk's actual entry, composing the maps by pointer doubling."""
    successors = np.searchsorted(entries, exits).clip(max=len(entries) - 1)
    path = np.zeros(1, np.int64)
    while len(path) < num_chunks:
        path = np.append(path, successors[path])
        successors = successors[successors]
    return path[:num_chunks]
