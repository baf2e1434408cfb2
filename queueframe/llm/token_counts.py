"""Exact token counts from a counting transducer, without materializing the tokens.

Texts are split into fixed-size chunks regardless of word boundaries, and all chunks in a block are processed
in parallel. Each chunk yields a map from its possible entry states to an exit state and token count.
A parallel prefix scan composes the maps, so one long text is processed as fast as many short ones.
"""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import normalizers

from queueframe.llm.blocks import code_points, map_text_blocks, to_python_strings
from queueframe.llm.transducer import (
    START_STATE,
    WORD_END,
    WORD_PATTERN,
    CountingTransducer,
)

CHUNK_SIZE = 256
# Number of preceding characters used to infer a chunk's entry state.
_LOOKBACK = 32
_PIECE_CHARACTERS = 1 << 20
# These characters always reset the transducer to the start state.
_WORD_END_PATTERN = re.compile(r"[ \n0-9]")

# The preprocessing steps that the transducer implements before BPE, in tokenizer file format.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class WordBpe:
    """The ordered merges and special tokens of a lowercasing BPE tokenizer with an end-of-word suffix."""

    merges: list[list[str]]
    specials: list[str]

    @classmethod
    def load(cls, path: str | Path) -> WordBpe:
        """Load a `tokenizers` JSON file. Unsupported configurations raise `ValueError` to avoid incorrect counts."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if (
            (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or (spec["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
            or (model["type"], model.get("end_of_word_suffix")) != ("BPE", WORD_END)
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token["normalized"] or token["single_word"] for token in added_tokens
            )
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair tokenizer with word ends"
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(merges, [token["content"] for token in added_tokens])


def count_tokens(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` to `docs`, replacing columns of the same name.

    Counts match the `tokenizers` library on the full text, with no BOS or EOS tokens added. A special token inside
    the text counts as one token. Null and empty texts have zero bytes and tokens. Empty input returns no rows.
    """
    special_tokens = tokenizer.specials
    broadcast = docs.sparkSession.sparkContext.broadcast({"merges": tokenizer.merges})

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        # Python workers cache broadcast values across tasks, so storing the transducer here reuses compiled transitions.
        if "transducer" not in broadcast.value:
            broadcast.value["transducer"] = CountingTransducer(
                broadcast.value["merges"]
            )
        return {
            "n_tokens": count_block(
                list(to_python_strings(texts)),
                broadcast.value["transducer"],
                special_tokens,
            )
        }

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": map_text_blocks(count_batch, {"n_tokens": pa.int64()}).n_tokens,
        }
    )


def count_block(
    texts: list[str], transducer: CountingTransducer, special_tokens: list[str]
) -> np.ndarray:
    """Return the number of tokens in each text."""
    special_pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    plain_texts, special_counts = zip(
        *(special_pattern.subn(" ", text) for text in texts), strict=True
    )
    normalize = normalizers.NFC().normalize_str
    normalized_texts = [
        text if unicodedata.is_normalized("NFC", text) else normalize(text)
        for text in plain_texts
    ]
    counts, remainders = np.array(special_counts), []
    # The transducer can only be trimmed between runs, so process very long texts in segments.
    for i, text in enumerate(normalized_texts):
        start = 0
        while boundary := _WORD_END_PATTERN.search(text, start + _PIECE_CHARACTERS):
            counts[i] += _count_composed([text[start : boundary.end()]], transducer)[0]
            start = boundary.end()
        remainders.append(text[start:])
    return counts + _count_composed(remainders, transducer)


def _count_composed(texts: list[str], transducer: CountingTransducer) -> np.ndarray:
    # Pad each text with at least one space to end its last word and reset the transducer to the start state.
    n_chunks = np.array([len(text) // CHUNK_SIZE + 1 for text in texts])
    padded = "".join(
        text.ljust(chunks * CHUNK_SIZE)
        for text, chunks in zip(texts, n_chunks, strict=True)
    )
    chunks = np.ascontiguousarray(code_points(padded).reshape(-1, CHUNK_SIZE).T)
    transducer.trim()
    cumulative_counts = _prefix_counts(*_state_maps(chunks, transducer))
    return np.diff(cumulative_counts[np.cumsum(n_chunks) - 1], prepend=0)


def _state_maps(
    chunks: np.ndarray, transducer: CountingTransducer
) -> tuple[np.ndarray, np.ndarray]:
    """For each chunk and entry state, return the index of the next chunk's entry state and the token count.

    The lookback almost always determines a single entry state. It is ambiguous inside a long run such as `aaaa`,
    so entry states are added until each chunk covers every exit state of the previous chunk.
    """

    def infer_entry_states(chunk_ids: np.ndarray, lookback: int) -> np.ndarray:
        return transducer.run(
            np.full(len(chunk_ids), START_STATE), chunks[-lookback:, chunk_ids - 1]
        )[0]

    # The first chunk's lookback wraps around to the last chunk, which ends in a space and so yields the start state.
    initial_states = infer_entry_states(np.arange(chunks.shape[1]), _LOOKBACK)
    entries, exits, counts = (
        column[:, None]
        for column in (initial_states, *transducer.run(initial_states, chunks))
    )
    ambiguous = np.flatnonzero(
        np.roll((chunks[-_LOOKBACK:] != ord(" ")).all(axis=0), 1)
    )
    while True:
        prev_exits = exits[ambiguous - 1]
        matches = prev_exits[:, :, None] == entries[ambiguous, None, :]
        is_missing = ~matches.any(axis=2)
        if not is_missing.any():
            break
        missing_states = prev_exits[
            np.arange(len(ambiguous)), is_missing.argmax(axis=1)
        ]
        speculative_states = infer_entry_states(ambiguous, _LOOKBACK + entries.shape[1])
        entries, exits, counts = (
            np.hstack((table, table[:, :1])) for table in (entries, exits, counts)
        )
        entries[ambiguous, -1] = np.where(
            is_missing.any(axis=1), missing_states, speculative_states
        )
        exits[ambiguous, -1], counts[ambiguous, -1] = transducer.run(
            entries[ambiguous, -1], chunks[:, ambiguous]
        )
    transitions = np.zeros_like(entries)
    transitions[ambiguous - 1] = matches.argmax(axis=2)
    return transitions, counts


def _prefix_counts(transitions: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count after each chunk, composing the state maps with a stride-doubling prefix scan."""
    stride = 1
    while stride < len(transitions):
        entry_indices = transitions[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_indices, axis=1
        )
        transitions[stride:] = np.take_along_axis(
            transitions[stride:], entry_indices, axis=1
        )
        stride *= 2
    return counts[:, 0]
