"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a text can change its last tokens, so counts are not monotonic and cannot be derived from the offsets of
a single encoding. However, a token sequence is a valid BPE encoding if and only if every adjacent pair stays unmerged
when encoded on its own (Berglund and van der Merwe, 2023). Exactly one of the tokens that could end a prefix is
therefore compatible with the last token of the preceding prefix, and the count is that prefix's count plus one.
"""

import json
import math
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from logwharf.llm.byte_pairs import BpeTokenizer, to_byte_level_string
from logwharf.llm.pieces import PieceCache, PreTokenizedTexts
from logwharf.llm.segments import (
    to_list_array,
    lengths_to_bounds,
    concat_ranges,
    reduce_segments,
)
from logwharf.llm.texts import Columns, WorkerCachedBroadcast, TextBatch, apply_text_udf

_PAIR_CACHE_SIZE = 1 << 17


def token_counts(
    spark: SparkSession,
    text: Column | str,
    tokenizer: Path | str,
    max_tokens: int,
    keep_table: bool = False,
) -> Column:
    """Return a struct of total ``n_tokens`` and ``fit_chars``, the length of the longest prefix within ``max_tokens``.

    With ``keep_table``, it also includes ``prefix_tokens``, the token count after each character, which can be stored
    and queried with ``tokens_in_prefix`` and ``longest_prefix``. Null or empty text gives zero tokens and an empty
    array. Each row is counted independently of its id and other columns, and no text is truncated.
    """
    if max_tokens < 0:
        raise ValueError("the budget must not be negative")
    counter = WorkerCachedBroadcast(spark, PrefixCounter(BpeTokenizer(tokenizer)))

    def count_tokens(texts: TextBatch) -> Columns:
        prefix_counts, offsets = counter.get().count(texts)
        totals = np.where(
            offsets[:-1] < offsets[1:], np.append(prefix_counts, 0)[offsets[1:] - 1], 0
        )
        valid_ends = np.flatnonzero(np.append(True, prefix_counts <= max_tokens))
        fit_chars = np.maximum(
            valid_ends[np.searchsorted(valid_ends, offsets[1:], "right") - 1]
            - offsets[:-1],
            0,
        )
        return (
            [totals, fit_chars, to_list_array(prefix_counts, offsets)]
            if keep_table
            else [totals, fit_chars]
        )

    schema_ddl = "n_tokens long, fit_chars long" + (
        ", prefix_tokens array<int>" if keep_table else ""
    )
    return apply_text_udf(count_tokens, schema_ddl, text)


def tokens_in_prefix(prefix_tokens: Column | str, num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters encoded alone, or of the whole text if shorter."""
    return F.coalesce(
        F.get(
            prefix_tokens,
            F.least(F.lit(num_chars), F.size(prefix_tokens)).cast("int") - 1,
        ),
        F.lit(0),
    )


def longest_prefix(prefix_tokens: Column | str, max_tokens: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``max_tokens`` tokens."""
    lengths = F.transform(
        prefix_tokens, lambda count, index: F.when(count <= max_tokens, index + 1)
    )
    return F.coalesce(F.array_max(lengths), F.lit(0))


class PrefixCounter:
    """Counts prefix tokens by running the dynamic program once per distinct piece and summing over each text's pieces."""

    def __init__(self, tokenizer: BpeTokenizer):
        self._tokenizer = tokenizer

    @cached_property
    def _steps(self) -> PieceCache:
        return PieceCache(
            _MergeTable(
                json.loads(self._tokenizer.definition)["model"]["merges"]
            ).steps,
            "h",
        )

    def count(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of the prefix ending at each character, and each text's offsets into those counts."""
        # An incomplete special token is ordinary text, so texts are split only after each special token.
        special_starts, special_stops = self._tokenizer.specials(texts)
        pieces = PreTokenizedTexts(texts, special_stops)
        deltas = self._steps.look_up(texts.data, pieces.bounds)[0].astype(np.int32)

        def override_counts(
            starts: np.ndarray,
            stops: np.ndarray,
            counts: np.ndarray | int,
            propagate: bool,
        ) -> None:
            correction = counts - reduce_segments(
                np.add,
                deltas[concat_ranges(starts, stops)],
                lengths_to_bounds(stops - starts),
            )
            deltas[stops - 1] += correction
            if not propagate:
                deltas[stops] -= correction

        override_counts(
            pieces.half_contractions - 2, pieces.half_contractions, 2, propagate=False
        )
        run_bytes = texts.data[concat_ranges(pieces.run_starts, pieces.run_stops)]
        run_deltas = self._steps.look_up(
            run_bytes, lengths_to_bounds(pieces.run_stops - pieces.run_starts)
        )
        override_counts(
            pieces.run_starts,
            pieces.run_stops,
            reduce_segments(np.add, *run_deltas, np.int32),
            propagate=False,
        )
        override_counts(special_starts, special_stops, 1, propagate=True)

        cumulative = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, out=cumulative[1:])
        offsets = np.searchsorted(pieces.characters, texts.bounds)
        return (
            cumulative.take(pieces.characters[1:])
            - np.repeat(cumulative[texts.bounds[:-1]], np.diff(offsets)),
            offsets,
        )


class _MergeTable:
    """The BPE merge rules of a vocabulary, ranked in the order they are applied."""

    def __init__(self, merges: list):
        pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in merges
        ]
        self._made = {
            left + right: (rank, len(left)) for rank, (left, right) in enumerate(pairs)
        }
        if len(self._made) < len(pairs):
            raise ValueError(
                "prefix counts need a vocabulary in which one merge makes each token"
            )
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._undo_merges)

    def steps(self, piece: bytes) -> list[int]:
        """Return the change in the prefix token count at each byte of ``piece``."""
        word = to_byte_level_string(piece)
        merged_tokens = self._made
        is_compatible = self._stay_apart
        last_tokens, counts, deltas = [""], [0], []
        for stop in range(1, len(word) + 1):
            for start in range(stop - 1, -1, -1):
                token = word[start:stop]
                if (
                    not start
                    or (token in merged_tokens or len(token) == 1)
                    and is_compatible(last_tokens[start], token)
                ):
                    break
            deltas.append(counts[start] + 1 - counts[-1])
            counts.append(counts[start] + 1)
            last_tokens.append(token)
        return deltas

    def _undo_merges(self, left: str, right: str) -> bool:
        """Return whether two adjacent tokens stay separate when encoded together.

        Undoes their merges in reverse order, checking for an earlier merge across the token boundary.
        """
        rank_limit, no_merge = math.inf, (-1, 0)
        while True:
            rank, split = self._made.get(left + right, no_merge)
            if split == len(left) and rank < rank_limit:
                return False
            left_rank, left_split = self._made.get(left, no_merge)
            right_rank, right_split = self._made.get(right, no_merge)
            if left_rank > right_rank:
                rank_limit, left = left_rank, left[left_split:]
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so a merge across the boundary precedes the right token's own.
                rank_limit = right_rank + 1
                right = right[:right_split]
            else:
                return True
