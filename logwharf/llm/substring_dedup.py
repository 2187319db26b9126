"""Substring deduplication by matching documents against suffix automata built from reference shards.

Matching every document against every shard would be quadratic in the corpus size, so passages are routed:

1. Each window of words has an anchor: the minimum hash of its half-length n-grams. Equal windows have equal anchors,
   so a window whose anchor occurs once cannot be a duplicate. The first document containing an anchor is its owner.
2. The owners' windows form the reference set, which is split into shards of bounded size with one automaton each.
3. All other windows are streamed through the automaton of their owner's shard. The matching statistics give the
   maximal spans that also occur in the reference set.
4. The few windows that share an anchor with their owner but do not match its words are compared with each other.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.llm.segments import (
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    reduce_segments,
    find_true_runs,
)
from logwharf.llm.suffix_automaton import build_automaton, unpack_automaton
from logwharf.llm.tables import (
    Materializer,
    hash_bucket,
    salted_join,
    deduplicate_by_doc_id,
    get_shuffle_partitions,
    working_tables,
)
from logwharf.llm.texts import Columns, TextBatch, map_batches, map_texts
from logwharf.llm.words import Words
from logwharf.scratch import materialize
from logwharf.small_tables import estimate_size_bytes

# Words per block of streamed passages, as a multiple of the shard size. Amortizes deserializing the automaton.
SHARDS_PER_BLOCK = 4

_MATCH_FIELDS = "doc_id: long, start: int, stop: int, digest: binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: int, stop: int>>, text string"


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = 20,
    keep_spacing: bool = True,
    shard_words: int = 50_000,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove every window of ``min_words`` consecutive words that has an occurrence starting earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a lower position in the same document. Words are split on
    ASCII whitespace and compared exactly. Returns ``doc_id``, ``n_words``, ``n_removed``, the removed word ``spans``
    and the remaining ``text``, with its original whitespace if ``keep_spacing`` is set and single spaces otherwise.

    Each shard has about ``shard_words`` words, but a document's passages stay in one shard. The automata are
    broadcast if they total at most ``broadcast_bytes``; otherwise each is shuffled only to the blocks that need it.

    Null text is treated as empty. Rows sharing an id are deduplicated, keeping the greatest text. Rows with a null
    id cannot be ordered, so no words are removed from them. Other columns are ignored. Empty input produces empty
    output.
    """
    if min_words < 1:
        raise ValueError("a repeat must have at least one word")
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    with working_tables() as materialize_temp:
        passages = _find_candidate_passages(
            docs.where(F.col("doc_id").isNotNull()), min_words, materialize_temp
        )
        is_reference = F.col("doc_id") == F.col("owner")
        reference_words = (
            passages.where(is_reference).agg(F.sum("n_words")).first()[0] or 1
        )
        passages = passages.withColumn(
            "shard", hash_bucket(math.ceil(reference_words / shard_words), "owner")
        )
        automata = materialize_temp(
            _build_automata(passages.where(is_reference), min_words)
        )
        blocks = _pair_with_automata(
            passages.where(~is_reference),
            automata,
            SHARDS_PER_BLOCK * shard_words,
            broadcast_bytes,
            materialize_temp,
        )
        block_matches = map_batches(
            blocks,
            partial(_match_passages, min_words),
            f"matches array<struct<{_MATCH_FIELDS}>>",
        )
        matches = materialize_temp(
            block_matches.union(automata.select("matches")).select(F.inline("matches"))
        )
        matched_spans = matches.where("digest is null").drop("digest")
        spans = matched_spans.union(
            _find_duplicate_windows(
                matches.where("digest is not null"), materialize_temp
            )
        )
        spans_by_doc = spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "stop")).alias("spans")
        )
        duplicate_spans = materialize(spans_by_doc, "repeats")
    docs_with_spans = docs.join(duplicate_spans.hint("shuffle_hash"), "doc_id", "left")
    return map_texts(
        docs_with_spans,
        partial(map, partial(_remove_spans, keep_spacing)),
        _RESULT_SCHEMA,
    )


def _find_candidate_passages(
    docs: DataFrame, min_words: int, materialize_outer: Materializer
) -> DataFrame:
    """Return runs of windows whose anchors occur more than once and share an ``owner``, with their ``words``."""

    def find_anchors(chunk: pa.RecordBatch) -> Columns:
        words = Words(TextBatch(chunk["text"]))
        anchors, starts, stops = words.winnow(math.ceil(min_words / 2), min_words)
        text_idx = segment_ids(np.searchsorted(starts, words.bounds))
        return (
            chunk["doc_id"].take(text_idx),
            anchors,
            starts - words.bounds[text_idx],
            stops - starts,
        )

    def extract_passages(chunk: pa.RecordBatch) -> Columns:
        words = Words(TextBatch(chunk["text"]))
        text_idx = segment_ids(chunk["runs"].offsets.to_numpy())
        starts, lengths, owner = (
            field.to_numpy() for field in chunk["runs"].flatten().flatten()
        )
        stops = starts + lengths
        is_start = np.ones(len(starts) + 1, bool)
        is_start[1:-1] = (
            (np.diff(text_idx) > 0)
            | (owner[1:] != owner[:-1])
            | (starts[1:] + min_words - 1 != stops[:-1])
        )
        text_idx = text_idx[is_start[:-1]]
        starts = starts[is_start[:-1]]
        owner = owner[is_start[:-1]]
        stops = stops[is_start[1:]]
        passages = words.passages(
            starts + words.bounds[text_idx], stops + words.bounds[text_idx]
        )
        return chunk["doc_id"].take(text_idx), owner, starts, stops - starts, passages

    with working_tables() as materialize_temp:
        anchors = materialize_temp(
            map_texts(
                docs,
                partial(map, find_anchors),
                "doc_id long, anchor long, start int, n_words int",
            )
        )
        anchor_stats = anchors.groupBy("anchor").agg(
            F.min("doc_id").alias("owner"), F.count("*").alias("size")
        )
        shared_anchors = salted_join(
            anchors,
            materialize_temp(anchor_stats.where("size > 1")),
            "anchor",
            ["doc_id", "start"],
        )
        sorted_runs = F.sort_array(
            F.collect_list(F.struct("start", "n_words", "owner"))
        ).alias("runs")
        runs = materialize_outer(shared_anchors.groupBy("doc_id").agg(sorted_runs))
    docs_with_runs = docs.join(runs.hint("shuffle_hash"), "doc_id")
    schema_ddl = "doc_id long, owner long, start int, n_words int, words binary"
    return materialize_outer(
        map_texts(docs_with_runs, partial(map, extract_passages), schema_ddl)
    )


def _build_automata(reference: DataFrame, min_words: int) -> DataFrame:
    """Build each shard's serialized ``automaton`` and find ``matches`` against earlier words in the same shard."""

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard, passages in zip(batch["shard"].to_pylist(), batch["passages"]):
                automaton, match_lengths = build_automaton(
                    _flatten_passage_words(passages.values)
                )
                matches = _extract_match_spans(
                    passages.values, match_lengths, min_words
                )
                yield [shard], [automaton.pack()], to_list_array(
                    matches, np.array([0, len(matches)])
                )

    sorted_passages = F.sort_array(
        F.collect_list(F.struct("doc_id", "start", "n_words", "words"))
    ).alias("passages")
    schema_ddl = f"shard long, automaton binary, matches array<struct<{_MATCH_FIELDS}>>"
    # Building is far more expensive than the input size suggests, so AQE must not coalesce these partitions.
    shards = (
        reference.repartition(get_shuffle_partitions(reference), "shard")
        .groupBy("shard")
        .agg(sorted_passages)
    )
    return map_batches(shards, build_partition, schema_ddl)


def _pair_with_automata(
    passages: DataFrame,
    automata: DataFrame,
    block_words: int,
    broadcast_bytes: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Group passages into blocks of about ``block_words`` words and join each block to its shard's automaton.

    A skewed shard is split into many blocks.
    """
    num_blocks = F.ceil(F.sum("n_words") / block_words).alias("blocks")
    shard_stats = materialize_temp(
        passages.groupBy("shard").agg(num_blocks, F.count("*").alias("size"))
    )
    passages_with_stats = salted_join(
        passages, shard_stats, "shard", ["doc_id", "start"]
    )
    by_block = passages_with_stats.groupBy(
        "shard", hash_bucket(F.col("blocks"), "start", "doc_id").alias("block")
    )
    blocks = by_block.agg(
        F.collect_list(F.struct("doc_id", "start", "n_words", "words")).alias(
            "passages"
        )
    )
    serialized = automata.select("shard", "automaton")
    if estimate_size_bytes(automata) <= broadcast_bytes:
        return blocks.join(F.broadcast(serialized), "shard")
    replicated = serialized.join(shard_stats, "shard").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return blocks.join(replicated, ["shard", "block"])


def _match_passages(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for serialized, passages in zip(batch["automaton"], batch["passages"]):
            words = _flatten_passage_words(passages.values)
            match_lengths = unpack_automaton(serialized.as_py()).matching_statistics(
                words
            )
            matches = _extract_match_spans(
                passages.values, match_lengths, min_words, words
            )
            yield [to_list_array(matches, np.array([0, len(matches)]))]


def _flatten_passage_words(passages: pa.StructArray) -> list[bytes]:
    """Return the words of all passages, ending each passage with an empty sentinel word that no text contains."""
    return (b"  ".join(passages.field("words").to_pylist()) + b" ").split(b" ")


def _extract_match_spans(
    passages: pa.StructArray,
    match_lengths: list[int],
    min_words: int,
    words: list[bytes] | None = None,
) -> pa.StructArray:
    """Return the maximal matched spans of ``passages`` and, if ``words`` is given, each unmatched window with its digest."""
    offsets = lengths_to_bounds(passages.field("n_words").to_numpy() + 1)
    is_window_end = np.zeros(len(match_lengths), bool)
    is_window_end[concat_ranges(offsets[:-1] + min_words - 1, offsets[1:] - 1)] = True
    is_matched = np.array(match_lengths) >= min_words
    run_starts, stops = find_true_runs(is_window_end & is_matched)
    starts = run_starts + 1 - min_words
    digests = [None] * len(stops)
    if words:
        unmatched_stops = np.flatnonzero(is_window_end & ~is_matched) + 1
        starts = np.append(starts, unmatched_stops - min_words)
        stops = np.append(stops, unmatched_stops)
        windows = (
            b" ".join(words[stop - min_words : stop])
            for stop in unmatched_stops.tolist()
        )
        digests += [
            hashlib.blake2b(window, digest_size=16).digest() for window in windows
        ]
    passage_idx = np.searchsorted(offsets, starts, "right") - 1
    shift = (passages.field("start").to_numpy() - offsets[:-1])[passage_idx]
    fields = [
        passages.field("doc_id").take(passage_idx),
        starts + shift,
        stops + shift,
        pa.array(digests, pa.binary()),
    ]
    return pa.StructArray.from_arrays(fields, ["doc_id", "start", "stop", "digest"])


def _find_duplicate_windows(
    windows: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    """Return all ``windows`` except the first occurrence of each digest."""
    position = F.struct("doc_id", "start")
    digest_stats = windows.groupBy("digest").agg(
        F.min(position).alias("first"), F.count("*").alias("size")
    )
    duplicates = salted_join(
        windows,
        materialize_temp(digest_stats.where("size > 1")),
        "digest",
        ["doc_id", "start"],
    )
    return duplicates.where(position != F.col("first")).select(
        "doc_id", "start", "stop"
    )


def _remove_spans(keep_spacing: bool, chunk: pa.RecordBatch) -> Columns:
    texts = TextBatch(chunk["text"])
    words = Words(texts)
    base_offsets = np.repeat(
        words.bounds[:-1], chunk["spans"].value_lengths().fill_null(0).to_numpy()
    )
    is_removed = np.zeros(len(words), bool)
    is_removed[
        concat_ranges(
            *(
                base_offsets + field.to_numpy()
                for field in chunk["spans"].flatten().flatten()
            )
        )
    ] = True
    n_removed = reduce_segments(np.add, is_removed, words.bounds, np.int64)

    # Insert a separator after each text so that spans from adjacent texts are not merged.
    padded_offsets = words.bounds + np.arange(len(words.bounds))
    starts, stops = find_true_runs(np.insert(is_removed, words.bounds[1:], False))
    span_offsets = np.searchsorted(starts, padded_offsets)
    text_idx = segment_ids(span_offsets)
    spans = pa.StructArray.from_arrays(
        [positions - padded_offsets[text_idx] for positions in (starts, stops)],
        ["start", "stop"],
    )
    if keep_spacing:
        stop_bytes = np.append(words.first_bytes, len(texts.data))[stops - text_idx]
        keep_mask = np.ones(len(texts.data), bool)
        keep_mask[
            concat_ranges(
                words.first_bytes[starts - text_idx],
                np.minimum(stop_bytes, texts.bounds[text_idx + 1]),
            )
        ] = False
        deduped = to_binary_array(
            texts.data[keep_mask],
            lengths_to_bounds(
                reduce_segments(np.add, keep_mask, texts.bounds, np.int64)
            ),
        )
    else:
        deduped = words.joined(
            np.flatnonzero(~is_removed), lengths_to_bounds(words.counts - n_removed)
        )
    return (
        chunk["doc_id"],
        words.counts,
        n_removed,
        to_list_array(spans, span_offsets),
        deduped,
    )
