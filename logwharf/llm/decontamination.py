"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted by the minimum k-gram hash in each window of words. Identical
windows have the same fingerprint, so joining on it finds every shared window, and comparing the words around each
match removes false positives. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwharf.llm.segments import to_list_array
from logwharf.llm.tables import working_tables
from logwharf.llm.texts import Columns, TextBatch, apply_text_udf
from logwharf.llm.words import ALPHANUMERIC, Words
from logwharf.operators.joins import look_up
from logwharf.scratch import materialize

# Cap the Bloom filter at 32 MiB. Larger benchmarks send more false positives to the join, but no match is missed.
MAX_FILTER_CELLS = 1 << 22
# Offsets of the three 6-bit fields of a fingerprint that select which bits to set in a cell.
_BIT_SHIFTS = (24, 30, 36)

_SEEDS_SCHEMA = "n_words long, seeds array<struct<fingerprint: long, width: int, start: long, context: string>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Find spans where documents share ``window`` consecutive words with benchmark items ``(item_id, text)``.

    Shorter items must match in full, and items with no words or a null id are ignored. Returns one row per row of
    ``docs`` with its ``doc_id``, ``n_words``, the maximal ``spans`` of matching words (``start`` inclusive, ``stop``
    exclusive), their total length ``n_hit``, and the sorted, distinct ``item_ids`` that matched.

    Rows are evaluated independently, even with null or duplicate ids. Null or empty text has no words. Other columns
    are ignored. An empty benchmark produces no matches, and empty ``docs`` produces an empty result.
    """
    if not 1 <= gram <= window:
        raise ValueError("a gram must have between one word and a window of words")
    with working_tables() as persist:
        items = benchmark.where(F.col("item_id").isNotNull())
        seeds_col = _extract_seeds(window, gram, range(1, window + 1))["seeds"]
        item_seeds = persist(
            items.select("item_id", seeds_col.alias("seeds")).select(
                "item_id", F.inline("seeds")
            )
        )
        item_fingerprints = persist(
            item_seeds.select("fingerprint", "width").distinct()
        )
        count, widths = item_fingerprints.agg(
            F.count("*"), F.collect_set("width")
        ).first()

        seeds_col = _extract_seeds(
            window, gram, widths or [window], _BloomFilter.of(item_fingerprints, count)
        )
        fingerprinted = docs.select("doc_id", seeds_col.alias("found")).select(
            "doc_id", "found.*"
        )
        doc_seeds = materialize(
            fingerprinted.withColumn("row", F.monotonically_increasing_id()),
            "fingerprints",
        )
        hits = look_up(
            doc_seeds.select("row", F.inline("seeds")),
            item_fingerprints,
            ["fingerprint", "width"],
            "left_semi",
        )
        item_windows = (
            _extend_seeds(item_seeds, "item_id")
            .groupBy("words")
            .agg(F.collect_set("item_id").alias("item_ids"))
        )
        matches = look_up(
            _extend_seeds(hits, "row"), persist(item_windows), ["words"], "inner"
        )
        contamination = materialize(_merge_windows(matches), "contamination")
    return look_up(doc_seeds.drop("seeds"), contamination, ["row"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination`` and return the rest unchanged."""
    # Include the text in the hash to distinguish rows with null or duplicate ids.
    keyed = docs.select(
        F.xxhash64("doc_id", "text").alias("doc_id"), F.struct("*").alias("row")
    )
    report = find_contamination(
        keyed.select("doc_id", "row.text"), benchmark, window, gram
    )
    contaminated = materialize(
        report.where("n_hit > 0").select("doc_id").distinct(), "contaminated"
    )
    return look_up(keyed, contaminated, ["doc_id"], "left_anti").select("row.*")


@dataclass(frozen=True)
class _BloomFilter:
    """A map-side filter that drops most fingerprints absent from the benchmark."""

    cells: np.ndarray

    @staticmethod
    def of(fingerprints: DataFrame, count: int) -> "_BloomFilter":
        cells = np.zeros(min(2 << count.bit_length(), MAX_FILTER_CELLS), np.int64)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        cell_index = F.col("fingerprint").bitwiseAND(len(cells) - 1).alias("cell")
        cell_masks = (
            fingerprints.groupBy(cell_index)
            .agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
            .toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return _BloomFilter(cells)

    def passing(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of the fingerprints that the filter might contain."""
        cells = self.cells.take(fingerprints & len(self.cells) - 1)
        bits = [cells >> (fingerprints >> shift & 63) for shift in _BIT_SHIFTS]
        return np.flatnonzero(np.bitwise_and.reduce(bits) & 1)


def _extract_seeds(
    window: int, gram: int, widths: Sequence[int], known: _BloomFilter | None = None
) -> Column:
    """Extract fingerprints from ``text`` for each window size in ``widths``, with their windows' words as context.

    For documents, keep the fingerprints that pass the ``known`` Bloom filter. For benchmark items (no filter),
    keep those of full windows, or of the entire item if it is shorter than ``window``.
    """

    def winnow(texts: TextBatch) -> Columns:
        words = Words(TextBatch(pc.ascii_lower(texts.strings)), ALPHANUMERIC)
        seeds_by_width = []
        for width in widths:
            fingerprints = words.winnow(min(gram, width), width)
            if known:
                indices = known.passing(fingerprints.values)
            else:
                indices = np.flatnonzero(
                    np.minimum(words.counts, window)[words.text_of(fingerprints.starts)]
                    == width
                )
            seeds_by_width.append(
                np.stack(
                    [
                        *(column[indices] for column in fingerprints),
                        np.full(len(indices), width),
                    ]
                )
            )
        all_seeds = np.hstack(seeds_by_width)
        hashes, starts, stops, seed_widths = all_seeds[:, np.argsort(all_seeds[1])]
        fields = [
            hashes,
            seed_widths,
            starts - words.bounds[words.text_of(starts)],
            words.passages(starts, stops),
        ]
        seeds = pa.StructArray.from_arrays(
            fields, ["fingerprint", "width", "start", "context"]
        )
        return words.counts, to_list_array(seeds, np.searchsorted(starts, words.bounds))

    return apply_text_udf(winnow, _SEEDS_SCHEMA, "text")


def _extend_seeds(seeds: DataFrame, id_column: str) -> DataFrame:
    """Expand each fingerprint into the full windows it was selected from.

    Both sides are expanded and then joined on the window text. This avoids a join explosion when a k-gram occurs
    in many documents and many items, but in different contexts.
    """
    tokenized = seeds.withColumn("context", F.split("context", " "))
    exploded = tokenized.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("context") - F.col("width")))
    )
    start = F.col("start") + F.col("shift")
    words = F.array_join(F.slice("context", F.col("shift") + 1, "width"), " ")
    return exploded.select(
        id_column,
        start.alias("start"),
        (start + F.col("width")).alias("stop"),
        words.alias("words"),
    )


def _merge_windows(matches: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent windows into maximal spans."""
    window_spec = Window.partitionBy("row").orderBy("start", "stop")
    max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_ids = matches.withColumn("opens", F.col("start") > max_stop).withColumn(
        "span", F.count_if("opens").over(window_spec)
    )
    item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("item_ids")))
    ).alias("item_ids")
    spans = with_span_ids.groupBy("row", "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), item_ids
    )
    return spans.groupBy("row").agg(
        F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
        item_ids,
    )
