"""Jaccard similarity self-join on word n-grams, using MinHash LSH for candidates and exact verification.

Identical texts are joined once, represented by their minimum id. Candidate pairs are never materialized as rows.
Instead, texts that share an LSH bucket form groups (the ``team`` column), which are split into blocks of bounded
size. Each pair of blocks whose groups share a bucket forms a tile, verified by a single task. Every candidate pair
belongs to exactly one tile, and a skewed bucket is spread across many tiles.

Two exact optimizations avoid quadratic cost on large groups. Prefix filtering separates texts that only share a
passage, because similar texts must share some of their rarest n-grams. And since Jaccard distance satisfies the
triangle inequality, texts within half the maximum distance of a centroid form a clique, whose links are counted
without pairwise comparison.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwharf.llm.minhash import (
    compute_centroid_similarities,
    band_hashes,
    choose_banding,
    memberships,
    hash_shingles,
    pairwise_jaccard,
)
from logwharf.llm.segments import to_list_array
from logwharf.llm.tables import (
    Materializer,
    find_connected_components,
    hash_bucket,
    salted_join,
    deduplicate_by_doc_id,
    text_digest,
    working_tables,
)
from logwharf.llm.texts import (
    Columns,
    TextBatch,
    map_texts,
    sanitize_text,
    apply_text_udf,
)
from logwharf.operators.joins import look_up
from logwharf.scratch import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word n-gram sets (n = ``gram_words``) have a similarity of at least ``threshold``.

    Text is lowercased and split on ASCII whitespace; a text shorter than n words is a single n-gram. The banding is
    chosen so that a pair at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. There are no false positives. A block holds about ``block_texts`` texts or ``block_grams`` n-grams.

    Texts that are null or have no words are never linked. Rows are deduplicated by id, keeping the greatest text.
    Rows with a null id are not compared. Other columns are ignored, and empty input produces an empty result.
    """

    threshold: float = 0.8
    gram_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 768
    block_grams: int = 400_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``class_id`` (the minimum id in its connected component) and degree ``n_links``."""
        return self._classes(deduplicate_by_doc_id(docs.select("doc_id", "text")))

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return similar pairs ``(doc_id, other_id, similarity)`` with ``other_id < doc_id``.

        An exact duplicate is paired only with the minimum id that has the same text.
        """
        docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
        with working_tables() as persist:
            members = persist(self._members(docs, persist))
            schema = "doc_id long, other_id long, similarity double"
            blocked = persist(
                self._blocks(self._candidates(docs, members, persist), persist)
            )
            verified = self._verify(blocked, self._list_links, schema, persist)
            exact_duplicates = members.where("doc_id != text_id").select(
                "doc_id", "text_id", F.lit(1.0)
            )
            return materialize(verified.union(exact_duplicates), "similar_pairs")

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping each component's minimum-id row and all null-id rows unchanged."""
        docs = deduplicate_by_doc_id(docs)
        duplicate_ids = (
            self._classes(docs.select("doc_id", "text"))
            .where("doc_id != class_id")
            .select("doc_id")
        )
        rows = docs.select("doc_id", F.struct("*").alias("row"))
        return look_up(
            rows, materialize(duplicate_ids, "near_duplicates"), ["doc_id"], "left_anti"
        ).select("row.*")

    def _classes(self, docs: DataFrame) -> DataFrame:
        with working_tables() as persist:
            members = persist(self._members(docs, persist))
            blocked = persist(
                self._blocks(
                    self._with_cliques(
                        self._candidates(docs, members, persist), persist
                    ),
                    persist,
                )
            )
            verified = self._verify(
                blocked, self._sum_links, "child long, parent long, links long", persist
            )
            clique_edges = blocked.where("in_clique").selectExpr(
                "doc_id", "least_id", "team_copies - copies"
            )
            edges = persist(verified.union(clique_edges))
            roots = find_connected_components(
                edges.where("child != parent").select("child", "parent"), persist
            )
            link_counts = (
                edges.groupBy("child")
                .agg(F.sum("links").alias("links"))
                .join(roots, "child", "left")
            )
            copy_counts = members.where("doc_id = text_id").select(
                "text_id", F.col("copies").alias("size")
            )
            text_stats = persist(
                link_counts.withColumnRenamed("child", "text_id").join(
                    copy_counts, "text_id"
                )
            )
            joined = salted_join(
                members.select("doc_id", "text_id", "copies"),
                text_stats,
                "text_id",
                ["doc_id"],
                "left",
            )
            class_id = F.coalesce("parent", "text_id").alias("class_id")
            n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias(
                "n_links"
            )
            return materialize(
                joined.select("doc_id", class_id, n_links), "similar_classes"
            )

    def _members(self, docs: DataFrame, persist: Materializer) -> DataFrame:
        """Annotate each document with the minimum id (``text_id``) and count (``copies``) of identical texts.

        Only the document with that minimum id retains its LSH ``buckets``.
        """
        banding = choose_banding(self.threshold, self.recall, self.max_hashes)
        ngram_size = self.gram_words

        def compute_signatures(texts: TextBatch) -> Columns:
            hashes, bounds = hash_shingles(texts.strings, ngram_size)
            buckets = band_hashes(hashes, bounds, banding).ravel()
            return np.diff(bounds), to_list_array(
                buckets, banding.bands * np.arange(len(bounds))
            )

        signature = apply_text_udf(
            compute_signatures, "grams long, buckets array<long>", "text"
        ).alias("signature")
        signatures = docs.select(
            "doc_id", text_digest("text").alias("digest"), signature
        )
        signatures = persist(signatures.select("doc_id", "digest", "signature.*"))
        is_comparable = F.col("doc_id").isNotNull() & (F.col("grams") > 0)
        digest_stats = (
            signatures.where(is_comparable)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"), F.count("*").alias("size"))
        )
        joined = salted_join(
            signatures.where(is_comparable),
            persist(digest_stats.where("size > 1")),
            "digest",
            ["doc_id"],
            "left",
        )
        text_id = F.coalesce("first", "doc_id")
        return joined.unionByName(
            signatures.where(~is_comparable), allowMissingColumns=True
        ).select(
            "doc_id",
            "grams",
            text_id.alias("text_id"),
            F.coalesce("size", F.lit(1)).alias("copies"),
            F.when(
                is_comparable & (text_id == F.col("doc_id")), F.col("buckets")
            ).alias("buckets"),
        )

    def _candidates(
        self, docs: DataFrame, members: DataFrame, persist: Materializer
    ) -> DataFrame:
        """Return texts that share ``buckets`` with others, grouped by the minimum id in those buckets (``team``)."""
        postings = members.select(
            "doc_id", "grams", "copies", F.explode("buckets").alias("bucket")
        )
        collisions = persist(_drop_singleton_buckets(postings, persist))
        is_oversized = F.col("size") > self.block_texts
        candidates = collisions.groupBy("doc_id", "grams", "copies").agg(
            F.bool_or(is_oversized).alias("crowded")
        )
        texts = persist(
            docs.join(candidates.hint("shuffle_hash"), "doc_id").withColumn(
                "text", sanitize_text("text")
            )
        )
        if not texts.where("crowded").isEmpty():
            prefix_postings = _drop_singleton_buckets(
                persist(self._rarest_grams(texts.where("crowded"), persist)), persist
            )
            collisions = (
                collisions.where(~is_oversized)
                .drop("grams", "copies")
                .unionByName(prefix_postings)
            )
        assignments = collisions.groupBy("doc_id").agg(
            F.collect_list("bucket").alias("buckets"), F.min("first").alias("team")
        )
        return persist(
            texts.join(assignments, "doc_id").withColumn("in_clique", F.lit(False))
        )

    def _rarest_grams(self, texts: DataFrame, persist: Materializer) -> DataFrame:
        """Return each text's rarest n-grams as buckets for prefix filtering (Bayardo et al., 2007).

        The prefix is one n-gram longer than the maximum number that a similar text can be missing.
        """
        ngram_size = self.gram_words

        def explode_ngrams(batch: pa.RecordBatch) -> Columns:
            unique_hashes, ngram_indices, doc_indices = memberships(
                *hash_shingles(batch["text"], ngram_size)
            )
            return (
                batch["doc_id"].take(doc_indices),
                unique_hashes.view(np.int64)[ngram_indices],
                np.bincount(doc_indices)[doc_indices],
            )

        schema = "doc_id long, bucket long, set_size long"
        postings = persist(
            map_texts(
                texts.select("doc_id", "text"), partial(map, explode_ngrams), schema
            )
        )
        frequencies = persist(
            postings.groupBy("bucket").agg(F.count("*").alias("size"))
        )
        rank = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("size", "bucket")
        )
        ranked = salted_join(postings, frequencies, "bucket", ["doc_id"]).withColumn(
            "rank", rank
        )
        max_missing = F.col("set_size") - F.floor(F.col("set_size") * self.threshold)
        return ranked.where(
            (F.col("rank") <= max_missing + 1) & (F.col("size") > 1)
        ).select("doc_id", "bucket")

    def _with_cliques(self, texts: DataFrame, persist: Materializer) -> DataFrame:
        """In multi-block groups, reassign texts near their block's centroid to a group keyed by that centroid.

        Blocks are random samples of their group, so blocks from one near-duplicate cluster find the same centroid.
        """
        large_groups = persist(self._teams(texts).where("blocks > 1"))
        if large_groups.isEmpty():
            return texts
        ngram_size = self.gram_words
        clique_threshold = (1 + self.threshold) / 2

        def find_clique(block: pa.Table) -> pa.Table:
            centroid, similarity = compute_centroid_similarities(
                *hash_shingles(block["text"].combine_chunks(), ngram_size)
            )
            member_ids = block["doc_id"].filter(similarity > clique_threshold)
            return pa.table(
                {"doc_id": member_ids, "centre": np.full(len(member_ids), centroid)}
            )

        large_group_texts = salted_join(texts, large_groups, "team", ["doc_id"])
        by_block = large_group_texts.select(
            "doc_id", "text", _assigned_block()
        ).groupBy("block")
        with_centroids = texts.join(
            by_block.applyInArrow(find_clique, "doc_id long, centre long"),
            "doc_id",
            "left",
        )
        return persist(
            with_centroids.withColumns(
                {
                    "team": F.coalesce("centre", "team"),
                    "in_clique": F.isnotnull("centre"),
                }
            )
        )

    def _teams(self, texts: DataFrame) -> DataFrame:
        n_blocks = F.ceil(
            F.greatest(
                F.count("*") / self.block_texts, F.sum("grams") / self.block_grams
            )
        )
        return texts.groupBy("team").agg(
            F.least(n_blocks, F.count("*")).alias("blocks"),
            F.count("*").alias("size"),
            F.sum("copies").alias("team_copies"),
            F.min("doc_id").alias("least_id"),
        )

    def _blocks(self, texts: DataFrame, persist: Materializer) -> DataFrame:
        return salted_join(
            texts, persist(self._teams(texts)), "team", ["doc_id"]
        ).select("*", _assigned_block())

    def _verify(
        self,
        blocked: DataFrame,
        output_fn: Callable[..., dict],
        schema: str,
        persist: Materializer,
    ) -> DataFrame:
        """Compare each text with the blocks of all groups it shares a bucket with, applying ``output_fn`` per tile."""
        own_group = F.struct("team", "blocks").alias("own_team")
        postings = blocked.select(
            "doc_id", own_group, F.explode("buckets").alias("bucket")
        )
        bucket_groups = postings.groupBy("bucket").agg(
            F.collect_set("own_team").alias("teams"), F.count("*").alias("size")
        )
        by_text = salted_join(
            postings, persist(bucket_groups), "bucket", ["doc_id"]
        ).groupBy("doc_id")
        target_groups = by_text.agg(
            F.array_distinct(F.flatten(F.collect_list("teams"))).alias("teams")
        )
        text_group_pairs = blocked.join(target_groups, "doc_id").withColumn(
            "met", F.explode("teams")
        )
        to_verify = text_group_pairs.where("met.team != team OR NOT in_clique")
        other_block = F.expr(
            "explode(transform(sequence(0L, met.blocks - 1), part -> xxhash64(met.team, part)))"
        )
        replicated = to_verify.select(
            "doc_id", "text", "copies", "block", other_block.alias("other")
        )
        tiled = replicated.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        ngram_size = self.gram_words
        threshold = self.threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            ids, copy_counts, block, other_block = (
                tile[name].to_numpy() for name in ("doc_id", "copies", "block", "other")
            )
            similarity = pairwise_jaccard(
                *hash_shingles(tile["text"].combine_chunks(), ngram_size)
            )
            adjacency = (similarity >= threshold) & (other_block[:, None] == block)
            np.fill_diagonal(adjacency, False)
            return pa.table(output_fn(ids, copy_counts, similarity, adjacency))

        return tiled.groupBy("low", "high").applyInArrow(verify_tile, schema)

    @staticmethod
    def _list_links(
        ids: np.ndarray,
        copy_counts: np.ndarray,
        similarity: np.ndarray,
        adjacency: np.ndarray,
    ) -> dict:
        rows, cols = np.nonzero(np.tril(adjacency))
        return {
            "doc_id": ids[rows],
            "other_id": ids[cols],
            "similarity": similarity[rows, cols],
        }

    @staticmethod
    def _sum_links(
        ids: np.ndarray,
        copy_counts: np.ndarray,
        similarity: np.ndarray,
        adjacency: np.ndarray,
    ) -> dict:
        """For each linked text, return its component's minimum id within the tile and its linked document count."""
        roots = np.arange(len(ids), dtype=np.int32)
        previous = None
        while not np.array_equal(roots, previous):
            previous = roots
            roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
            roots = roots[roots]
        degrees = adjacency @ copy_counts
        return {
            "child": ids[degrees > 0],
            "parent": ids[roots[degrees > 0]],
            "links": degrees[degrees > 0],
        }


def _drop_singleton_buckets(postings: DataFrame, persist: Materializer) -> DataFrame:
    """Keep ``postings`` whose ``bucket`` has multiple entries, adding its minimum id (``first``) and ``size``."""
    bucket_stats = postings.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    return salted_join(
        postings, persist(bucket_stats.where("size > 1")), "bucket", ["doc_id"]
    )


def _assigned_block() -> Column:
    return F.xxhash64("team", hash_bucket(F.col("blocks"), "doc_id")).alias("block")
