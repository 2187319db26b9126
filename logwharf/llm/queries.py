"""Queries that run each operator with production settings on a directory of corpus tables and return output digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.llm.decontamination import find_contamination
from logwharf.llm.jaccard_join import JaccardJoin
from logwharf.llm.language_id import train_language_model
from logwharf.llm.packing import pack_pieces
from logwharf.llm.quality import train_quality_model
from logwharf.llm.secret_scan import KNOWN_PATTERNS, RANDOM, SecretScanner
from logwharf.llm.sharding import assign_balanced_shards, build_group_edges
from logwharf.llm.substring_dedup import deduplicate_substrings
from logwharf.llm.tables import text_digest
from logwharf.llm.token_counts import token_counts
from logwharf.llm.top_k import quantize, top_k
from logwharf.llm.vocabulary import get_tokenizer_path
from logwharf.scratch import materialize

TOKENIZER = "byte_bpe_50k.json"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"
TOKEN_BUDGET = 1024
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
SHARDS = 16


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)
    )
    prediction = train_language_model(docs.where(~is_held_out)).predict("text")
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions_df.select("doc_id", "held_out", "prediction.*")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its known-pattern matches, and all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    findings = SecretScanner(get_tokenizer_path(TOKEN_RANKS)).scan(spark, "text")[
        "spans"
    ]
    scanned_df = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", findings.alias("found")
    )
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*KNOWN_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.size(filter_spans(RANDOM)).cast("long").alias("n_random"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, co-locating identical texts."""
    metadata_df = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        (_text_bytes() + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        text_digest("text").alias("digest"),
    )
    metadata_df = materialize(metadata_df, "document_facts")
    sharded_df = assign_balanced_shards(
        metadata_df.drop("digest"), build_group_edges(metadata_df, "digest"), SHARDS
    )
    balance_by = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the budget, and how many characters fit within it."""
    counts = token_counts(
        spark, "text", get_tokenizer_path(TOKENIZER), TOKEN_BUDGET
    ).alias("counts")
    counts_df = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", _text_bytes().alias("n_bytes"), counts
    )
    over_limit = (F.col("counts.n_tokens") > TOKEN_BUDGET).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "counts.n_tokens", over_limit, "counts.fit_chars"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and return a digest of those items."""
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark
    )
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0),
windows AS (
    SELECT id, is_item, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded, widths WHERE NOT is_item OR width = least(len(words), 10)
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM windows AS doc JOIN windows AS item USING (phrase) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id) GROUP BY id, n_words
"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    pieces_df = pack_pieces(
        docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word substrings and return each document's removed word count and remaining text digest."""
    deduped_df = deduplicate_substrings(
        read_corpus_table(spark, sf_dir, "documents"), keep_spacing=False
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(listed) AS word, unnest(range(len(listed))) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS listed FROM documents)
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 20 AS whole FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (SELECT *, whole AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS seen FROM windows),
marked AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, after quantizing to 1/1024."""
    embeddings_df = read_corpus_table(spark, sf_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_k(vectors_df.where(F.col("vec_id") % 100 == 0), vectors_df, 10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its match count at a 5-gram Jaccard threshold of 0.8."""
    return JaccardJoin().classes(read_corpus_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and a ``keep`` flag."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scored_df = docs.select(
        "doc_id", train_quality_model(docs).score("text").alias("score")
    )
    return scored_df.withColumn("keep", F.col("score") >= 0.5)


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
