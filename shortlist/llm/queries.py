"""Named queries ``(spark, data_dir) -> DataFrame`` that run each corpus operator on a full table.

Queries expressible in SQL have a DuckDB reference statement for independent validation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.llm.columns import text_or_empty, word_count
from shortlist.llm.exact_dedup import exact_duplicates
from shortlist.llm.language import LanguageModel
from shortlist.llm.line_dedup import drop_common_lines
from shortlist.llm.main_text import MainTextModel
from shortlist.llm.mixing import cyclic_weights, mix_sources
from shortlist.llm.neighbours import BitCodeIndex
from shortlist.llm.piece_vocabulary import load_vocabulary
from shortlist.llm.pieces import encode_and_verify
from shortlist.llm.sharding import assign_shards, record_bytes
from shortlist.llm.simhash import near_duplicates
from shortlist.llm.toxicity import ToxicityModel
from shortlist.operators.parsing import repartition_if_needed
from shortlist.sources.scratch import materialize

NUM_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id``, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, holding out 20% for evaluation."""
    return ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop boilerplate lines and return each document's line counts and cleaned-text digest."""
    cleaned = drop_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(text_or_empty("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


_ASCII_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

LINE_DEDUP_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_ASCII_TRANSLATE_ARGS}
    ) AS key
    FROM lines
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` is excluded from training."""
    docs = repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")
    held_out = in_fold(2, 4)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, training on pages whose markup identifies the article."""
    pages = repartition_if_needed(read_table(spark, data_dir, "pages"), "page_id")
    extracted = MainTextModel.fit(pages).extract(pages)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The 20% marked ``held_out`` is excluded from training."""
    docs = repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")
    scored = build_toxicity_model(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with BPE dropout and report whether it decodes to the input text."""
    docs = repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")
    verified = encode_and_verify(docs, load_vocabulary())
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return verified.select("doc_id", "token_ids", "n_tokens", digest, "round_trip")


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of eight byte-balanced shards, each a contiguous range of document ids."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_bytes().alias("size"),
        F.crc32(text_or_empty("text")).alias("text_crc32"),
    )
    return assign_shards(
        materialize(records, "records"), NUM_SHARDS, size=F.col("size")
    ).select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


BYTE_SHARDS_SQL = f"""
WITH sized AS (SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents),
cut AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * {NUM_SHARDS}
               // (2 * sum(size) OVER ()))::INTEGER AS shard
    FROM sized
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM cut
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each id that is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return BitCodeIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a weighted mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "word-counts"
    )
    mixed = mix_sources(
        sizes, cyclic_weights(sizes, SOURCE_WEIGHTS), size=F.col("size")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its exact-duplicate group."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, translate(coalesce(text, ''), {_ASCII_TRANSLATE_ARGS}) AS text FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM texts WINDOW equal AS (PARTITION BY text)
"""


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    docs = repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")
    fingerprint_hex = F.format_string("%016x", "fingerprint")
    return near_duplicates(docs).withColumn("fingerprint", fingerprint_hex)
