"""Exact deduplication in three stages, each comparing full texts in case of digest collisions.

1. Each task pre-aggregates identical texts within a batch, so only one copy is shuffled.
2. These groups are shuffled by digest and salt, and those with identical texts are merged. Each
   digest gets as many salts as it needs to avoid skew, usually one.
3. The partial aggregates for identical texts are merged across a digest's salts. Digests with
   one salt skip this stage, so most texts are shuffled only once.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shortlist.llm.columns import select_one_per_key, text_or_empty
from shortlist.llm.skew import with_salt
from shortlist.sources.scratch import materialize


def exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared, and ``text_sha256`` is computed, after lowercasing A-Z. The largest id in
    each duplicate group is kept. ``digest`` is used only for partitioning, so collisions affect
    performance but not results.

    Null text is treated as empty, and texts of any length are compared in full. Duplicate rows
    are each counted and returned with the same result. Rows with a null id are counted but never
    kept. Empty input gives empty output. Other columns are not read.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    schema = (
        StructType()
        .add("text", "string")
        .add("ids", ArrayType(texts.schema["id"].dataType))
    )
    local_groups = texts.mapInArrow(_pre_aggregate_batches, schema).withColumn(
        "digest", digest(F.col("text"))
    )
    salted = with_salt(local_groups, "digest")
    groups = _aggregate_across_salts(
        materialize(_aggregate_within_salts(salted), "salt-groups")
    )
    return groups.withColumn("id", F.explode("ids")).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one unchanged row for each id that :func:`exact_duplicates` keeps."""
    retained = exact_duplicates(docs, id_col=id_col, text_col=text_col).filter("kept")
    return select_one_per_key(docs, F.col(id_col), retained.select("keep_id"))


def _pre_aggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        normalized = pa.table(
            {"text": pc.ascii_lower(batch["text"]), "id": batch["id"]}
        )
        groups = normalized.group_by("text", use_threads=False).aggregate(
            [("id", "list")]
        )
        yield from pa.table(
            {"text": groups["text"], "ids": groups["id_list"]}
        ).to_batches()


def _aggregate_within_salts(local_groups: DataFrame) -> DataFrame:
    """Annotate each local group with the largest id and row count of its text within its salt.

    ``variant`` distinguishes different texts with the same digest and salt. The text itself is
    kept on one row per variant, and only if its digest has multiple salts to merge.
    """
    salt_window = Window.partitionBy("digest", "salt").orderBy("text")
    text_window = salt_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_first = F.row_number().over(salt_window) == F.rank().over(salt_window)
    return local_groups.select(
        "digest",
        "salt",
        "ids",
        F.dense_rank().over(salt_window).alias("variant"),
        F.max(F.array_max("ids")).over(text_window).alias("salt_winner"),
        F.sum(F.size("ids")).over(text_window).alias("salt_size"),
        F.sha2("text", 256).alias("text_sha256"),
        F.when(is_first & (F.col("salts") > 1), F.col("text")).alias("winning_text"),
    )


def _aggregate_across_salts(partial_aggs: DataFrame) -> DataFrame:
    """Annotate each local group with its text's ``keep_id`` and ``group_size`` across all salts."""
    join_keys = ["digest", "salt", "variant"]
    text_window = Window.partitionBy("digest", "winning_text")
    global_aggs = partial_aggs.filter(F.col("winning_text").isNotNull()).select(
        *join_keys,
        F.max("salt_winner").over(text_window).alias("winner"),
        F.sum("salt_size").over(text_window).alias("size"),
    )
    return partial_aggs.join(
        global_aggs.hint("shuffle_hash"), join_keys, "left"
    ).select(
        "ids",
        "text_sha256",
        F.coalesce("winner", "salt_winner").alias("keep_id"),
        F.coalesce("size", "salt_size").alias("group_size"),
    )
