"""Approximate Euclidean nearest neighbour search using binary quantization with error bounds.

The index is a materialized table of vectors and their codes. Queries are processed in blocks of
bounded size: each block is broadcast, every task searches its own index partition, and only the
per-task top-k rows are shuffled. The index itself is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortlist.llm.bit_codes import Codes, TopKAccumulator, Quantizer
from shortlist.llm.prefix_sums import PrefixSums
from shortlist.sources.scratch import materialize, create_scratch_dir, write_and_reread

# In standard errors. Covers 99.4% of vectors; a wider bound mostly adds exact distance computations.
CONFIDENCE = 2.5
QUERY_BLOCK_BYTES = 32 << 20
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class BitCodeIndex:
    """An index of a table's valid vectors and their binary codes.

    An indexed or query vector is valid if it has a non-null id, matches the index's dimensions,
    has no null or non-finite components, and is not all zeros. Invalid rows are ignored, and only
    the id and vector columns are read.
    """

    rows: DataFrame
    quantizer: Quantizer

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> "BitCodeIndex":
        """Index the vectors of the most common length, centring the quantizer on their mean."""
        valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
        length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
        most_common = length_counts.orderBy(F.desc("count"), "length").first()
        dimensions = most_common.length if most_common else 1
        valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)
        means = dict(
            valid_vectors.select(F.posexplode("vector"))
            .groupBy("pos")
            .avg("col")
            .collect()
        )
        quantizer = Quantizer.around(
            [means.get(axis, 0.0) for axis in range(dimensions)], seed
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = quantizer.encode(_to_matrix(batch["vector"], dimensions))
                yield pa.record_batch(
                    {"id": batch["id"], "vector": batch["vector"], **codes.to_columns()}
                )

        schema = (
            f"id long, vector {dict(valid_vectors.dtypes)['vector']}, {Codes.LAYOUT}"
        )
        return cls(
            materialize(valid_vectors.mapInArrow(encode, schema), "vector-index"),
            quantizer,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        confidence: float = CONFIDENCE,
        block_bytes: int = QUERY_BLOCK_BYTES,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return ``k`` nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact distance between the original vectors, and ties go to the smaller
        id. Rows with the same id as the query are excluded. A true neighbour is missed only if its
        distance estimate is off by more than ``confidence`` standard errors.

        If there are fewer than ``k`` candidates, all are returned. Duplicate index rows are
        separate candidates. Queries are deduplicated by id, keeping the smallest vector.
        """
        if k < 1:
            raise ValueError(f"a search returns at least one neighbour, not {k}")
        spark = self.rows.sparkSession
        dimensions = self.quantizer.dimensions
        scratch_dir = create_scratch_dir(spark, "neighbours")
        valid_queries = _filter_valid_vectors(queries, id_col, vector_col).filter(
            F.size("vector") == dimensions
        )

        result_paths = []
        for block_index, block in enumerate(
            _iter_query_blocks(valid_queries, block_bytes, f"{scratch_dir}/queries")
        ):
            vectors = _to_matrix(block["vector"].combine_chunks(), dimensions)
            broadcast_queries = spark.sparkContext.broadcast(
                (block["id"].to_numpy(), vectors)
            )
            result_paths.append(f"{scratch_dir}/answers-{block_index}")
            _search_top_k(
                self.rows, self.quantizer, broadcast_queries, k, confidence
            ).write.parquet(result_paths[-1])
            broadcast_queries.destroy()
        return spark.read.schema(_RESULT_SCHEMA).parquet(*result_paths)


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    projected = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    # NaN sorts above infinity, so a single comparison excludes both.
    max_abs = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    has_no_nulls = ~F.exists("vector", lambda component: component.isNull())
    return projected.filter(
        F.col("id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _iter_query_blocks(
    queries: DataFrame, block_bytes: int, path: str
) -> Iterator[pa.Table]:
    """Collect queries block by block. A block may exceed ``block_bytes`` by under one vector."""
    deduplicated = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    sized_queries = deduplicated.withColumns(
        {"key": F.struct("id"), "size": 8 * (F.size("vector") + 1)}
    )
    materialized_queries = materialize(sized_queries, "queries")
    prefix_sums = PrefixSums.of(materialized_queries)
    with_block_index = prefix_sums.place(materialized_queries).withColumn(
        "block", F.floor(F.col("offset") / block_bytes)
    )
    blocks = write_and_reread(
        with_block_index.select("id", "vector", "block"), path, partition_by="block"
    )
    for block_index in range(-(-prefix_sums.total_size // block_bytes)):
        if len(block := blocks.filter(F.col("block") == block_index).toArrow()):
            yield block


def _search_top_k(
    index: DataFrame,
    quantizer: Quantizer,
    queries: Broadcast,
    k: int,
    confidence: float,
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKAccumulator(quantizer, *queries.value, k, confidence)
        for batch in filter(len, batches):
            vectors = _to_matrix(batch["vector"], quantizer.dimensions)
            top_k.visit(batch["id"].to_numpy(), Codes.from_columns(batch), vectors)
        yield pa.record_batch(top_k.found(), ["query_id", "vec_id", "score"])

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    candidates = index.mapInArrow(search_partition, _CANDIDATE_SCHEMA)
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
