"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits."""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.batches import chunk_text, iter_strings
from shortlist.llm.columns import document_key, select_one_per_key, text_or_empty
from shortlist.llm.components import connected_components
from shortlist.llm.skew import skew_safe_left_join
from shortlist.llm.trie_join import BITS, find_hamming_pairs
from shortlist.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_HASH_SEED = 42


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Shingles are weighted by
    frequency, and tied bits are 0. A text shorter than a shingle is treated as a single shingle.
    Null texts and texts without words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash_text(text, shingle_words) for text in iter_strings(texts)],
            pa.int64(),
        )

    return simhash_udf(text)


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. Fingerprints are deduplicated first, so exact duplicates generate no pairs.

    Null and empty texts get fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. A row with a null id can connect other rows but never supplies the component id.
    Empty input gives empty output. Only the id and text columns are read.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    return _assign_components(fingerprints, max_distance).select(
        F.col("document.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`near_duplicates` component, unchanged.

    Rows with the same id and text are deduplicated. Rows with a null id are kept only if every id
    in their component is null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    is_canonical = F.col("document.id").eqNullSafe(F.col("component_id"))
    canonical_keys = (
        _assign_components(fingerprints, max_distance)
        .filter(is_canonical)
        .select("document")
    )
    return select_one_per_key(docs, document_key(id_col, text_col), canonical_keys)


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    fingerprint = simhash(text_or_empty(text_col), shingle_words).alias("fingerprint")
    document = document_key(id_col, text_col).alias("document")
    return materialize(docs.select(document, fingerprint), "fingerprints")


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``component_id`` to each ``document`` and ``fingerprint`` row."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document.id").alias("first_id")),
        "distinct",
    )
    roots = connected_components(find_hamming_pairs(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = materialize(
        distinct.join(roots.hint("merge"), "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        ),
        "roots",
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = skew_safe_left_join(with_roots, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return skew_safe_left_join(fingerprints, assignments, "fingerprint")


def _simhash_text(text: str, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _iter_shingles(text: str, length: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles chunk by chunk. Uses ``bytes`` so lowercasing and splitting are ASCII-only."""
    words, has_shingles = [], False
    for chunk in chunk_text(text):
        words += chunk.encode().lower().split()
        if len(words) >= length:
            yield map(b" ".join, zip(*(words[start:] for start in range(length))))
            words, has_shingles = words[len(words) - length + 1 :], True
    if words and not has_shingles:
        yield [b" ".join(words)]
