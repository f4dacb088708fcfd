"""Deduplicate boilerplate lines across documents, such as licences, menus and signatures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.llm.columns import (
    WHITESPACE,
    ascii_lower,
    document_key,
    pack_columns,
    unpack_columns,
)
from shortlist.session import shuffle_partitions
from shortlist.sources.scratch import materialize

# With 16 bytes of SHA-256, the collision probability for a trillion distinct lines is about 1e-15.
_HASH_BYTES = 16


def drop_common_lines(
    docs: DataFrame,
    *,
    min_documents: int = 5,
    min_chars: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove common lines from ``docs`` and add ``n_lines`` (original count) and ``n_dropped``.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. A line is common if its normalized length is at least ``min_chars`` and it
    appears in at least ``min_documents`` documents. Only the document with the largest id keeps
    it, including any repeats within that document. All other lines are unchanged.

    Finding common lines shuffles only hashes and positions. The texts are shuffled once, by id,
    to join them with the positions to drop.

    All rows are preserved. A null or empty text counts as one empty line and is unchanged; a text
    with every line dropped becomes empty. Rows with the same id count as one document. Rows with
    a null id are not counted and never keep a common line. Existing columns with the output names
    are overwritten.
    """
    packed = pack_columns(docs, document=document_key(id_col, text_col))
    text = F.col("row")[text_col].cast("string")
    lines = F.split(F.coalesce(text, F.lit("")), "\n")

    line_hashes = materialize(_hash_lines(packed, lines, min_chars), "line-hashes")
    dropped_positions = (
        _find_duplicate_lines(line_hashes, min_documents)
        .groupBy("document")
        .agg(F.collect_set("position").alias("dropped"))
    )
    # Build a hash table on the small positions side to avoid sorting each partition's texts.
    joined = packed.join(dropped_positions.hint("shuffle_hash"), "document", "left")
    is_unchanged = F.col("dropped").isNull()
    output_columns = {
        text_col: F.when(is_unchanged, text).otherwise(_reassemble_text()),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.when(is_unchanged, 0).otherwise(F.size("dropped")).cast("long"),
    }
    return unpack_columns(joined.withColumn("lines", lines), output_columns)


def _hash_lines(docs: DataFrame, lines: Column, min_chars: int) -> DataFrame:
    """The document, position and hash of every line that is long enough to be dropped."""
    stripped = F.btrim("line", F.lit(WHITESPACE))
    line_hash = F.substring(F.unhex(F.sha2(ascii_lower(stripped), 256)), 1, _HASH_BYTES)
    return (
        docs.select("document", F.posexplode(lines).alias("position", "line"))
        .filter(F.length(stripped) >= min_chars)
        .select("document", "position", line_hash.alias("line_hash"))
    )


def _find_duplicate_lines(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    """Return occurrences of common lines, excluding those in the document that keeps the line.

    Occurrences are salted by document id, so per-salt distinct document counts can be summed.
    Totals are computed from one row per line and salt, then joined back on the salted key. This
    avoids skew from sending all occurrences of a line to a single task.
    """
    doc_id = F.col("document.id")
    num_salts = shuffle_partitions(line_hashes.sparkSession)
    salted = line_hashes.withColumn(
        "salt", F.pmod(F.xxhash64(doc_id), F.lit(num_salts))
    )
    line_window = Window.partitionBy("line_hash")
    common_lines = (
        salted.groupBy("line_hash", "salt")
        .agg(F.count_distinct(doc_id).alias("documents"), F.max(doc_id).alias("keeper"))
        .withColumns(
            {
                "documents": F.sum("documents").over(line_window),
                "keeper": F.max("keeper").over(line_window),
            }
        )
        .filter(F.col("documents") >= min_documents)
    )
    return salted.join(common_lines, ["line_hash", "salt"]).filter(
        ~doc_id.eqNullSafe(F.col("keeper"))
    )


def _reassemble_text() -> Column:
    """Concatenate ``lines`` in their original order, skipping the positions in ``dropped``."""
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return F.array_join(
        F.transform(retained_positions, lambda position: F.col("lines")[position]), "\n"
    )
