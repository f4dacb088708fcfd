"""SentencePiece encoding and decoding with deterministic BPE dropout.

Dropout exposes a model to multiple segmentations of the same word. Each dropout decision is
derived from the seed, row key, text offset and merge instead of a random number generator, so
task retries and repartitioning produce the same token ids.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.batches import list_array, batch_by_size, row_ranges, iter_strings
from shortlist.llm.columns import pack_columns, unpack_columns
from shortlist.llm.merge_agenda import ABSORBED, BpeMerger
from shortlist.llm.piece_vocabulary import NO_PIECE, Vocabulary

DROPOUT = 0.1
_CHARS_PER_BATCH = 1 << 18
_LOOKAHEAD = 256


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    dropout: float = DROPOUT,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids`` to ``docs``, skipping each BPE merge with probability ``dropout``.

    Without dropout the ids match SentencePiece, except that a literal U+2581 uses byte fallback
    because it would otherwise decode as a space. Texts are never truncated, and no shuffle is
    required.

    Null text yields null and empty text yields an empty array. Rows with the same key (including
    null) and text get the same ids. All rows are kept, and any existing ``token_ids`` is replaced.
    """
    encoded = _encode_column(
        vocabulary, dropout, seed, key_cols, text_col, verify=False
    )
    return unpack_columns(
        pack_columns(docs, encoded=encoded), {"token_ids": F.col("encoded.ids")}
    )


def decode_pieces(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids from any segmentation into a ``decoded`` text column.

    A null array yields null. Control, null and out-of-vocabulary ids are skipped, and invalid
    UTF-8 bytes become U+FFFD. Any existing ``decoded`` column is replaced.
    """

    @F.arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        return _decode(vocabulary, sequences)

    return df.withColumn("decoded", decode(ids_col))


def encode_and_verify(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    dropout: float = DROPOUT,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces` in a single Python worker.

    Also adds ``n_tokens`` and ``round_trip``, which is true if the decoded text matches the input.
    """
    encoded = _encode_column(vocabulary, dropout, seed, key_cols, text_col, verify=True)
    ids = F.col("encoded.ids")
    decoded = F.col("encoded.decoded")
    output_cols = {
        "token_ids": ids,
        "n_tokens": F.coalesce(F.array_size(ids), F.lit(0)).cast("long"),
        "decoded": decoded,
        "round_trip": decoded.eqNullSafe(F.col("row")[text_col]),
    }
    return unpack_columns(pack_columns(docs, encoded=encoded), output_cols)


def _encode_column(
    vocabulary: Vocabulary,
    dropout: float,
    seed: int,
    key_cols: Sequence[str],
    text_col: str,
    verify: bool,
) -> Column:
    """Build a struct column of token ``ids`` and ``decoded`` text (null unless ``verify``)."""
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout is a probability, not {dropout}")

    @F.arrow_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            for rows in row_ranges(texts):
                ids = _encode(vocabulary, texts[rows], keys[rows].to_numpy(), dropout)
                decoded = (
                    _decode(vocabulary, ids)
                    if verify
                    else pa.nulls(len(ids), pa.string())
                )
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    key = F.xxhash64(F.lit(seed), *key_cols)
    # Mark the UDF nondeterministic so Spark does not inline it into each UDF that uses its result.
    return encode.asNondeterministic()(F.col(text_col).cast("string"), key)


class _TextChunk(NamedTuple):
    row: int
    offset: int
    text: str


def _encode(
    vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray, dropout: float
) -> pa.Array:
    ids = [np.empty(0, np.int32)]
    lengths = np.zeros(len(texts), np.int64)
    chunks = _iter_text_chunks(vocabulary, texts)
    for batch in batch_by_size(chunks, lambda chunk: len(chunk.text), _CHARS_PER_BATCH):
        rows, offsets, chunk_texts = map(list, zip(*batch))
        start_keys = keys[rows].view(np.uint64) + np.array(offsets, np.uint64)
        batch_ids, counts = _encode_batch(vocabulary, chunk_texts, start_keys, dropout)
        ids.append(batch_ids)
        np.add.at(lengths, rows, counts)
    return list_array(np.concatenate(ids), lengths, nulls=texts.is_null())


def _iter_text_chunks(vocabulary: Vocabulary, texts: pa.Array) -> Iterator[_TextChunk]:
    """Prepend the model's leading space and split long texts at boundaries no merge can cross."""
    for row, text in enumerate(iter_strings(texts)):
        text, start = text and f" {text}", 0
        while start < len(text):
            end = start + _CHARS_PER_BATCH
            while end < len(text):
                mergeable = vocabulary.can_join(
                    _code_points(text[end - 1 : end + _LOOKAHEAD])
                )
                if not mergeable.all():
                    end += int(mergeable.argmin())
                    break
                end += _LOOKAHEAD
            yield _TextChunk(row, start, text[start:end])
            start = end


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def _encode_batch(
    vocabulary: Vocabulary, chunks: list[str], start_keys: np.ndarray, dropout: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of ``chunks`` and the token count per chunk.

    Dropout keys increase by one per character from each chunk's start key.
    """
    text = "".join(chunks)
    lengths = np.array([len(chunk) for chunk in chunks])
    code_points = _code_points(text)
    chunk_starts = np.cumsum(lengths) - lengths
    keys = (start_keys - chunk_starts.view(np.uint64)).repeat(lengths)
    keys += np.arange(len(code_points), dtype=np.uint64)
    is_boundary = np.r_[True, ~vocabulary.can_join(code_points), True]
    is_boundary[chunk_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    symbols = BpeMerger(vocabulary, code_points, keys, dropout).run(
        boundaries[:-1], boundaries[1:]
    )

    # Byte fallback: an out-of-vocabulary character gets one id per UTF-8 byte.
    oov_chars = code_points[symbols == NO_PIECE]
    ids_per_char = (symbols != ABSORBED).astype(np.int64)
    ids_per_char[symbols == NO_PIECE] += np.searchsorted(
        [0x80, 0x800, 0x10000], oov_chars, "right"
    )
    ids = symbols.astype(np.int32).repeat(ids_per_char)
    oov_bytes = oov_chars.astype("<u4").tobytes().decode("utf-32-le").encode()
    ids[ids == NO_PIECE] = vocabulary.piece_of_byte[np.frombuffer(oov_bytes, np.uint8)]
    return ids, np.add.reduceat(ids_per_char, chunk_starts)


def _decode(vocabulary: Vocabulary, sequences: pa.ListArray) -> pa.Array:
    return pa.array(
        (_decode_sequence(vocabulary, ids.values) for ids in sequences), pa.string()
    )


def _decode_sequence(vocabulary: Vocabulary, ids: pa.Array | None) -> str | None:
    if ids is None:
        return None
    piece_ids = ids.drop_null().to_numpy()
    piece_bytes = vocabulary.spellings.take(
        piece_ids[(piece_ids >= 0) & (piece_ids < len(vocabulary))]
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(piece_bytes)], piece_bytes), b""
    )
    return joined[0].as_py().removeprefix(b" ").decode(errors="replace")
