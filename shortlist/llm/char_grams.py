"""TF-IDF features from hashed character n-grams, and a linear classifier that uses them."""

from dataclasses import dataclass

import numpy as np

from shortlist.llm.batches import chunk_text
from shortlist.llm.ftrl import softmax

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
NUM_BUCKETS = 1 << _BUCKET_BITS
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of a text's 1- to 4-grams and the count in each bucket."""
    first, *rest = chunk_text(text)
    if not rest:
        return np.unique(_hash_ngrams(first), return_counts=True)
    counts = sum(
        np.bincount(_hash_ngrams(chunk), minlength=NUM_BUCKETS)
        for chunk in (first, *rest)
    )
    return np.flatnonzero(counts), counts[counts > 0]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's buckets and L2-normalized TF-IDF values, with sublinear term frequency."""
    buckets, counts = count_ngrams(text)
    values = (1 + np.log(counts.astype(np.float32))) * idf[buckets]
    return buckets, values / np.sqrt(values @ values)


@dataclass(frozen=True)
class GramClassifier:
    """A sparse linear language classifier. Buckets with all-zero weights share row 0."""

    languages: list[str]
    idf: np.ndarray
    row_of_bucket: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def of(
        cls, languages: list[str], idf: np.ndarray, weights: np.ndarray
    ) -> "GramClassifier":
        """Build a classifier from a dense ``weights`` matrix with one row per bucket."""
        is_nonzero = weights.any(axis=1)
        weight_rows = np.vstack(
            [np.zeros((1, len(languages)), np.float32), weights[is_nonzero]]
        )
        return cls(
            languages,
            idf,
            np.cumsum(is_nonzero, dtype=np.int32) * is_nonzero,
            weight_rows,
        )

    def logits(self, text: str) -> np.ndarray:
        buckets, values = tf_idf(text, self.idf)
        return (values @ self.weights.take(self.row_of_bucket[buckets], axis=0)).astype(
            np.float64
        )

    def guess(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its calibrated probability."""
        if not (self.languages and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        probabilities = softmax(self.logits(text) / self.temperature)
        return self.languages[probabilities.argmax()], probabilities.max()


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash n-grams to buckets after lowercasing and collapsing ASCII non-letter runs to a space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_separator = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 128)
    )
    is_repeated_separator = np.concatenate(
        [[False], is_separator[1:] & is_separator[:-1]]
    )
    code_points = np.where(is_separator, np.uint32(ord(" ")), code_points)[
        ~is_repeated_separator
    ]
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER)
    return np.concatenate(hashes) >> (32 - _BUCKET_BITS)
