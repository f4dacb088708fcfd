"""Dense text features for toxicity classification."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shortlist.llm.batches import CHUNK_CHARS, chunk_text, batch_by_size, iter_strings

# Lexicon strength thresholds. Each density feature counts the terms at or above one threshold.
SCORE_TIERS = (1.0, 1.6, 2.4, 3.4)
FEATURES = [
    *(f"{kind}_density_{tier}" for kind in ("word", "stem") for tier in SCORE_TIERS),
    "second_person",
    "near_second_person",
    "capitals",
    "exclaimed",
    "punctuation",
    "disguised",
    "strong_terms",
    "words",
]

_STEM_LENGTHS = (4, 6)
_CONTEXT_WINDOW_WORDS = 4
_STRIP_PUNCTUATION = punctuation + "¡¿«»“”„‘’…–—"
# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "!": "i",
    "3": "e",
    "4": "a",
    "@": "a",
    "5": "s",
    "$": "s",
}
_OBFUSCATION_PATTERN = r"\pL[0-9!@$*#]+\pL"
# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = (
    "you your yours yourself you're u ur du dich dir dein deine euch "
    "tu toi ton vous votre tú usted ustedes vosotros"
).split()


@dataclass(frozen=True)
class Lexicon:
    """Words and stems that indicate toxicity, each with a strength. Stems end in a space."""

    terms: pa.Array
    strengths: np.ndarray

    def strength_of(self, terms: pa.Array) -> np.ndarray:
        """Look up the strength of each term, returning 0 for out-of-vocabulary terms."""
        return np.r_[self.strengths, 0][
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        ]


class Tokens:
    """Tokenized text chunks, dictionary-encoded so expensive steps run once per distinct token."""

    def __init__(self, rows: list[int], texts: list[str]) -> None:
        split = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
        non_empty = pc.not_equal(split.flatten(), "")
        encoded = split.flatten().filter(non_empty).dictionary_encode()
        self.row = np.array(rows)[
            split.value_parent_indices().filter(non_empty).to_numpy()
        ]
        self.spelling = encoded.indices.to_numpy().astype(np.intp)

        self.spellings = encoded.dictionary
        self.bare = pc.utf8_trim(self.spellings, _STRIP_PUNCTUATION)
        self.disguised = pc.match_substring_regex(self.bare, _OBFUSCATION_PATTERN)
        lower = pc.utf8_lower(self.bare)
        deobfuscated = lower.filter(self.disguised)
        for symbol, letter in _LEETSPEAK_MAP.items():
            deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
        self.words = pc.replace_with_mask(lower, self.disguised, deobfuscated)
        self.stems = [
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.words, 0, length), "", " "
            )
            for length in _STEM_LENGTHS
        ]

    @classmethod
    def of(cls, texts: pa.Array) -> Iterator["Tokens"]:
        """Tokenize ``texts`` in batches of bounded size."""
        chunks = (
            (row, chunk)
            for row, text in enumerate(iter_strings(texts))
            for chunk in chunk_text(text)
        )
        for batch in batch_by_size(chunks, lambda entry: len(entry[1]), CHUNK_CHARS):
            yield cls(*map(list, zip(*batch)))


def count_terms(texts: pa.Array) -> Iterator[pa.Table]:
    """Yield counts (``uses``) by ``row`` and ``term`` (word or stem) for each batch of chunks."""
    for tokens in Tokens.of(texts):
        for terms in (tokens.words, *tokens.stems):
            occurrences = pa.table(
                {"row": tokens.row, "term": terms.take(tokens.spelling)}
            )
            grouped = occurrences.group_by(["row", "term"], use_threads=False)
            yield grouped.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "uses"}
            )


def dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. The last two are counts, the rest per-word rates."""
    totals = np.zeros((len(texts), len(FEATURES)))
    for tokens in Tokens.of(texts):
        rows, starts = np.unique(tokens.row, return_index=True)
        for column, values in enumerate(_token_features(tokens, lexicon)):
            totals[rows, column] += np.add.reduceat(values, starts, dtype=np.int64)
    totals[:, :-2] /= np.maximum(totals[:, -1:], 1)
    return totals


def _token_features(tokens: Tokens, lexicon: Lexicon) -> list[np.ndarray]:
    """Compute each token's contribution to each of the ``FEATURES``."""

    def map_to_tokens(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return np.asarray(vocab_values)[tokens.spelling]

    word_strength = map_to_tokens(lexicon.strength_of(tokens.words))
    stem_strength = map_to_tokens(
        np.max([lexicon.strength_of(stems) for stems in tokens.stems], axis=0)
    )
    is_strong = np.maximum(word_strength, stem_strength) >= SCORE_TIERS[2]
    is_second_person = map_to_tokens(pc.is_in(tokens.words, pa.array(_SECOND_PERSON)))
    word_lengths = pc.utf8_length(tokens.bare)
    return [
        *(
            strength >= tier
            for strength in (word_strength, stem_strength)
            for tier in SCORE_TIERS
        ),
        is_second_person,
        is_strong & _is_near_flagged_token(is_second_person, tokens.row),
        map_to_tokens(
            pc.and_(pc.utf8_is_upper(tokens.bare), pc.greater(word_lengths, 1))
        ),
        map_to_tokens(pc.match_substring(tokens.spellings, "!")),
        map_to_tokens(pc.subtract(pc.utf8_length(tokens.spellings), word_lengths)),
        map_to_tokens(tokens.disguised),
        is_strong,
        np.ones_like(is_strong),
    ]


def _is_near_flagged_token(is_flagged: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return a mask of tokens within the context window of a flagged token in the same text."""
    is_near = np.zeros_like(is_flagged)
    positions = np.flatnonzero(is_flagged)
    for offset in range(-_CONTEXT_WINDOW_WORDS, _CONTEXT_WINDOW_WORDS + 1):
        neighbors = (positions + offset).clip(0, len(is_flagged) - 1)
        is_near[neighbors[row_ids[neighbors] == row_ids[positions]]] = True
    return is_near
