"""The pieces and merges of a SentencePiece BPE model, as arrays that tasks can carry."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"
NO_PIECE = -1

# The sign that stands for a space in a piece.
_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class Lookup:
    """A mapping between integers that answers whole arrays of keys; ``NO_PIECE`` where it fails."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, mapping: dict[int, int]) -> "Lookup":
        return cls(
            np.array(list(mapping), np.int64), np.array([*mapping.values(), NO_PIECE])
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    @cached_property
    def as_dict(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.values.tolist()))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[self._index.get_indexer(keys)]


@dataclass(frozen=True)
class Vocabulary:
    """What each piece spells, and which pieces merge. A lower rank merges first."""

    spellings: pa.Array
    ranks: np.ndarray
    piece_of_byte: np.ndarray
    piece_of_char: np.ndarray
    merges: Lookup
    inner_char_pairs: Lookup

    def __len__(self) -> int:
        return len(self.ranks)

    def can_join(self, points: np.ndarray) -> np.ndarray:
        """For each two neighbouring code points, whether any piece holds them side by side."""
        return (
            self.inner_char_pairs[points[:-1] * _NUM_CODE_POINTS + points[1:]]
            != NO_PIECE
        )


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Read a model file on this machine, by default the one in the folder ``TOKENIZER_DIR``.

    Raises ``ValueError`` for a model that would lose text: one without byte fallback, or one that
    normalises characters or white space.
    """
    if model_path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"pass a model file, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
            )
        model_path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    piece_of_byte = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = "A  ﬁ\t"
    keeps_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARKER)
    if not (keeps_text and all(map(model.is_byte, piece_of_byte))):
        raise ValueError(f"{model_path} cannot encode every text without loss")

    size = model.get_piece_size()
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    ids = {
        model.id_to_piece(piece).replace(_SPACE_MARKER, " "): piece
        for piece in range(size)
        if not any(test(piece) for test in special)
    }
    spelled = {piece: text.encode() for text, piece in ids.items()}
    spelled |= {piece: bytes([byte]) for byte, piece in enumerate(piece_of_byte)}
    chars = {ord(text): piece for text, piece in ids.items() if len(text) == 1}
    piece_of_char = np.full(max(chars) + 2, NO_PIECE, np.int32)
    piece_of_char[list(chars)] = list(chars.values())
    merges = {
        ids[text[:cut]] * size + ids[text[cut:]]: piece
        for text, piece in ids.items()
        for cut in range(1, len(text))
        if text[:cut] in ids and text[cut:] in ids
    }
    inner = {
        left * _NUM_CODE_POINTS + right: piece
        for text, piece in ids.items()
        for left, right in pairwise(map(ord, text))
        if left in chars and right in chars
    }
    costs = [-model.get_score(piece) for piece in range(size)]
    return Vocabulary(
        spellings=pa.array([spelled.get(piece, b"") for piece in range(size)]),
        ranks=np.unique(costs, return_inverse=True)[1].astype(np.int32),
        piece_of_byte=np.array(piece_of_byte, np.int32),
        piece_of_char=piece_of_char,
        merges=Lookup.of(merges),
        inner_char_pairs=Lookup.of(inner),
    )
