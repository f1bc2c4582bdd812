"""Reading SentencePiece models and cutting texts where pieces never join.

A model writes a space as ``▁`` and puts one before the text. No piece of a
model trained with whitespace splitting has a ``▁`` behind another character, so
the tokens of a *marked word* (``▁`` signs and what follows them) do not depend
on its neighbours, and each distinct marked word needs encoding only once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import sentencepiece
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
_WORD = re.compile(f"{MARK}+[^{MARK}]*")
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6
_BPE = 2


def marked_words(text: str) -> list[str]:
    """The marked words of a text, in order; together they are the whole text."""
    return _WORD.findall(MARK + text.replace(" ", MARK)) if text else []


@lru_cache(maxsize=2)
def library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The installed library with this model, loaded once in each Python process."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_model(path: str) -> bytes:
    """The bytes of a model file, checked for what this package relies on."""
    with open(path, "rb") as file:
        model = file.read()
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError(f"{path}: only models that leave the text as it is are supported")
    if any(MARK in p.piece.lstrip(MARK) for p in proto.pieces if p.type == _NORMAL):
        raise ValueError(f"{path}: some pieces span several words")
    if any(p.type == _USER_DEFINED for p in proto.pieces):
        raise ValueError(f"{path}: user-defined pieces are not supported")
    return model


@dataclass(frozen=True)
class Vocabulary:
    """What encoding and decoding need of a model; small enough to broadcast."""

    scores: dict[str, float]  # of the pieces that can be chosen
    ids: dict[str, int]
    byte_ids: list[int]  # of the 256 single-byte pieces; empty if the model has none
    unknown_id: int
    surfaces: list[bytes]  # the text of each id, a space for each mark
    merges: bool  # byte-pair model: pieces arise from merges, not from the best total

    @classmethod
    def of(cls, model: bytes) -> Vocabulary:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        normal = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        as_bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        surfaces = [
            p.piece.replace(MARK, " ").encode() if p.type == _NORMAL
            else bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE
            else " ⁇ ".encode() if p.type == _UNKNOWN
            else b""
            for p in proto.pieces
        ]
        return cls(
            scores={k: s for k, (_, s) in normal.items()},
            ids={k: i for k, (i, _) in normal.items()},
            byte_ids=[as_bytes[b] for b in range(256)] if as_bytes else [],
            unknown_id=next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN),
            surfaces=surfaces,
            merges=proto.trainer_spec.model_type == _BPE,
        )
