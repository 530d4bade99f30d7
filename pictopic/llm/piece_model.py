"""Compile a SentencePiece model file into a ``Tokenizer``.

The ``sentencepiece`` package is used only for its protobuf schema and is not required on executors.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from pictopic.llm.tokenizer import Tokenizer, is_utf8_start_byte
from pictopic.llm.transducers import (
    WORD_BOUNDARY_MARKER,
    Lexicon,
    BpeAcceptor,
    Normaliser,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# In a unigram model, an out-of-vocabulary character costs this much more than the highest-cost piece.
_BYTE_FALLBACK_PENALTY = 10
_SentencePiece = ModelProto.SentencePiece


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load and compile a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return compile_model(ModelProto.FromString(model_path.read_bytes()))


def compile_model(model: ModelProto) -> Tokenizer:
    """Compile a unigram or byte-pair model with byte fallback. Any other is refused rather than misread."""
    piece_texts = [
        piece.piece.replace(WORD_BOUNDARY_MARKER, " ") for piece in model.pieces
    ]
    piece_types = [piece.type for piece in model.pieces]
    scores = [piece.score for piece in model.pieces]
    vocab = {
        piece_texts[piece_id]: piece_id
        for piece_id, piece_type in enumerate(piece_types)
        if piece_type == _SentencePiece.NORMAL
    }
    byte_to_id = {
        int(piece_texts[piece_id][1:-1], 16): piece_id
        for piece_id, piece_type in enumerate(piece_types)
        if piece_type == _SentencePiece.BYTE
    }
    _check_supported(model, vocab, byte_to_id)
    byte_ids = np.array([byte_to_id[value] for value in range(256)], np.int32)

    if model.trainer_spec.model_type == TrainerSpec.BPE:
        bpe_acceptor = BpeAcceptor(vocab, scores)
        weights = np.where(bpe_acceptor.reachable, 1, np.inf)
    else:
        bpe_acceptor, weights = None, -np.array(scores)
        weights[byte_ids] = (
            weights.max() + _BYTE_FALLBACK_PENALTY
        ) * is_utf8_start_byte(np.arange(256))

    id_to_surface = {piece_id: text.encode() for text, piece_id in vocab.items()}
    id_to_surface |= {
        piece_id: bytes([value]) for value, piece_id in byte_to_id.items()
    }
    id_to_surface[piece_types.index(_SentencePiece.UNKNOWN)] = (
        model.trainer_spec.unk_surface.encode()
    )
    spec = model.normalizer_spec
    return Tokenizer(
        Normaliser(
            _parse_charsmap(spec.precompiled_charsmap),
            spec.remove_extra_whitespaces,
            spec.add_dummy_prefix,
        ),
        Lexicon({text.encode(): piece_id for text, piece_id in vocab.items()}),
        bpe_acceptor,
        weights,
        byte_ids,
        surfaces=pa.array(
            [id_to_surface.get(piece_id, b"") for piece_id in range(len(piece_texts))],
            pa.large_binary(),
        ),
        marked=np.array([text.startswith(" ") for text in piece_texts]),
        unknown_id=piece_types.index(_SentencePiece.UNKNOWN),
        splits_into_words=not any(" " in text.lstrip(" ") for text in vocab),
    )


def _check_supported(
    model: ModelProto, vocab: dict[str, int], byte_to_id: dict[int, int]
) -> None:
    spec = model.trainer_spec
    unsupported_types = {_SentencePiece.USER_DEFINED, _SentencePiece.UNUSED}
    violations = {
        "is neither a unigram nor a byte-pair model": spec.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "has no byte fallback": len(byte_to_id) < 256,
        "has user-defined or unused pieces": any(
            piece.type in unsupported_types for piece in model.pieces
        ),
        "has pieces whose characters are not pieces": not set("".join(vocab))
        <= vocab.keys(),
        "does not mark where words begin": spec.treat_whitespace_as_suffix,
        "does not mark spaces": not model.normalizer_spec.escape_whitespaces,
    }
    if any(violations.values()):
        raise ValueError(
            f"The model {', and '.join(message for message, failed in violations.items() if failed)}."
        )


def _parse_charsmap(charsmap: bytes) -> dict[bytes, bytes]:
    """Parse normalisation rules, serialised as a size header, a double-array trie and null-terminated replacements."""
    if not charsmap:
        return {}
    trie_size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
    replacements = charsmap[4 + trie_size :]
    labels = units & 0x800000FF
    bases = (np.arange(len(units)) ^ ((units >> 10) << ((units & 0x200) >> 6))).tolist()
    arcs: dict[int, list[tuple[bytes, int]]] = {}
    for unit, label in enumerate(labels.tolist()):
        if 0 < label < 256:
            arcs.setdefault(unit ^ label, []).append((bytes([label]), unit))
    rules, stack = {}, [(b"", 0)]
    while stack:
        pattern, unit = stack.pop()
        if units[unit] & 0x100:
            offset = units[bases[unit]] & 0x7FFFFFFF
            rules[pattern] = replacements[offset : replacements.index(0, offset)]
        stack += [
            (pattern + byte, target) for byte, target in arcs.get(bases[unit], ())
        ]
    return rules
