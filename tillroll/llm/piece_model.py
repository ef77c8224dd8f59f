"""Load the vocabulary, piece scores and normalisation settings from a SentencePiece model file."""

from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from tillroll.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    segment_sums,
)

# The character that represents a space inside pieces.
SPACE_MARKER = "▁"
# A merge is encoded as rank * PLACES + position, where position is the offset in the word at which two pieces join.
PLACES = 2**16

# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10


def _get_bpe_merges(piece: str, ranks: dict[str, int]) -> list[int]:
    """Return the BPE merges that build the piece from its characters, or an empty list if it is unreachable."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    max_rank = 0
    while len(boundaries) > 2:
        pairs = [
            (piece[start:end], pos)
            for start, pos, end in zip(boundaries, boundaries[1:], boundaries[2:])
        ]
        candidates = [(ranks[merged], pos) for merged, pos in pairs if merged in ranks]
        if not candidates:
            return []
        rank, pos = min(candidates)
        # A merge cannot precede the merges that produce its inputs.
        max_rank = max(max_rank, rank)
        merges.append(max_rank * PLACES + pos)
        boundaries.remove(pos)
    return merges


@dataclass(frozen=True)
class PieceModel:
    """A serialisable SentencePiece model that can be sent to executors. Create one with :func:`read_model`.

    ``pieces`` holds the normal pieces, with literal spaces, aligned with ``scores`` and ``ids``. ``surfaces`` maps
    each id to its decoded bytes. ``byte_ids`` is empty unless the model uses byte fallback.
    """

    definition: bytes
    is_bpe: bool
    adds_space: bool
    pieces: pa.BinaryArray
    scores: np.ndarray
    ids: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray
    surfaces: pa.BinaryArray
    partable: np.ndarray

    def piece_table(self) -> pa.Table:
        """Return each multi-character ``piece``, its ``cost`` relative to its characters, and its ``merges``."""
        scores = dict(
            zip(self.pieces.cast(pa.string()).to_pylist(), self.scores.tolist())
        )
        if self.is_bpe:
            ranks = dict(
                zip(scores, np.unique(-self.scores, return_inverse=True)[1].tolist())
            )
            rows = [(piece, 0.0, _get_bpe_merges(piece, ranks)) for piece in scores]
        else:
            unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
            rows = [
                (
                    piece,
                    sum(scores.get(char, unknown_score) for char in piece) - score,
                    list(range(1, len(piece))),
                )
                for piece, score in scores.items()
            ]
        schema = pa.schema(
            {"piece": pa.string(), "cost": pa.float64(), "merges": pa.list_(pa.int64())}
        )
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows if row[2]], schema
        )

    def normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    def words(
        self, texts: pa.Array, normaliser: SentencePieceProcessor
    ) -> tuple[pa.BinaryArray, np.ndarray]:
        """Normalise texts and split at boundaries no piece can span. Return the words and the word count per text."""
        normalised = [
            normaliser.normalize(text).replace(SPACE_MARKER, " ") if text else ""
            for text in texts.to_pylist()
        ]
        data, text_offsets = get_bytes_and_offsets(pa.array(normalised, pa.string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.partable.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, word_offsets), np.diff(
            np.searchsorted(word_offsets, text_offsets)
        )

    def piece_sizes(self, words: list[str]) -> list[bytes]:
        """Tokenize each normalised word with the SentencePiece library and return the byte lengths of its pieces."""
        proto = model_format.ModelProto.FromString(self.definition)
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.add_dummy_prefix = (
            proto.normalizer_spec.remove_extra_whitespaces
        ) = False
        processor = SentencePieceProcessor(model_proto=proto.SerializeToString())

        def get_sizes(piece: str) -> list[int]:
            piece_id = processor.piece_to_id(piece)
            parts = piece if piece_id == self.unknown_id else [piece]
            return (
                [1]
                if processor.is_byte(piece_id)
                else [len(part.replace(SPACE_MARKER, " ").encode()) for part in parts]
            )

        return [
            bytes(
                chain.from_iterable(
                    map(get_sizes, processor.encode(word, out_type=str))
                )
            )
            for word in words
        ]

    def ids_of(self, words: pa.BinaryArray, piece_sizes: np.ndarray) -> pa.BinaryArray:
        """Return the packed 32-bit ids for each word, given the byte lengths of all pieces in order."""
        data, word_offsets = get_bytes_and_offsets(words)
        offsets = sizes_to_offsets(piece_sizes)
        vocab_indices = pc.index_in(to_binary_array(data, offsets), self.pieces)
        ids = (
            pa.array(self.ids).take(vocab_indices).fill_null(self.unknown_id).to_numpy()
        )
        counts = np.ones(len(ids), np.int64)
        if len(self.byte_ids):
            is_unknown = ids == self.unknown_id
            counts[is_unknown] = piece_sizes[is_unknown]
            ids = np.repeat(ids, counts)
            ids[ids == self.unknown_id] = self.byte_ids[
                data[concat_ranges(offsets[:-1][is_unknown], counts[is_unknown])]
            ]
        return to_binary_array(
            ids,
            sizes_to_offsets(counts)[np.searchsorted(offsets, word_offsets)]
            * ids.itemsize,
        )

    def id_lists(
        self, word_ids: pa.BinaryArray, words_per_text: np.ndarray
    ) -> pa.ListArray:
        """Concatenate per-word ids into one list per text. Consecutive unknown characters collapse to a single id."""
        data, offsets = get_bytes_and_offsets(word_ids)
        ids = data.view(np.int32)
        offsets = offsets[sizes_to_offsets(words_per_text)] // 4
        if len(self.byte_ids):
            return to_list_array(ids, offsets)
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.unknown_id) | (ids[:-1] != self.unknown_id)
        keep_mask[offsets] = True
        return to_list_array(
            ids[keep_mask[:-1]], sizes_to_offsets(segment_sums(keep_mask[:-1], offsets))
        )

    def texts_of(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text."""
        ids = pc.list_flatten(id_lists).fill_null(self.unknown_id).to_numpy()
        surfaces = self.surfaces.take(
            np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        )
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        joined = pc.binary_join(to_list_array(surfaces, sizes_to_offsets(sizes)), b"")
        texts = [text.decode(errors="replace") for text in joined.to_pylist()]
        texts = [text.removeprefix(" ") for text in texts] if self.adds_space else texts
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


def _build_split_mask(pieces: list[bytes]) -> np.ndarray:
    """Mark the byte pairs that are safe to split: the second byte starts a character and no piece contains the pair."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        can_split[pair] = False
    return can_split


def read_model(path: str) -> PieceModel:
    """Read a BPE or unigram model that treats whitespace as a prefix and has no user-defined or unused pieces."""
    model_bytes = Path(path).read_bytes()
    proto = model_format.ModelProto.FromString(model_bytes)
    types = model_format.ModelProto.SentencePiece.Type
    spec = proto.trainer_spec
    if (
        spec.model_type not in (spec.BPE, spec.UNIGRAM)
        or spec.treat_whitespace_as_suffix
        or any(
            piece.type in (types.USER_DEFINED, types.UNUSED) for piece in proto.pieces
        )
    ):
        raise ValueError(
            "need a BPE or unigram model with leading spaces and no user-defined or unused pieces"
        )

    def decode_piece(piece_type: int, piece: str) -> bytes:
        if piece_type == types.BYTE:
            return bytes([int(piece.strip("<>"), 16)])
        return (
            {
                types.NORMAL: piece.replace(SPACE_MARKER, " "),
                types.UNKNOWN: spec.unk_surface,
            }
            .get(piece_type, "")
            .encode()
        )

    def get_ids(piece_type: int) -> list[int]:
        return [
            piece_id
            for piece_id, piece in enumerate(proto.pieces)
            if piece.type == piece_type
        ]

    surfaces = [decode_piece(piece.type, piece.piece) for piece in proto.pieces]
    normal_ids = get_ids(types.NORMAL)
    pieces = [surfaces[piece_id] for piece_id in normal_ids]
    return PieceModel(
        definition=model_bytes,
        is_bpe=spec.model_type == spec.BPE,
        adds_space=proto.normalizer_spec.add_dummy_prefix,
        pieces=pa.array(pieces, pa.binary()),
        scores=np.array([proto.pieces[piece_id].score for piece_id in normal_ids]),
        ids=np.array(normal_ids, np.int32),
        unknown_id=get_ids(types.UNKNOWN)[0],
        byte_ids=np.array(
            sorted(get_ids(types.BYTE), key=surfaces.__getitem__), np.int32
        ),
        surfaces=pa.array(surfaces, pa.binary()),
        partable=_build_split_mask(pieces),
    )
