"""Load the vocabulary of a trained SentencePiece model."""

from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary.

    ``ids`` maps text pieces (with literal spaces) to token ids, and ``byte_ids`` maps byte values to byte-fallback
    token ids. ``scores`` is indexed by token id. ``prefix`` is the space the model prepends to each text, if any.
    """

    ids: dict[str, int]
    byte_ids: dict[int, int]
    scores: list[float]
    prefix: str

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        model = SentencePieceProcessor(model_file=path)
        ids, byte_ids = {}, {}
        for token_id in range(len(model)):
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                byte_ids[int(piece.strip("<>"), 16)] = token_id
            elif not (
                model.is_control(token_id)
                or model.is_unknown(token_id)
                or model.is_unused(token_id)
            ):
                ids[piece.replace(_SPACE_MARK, " ")] = token_id
        prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""
        return cls(
            ids,
            byte_ids,
            [model.get_score(token_id) for token_id in range(len(model))],
            prefix,
        )
