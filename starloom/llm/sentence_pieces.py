"""SentencePiece BPE encoding and decoding, with seeded BPE-dropout (Provilkov et al., 2020).

Encoding starts from single characters and applies candidate merges in priority order: highest score first, then
leftmost. A candidate is skipped if a hash of the seed, document id, position and piece falls below the dropout rate.
A word's segmentation therefore varies by position and seed, but task retries produce the same ids. Without dropout,
the ids match the SentencePiece library.

Text is not normalised and out-of-vocabulary characters use byte fallback, so decoding is lossless. Null text produces
null ids and empty text an empty array. Each input row produces one output row, even with a null id, and duplicate
rows get the same ids. Empty input produces empty output.
"""

import heapq
from array import array
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from starloom.llm.chunks import (
    Columns,
    to_list_array,
    counts_to_offsets,
    make_chunked_udf,
    flatten_lists,
    map_chunks,
    concat_ranges,
    row_sums,
)
from starloom.llm.corpus import (
    doc_id,
    read_table,
    resolve_tokenizer_path,
    sanitize_text,
)
from starloom.llm.piece_model import DEFAULT_MODEL, PieceModel

# Sentinel for a symbol that was merged into the piece on its left, or for a pair that has no merge.
_NONE = -1
_LAST_RANK = np.iinfo(np.int32).max
# Runs of up to this many characters use vectorised merging, and longer ones use a heap. The result is the same.
_SHORT_RUN = 48
_LOW_64_BITS = (1 << 64) - 1


def _dropout_hash(place: np.ndarray | int, piece: np.ndarray | int) -> np.ndarray | int:
    """Return a 32-bit hash that is identical for Python ints and uint64 arrays."""
    mixed = (place * 0x9E3779B97F4A7C15 + piece) & _LOW_64_BITS
    # Mixing steps from the SplitMix64 finaliser.
    mixed = ((mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9) & _LOW_64_BITS
    mixed = ((mixed ^ (mixed >> 27)) * 0x94D049BB133111EB) & _LOW_64_BITS
    return mixed >> 32


@dataclass(frozen=True)
class BpeDropout:
    """The fraction of candidate merges to skip, and the seed that selects them (e.g. the epoch number)."""

    rate: float = 0.1
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.rate <= 1:
            raise ValueError("The dropout rate must lie between 0 and 1.")

    def skips(self, position_keys: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return a mask of skipped merges. A position key is the document key plus the offset of the merge boundary."""
        return _dropout_hash(
            position_keys.view(np.uint64), pieces.astype(np.uint64)
        ) < int(self.rate * 2**32)

    def skips_one(self, place: int, piece: int) -> bool:
        return _dropout_hash(place, piece) < int(self.rate * 2**32)


class PieceCodec:
    """Table-based encoder and decoder for a BPE model with byte fallback."""

    def __init__(self, model: PieceModel):
        if len(model.byte_ids) != 256:
            raise ValueError(
                "Only a model with byte fallback can encode every text without loss."
            )
        ids, self._prefix = model.ids, model.prefix
        self._foreign = len(model.scores)
        self._byte_ids = np.array(
            [model.byte_ids[byte] for byte in range(256)], np.int32
        )
        codepoint_to_id = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._char_ids = np.full(max(codepoint_to_id) + 2, self._foreign, np.int32)
        self._char_ids[list(codepoint_to_id)] = list(codepoint_to_id.values())

        splits = ((piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece)))
        merges = [
            (left, right) for left, right in splits if left in ids and right in ids
        ]
        self._merges = pd.Index(
            [self._pair(ids[left], ids[right]) for left, right in merges], np.int64
        )
        self._merged_ids = np.array(
            [*(ids[left + right] for left, right in merges), _NONE], np.int32
        )
        self._seams = np.unique(
            [self._pair(ids[left[-1]], ids[right[0]]) for left, right in merges]
        )
        ranks = np.unique(np.negative(model.scores), return_inverse=True)[1]
        self._ranks = np.append(ranks, _LAST_RANK).astype(np.int32)

        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in model.byte_ids.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self._foreign)]
        )

    def _pair(self, left, right):
        return left * np.int64(self._foreign + 1) + right

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged_ids[self._merges.get_indexer(self._pair(left, right))]

    def _merge_short(
        self, runs: np.ndarray, position_keys: np.ndarray, dropout: BpeDropout
    ) -> np.ndarray:
        """Merge a batch of equal-length runs, processing the best candidate of every run in each vectorised step."""
        width = runs.shape[1] + 1
        symbols = np.column_stack(
            (runs, np.full(len(runs), self._foreign, np.int32))
        ).ravel()
        next_idx = np.arange(1, len(symbols) + 1)
        prev_idx = next_idx - 2
        candidates = self._merged(symbols, np.roll(symbols, -1))
        ranks = self._ranks[candidates]
        active_runs = np.arange(len(runs))
        while len(active_runs):
            left = active_runs * width + ranks.reshape(-1, width)[active_runs].argmin(
                axis=1
            )
            has_candidate = candidates[left] != _NONE
            active_runs = active_runs[has_candidate]
            left = left[has_candidate]
            pieces, right = candidates[left], next_idx[left]
            candidates[left], ranks[left] = _NONE, _LAST_RANK
            accepted = ~dropout.skips(
                position_keys[active_runs] + (right - active_runs * width), pieces
            )
            left, right = left[accepted], right[accepted]
            symbols[left], symbols[right], candidates[right], ranks[right] = (
                pieces[accepted],
                _NONE,
                _NONE,
                _LAST_RANK,
            )
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            changed = np.concatenate((left, prev_idx[left]))
            candidates[changed] = self._merged(
                symbols[changed], symbols[np.concatenate((next_idx[left], left))]
            )
            ranks[changed] = self._ranks[candidates[changed]]
        return symbols.reshape(-1, width)[:, :-1]

    @cached_property
    def _merges_by_parts(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each mergeable pair to its rank and piece id, as Python ints for faster scalar lookups."""
        left_ids, right_ids = np.divmod(self._merges.to_numpy(), self._foreign + 1)
        pieces = self._merged_ids[:-1]
        return dict(
            zip(
                zip(left_ids.tolist(), right_ids.tolist()),
                zip(self._ranks[pieces].tolist(), pieces.tolist()),
            )
        )

    def _merge_long(self, run: np.ndarray, place: int, dropout: BpeDropout) -> array:
        """Merge a single run using a heap with lazy deletion of stale candidates.

        Each entry packs its rank and position into one integer to keep the heap small for long runs.
        """
        merges = self._merges_by_parts
        width = len(run) + 1
        symbols = array("i", [*run.tolist(), self._foreign])
        next_idx = array("i", range(1, width + 1))
        prev_idx = array("i", range(-1, width - 1))
        candidates, heap = [None] * width, []

        def push_candidate(left: int, right: int) -> None:
            candidates[left] = merge = merges.get((symbols[left], symbols[right]))
            if merge:
                heapq.heappush(heap, merge[0] * width + left)

        for left in range(len(run) - 1):
            push_candidate(left, left + 1)
        while heap:
            rank, left = divmod(heapq.heappop(heap), width)
            if not candidates[left] or candidates[left][0] != rank:
                continue
            piece, right, candidates[left] = candidates[left][1], next_idx[left], None
            if dropout.skips_one(place + right, piece):
                continue
            symbols[left], symbols[right], candidates[right], next_idx[left] = (
                piece,
                _NONE,
                None,
                next_idx[right],
            )
            prev_idx[next_idx[left]] = left
            push_candidate(prev_idx[left], left)
            push_candidate(left, next_idx[left])
        return symbols[:-1]

    def _merge(
        self,
        symbols: np.ndarray,
        position_keys: np.ndarray,
        can_merge: np.ndarray,
        dropout: BpeDropout,
    ) -> None:
        """Apply merges in place. Runs are split at boundaries that no piece spans, so they merge independently."""
        starts = np.flatnonzero(~can_merge)
        lengths = np.diff(starts, append=len(symbols))
        for length in np.unique(lengths[(lengths > 1) & (lengths <= _SHORT_RUN)]):
            indices = starts[lengths == length, None] + np.arange(length)
            symbols[indices] = self._merge_short(
                symbols[indices], position_keys[indices[:, 0]], dropout
            )
        for start, length in zip(
            starts[lengths > _SHORT_RUN], lengths[lengths > _SHORT_RUN]
        ):
            run = slice(start, start + length)
            symbols[run] = self._merge_long(
                symbols[run], int(position_keys[start]), dropout
            )

    def encode(
        self, texts: pa.Array, keys: np.ndarray, dropout: BpeDropout
    ) -> pa.ListArray:
        """Encode non-null texts to token ids. Each text has a 64-bit key that seeds its dropout."""
        prefixed = [self._prefix + text if text else "" for text in texts.to_pylist()]
        joined = "".join(prefixed)
        lengths = np.array([len(text) for text in prefixed])
        offsets = counts_to_offsets(lengths)
        symbols = self._char_ids.take(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), mode="clip"
        )
        can_merge = pc.is_in(
            self._pair(np.roll(symbols, 1), symbols), pa.array(self._seams)
        ).to_numpy(False)
        can_merge[offsets[:-1][lengths > 0]] = False
        self._merge(symbols, concat_ranges(keys, lengths), can_merge, dropout)

        n_ids = (symbols != _NONE).astype(np.int8)
        oov_indices = np.flatnonzero(symbols == self._foreign)
        oov_bytes = [joined[i].encode() for i in oov_indices.tolist()]
        n_ids[oov_indices] = [len(char_bytes) for char_bytes in oov_bytes]
        ids = np.repeat(symbols, n_ids)
        ids[ids == self._foreign] = self._byte_ids[
            np.frombuffer(b"".join(oov_bytes), np.uint8)
        ]
        return to_list_array(ids, counts_to_offsets(row_sums(n_ids, offsets)))

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode lists of token ids to UTF-8 bytes. Control ids produce no output, and invalid ids raise an error."""
        ids, offsets = flatten_lists(id_lists)
        joined = pc.binary_join(
            to_list_array(self._spellings.take(ids), offsets), pa.scalar(b"")
        )
        unprefixed = pc.binary_replace_slice(joined, 0, len(self._prefix), "")
        return pc.if_else(pc.starts_with(joined, self._prefix), unprefixed, joined)


def encode(
    docs: DataFrame, codec: PieceCodec, dropout: BpeDropout = BpeDropout()
) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and ``lossless`` (whether the ids round-trip to the same text)."""

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        ids = codec.encode(chunk["text"], chunk["key"].to_numpy(), dropout)
        lossless = pc.equal(codec.decode(ids), chunk["text"].cast(pa.binary()))
        return {
            "doc_id": chunk["doc_id"],
            "missing": chunk["missing"],
            "ids": ids,
            "lossless": lossless,
        }

    key = xxhash64(lit(dropout.seed).cast("long"), doc_id()).alias("key")
    input_df = docs.select(
        doc_id(), sanitize_text(), key, col("text").isNull().alias("missing")
    )
    return map_chunks(
        input_df,
        encode_chunk,
        "doc_id long, missing boolean, ids array<int>, lossless boolean",
    ).selectExpr(
        "doc_id",
        "if(missing, null, ids) as ids",
        "bigint(size(ids)) as n_tokens",
        "lossless",
    )


def decode(encoded_df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return ``doc_id`` and ``text`` decoded from ``ids``. Null elements are skipped and invalid UTF-8 is replaced."""
    decoded = make_chunked_udf(codec.decode, "binary")(array_compact("ids")).cast(
        "string"
    )
    return encoded_df.select(
        doc_id(), when(col("ids").isNotNull(), make_valid_utf8(decoded)).alias("text")
    )


def load_default_codec(tokenizer_dir: str | None = None) -> PieceCodec:
    return PieceCodec(
        PieceModel.load(resolve_tokenizer_path(DEFAULT_MODEL, tokenizer_dir))
    )


def encoded_documents(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document using the default vocabulary and a dropout rate of 0.1, with a round-trip check."""
    return encode(
        read_table(spark, corpus_dir, "documents"), load_default_codec(tokenizer_dir)
    )
