"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Uses LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021): a vocabulary trie in which each node stores a
failure link to follow when the next character does not match, and the number of tokens emitted by following it.

Words are split on ASCII whitespace, and a word that cannot be tokenized counts as one unknown token. Null or blank
text has no tokens. Each input row produces one output row, even with a null id; empty input produces empty output.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.llm.chunks import Columns, map_chunks
from starloom.llm.corpus import (
    doc_id,
    read_table,
    resolve_tokenizer_path,
    sanitize_text,
)
from starloom.llm.piece_model import DEFAULT_MODEL, PieceModel
from starloom.llm.words import Words

_WORD_START, _WORD_REST, _DEAD_END = 0, 1, -1


class PieceCounter:
    """LinMaxMatch token counter for a vocabulary of word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_WORD_REST, piece) for piece in continuation_pieces
        }
        self._fallback, self._popped = [_DEAD_END] * len(self._edges), [0] * len(
            self._edges
        )
        queue = deque((_WORD_START, _WORD_REST))
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                inherited = self._step(
                    self._fallback[parent], self._popped[parent], char
                )
                self._fallback[node], self._popped[node] = (
                    (_WORD_REST, 1) if node in terminal_nodes else inherited
                )
                queue.append(node)

    @classmethod
    def from_word_pieces(cls, path: str, prefix: str = "##") -> "PieceCounter":
        """Load a WordPiece vocabulary with one piece per line, where ``prefix`` marks continuation pieces."""
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        continuation_pieces = [
            piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
        ]
        return cls(
            (piece for piece in pieces if not piece.startswith(prefix)),
            continuation_pieces,
        )

    @classmethod
    def from_sentence_pieces(cls, model: PieceModel) -> "PieceCounter":
        """Build a counter from a SentencePiece model.

        Pieces with a leading space start a word and the rest continue one; a single character can do both.
        """
        continuation_pieces = [piece for piece in model.ids if " " not in piece]
        initial_pieces = [piece[1:] for piece in model.ids if piece.startswith(" ")]
        return cls(
            initial_pieces
            + [piece for piece in continuation_pieces if len(piece) == 1],
            continuation_pieces,
        )

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            node = self._edges[node].setdefault(char, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _step(self, node: int, count: int, char: str) -> tuple[int, int]:
        """Follow failure links until ``char`` matches, and return the next node and the updated token count."""
        while node != _DEAD_END and char not in self._edges[node]:
            node, count = self._fallback[node], count + self._popped[node]
        return (_DEAD_END if node == _DEAD_END else self._edges[node][char]), count

    def count(self, word: str) -> int:
        """Return the number of longest-match-first tokens in a word, or 0 if it cannot be tokenized."""
        node, count = _WORD_START, 0
        for char in word:
            if next_node := self._edges[node].get(char):
                node = next_node
                continue
            node, count = self._step(node, count, char)
            if node == _DEAD_END:
                return 0
        while node not in (_WORD_REST, _DEAD_END):
            node, count = self._fallback[node], count + self._popped[node]
        return count if node == _WORD_REST else 0


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` (words mapped to the unknown token)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        token_counts = np.fromiter(
            map(counter.count, words.vocabulary.to_numpy(zero_copy_only=False)),
            np.int32,
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_tokens": words.totals(np.maximum(token_counts, 1)),
            "n_unknown": words.totals(token_counts == 0),
        }

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_chunks(docs.select(doc_id(), sanitize_text()), count_batch, schema)


def token_report(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using the default vocabulary."""
    counter = PieceCounter.from_sentence_pieces(
        PieceModel.load(resolve_tokenizer_path(DEFAULT_MODEL, tokenizer_dir))
    )
    return count_tokens(read_table(spark, corpus_dir, "documents"), counter)
