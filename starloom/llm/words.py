"""Dictionary-encode the words in a batch of texts, so each distinct word is processed once per batch."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starloom.llm.chunks import counts_to_offsets, concat_ranges, row_sums

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and keep only letters, combining marks and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


def sorted_unique_per_row(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct values of each row."""
    sorted_rows = (np.sort(values[start:end]) for start, end in pairwise(offsets))
    return [
        np.concatenate((row[:1], row[1:][row[1:] != row[:-1]])) for row in sorted_rows
    ]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` indexes into ``vocabulary``, and ``bounds`` holds per-text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            counts_to_offsets(word_lists.value_lengths().to_numpy()),
        )
        return words.spelt(words.vocabulary)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spelt(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the vocabulary replaced, dropping words that map to an empty string."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        return Words(
            vocabulary,
            self.codes[is_nonempty],
            counts_to_offsets(row_sums(is_nonempty, self.bounds)),
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one per vocabulary entry) over the words of each text."""
        return row_sums(word_values[self.codes], self.bounds)

    def _windows(self, width: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the codes shifted by each sliding-window position, the window start indices and per-text offsets.

        Windows never span texts. Non-empty texts shorter than ``width`` are padded with an out-of-vocabulary code.
        """
        padding = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        codes = np.insert(
            self.codes, np.repeat(self.bounds[1:], padding), len(self.vocabulary)
        )
        lengths = self.counts + padding
        n_windows = np.maximum(lengths - width + 1, 0)
        shifted_codes = [
            codes[shift : len(codes) - width + 1 + shift] for shift in range(width)
        ]
        return (
            shifted_codes,
            concat_ranges(counts_to_offsets(lengths)[:-1], n_windows),
            counts_to_offsets(n_windows),
        )

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of all ``width``-word shingles and per-text offsets. A shorter text is one shingle."""
        shifted_codes, starts, offsets = self._windows(width)
        word_hashes = np.append(hash_strings(self.vocabulary), _HASH_MULTIPLIER)
        hashes = word_hashes[shifted_codes[0]]
        for codes in shifted_codes[1:]:
            hashes *= _HASH_MULTIPLIER
            hashes += word_hashes[codes]
        return hashes[starts], offsets

    def shingle_numbers(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``shingle_hashes``, but return compact, collision-free ids that are valid only within this batch."""
        shifted_codes, starts, offsets = self._windows(width)
        shingle_ids = shifted_codes[0]
        for codes in shifted_codes[1:]:
            composite_keys = (
                shingle_ids.astype(np.int64) * (len(self.vocabulary) + 1) + codes
            )
            shingle_ids = (
                pa.array(composite_keys).dictionary_encode().indices.to_numpy()
            )
        return shingle_ids[starts], offsets
