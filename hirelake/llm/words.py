"""Vectorised word splitting and hashing for batches of texts."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex

from hirelake.llm.batches import SLICE_BYTES, item_lengths, sizes_to_offsets

_BASE = 0x9E3779B97F4A7C15
_SPACE, _UNSPACED = 0, 3

# Scripts written without spaces between words. Each character is treated as a word.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@cache
def character_class(pattern: str) -> np.ndarray:
    """Return a boolean mask of the Unicode code points that match a character class."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    mask = np.zeros(sys.maxunicode + 1, bool)
    for run in regex.finditer(
        f"{pattern}+", all_code_points.decode("utf-32-le", "surrogatepass")
    ):
        mask[run.start() : run.end()] = True
    return mask


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` values, in order. The high bits are the best mixed."""
    hashes = np.zeros(max(len(values) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes += values[offset : offset + len(hashes)]
        hashes *= _BASE
    return hashes


@dataclass(frozen=True)
class Words:
    """Concatenated word hashes for a batch of texts. Text ``i`` starts at ``offsets[i]``.

    ``stems`` holds the hashes of the word prefixes, if requested.
    """

    hashes: np.ndarray
    stems: np.ndarray
    offsets: np.ndarray


@dataclass
class WordHasher:
    """Splits texts at character class boundaries and hashes the non-whitespace runs.

    Words use a polynomial hash, so all hashes can be derived from a single prefix sum.
    """

    kinds: np.ndarray
    fold_case: bool
    stem_length: int
    powers: np.ndarray | None = None

    def __call__(self, texts: list[str]) -> Words:
        texts = [text.casefold() for text in texts] if self.fold_case else texts
        joined = " ".join(texts) + " "
        start = 0
        chunks = []
        while start < len(joined):
            end = joined.index(" ", min(start + SLICE_BYTES, len(joined) - 1)) + 1
            word_starts, hashes, stems = self._hash(code_points(joined[start:end]))
            chunks.append((word_starts + start, hashes, stems))
            start = end
        word_starts, hashes, stems = map(np.concatenate, zip(*chunks, strict=True))
        return Words(
            hashes,
            stems,
            np.searchsorted(word_starts, sizes_to_offsets(item_lengths(texts) + 1)),
        )

    def __getstate__(self) -> dict:
        return vars(self) | {"powers": None}

    def _hash(
        self, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start offset, hash and stem hash. The input must end with a space."""
        char_classes = self.kinds.take(characters)
        boundaries = np.flatnonzero(
            np.diff(char_classes, prepend=np.uint8(_SPACE))
            | (char_classes == _UNSPACED)
        )
        word_indices = np.flatnonzero(char_classes[boundaries] != _SPACE)
        starts = boundaries[word_indices]
        ends = boundaries[word_indices + 1]

        powers, inverse_powers = self._powers(len(characters))
        prefix_sums = np.zeros(len(characters) + 1, np.uint64)
        np.cumsum(characters * powers, out=prefix_sums[1:])
        start_sums = prefix_sums[starts]
        scale = inverse_powers[starts]
        hashes = mix64((prefix_sums[ends] - start_sums) * scale)
        if not self.stem_length:
            return starts, hashes, hashes[:0]
        stem_ends = np.minimum(ends, starts + self.stem_length)
        return starts, hashes, mix64((prefix_sums[stem_ends] - start_sums) * scale + 1)

    def _powers(self, count: int) -> np.ndarray:
        """Return the first ``count`` powers of the base and of its inverse, modulo 2**64."""
        if self.powers is None or self.powers.shape[1] < count:
            bases = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
            self.powers = np.cumprod(np.broadcast_to(bases, (2, count + 1024)), axis=1)
        return self.powers[:, :count]


def word_hasher(
    fold_case: bool = True, symbols: bool = False, stem_length: int = 0
) -> WordHasher:
    """Build a hasher for alphanumeric runs and, with ``symbols``, other non-whitespace runs."""
    symbol_mask = character_class(r"\S") & symbols
    class_masks = [
        character_class(_UNSPACED_SCRIPTS),
        character_class(r"[\p{L}\p{M}\p{N}]"),
        symbol_mask,
    ]
    char_classes = np.select(class_masks, [_UNSPACED, 1, 2], _SPACE).astype(np.uint8)
    return WordHasher(char_classes, fold_case, stem_length)
