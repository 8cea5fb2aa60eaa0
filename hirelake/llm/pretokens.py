"""Pre-tokenization for byte-level BPE, with cached encoding of distinct pre-tokens."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from hirelake.llm.batches import (
    to_binary_array,
    flatten_bytes,
    item_lengths,
    to_list_array,
    sizes_to_offsets,
    text_slices,
)
from hirelake.llm.words import character_class, code_points

# Pre-tokens are the matches of this regex, but are computed here from character classes instead.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)

_BYTES_AT_ONCE = 4 << 20
_REMEMBERED_BYTES = 32 << 20


def pretoken_classes() -> np.ndarray:
    """Build the lookup table from code point to character class used by ``pretokens``."""
    masks = [
        character_class(pattern) for pattern in (r"\p{L}", r"\p{N}", r"\p{White_Space}")
    ]
    return np.select(masks, [_LETTER, _NUMBER, _WHITE], _OTHER).astype(np.uint8)


def pretokens(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of all pre-tokens, and each text's offsets into that array."""
    data, text_offsets = flatten_bytes(texts)
    boundaries, byte_offset = [], 0
    for chunk in text_slices([texts]):
        chunk_bytes, _ = flatten_bytes(chunk)
        char_offsets = np.flatnonzero(chunk_bytes & 0xC0 != 0x80)
        boundaries.append(
            (
                char_offsets[_pretoken_starts(chunk.to_pylist(), classes)] + byte_offset
            ).astype(np.int32)
        )
        byte_offset += len(chunk_bytes)
    boundaries = np.concatenate([*boundaries, text_offsets[-1:]])
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def encode_by_pretoken(
    batches: Iterable[pa.Array],
    classes: np.ndarray,
    encode: Callable[[pa.BinaryArray], pa.ListArray],
) -> Iterator[pa.ListArray]:
    """Yield each text's token ids in input order, calling ``encode`` on distinct pre-tokens.

    Most pre-tokens repeat, so their ids are cached. The cache is cleared when it exceeds 32 MB.
    """
    cache_keys = pa.array([], pa.binary())
    cached_ids = pa.array([], pa.list_(pa.int32()))
    for texts in text_slices(batches, _BYTES_AT_ONCE):
        if cache_keys.nbytes + cached_ids.nbytes > _REMEMBERED_BYTES:
            cache_keys = cache_keys[:0]
            cached_ids = cached_ids[:0]
        pieces, offsets = pretokens(texts, classes)
        dict_array = pa.concat_arrays([cache_keys, pieces]).dictionary_encode()
        if len(dict_array.dictionary) > len(cache_keys):
            cached_ids = pa.concat_arrays(
                [cached_ids, encode(dict_array.dictionary[len(cache_keys) :])]
            )
        token_ids = cached_ids.take(dict_array.indices[len(cache_keys) :])
        cache_keys = dict_array.dictionary
        yield to_list_array(token_ids.values, token_ids.offsets.to_numpy()[offsets])


def _pretoken_starts(texts: list[str], classes: np.ndarray) -> np.ndarray:
    """Return the character offset of each pre-token in the concatenated texts."""
    characters = code_points("".join(texts) + "\0\0\0")
    char_classes = classes.take(characters)
    n_chars = len(characters) - 3
    is_text_start = np.zeros(len(characters), bool)
    is_text_start[sizes_to_offsets(item_lengths(texts))] = True

    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    ends_whitespace = (
        (char_classes[:-1] == _WHITE)
        & (char_classes[1:] != _WHITE)
        & ~is_text_start[1:]
    )
    is_start = is_text_start.copy()
    is_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        characters[:-1] != ord(" ")
    )
    is_start[:-1] |= ends_whitespace

    apostrophes = np.flatnonzero(is_start & (characters == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (characters[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_start[:n_chars])
