"""Byte-level BPE encoding and decoding using a pretrained merge rank table.

The distinct pre-tokens in a batch are stored as a single linked list of symbols. Mergeable pairs
are kept in a bucket queue keyed by rank. A hierarchical bitmap finds the lowest non-empty bucket,
and all of its positions are merged in one vectorized step. Entries invalidated by other merges are
skipped when popped. As a result, a million-byte pre-token takes barely more steps than a word.
"""

import base64
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.llm.batches import (
    to_binary_array,
    flat,
    flatten_bytes,
    to_list_array,
    run_starts,
    slice_by_size,
    sanitize_text,
)
from hirelake.llm.pretokens import encode_by_pretoken, pretoken_classes

_TOKENS_PER_BATCH = 1 << 20


class RankQueue:
    """Bucket queue of positions keyed by rank, with a hierarchical bitmap of non-empty buckets.

    Each bit in the first level tracks a bucket. Each bit in a higher level tracks a 64-bit word in
    the level below.
    """

    def __init__(self, n_ranks: int):
        self.n_ranks = n_ranks
        self.buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self.levels = [[0] * (n_ranks // 64 + 1)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * (len(self.levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self.levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, ignoring ranks >= ``n_ranks``."""
        order = np.flatnonzero(ranks < self.n_ranks)
        order = order[np.argsort(ranks[order])]
        ranks, positions = ranks[order], positions[order]
        for start, end in pairwise([*run_starts(ranks).tolist(), len(ranks)]):
            rank = int(ranks[start])
            if rank not in self.buckets:
                bit = rank
                for words in self.levels:
                    words[bit >> 6] |= 1 << (bit & 63)
                    bit >>= 6
            self.buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and sorted positions.

        The bucket is located by following the lowest set bit of one word per level.
        """
        rank = 0
        for words in reversed(self.levels):
            word = words[rank]
            rank = (rank << 6) + (word & -word).bit_length() - 1
        bit = rank
        for words in self.levels:
            words[bit >> 6] &= ~(1 << (bit & 63))
            bit >>= 6
            if words[bit]:
                break
        return rank, np.sort(np.concatenate(self.buckets.pop(rank)))


class Vocabulary:
    """BPE vocabulary indexed by rank.

    Adjacent tokens are merged, lowest rank first, if their concatenated bytes form a token.
    ``size`` is the highest rank plus one and also serves as the "no token" sentinel.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each single byte"
            )
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(tokens_by_rank.get, range(self.size)), pa.binary())
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pairs, merged = np.array(
            [*sorted(merges), (np.iinfo(np.int64).max, self.size)]
        ).T
        self.pairs = pairs.copy()
        self.merged = merged.astype(np.int32)

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair, or ``size`` if the pair cannot be merged."""
        pairs = np.int64(left) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.merged[indices], self.size)

    def encode(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        """Encode each pre-token as token ids. Pre-tokens in the vocabulary are never split."""
        data, offsets = flatten_bytes(pretokens)
        token_ids = pc.index_in(pretokens, self.tokens).fill_null(self.size).to_numpy()
        is_token = token_ids < self.size
        symbols = np.where(
            np.repeat(is_token, np.diff(offsets)), self.size, self.byte_ranks[data]
        )
        symbols[offsets[:-1][is_token]] = token_ids[is_token]

        # Surround each pre-token with sentinels so merges cannot cross its boundaries.
        symbols = np.insert(symbols, offsets, self.size)
        self._merge(symbols, boundaries := offsets + np.arange(len(offsets)))
        token_positions = np.flatnonzero(symbols < self.size)
        return to_list_array(
            symbols[token_positions], np.searchsorted(token_positions, boundaries)
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        values, offsets = flat(ids)
        tokens = self.tokens.take(
            pa.array(values, mask=(values < 0) | (values >= self.size))
        )
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        data, byte_offsets = flatten_bytes(tokens)
        return to_binary_array(data, byte_offsets[offsets])

    def _merge(self, symbols: np.ndarray, boundaries: np.ndarray) -> None:
        """Apply merges in place, replacing the second symbol of each pair with the sentinel."""
        positions = np.arange(len(symbols), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        pair_ranks = np.append(
            self.rank_of(symbols[:-1], symbols[1:]), np.int32(self.size)
        )
        queue = RankQueue(self.size)
        queue.push(pair_ranks, positions)
        while queue:
            rank, candidates = queue.pop()
            candidates = candidates[pair_ranks[candidates] == rank]
            if not len(candidates):
                continue
            starts = _drop_overlapping_pairs(candidates, next_pos[candidates])
            left_pos = prev_pos[starts]
            right_pos = next_pos[next_pos[starts]]
            left_ranks = self.rank_of(symbols[left_pos], rank)
            right_ranks = self.rank_of(rank, symbols[right_pos])
            adjacent = np.flatnonzero(right_pos[:-1] == starts[1:])
            adjacent_rank = self.rank_of(rank, rank) if len(adjacent) else self.size

            # If the table was edited after training, a merge can create a lower-ranked pair that
            # must be merged next. In that case, apply one merge per pre-token and requeue the rest.
            if min(left_ranks.min(), right_ranks.min(), adjacent_rank) < rank:
                queue.push(pair_ranks[candidates], candidates)
                leftmost = run_starts(np.searchsorted(boundaries, starts))
                starts = starts[leftmost]
                right_pos = right_pos[leftmost]
                adjacent = adjacent[:0]
                left_ranks = left_ranks[leftmost]
                right_ranks = right_ranks[leftmost]

            removed = next_pos[starts]
            symbols[starts], next_pos[starts], prev_pos[right_pos] = (
                rank,
                right_pos,
                starts,
            )
            symbols[removed] = pair_ranks[removed] = self.size
            right_ranks[adjacent], left_ranks[adjacent + 1] = adjacent_rank, self.size
            left_pos = prev_pos[starts]
            pair_ranks[left_pos] = left_ranks
            pair_ranks[starts] = right_ranks
            queue.push(
                np.concatenate([left_ranks, right_ranks]),
                np.concatenate([left_pos, starts]),
            )


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``.tiktoken`` file with one Base64-encoded token and its rank per line.

    The file only needs to exist on the driver.
    """
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of token ids, without truncation.

    Null or empty text yields an empty array, and special tokens are treated as ordinary text. The
    result is a column expression that depends on no other row or column and requires no shuffle.
    """
    char_classes = pretoken_classes()

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_by_pretoken(batches, char_classes, vocabulary.encode)

    return F.arrow_udf(encode_texts, "array<int>")(sanitize_text(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null yields empty bytes; an unknown id raises."""

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_size(
                batch.value_lengths().fill_null(0).to_numpy(), _TOKENS_PER_BATCH
            ):
                yield vocabulary.decode(batch[rows])

    return F.arrow_udf(decode_ids, "binary")(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` bytes, for validating a vocabulary.

    Uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
    """
    char_classes = pretoken_classes()

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode_by_pretoken(batches, char_classes, vocabulary.encode):
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

    return F.arrow_udf(encode_and_decode, "ids array<int>, decoded binary")(
        sanitize_text(text)
    )


def _drop_overlapping_pairs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each chain of overlapping pairs (as in "aaaa")."""
    overlapping = np.append(False, starts[1:] == ends[:-1])
    if not overlapping.any():
        return starts
    indices = np.arange(len(starts))
    chain_starts = np.maximum.accumulate(np.where(overlapping, 0, indices))
    return starts[(indices - chain_starts) % 2 == 0]
