"""Byte-pair encoding by dynamic programming over prefixes, without replaying merges.

A token sequence is a valid encoding if and only if every adjacent pair is compatible: encoding the
pair's bytes alone yields the same two tokens. So among the tokens that are suffixes of a prefix,
exactly one is compatible with the last token of the preceding prefix. A table of these last tokens
represents the encoding of every prefix. It grows by one entry per appended byte, and an edit
invalidates only the entries after it.
"""

import base64
from collections.abc import Mapping
from pathlib import Path

from tickloom.llm.memo import BoundedCache

# Sentinel for the empty prefix, compatible with any following token.
START = -1
PAIR_CACHE_SIZE = 400_000
# Unseen words usually share a prefix with known ones, so cache the tables for these prefix lengths.
CACHED_TABLES, TABLE_LENGTHS = 150_000, (8, 4)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also token ids."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class PrefixEncoder:
    """Incremental BPE encoder. Ranks must cover all bytes and order each token after its parts."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._size = max(self._tokens) + 1
        self._longest = max(map(len, ranks))
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._endings = BoundedCache(self._find_endings, len(self._beginnings) + 1)
        self._halves = BoundedCache(self._find_halves, len(ranks) + 1)
        self._may_follow = BoundedCache(self._judge_pair, PAIR_CACHE_SIZE)
        self._tables = BoundedCache(
            lambda prefix: tuple(self._table(prefix)), CACHED_TABLES
        )

    def extend(self, table: list[int], data: bytes) -> list[int]:
        """Extend ``table`` in place with the last token of each prefix of ``data`` and return it.

        ``table[i]`` is the last token in the encoding of ``data[:i]``. Pass ``[START]`` or the table
        for any prefix of ``data``. After an edit at byte ``i``, reuse the old ``table[:i + 1]``.
        """
        token_prefixes = self._beginnings
        suffix_tokens = self._endings
        is_compatible = self._may_follow
        vocab_size = self._size
        # No token that ends at or after this point begins before `start`.
        start = max(0, len(table) - self._longest)
        for end in range(len(table), len(data) + 1):
            while (suffix := data[start:end]) not in token_prefixes:
                start += 1
            for token, length in suffix_tokens[suffix]:
                if is_compatible[table[end - length] * vocab_size + token]:
                    table.append(token)
                    break
            else:
                raise ValueError("the ranks do not come from a sequence of merges")
        return table

    def read(self, table: list[int]) -> list[int]:
        """Backtrack through ``table`` and return the token ids of its longest prefix."""
        ids, end = [], len(table) - 1
        while end:
            ids.append(table[end])
            end -= len(self._tokens[table[end]])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        """Encode one piece of text as token ids."""
        if data in self._ranks:
            return [self._ranks[data]]
        return self.read(self._table(data))

    def _table(self, data: bytes) -> list[int]:
        for length in TABLE_LENGTHS:
            if length < len(data):
                return self.extend(list(self._tables[data[:length]]), data)
        return self.extend([START], data)

    def _find_endings(self, data: bytes) -> tuple[tuple[int, int], ...]:
        """Return ``(id, length)`` for reachable tokens that are suffixes of ``data``, longest first."""
        suffixes = (data[start:] for start in range(len(data)))
        return tuple(
            (self._ranks[s], len(s)) for s in suffixes if self._is_reachable(s)
        )

    def _is_reachable(self, data: bytes) -> bool:
        """Return whether BPE merges reduce ``data`` to a single token."""
        return (
            len(data) == 1
            or data in self._ranks
            and self._halves[self._ranks[data]] is not None
        )

    def _find_halves(self, token: int) -> tuple[int, int] | None:
        """Return the pair of tokens that merge into ``token``, or None if there is none."""
        data = self._tokens[token]
        for split in range(1, len(data)):
            if self._is_reachable(data[:split]) and self._is_reachable(data[split:]):
                merge_pair = self._ranks[data[:split]], self._ranks[data[split:]]
                if self._form_undisturbed(*merge_pair):
                    return merge_pair
        return None

    def _judge_pair(self, pair_key: int) -> bool:
        left, right = divmod(pair_key, self._size)
        if left == START:
            return True
        is_mergeable = self._tokens[left] + self._tokens[right] in self._ranks
        return not is_mergeable and self._form_undisturbed(left, right)

    def _form_undisturbed(self, left: int, right: int) -> bool:
        """Return whether both tokens are fully merged before any merge crosses their boundary.

        Undo the merges next to the boundary in reverse order, checking at each step whether the two
        tokens now adjacent would have merged earlier. Equal ranks merge left to right.
        """
        while True:
            left_pair = self._halves[left]
            right_pair = self._halves[right]
            if left_pair and (left > right or not right_pair):
                rank_limit, left = left, left_pair[1]
            elif right_pair:
                rank_limit, right = right + 1, right_pair[0]
            else:
                return True
            if (
                self._ranks.get(self._tokens[left] + self._tokens[right], rank_limit)
                < rank_limit
            ):
                return False
