"""Byte-pair encoding as dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that its
bytes encode to that same pair. So only one suffix token of a prefix is compatible with the last token
of the preceding bytes. Storing that token for each prefix captures the encodings of all prefixes at
once. Appending bytes only adds entries, and an edit only changes nearby entries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

from tillstar.errors import ConfigurationError

PAIR_CACHE_SIZE = 500_000


class Vocabulary:
    """BPE tokens indexed by rank, with compatibility checks for adjacent tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = {token: rank for token, rank in ranks.items() if token}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.longest_ending: dict[bytes, int] = {}
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            self.longest_ending[token[-2:]] = max(
                len(token), self.longest_ending.get(token[-2:], 1)
            )
        self.longest = max(self.longest_ending.values())
        if sum(len(token) == 1 for token in self.ranks) < 256:
            raise ConfigurationError(
                "a byte-level vocabulary needs a token for every byte"
            )
        self.halves = {
            rank: self._last_merge(token)
            for token, rank in self.ranks.items()
            if len(token) > 1
        }
        self._merges = {pair: rank for rank, pair in self.halves.items()}
        self._verdicts: dict[int, bool] = {}

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        """Return the pair of tokens left after applying lower-ranked merges to the bytes of `token`."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if min(ranks) > self.ranks[token]:
                raise ConfigurationError(
                    f"the token {token!r} is not a merge of lower ranks"
                )
            i = ranks.index(min(ranks))
            parts[i] += parts.pop(i + 1)
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens."""
        pair_key = left << 32 | right
        compatible = self._verdicts.get(pair_key)
        if compatible is None:
            if len(self._verdicts) >= PAIR_CACHE_SIZE:
                self._verdicts.clear()
            compatible = self._verdicts[pair_key] = self._seam_holds(left, right)
        return compatible

    def _seam_holds(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse order, checking that no merge across their boundary takes priority."""
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if left in self.halves and (left > right or right not in self.halves):
                rank_limit, left = left, self.halves[left][1]
            elif right in self.halves:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = right + 1
                right = self.halves[right][0]
            else:
                return True
        return False


class PrefixTable:
    """Stores the `last` token of every prefix of `data`, a single pre-token."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self.last: list[int] = []
        self.data = data
        self._fill(len(data))

    def _fill(self, length: int) -> None:
        vocabulary = self._vocabulary
        data = self.data
        last_tokens = self.last
        get_rank = vocabulary.ranks.get
        may_follow = vocabulary.may_follow
        for end in range(len(last_tokens) + 1, length + 1):
            max_token_length = vocabulary.longest_ending.get(data[end - 2 : end], 1)
            for start in range(
                end - max_token_length if end > max_token_length else 0, end
            ):
                token = get_rank(data[start:end])
                if token is not None and (
                    start == 0 or may_follow(last_tokens[start - 1], token)
                ):
                    last_tokens.append(token)
                    break

    def append(self, suffix: bytes) -> None:
        """Append bytes without changing any existing table entries."""
        self.data += suffix
        self._fill(len(self.data))

    def replace(self, start: int, stop: int, replacement: bytes) -> int:
        """Replace `data[start:stop]` with `replacement` and return the number of entries computed.

        Each entry depends only on the preceding bytes and entries within the maximum token length. Once
        that many consecutive entries match the old table, all later entries can be reused.
        """
        old_tail = self.last[stop:]
        max_token_length = self._vocabulary.longest
        self.data = self.data[:start] + replacement + self.data[stop:]
        del self.last[start:]
        self._fill(start + len(replacement))
        n_recomputed = n_matching = 0
        while n_recomputed < len(old_tail) and n_matching < max_token_length:
            self._fill(len(self.last) + 1)
            n_matching = (
                n_matching + 1 if self.last[-1] == old_tail[n_recomputed] else 0
            )
            n_recomputed += 1
        self.last += old_tail[n_recomputed:]
        return len(replacement) + n_recomputed

    def tokens(self) -> list[int]:
        """Return the encoding of `data` by backtracking from its last token."""
        token_ids = []
        end = len(self.data)
        token_bytes = self._vocabulary.tokens
        while end:
            token_ids.append(token := self.last[end - 1])
            end -= len(token_bytes[token])
        return token_ids[::-1]
