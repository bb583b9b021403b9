"""Byte-pair merges compiled into a lazily determinised transducer.

The merges of a byte-pair vocabulary decide which tokens may stand side by
side: a token sequence is the encoding of its bytes exactly when encoding every
neighbouring pair gives that pair back.  So each prefix of a piece has one last
token, and reading a further byte needs only the last tokens of the few
positions where a longer token may still begin.  Those positions make up a
state.  Tokens before them can no longer change and are emitted at once, which
bounds the lookahead by the longest token.

States and transitions are made when a text first needs them and are dropped
together once there are too many, so memory stays bounded.
"""

from __future__ import annotations

import base64
import gc
import json
from collections.abc import Callable
from functools import lru_cache

START = 0

_BYTES = [bytes((byte,)) for byte in range(256)]


class BpeTransducer:
    """Encodes or counts the tokens of one piece of text at a time."""

    def __init__(self, ids: dict[bytes, int], merge_rank: Callable[[bytes, bytes], int | None], most_states: int = 250_000, most_neighbours: int = 100_000):
        self.ids = ids
        self.merge_rank = merge_rank
        self.most_states = most_states
        self.longest = max(map(len, ids))
        self.beginnings = {token[:size] for token in ids for size in range(1, len(token))}
        # How each token is made, when first needed; at most one entry a token.
        self.merges: dict[bytes, tuple[int, bytes, bytes] | None] = {}
        self._fits = lru_cache(most_neighbours)(self.fit)
        self._forget()

    def _forget(self) -> None:
        """Drop all states but the first."""
        # A state holds the last emitted token, the bytes read since, for each
        # of these bytes the length of the last token that ends there, and the
        # places where a token that is still open may begin.
        self.states: list[tuple[bytes, bytes, tuple[int, ...], tuple[int, ...]]] = [(b"", b"", (), ())]
        self.numbers: dict[tuple[bytes, bytes], int] = {(b"", b""): START}
        # By state and byte: the next state, the emitted ids and their number.
        self.moves: dict[int, tuple[int, tuple[int, ...], int]] = {}
        self.endings: list[tuple[int, ...] | None] = [()]

    def last_merge(self, token: bytes) -> tuple[int, bytes, bytes] | None:
        """The rank and the parts of the merge that completes a token; -1 for a byte, None if merges never give it."""
        if len(token) < 2:
            return -1, b"", b""
        parts = [token[i : i + 1] for i in range(len(token))]
        while True:
            ranked = [(rank, i) for i in range(len(parts) - 1) if (rank := self.merge_rank(parts[i], parts[i + 1])) is not None]
            if not ranked:
                return None
            rank, i = min(ranked)
            if len(parts) == 2:
                return rank, *parts
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _made(self, token: bytes) -> tuple[int, bytes, bytes] | None:
        if token not in self.merges:
            self.merges[token] = self.last_merge(token)
        return self.merges[token]

    def fit(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay apart, and whole, when encoded together.

        Undoes the merges of both, the latest first, and looks whether the
        parts that then touch would have merged before it.
        """
        left_made, right_made = self._made(left), self._made(right)
        if left_made is None or right_made is None:
            return False
        before = None
        while left:
            rank = self.merge_rank(left, right)
            if rank is not None and (before is None or rank < before):
                return False
            if left_made[0] > right_made[0]:
                before, left = left_made[0], left_made[2]
                left_made = self._made(left)
            elif right_made[0] >= 0:
                # Of equal ranks the one further left merges first.
                before, right = right_made[0] + 1, right_made[1]
                right_made = self._made(right)
            else:
                break
        return True

    def _read(self, state: int, byte: int) -> tuple[int, tuple[int, ...], int]:
        """Make the transition from a state by a byte: next state, emitted ids and their number."""
        before, tail, sizes, open_starts = self.states[state]
        end = len(tail) + 1
        tail += _BYTES[byte]
        last, still_open = 0, []
        for start in (*open_starts, end - 1):
            token = tail[start:]
            if not last and token in self.ids:
                if self._fits(tail[start - sizes[start - 1] : start] if start else before, token):
                    last = end - start
            if token in self.beginnings:
                still_open.append(start)
        if not last:
            raise ValueError(f"the vocabulary cannot encode byte {byte}")
        sizes += (last,)
        # Where every reading that is still open agrees, its tokens are final.
        agreed = end
        for start in still_open:
            while agreed != start:
                if agreed > start:
                    agreed -= sizes[agreed - 1]
                else:
                    start -= sizes[start - 1]
        if agreed:
            tokens = self._tokens(tail, sizes, agreed)
            ids, key = tuple([self.ids[token] for token in tokens]), (tokens[-1], tail[agreed:])
        else:
            ids, key = (), (before, tail)
        following = self.numbers.get(key)
        if following is None:
            following = self.numbers[key] = len(self.states)
            self.states.append((*key, sizes[agreed:], tuple([start - agreed for start in still_open])))
            self.endings.append(None)
        move = self.moves[state << 8 | byte] = following, ids, len(ids)
        return move

    @staticmethod
    def _tokens(tail: bytes, sizes: tuple[int, ...], end: int) -> list[bytes]:
        """The tokens up to a boundary, found backwards from it."""
        tokens = []
        while end:
            tokens.append(tail[end - sizes[end - 1] : end])
            end -= sizes[end - 1]
        return tokens[::-1]

    def _ending(self, state: int) -> tuple[int, ...]:
        """The ids still held back in a state, emitted when the piece ends."""
        ids = self.endings[state]
        if ids is None:
            _, tail, sizes, _ = self.states[state]
            ids = self.endings[state] = tuple(self.ids[token] for token in self._tokens(tail, sizes, len(tail)))
        return ids

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of a piece."""
        if len(self.states) > self.most_states:
            self._forget()
        state, found, known = START, [], self.moves.get
        for byte in piece:
            state, ids, _ = known(state << 8 | byte) or self._read(state, byte)
            if ids:
                found += ids
        found += self._ending(state)
        return found

    def count(self, piece: bytes) -> int:
        """The number of tokens of a piece, summed from the counts on the transitions."""
        if len(self.states) > self.most_states:
            self._forget()
        state, total, known = START, 0, self.moves.get
        for byte in piece:
            state, _, emitted = known(state << 8 | byte) or self._read(state, byte)
            total += emitted
        return total + len(self._ending(state))


def collect_rarely() -> None:
    """Let this process look for reference cycles less often.

    A transducer is made of many small tuples without cycles.  Passing over
    them again and again would take a quarter of the time of reading new pieces.
    """
    gc.set_threshold(200_000, 20, 20)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to id, from the lines of a rank file (base64 token, space, id)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def transducer_from_ranks(content: bytes) -> BpeTransducer:
    """From a rank file: a pair merges when its bytes are a token, the lowest id first."""
    ids = read_ranks(content)
    return BpeTransducer(ids, lambda left, right: ids.get(left + right))


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves, others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def transducer_from_tokenizer(content: bytes) -> BpeTransducer:
    """From a tokenizer's JSON file with a byte-level vocabulary and an ordered merge list."""
    model = json.loads(content)["model"]
    letters = byte_letters()
    to_bytes = lambda token: bytes(letters[letter] for letter in token)
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    ranks = {(to_bytes(left), to_bytes(right)): rank for rank, (left, right) in enumerate(pairs)}
    ids = {to_bytes(token): number for token, number in model["vocab"].items() if set(token) <= letters.keys()}
    return BpeTransducer(ids, lambda left, right: ranks.get((left, right)))


def special_tokens(content: bytes) -> list[str]:
    """The strings of a tokenizer's JSON file that are one token wherever a text holds them."""
    return [token["content"] for token in json.loads(content).get("added_tokens", [])]
