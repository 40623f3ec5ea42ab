"""Byte-pair encoding (BPE) as a finite-state transducer, and a streaming decoder for its tokens.

A merge never crosses a final token boundary. So regardless of later input, the tokenization of the bytes
read starts with that of a prefix ending where an incomplete token could begin. The leading tokens common
to all such prefixes are final and are emitted. The remaining bytes form the transducer's state. This is
the subset construction with delayed output, evaluated lazily for the states and bytes the input reaches.
"""

from base64 import b64decode
from collections.abc import Mapping
from functools import lru_cache
from itertools import takewhile
from math import inf

import pyarrow as pa

from backsight.llm.tasks import utf8_view

MAX_TRANSITIONS = 300_000

# The UTF-8 state machine of RFC 3629, as (state, lowest byte, highest byte, next state).
_UTF8_TRANSITION_RANGES = (
    ("whole", 0xC2, 0xDF, "one more"),
    ("whole", 0xE0, 0xE0, "after E0"),
    ("whole", 0xE1, 0xEC, "two more"),
    ("whole", 0xED, 0xED, "after ED"),
    ("whole", 0xEE, 0xEF, "two more"),
    ("whole", 0xF0, 0xF0, "after F0"),
    ("whole", 0xF1, 0xF3, "three more"),
    ("whole", 0xF4, 0xF4, "after F4"),
    ("one more", 0x80, 0xBF, "whole"),
    ("two more", 0x80, 0xBF, "one more"),
    ("three more", 0x80, 0xBF, "two more"),
    ("after E0", 0xA0, 0xBF, "one more"),
    ("after ED", 0x80, 0x9F, "one more"),
    ("after F0", 0x90, 0xBF, "two more"),
    ("after F4", 0x80, 0x8F, "two more"),
)
_UTF8_TRANSITIONS = {
    (state, byte): target
    for state, low, high, target in _UTF8_TRANSITION_RANGES
    for byte in range(low, high + 1)
}


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a BPE rank file, where each line holds a Base64-encoded token and its rank."""
    return {
        b64decode(token): int(rank)
        for token, rank in (line.split(b" ") for line in content.splitlines() if line)
    }


class _State(dict):
    """A transducer state: its pending bytes, and a cache from input byte to (next state, emitted token ids)."""

    __slots__ = ("pending",)


class Transducer:
    """Single-pass BPE encoder. The state cache is cleared whenever it reaches `max_transitions` transitions."""

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._unfinished = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._merged = lru_cache(1 << 15)(self._merge)
        self._max_transitions = max_transitions
        self._transitions = 0
        self._states: dict[bytes, _State] = {}

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return max(map(len, self._states), default=0)

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for one match of the split pattern. A piece that is already a token is never split."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        token_ids, state = [], self._state(b"")
        for byte in piece:
            state, emitted_ids = state.get(byte) or self._determinise(state, byte)
            token_ids += emitted_ids
        token_ids += (state.get(None) or self._determinise(state, None))[1]
        return token_ids

    def _state(self, pending: bytes) -> _State:
        if pending not in self._states:
            self._states[pending] = _State()
            self._states[pending].pending = pending
        return self._states[pending]

    def _determinise(
        self, state: _State, byte: int | None
    ) -> tuple[_State, tuple[int, ...]]:
        """Compute and cache one transition. A `byte` of None marks the end of the piece."""
        if self._transitions >= self._max_transitions:
            for cached_state in self._states.values():
                cached_state.clear()
            self._states, self._transitions = {}, 0
        buffer = state.pending if byte is None else state.pending + bytes((byte,))
        emitted = self._merged(buffer)
        if byte is not None:
            candidates = [
                self._merged(buffer[:i])
                for i in range(len(buffer))
                if buffer[i:] in self._unfinished
            ]
            emitted = [
                group[0]
                for group in takewhile(
                    lambda tokens: len(set(tokens)) == 1, zip(emitted, *candidates)
                )
            ]
        self._transitions += 1
        state[byte] = self._state(buffer[sum(map(len, emitted)) :]), tuple(
            self._ranks[token] for token in emitted
        )
        return state[byte]

    def _merge(self, content: bytes) -> list[bytes]:
        """Apply BPE merges to a state's short byte buffer, always merging the leftmost lowest-ranked pair first."""
        parts = [content[i : i + 1] for i in range(len(content))]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == inf:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


def token_table(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    """Build a lookup array of token bytes, indexed by token id."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank, b"") for rank in range(max(tokens) + 1)], pa.binary()
    )


class StreamDecoder:
    """Incrementally decodes token ids to text. Invalid UTF-8 becomes U+FFFD; an unknown id raises an error."""

    def __init__(self, tokens: pa.BinaryArray):
        self._tokens = tokens
        self._held = b""

    def feed(self, token_ids: pa.Array | list[int]) -> str:
        """Decode `token_ids` and return the complete characters, buffering any trailing partial character."""
        content = (
            self._held
            + utf8_view(self._tokens.take(pa.array(token_ids, pa.int32())))[0].tobytes()
        )
        # A lead byte resets the state machine, so the last three bytes determine its state.
        state, n_pending = "whole", 0
        for byte in content[-3:]:
            if (state, byte) not in _UTF8_TRANSITIONS:
                state, n_pending = "whole", 0
            state = _UTF8_TRANSITIONS.get((state, byte), "whole")
            n_pending = 0 if state == "whole" else n_pending + 1
        complete, self._held = (
            content[: len(content) - n_pending],
            content[len(content) - n_pending :],
        )
        return complete.decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes as text and reset the decoder for a new stream."""
        remaining, self._held = self._held, b""
        return remaining.decode(errors="replace")
