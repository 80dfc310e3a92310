"""A byte-level BPE tokenizer compiled into a deterministic finite-state transducer.

The input symbols are the bytes of a text, each tagged with its role in the tokenizer's split pattern. A state
is the kind of piece being read (letters, digits, ...) and those of its bytes whose tokens still depend on what
follows. A transition emits the tokens that its symbol makes certain and is annotated with their number.

The whole machine is far larger than the part a corpus uses, so transitions are compiled when first taken.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from slotdraw.llm.arrays import ranges
from slotdraw.llm.texts import (
    ODD_MULTIPLIER,
    UTF8_WIDTH,
    classify_wide_characters,
    to_utf8_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The roles of a byte. The last white space before a word is LEADING if it is a blank, which joins the word,
# and LONE otherwise. An apostrophe before a contraction of one or two letters is QUOTE_1 or QUOTE_2.
(
    LETTER,
    DIGIT,
    OTHER,
    QUOTE_1,
    QUOTE_2,
    SPACE,
    LEADING,
    LONE,
    CONTINUATION,
    END,
    SPECIAL,
) = range(11)
END_SYMBOL = END << 8
# The endings that the split pattern cuts off after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# A transition is one number. From the lowest bit: how many tokens it emits, its target, where its tokens are.
# A state is kept shifted to the place of the target, so that adding a symbol gives the key of a transition.
_SYMBOL_BITS, _TOKENS_SHIFT = 12, 36
COUNT_MASK = (1 << _SYMBOL_BITS) - 1
STATE_MASK = (1 << _TOKENS_SHIFT) - 1 - COUNT_MASK
START = 0
# A state is described by one byte for its kind of piece, followed by its pending bytes.
_IDLE = bytes([END])

_MAX_TRANSITIONS = 1_000_000
_TABLE_BITS = 21
_NO_MERGE = 1 << 30


def read_vocabulary(path: str | None = None) -> dict:
    """The tokens, merges and special strings of a ``tokenizers`` file, by default one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    spec = json.loads(file.read_text("utf-8"))
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    if (
        (model["type"], splitter.get("type"), splitter.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or spec["normalizer"]
        or splitter["add_prefix_space"]
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added
        )
        or len(added) > 256
    ):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
    # The file spells a printable byte as itself, and the other bytes as the characters from U+0100 on.
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    spelling = dict(enumerate(unprintable, 0x100))

    def decoded(token: str) -> bytes:
        return token.translate(spelling).encode("latin-1")

    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {
        "ids": {decoded(token): number for token, number in model["vocab"].items()},
        "ranks": {
            (decoded(left), decoded(right)): rank
            for rank, (left, right) in enumerate(merges)
        },
        "specials": {token["content"].encode(): token["id"] for token in added},
    }


def _role_of(character: str) -> int:
    """Ask the tokenizer library what a character is, so that both go by the same version of Unicode."""
    splitter = ByteLevel(add_prefix_space=False)
    for role, example in ((LETTER, "a"), (DIGIT, "1"), (OTHER, "!")):
        if len(splitter.pre_tokenize_str(example + character)) == 1:
            return role
    return SPACE


def _split(kind: int, role: int) -> tuple[bool, int]:
    """Whether a byte of this role goes on with a piece of this kind, and the kind of piece after it."""
    if role == CONTINUATION:
        return True, kind
    if kind in (QUOTE_1, QUOTE_2):
        return True, QUOTE_1 if kind == QUOTE_2 else END
    if role in (QUOTE_1, QUOTE_2):
        return (True, OTHER) if kind in (OTHER, LEADING) else (False, role)
    if role in (LETTER, DIGIT, OTHER, SPACE):
        return kind in (role, LEADING), role
    return False, role


class Transducer:
    """The part of the machine compiled so far. It is made inside a task, from ``read_vocabulary``."""

    def __init__(
        self,
        ids: dict[bytes, int],
        ranks: dict[tuple[bytes, bytes], int],
        specials: dict[bytes, int],
    ):
        self._ids = ids
        self._ranks = ranks
        self._specials = specials
        self._token_prefixes = {
            token[:end] for token in ids for end in range(1, len(token) + 1)
        }
        self._special_strings = sorted(specials, key=len, reverse=True)
        self._role_of = lru_cache(maxsize=None)(_role_of)
        self._byte_roles = np.array(
            [_role_of(chr(byte)) for byte in range(128)] + [CONTINUATION] * 128,
            np.uint8,
        )
        self._merged = lru_cache(maxsize=1 << 17)(self._merge)
        self._forget()

    def _forget(self) -> None:
        self._states, self._state_numbers = [_IDLE], {_IDLE: START}
        self._compiled, self._emitted, self._overflow = 0, array("I"), {}
        # Keys beside their transitions, mapped directly for array lookups. A key whose slot is taken overflows.
        self._table = np.full((1 << _TABLE_BITS, 2), -1)

    def within_memory(self, state: int) -> int:
        """Start over if too much has been compiled. Returns what ``state`` is called from now on."""
        if self._compiled <= _MAX_TRANSITIONS:
            return state
        description = self._states[state >> _SYMBOL_BITS]
        self._forget()
        return self._state(description)

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The input symbols of the texts, each closed by ``END_SYMBOL``, and the bounds of each text."""
        data, bounds = to_utf8_bytes(texts, ending=b"\0")
        roles = self._byte_roles.take(data)
        wide, wide_roles = classify_wide_characters(data, self._role_of)
        roles[wide] = wide_roles
        roles[bounds[1:] - 1] = END
        values = data.astype(np.uint16)
        if self._specials:
            for match in re.finditer(
                b"|".join(map(re.escape, self._special_strings)), data.tobytes()
            ):
                roles[match.start() : match.end()] = END
                roles[match.start()], values[match.start()] = (
                    SPECIAL,
                    self._special_strings.index(match[0]),
                )
        spaces = np.flatnonzero(roles == SPACE)
        before_word = spaces[roles[spaces + UTF8_WIDTH[data[spaces]]] <= OTHER]
        roles[before_word] = np.where(data[before_word] == 0x20, LEADING, LONE)
        quotes = np.flatnonzero((data == ord("'")) & (roles == OTHER))
        for ending in _CONTRACTIONS:
            found = quotes
            for distance, byte in enumerate(ending, 1):
                found = found[
                    (data[found + distance] == byte)
                    & (roles[found + distance] == LETTER)
                ]
            roles[found] = QUOTE_1 if len(ending) == 1 else QUOTE_2
        return values | roles.astype(np.uint16) << 8, bounds

    def run(self, chunks: np.ndarray, states: np.ndarray) -> np.ndarray:
        """The transitions taken when each row of ``chunks`` is read from its state. The rows advance together."""
        paths = np.empty(chunks.shape[::-1], np.int64)
        for taken, symbols in zip(paths, np.ascontiguousarray(chunks.T)):
            keys = states | symbols
            slots = (keys.view(np.uint64) * ODD_MULTIPLIER >> 64 - _TABLE_BITS).view(
                np.int64
            )
            occupants, taken[:] = self._table.take(slots, axis=0).T
            if len(missed := np.flatnonzero(occupants != keys)):
                taken[missed] = list(
                    map(self._transition, keys[missed].tolist(), slots[missed].tolist())
                )
            states = taken & STATE_MASK
        return paths.T

    def tokens(self, transitions: np.ndarray) -> np.ndarray:
        """The ids that these transitions emit, in order."""
        emitting = transitions[np.flatnonzero((transitions & COUNT_MASK) > 0)]
        return np.frombuffer(self._emitted, np.uint32)[
            ranges(emitting >> _TOKENS_SHIFT, emitting & COUNT_MASK)
        ]

    def _state(self, description: bytes) -> int:
        if description not in self._state_numbers:
            self._state_numbers[description] = len(self._states) << _SYMBOL_BITS
            self._states.append(description)
        return self._state_numbers[description]

    def _transition(self, key: int, slot: int) -> int:
        if key in self._overflow:
            return self._overflow[key]
        if (occupant := self._table.item(slot, 0)) == key:
            return self._table.item(slot, 1)
        target, ids = self._compile(
            self._states[key >> _SYMBOL_BITS], *divmod(key & COUNT_MASK, 256)
        )
        transition = (
            len(self._emitted) << _TOKENS_SHIFT | self._state(target) | len(ids)
        )
        self._emitted.extend(ids)
        self._compiled += 1
        if occupant < 0:
            self._table[slot] = key, transition
        else:
            self._overflow[key] = transition
        return transition

    def _compile(self, state: bytes, role: int, byte: int) -> tuple[bytes, list[int]]:
        """The state that a symbol leads to, and the ids emitted on the way."""
        (goes_on, kind), pending = _split(state[0], role), state[1:]
        read = pending + bytes([byte])
        tokens = self._certain(read) if goes_on else self._merged(pending)
        ids = [self._ids[token] for token in tokens]
        if role == SPECIAL:
            ids.append(self._specials[self._special_strings[byte]])
        return (
            _IDLE
            if role in (END, SPECIAL)
            else bytes([kind]) + read[sum(map(len, tokens)) :]
        ), ids

    def _certain(self, read: bytes) -> tuple[bytes, ...]:
        """The first tokens of every piece that starts with ``read``.

        The last byte ends up in a token that starts somewhere in ``read``, and BPE merges what lies before a
        token boundary as if it stood alone. So the tokens on which all possible starts agree are certain.
        """
        starts = (
            start for start in range(len(read)) if read[start:] in self._token_prefixes
        )
        certain = self._merged(read[: next(starts)])
        while certain and (start := next(starts, None)):
            tokens = self._merged(read[:start])
            while tokens[: len(certain)] != certain:
                certain = certain[:-1]
        return certain

    def _merge(self, piece: bytes) -> tuple[bytes, ...]:
        parts = [piece[place : place + 1] for place in range(len(piece))]
        while len(parts) > 1:
            ranks = list(map(self._ranks.get, pairwise(parts), repeat(_NO_MERGE)))
            if (best := min(ranks)) == _NO_MERGE:
                break
            place = ranks.index(best)
            parts[place] += parts.pop(place + 1)
        return tuple(parts)
