"""Repairs the turn order of conversations at the least cost.

A sound conversation is empty, or has one optional system turn and then user
and assistant turns in alternation, the last one the assistant's. Turns are
kept (K), given another role (R) or deleted (D), and empty turns are inserted
(I). Dynamic programming over the turns finds the cheapest edits; among equally
cheap ones those whose letters come first in the alphabet.

Rows are dealt out by conversation and sorted by turn. A task reads them as one
stream and keeps the programme's state from one Arrow batch to the next: for
each of four places in a conversation, the least cost to get there. How a place
was reached takes a byte a turn. These bytes and the turns themselves wait in a
buffer until the conversation ends, which goes to disk when it grows large. So
memory is bounded even where one conversation fills many batches.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What edits cost; keeping a truncated turn in any role costs REWRITE more.
REROLE, DELETE, INSERT, REWRITE = 3, 4, 3, 3

#: Bytes of one conversation held in memory; what goes beyond waits on disk.
HELD_BYTES = 4 << 20

_OUTPUT_ROWS = 2048

# Places in a conversation: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_FAR = 10**6

_AUDIT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class _Places(NamedTuple):
    """Least costs of the four places, less the smallest, and the order of the edits that lead to them."""

    costs: tuple[int, ...]
    ranks: tuple[int, ...]


@lru_cache(maxsize=None)  # few relative costs and kinds of turns exist
def _after_turn(places: _Places, initial: str, must_go: bool, truncated: bool) -> tuple[int, _Places, bytes]:
    """The places after one more turn: cost common to all, the rest, and for each how it was reached."""
    reached: dict[int, tuple[int, int, str, int]] = {}

    def offer(place: int, cost: int, before: int, edits: str) -> None:
        found = (cost, places.ranks[before], edits, before)
        reached[place] = min(reached.get(place, found), found)

    for before, cost in enumerate(places.costs):
        if cost >= _FAR:
            continue
        offer(before, cost + DELETE, before, "D")
        if must_go:
            continue
        rewrite = REWRITE * truncated
        if before == START and initial == "s":
            offer(SYSTEM, cost + rewrite, before, "K")
        for inserted, place in (("", _NEXT[before]), ("I", _NEXT[_NEXT[before]])):
            spent = cost + INSERT * len(inserted) + rewrite
            offer(place, spent + REROLE, before, inserted + "R")
            if initial == _ROLES[place][0]:
                offer(place, spent, before, inserted + "K")
    least = min(f[0] for f in reached.values())
    order = sorted(reached, key=lambda place: reached[place][1:3])
    costs = tuple(reached[p][0] - least if p in reached else _FAR for p in range(4))
    ranks = tuple(order.index(p) if p in reached else 4 for p in range(4))
    ways = bytes(_WAYS.index(reached[p][2]) * 4 + reached[p][3] if p in reached else 0 for p in range(4))
    return least, _Places(costs, ranks), ways


_WAYS = ["D", "K", "R", "IK", "IR"]


class _Conversation:
    """The turns of one conversation as they come in, in order."""

    def __init__(self, conv_id: str | None) -> None:
        self.conv_id = conv_id
        self.turns, self.ways = SpooledTemporaryFile(HELD_BYTES), SpooledTemporaryFile(HELD_BYTES)
        self.n = self.cost = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.places = _Places((0, _FAR, _FAR, _FAR), (0, 4, 4, 4))
        self.first_turn = self.last_turn = self.initial = None
        self.distinct_turns = 0

    def add(self, turn: str | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and (number := int(turn)) != self.last_turn:
            self.first_turn = number if self.first_turn is None else self.first_turn
            self.last_turn = number
            self.distinct_turns += 1
        initial, words = role[:1], text.rstrip(" \t\n\x0b\f\r")
        self.illegal += self.n > 0 and self.initial + initial not in ("su", "ua", "au")
        truncated = bool(words) and not repeated and words[-1] not in ".!?"
        self.blank += not words
        self.duplicate += bool(words) and repeated
        self.truncated += truncated
        least, self.places, ways = _after_turn(self.places, initial, repeated or not words, truncated)
        self.cost += least
        self.ways.write(ways)
        pickle.dump((role, text), self.turns)
        self.initial = initial
        self.n += 1

    def edits(self) -> str:
        """The letters of the cheapest edits; their cost is added up in ``cost``."""
        costs, ranks = self.places
        ends = [(costs[START], ranks[START], "", START), (costs[ASSISTANT], ranks[ASSISTANT], "", ASSISTANT),
                (costs[USER] + INSERT, ranks[USER], "I", USER)]
        cost, _, last, place = min(ends)
        self.cost += cost
        backwards, rest = [last], self.n
        while rest:
            rows = min(rest, HELD_BYTES // 4)
            rest -= rows
            self.ways.seek(4 * rest)
            ways = self.ways.read(4 * rows)
            for row in range(rows - 1, -1, -1):
                way, place = divmod(ways[4 * row + place], 4)
                backwards.append(_WAYS[way])
        return "".join(reversed(backwards))

    def repaired(self, edits: str) -> Iterator[tuple[str, str, str]]:
        """(role, text, edit) of the turns that the edits leave."""
        self.turns.seek(0)
        place = START
        for edit in edits:
            role, text = ("", "") if edit == "I" else pickle.load(self.turns)
            if edit == "D":
                continue
            if edit == "K" and role[:1] == "s":
                place = SYSTEM
            else:
                place = _NEXT[place]
                role = role if edit == "K" else _ROLES[place]
            yield role, text, edit

    def close(self) -> None:
        self.turns.close()
        self.ways.close()


def _turns(conversation: _Conversation) -> Iterator[tuple]:
    for position, turn in enumerate(conversation.repaired(conversation.edits())):
        yield conversation.conv_id, position, *turn


def _audit(conversation: _Conversation) -> Iterator[tuple]:
    c, edits, digest = conversation, conversation.edits(), hashlib.sha256()
    for position, (role, text, _) in enumerate(c.repaired(edits)):
        digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
    gaps = c.last_turn - c.first_turn + 1 - c.distinct_turns if c.distinct_turns else 0
    yield c.conv_id, gaps, c.blank, c.duplicate, c.truncated, c.illegal, c.cost, edits, digest.hexdigest()


def _stream(turns: DataFrame, result: Callable[[_Conversation], Iterator[tuple]], columns: str) -> DataFrame:
    """``result`` of every conversation, with ``conv_id`` in its own type."""
    of_type = turns.schema["conv_id"].dataType
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ordered = (
        turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .repartition("conv_id")
        .withColumn("repeated", F.row_number().over(same) > 1)
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated")
        .select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "repeated")
    )
    names = [c.split()[0] for c in f"conv_id string, {columns}".split(", ")]

    def results(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
        now = None
        for batch in batches:
            for conv_id, *turn in zip(*(batch[c].tolist() for c in batch.columns)):
                if now is None or conv_id != now.conv_id:
                    if now is not None:
                        yield from result(now)
                        now.close()
                    now = _Conversation(conv_id)
                now.add(*turn)
        if now is not None:
            yield from result(now)
            now.close()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for row in results(batches):
            rows.append(row)
            if len(rows) == _OUTPUT_ROWS:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)

    found = ordered.mapInPandas(run, f"conv_id string, {columns}")
    return found.withColumn("conv_id", F.col("conv_id").cast(of_type))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults and the cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    go by ``turn``, nulls first, then by role and text. Null texts are empty,
    null roles fit no place, and rows without conv_id are one conversation.

    A turn's first fault counts: ``blank`` without any character but white
    space, ``duplicate`` if role and text came before, ``truncated`` if the last
    character is none of ``.!?``. ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles cannot follow each other. Blank and
    duplicate turns are always deleted. ``audit`` has the letters of the edits
    in order, ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    """
    return _stream(turns, _audit, _AUDIT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position, role, text and edit (K, R or I).

    See ``audit_conversations`` for the faults and the treatment of nulls. A
    conversation none of whose turns can stay has no rows.
    """
    return _stream(turns, _turns, "position long, role string, text string, edit string")
