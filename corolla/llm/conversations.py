"""Repairs the structure of conversations with the cheapest edits.

A repaired conversation is empty, or it alternates between user and assistant, begins
with the user and ends with the assistant, with at most one system turn before.  Turns
stream through in order, sorted by the shuffle.  Four paths are carried along, one for
each role the last kept turn may have; per turn only a number is stored that tells how
each path went on.  Once a conversation ends, these numbers are followed back.  Turns
and numbers wait in memory, or in the task's own temporary file beyond ``HELD_BYTES``,
so a conversation may be larger than a worker's memory.
"""

from __future__ import annotations

import hashlib
import pickle
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corolla.session import ship_package

HELD_BYTES = 8_000_000
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  #: costs; a truncated turn that stays adds the last
SPACES = " \t\n\v\f\r"

NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # what the conversation ends with so far
ROLES = {USER: "user", ASSISTANT: "assistant"}
AFTER = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

TURN_COLUMNS = "turn long, role string, text string, old_role string, fault string, edit string"
SUMMARY_COLUMNS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                   "repaired_sha256 string")

#: How every path went on at a turn, by number: for each new end (the end before, inserted role, edit, new role).
STEPS: list[tuple] = []
#: Edits of one turn, by number.
EDITS: list[tuple] = []


def _number(known: list, value: tuple) -> int:
    if value not in known:
        known.append(value)
    return known.index(value)


@cache
def _step(paths: tuple, initial: str, fault: str | None) -> tuple[tuple, int]:
    """The paths after one more turn.

    ``paths`` holds for each end (cost, place of its edits in ASCII order), or None.
    Costs are relative to the lowest, so few different paths ever occur.
    """
    best: dict[int, tuple] = {}
    for end, path in enumerate(paths):
        for inserted in (None, NEXT[end]) if path else ():
            at, cost, prefix = (end, path[0], "") if inserted is None else (inserted, path[0] + INSERT, "I")
            options = [(DELETE, "D", at, None)]
            if fault not in ("blank", "duplicate"):
                stays = TRUNCATED if fault else 0
                options.append((stays + REROLE, "R", NEXT[at], ROLES[NEXT[at]]))
                if initial in AFTER[at]:
                    options.append((stays + KEEP, "K", AFTER[at][initial], None))
            for extra, edit, new, role in options:
                found = (cost + extra, path[1], prefix + edit, (end, _number(EDITS, (ROLES.get(inserted), edit, role))))
                best[new] = min(best.get(new, found), found)
    lowest = min(found[0] for found in best.values())
    order = sorted(best, key=lambda new: best[new][1:3])
    after = tuple((best[new][0] - lowest, order.index(new)) if new in best else None for new in range(4))
    return after, _number(STEPS, tuple(best[new][3] if new in best else None for new in range(4)))


class _Conversation:
    """The turns of one conversation so far, and how the paths went through them."""

    def __init__(self):
        self.paths = ((0, 0), None, None, None)
        self.turns, self.steps = SpooledTemporaryFile(HELD_BYTES), SpooledTemporaryFile(HELD_BYTES)
        self.chunk, self.taken, self.size, self.chunks = [], array("H"), 0, 0

    def add(self, turn: tuple) -> None:
        _, _, role, text, fault = turn
        self.paths, step = _step(self.paths, role[:1], fault)
        self.chunk.append(turn)
        self.taken.append(step)
        self.size += len(text) + 100
        if self.size > HELD_BYTES // 8:
            self._put()

    def _put(self) -> None:
        pickle.dump(self.chunk, self.turns)
        self.steps.write(self.taken.tobytes())
        self.chunk, self.taken, self.size, self.chunks = [], array("H"), 0, self.chunks + 1

    def _choose(self, end: int) -> None:
        """From the last turn back, put each turn's edit in the place of its step."""
        at, width = self.steps.tell(), 2 * 65_536
        while at:
            start = max(at - width, 0)
            self.steps.seek(start)
            steps = array("H", self.steps.read(at - start))
            for i in reversed(range(len(steps))):
                end, steps[i] = STEPS[steps[i]][end]
            self.steps.seek(start)
            self.steps.write(steps.tobytes())
            at = start

    def repaired(self) -> Iterator[tuple]:
        """(conversation, turn, role, text, old role, fault, edit) for every turn, deleted and inserted ones included."""
        self._put()
        ends = [(NOTHING, 0, None), (ASSISTANT, 0, None), (USER, INSERT, ASSISTANT)]
        _, _, end, added = min((self.paths[e][0] + c, self.paths[e][1], e, a) for e, c, a in ends if self.paths[e])
        self._choose(end)
        self.turns.seek(0)
        self.steps.seek(0)
        for _ in range(self.chunks):
            chunk = pickle.load(self.turns)
            edits = array("H", self.steps.read(2 * len(chunk)))
            for (name, turn, role, text, fault), edit in zip(chunk, edits, strict=True):
                inserted, edit, new_role = EDITS[edit]
                if inserted:
                    yield name, None, inserted, "", None, None, "I"
                yield name, turn, new_role or role, text, role, fault, edit
        if added:  # only after a turn that stays
            yield name, None, ROLES[added], "", None, None, "I"
        self.turns.close()
        self.steps.close()


def _digest(role: str, text: str) -> str:
    return hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()


def _repair(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repair each conversation of a sorted stream of (conversation, turn, repeated, role, text, fault).

    A row with a digest in ``repeated`` announces a role and text of its turn that occurred before.
    """
    for name, turns in groupby(rows, itemgetter(0)):
        conversation = _Conversation()
        announced, last = (None, set()), None
        for _, turn, repeated, role, text, fault in turns:
            if repeated is not None:
                if announced[0] != turn:
                    announced = turn, set()
                announced[1].add(repeated)
                continue
            if fault != "blank" and ((turn, role, text) == last or (
                    announced[0] == turn and announced[1] and _digest(role, text) in announced[1])):
                fault = "duplicate"
            last = turn, role, text
            conversation.add((name, turn, role, text, fault))
        yield from conversation.repaired()


def _summaries(turns: Iterator[tuple]) -> Iterator[tuple]:
    """One row of counts, edits and a digest of the repaired text for each conversation of repaired turns."""
    for name, rows in groupby(turns, itemgetter(0)):
        faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
        first = last = None
        distinct = illegal = cost = 0
        before, audit, digest, separator = None, [], hashlib.sha256(), ""
        for _, turn, role, text, old_role, fault, edit in rows:
            audit.append(edit)
            cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if edit != "D":
                cost += TRUNCATED * (fault == "truncated")
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
            if edit != "I":
                faults[fault] += 1
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
        gaps = last - first + 1 - distinct if distinct else 0
        yield (name, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit),
               digest.hexdigest())


def _stream(rows: DataFrame, columns: tuple[str, str, str, str]) -> DataFrame:
    """The turns in order, each conversation in one partition, with their faults and announcements of repeated texts."""
    conversation, turn, role, text = columns
    rows = rows.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    digest = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"))
    said = rows.select("conversation", "turn", digest.alias("repeated")).distinct()
    again = F.row_number().over(Window.partitionBy("conversation", "repeated").orderBy("turn")) > 1
    announced = said.withColumn("again", again).where("again").select(
        "conversation", "turn", "repeated", F.lit("").alias("role"), F.lit("").alias("text"), F.lit(None).cast("string").alias("fault"))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    stream = rows.select("conversation", "turn", F.lit(None).cast("string").alias("repeated"), "role", "text", fault.alias("fault"))
    return stream.union(announced).repartition("conversation").sortWithinPartitions(
        "conversation", "turn", F.col("repeated").desc(), "role", "text")


def _streamed(rows: DataFrame, columns: tuple, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    ship_package(rows.sparkSession)
    name = f"`{columns[0]}` {rows.schema[columns[0]].dataType.simpleString()}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(f"{name}, {schema}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        found = function(turns)
        while part := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), arrow_schema, strict=True)], schema=arrow_schema)

    return _stream(rows, columns).mapInArrow(run, f"{name}, {schema}")


def repaired_turns(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Every turn with the edit that repairs its conversation: K keep, R give another role, D delete, I inserted.

    A turn's first fault counts: ``blank`` (null, or white space only), ``duplicate``
    (role and text came earlier) or ``truncated`` (does not end in . ! or ?).  Blank and
    duplicate turns are deleted.  Of equally cheap repairs, the one whose edits come
    first in ASCII order is taken.  Turns without a number come first; those with the
    same number are ordered by role and text, and a null role fits nowhere.

    Returns (conversation, turn, role, text, old_role, fault, edit): the repaired
    conversation is the rows that are not deleted, in this order within their partition.
    Other columns are left out.  No rows give no rows.
    """
    return _streamed(rows, (conversation, turn, role, text), _repair, TURN_COLUMNS)


def repair_summary(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: what :func:`repaired_turns` finds and does there.

    gaps: turn numbers missing between the first and the last; blank, duplicate,
    truncated: turns by first fault; illegal: neighbouring turns whose roles may not
    follow each other; cost and audit: the edits; repaired_sha256: digest of the repaired
    ``role:text`` lines.
    """
    return _streamed(rows, (conversation, turn, role, text), lambda turns: _summaries(_repair(turns)), SUMMARY_COLUMNS)
