"""Sampled segmentation of texts into the pieces of a SentencePiece vocabulary, and lossless decoding.

All ways to cut a word into pieces form a lattice.  Forward filtering gives every
position in it the total weight of the ways that lead there; backward sampling then
draws one way from the end, each in proportion to its weight.  Draws depend only on
the row's key, the word's place in the text and a seed, so a rerun gives the same
pieces on any partitioning.

The lattice works on the UTF-8 bytes of the text with one space put before it.  Characters without
a piece of their own become byte pieces, and nothing is normalised, so
decoding gives the text back exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corolla.llm.arrow import map_batches
from corolla.llm.rolling import Prefixes, mix

#: No piece spans two of these units: a word with the spaces before it, or one line break.
UNIT = re.compile(rb" *[^ \n]+| +|\n")
#: Bytes from which a unit is also cut between characters that no piece joins, as in scripts without spaces.
LONG_UNIT = 48
#: Units whose lattices a worker keeps for later texts, and the choices in them.
KEPT_UNITS, KEPT_CHOICES = 100_000, 4_000_000
#: Bytes of new units whose lattices are built together; building takes many times the memory of the result.
BUILT_AT_ONCE = 64_000
#: Leading bits of a hash that lead to its place in the vocabulary.
BUCKET_BITS = 20
#: Size of the texts or pieces that a worker encodes or decodes together.
BYTES_AT_ONCE = 1_500_000


class Vocabulary:
    """Pieces as bytes, with weights that fall with their rank as word frequencies do."""

    def __init__(self, model_file: str, smoothing: float):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        spelled = spellings(model_file)
        self.byte_ids = np.zeros(256, np.int32)
        plain = []
        for i, piece in enumerate(spelled):
            if model.is_byte(i):
                self.byte_ids[piece[0]] = i
            elif piece:
                plain.append(i)
        if any(b"\n" in spelled[i] or b" " in spelled[i].lstrip(b" ") for i in plain):
            raise ValueError("the vocabulary has pieces that span words")
        plain.sort(key=lambda i: -model.get_score(i))
        #: (id, log weight) of every piece, and None for what only begins one
        self.known: dict[bytes, tuple[int, float] | None] = {}
        for rank, i in enumerate(plain):
            piece = spelled[i]
            for n in range(1, len(piece)):
                self.known.setdefault(piece[:n], None)
            self.known[piece] = i, -smoothing * math.log(rank + 100.0)
        #: neighbouring characters within a piece
        self.joined = {pair for i in plain for pair in pairwise(spelled[i].decode())}
        # the same by hash
        entries = list(self.known)
        ends = np.cumsum(np.fromiter(map(len, entries), np.int64))
        begins = np.append(0, ends[:-1])
        hashes = Prefixes(np.frombuffer(b"".join(entries), np.uint8)).of(begins, ends)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.ids = np.array([-1 if k is None else k[0] for k in self.known.values()], np.int32)[order]
        self.weights = np.array([0.0 if k is None else k[1] for k in self.known.values()])[order]
        #: the first entry whose hash begins with each value of the leading bits, or is higher
        leading = np.arange(1 << BUCKET_BITS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
        self.buckets = np.searchsorted(self.hashes, leading).astype(np.int32)

    def units(self, text: bytes) -> list[bytes]:
        """The text, with a space before it, in units that no piece spans; none for an empty text."""
        found = UNIT.findall(b" " + text) if text else []
        if max(map(len, found), default=0) < LONG_UNIT:
            return found
        return list(chain.from_iterable(self._cut(u) if len(u) >= LONG_UNIT else (u,) for u in found))

    def _cut(self, unit: bytes) -> Iterator[bytes]:
        characters = unit.decode(errors="surrogateescape")
        cuts = [i for i, pair in enumerate(pairwise(characters), 1) if pair not in self.joined]
        for begin, end in pairwise([0, *cuts, len(characters)]):
            yield characters[begin:end].encode(errors="surrogateescape")

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes belong to a piece or the beginning of one, and the entries of those."""
        entry = self.buckets[hashes >> np.uint64(64 - BUCKET_BITS)]
        early = np.flatnonzero(self.hashes[entry] < hashes)
        while len(early):
            entry[early] += 1
            early = early[self.hashes[entry[early]] < hashes[early]]
        known = np.flatnonzero((self.hashes[entry] == hashes) & (entry < len(self.ids)))
        return known, entry[known]


@lru_cache(maxsize=2)
def spellings(model_file: str) -> np.ndarray:
    """The bytes that each piece id stands for; none for control pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = np.full(model.get_piece_size(), b"", object)
    for i in range(len(found)):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            found[i] = bytes([int(piece[3:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            found[i] = piece.replace("▁", " ").encode()
    return found


@lru_cache(maxsize=2)
def vocabulary(model_file: str, smoothing: float = 1.0) -> Vocabulary:
    """One copy for all tasks of a worker."""
    return Vocabulary(model_file, smoothing)


class Lattices:
    """Lattices of the units seen so far: at each byte's end, the pieces that may end there and their shares.

    Nodes are numbered through all units, and their choices lie in the same order;
    ``bounds`` holds the summed shares of a node's choices up to each.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        #: each unit's last node
        self.last: dict[bytes, int] = {}
        self.nodes = 0
        self.bounds, self.pieces, self.lengths = np.zeros(0), np.zeros(0, np.int32), np.zeros(0, np.int32)
        #: each node's first choice
        self.first = np.zeros(0, np.int64)

    def add(self, units: set[bytes]) -> None:
        """Build the lattices of those units that are new."""
        new, size = [], 0
        for unit in units:
            if unit not in self.last:
                new.append(unit)
                size += len(unit)
                if size >= BUILT_AT_ONCE:
                    self._build(new)
                    new, size = [], 0
        if new:
            self._build(new)

    def _build(self, new: list[bytes]) -> None:
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        data, unit_end = np.frombuffer(b"".join(new), np.uint8), np.cumsum(sizes)
        unit_begin = np.repeat(unit_end - sizes, sizes)
        start, length, piece, weight = self._choices(data, np.repeat(unit_end, sizes), unit_begin)
        last = start + length - 1
        order = np.argsort(last, kind="stable")
        start, length, piece, weight, last = (x[order] for x in (start, length, piece, weight, last))

        # forward: all units advance together, one byte at a time
        depth = last - unit_begin[start]
        deepest = int(depth.max())
        by_depth = np.argsort(depth.astype(np.min_scalar_type(deepest)), kind="stable")  # small numbers sort fastest
        begins, ends, weights = start[by_depth], last[by_depth], weight[by_depth]
        # log weight of all ways up to and with each byte, after one place for where a unit begins
        reached, shares = np.zeros(len(data) + 1), np.empty(len(last))
        before = np.where(begins == unit_begin[begins], 0, begins)
        first_way = np.append(True, ends[1:] != ends[:-1])
        high = 0
        for size in np.bincount(depth).tolist():
            low, high = high, high + size
            ways = weights[low:high] + reached[before[low:high]]
            first = np.flatnonzero(first_way[low:high])
            node = np.cumsum(first_way[low:high]) - 1
            most = np.maximum.reduceat(ways, first)
            ways = np.exp(ways - most[node])
            total = np.add.reduceat(ways, first)
            reached[ends[low:high][first] + 1] = most + np.log(total)
            shares[low:high] = ways / total[node]

        share = np.empty(len(last))
        share[by_depth] = shares
        first = np.flatnonzero(np.append(True, last[1:] != last[:-1]))
        count = np.diff(np.append(first, len(last)))
        summed = np.cumsum(share)
        summed -= np.repeat(summed[first] - share[first], count)
        summed[first + count - 1] = 1.0
        first_choice = np.zeros(len(data), np.int64)
        first_choice[last[first]] = len(self.bounds) + first
        self.first = np.append(self.first, first_choice)
        self.bounds = np.append(self.bounds, np.minimum(summed, 1.0))
        self.pieces = np.append(self.pieces, piece)
        self.lengths = np.append(self.lengths, length.astype(np.int32))
        self.last.update(zip(new, (self.nodes + unit_end - 1).tolist(), strict=True))
        self.nodes += len(data)

    def _choices(self, data: np.ndarray, unit_end: np.ndarray, unit_begin: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece that occurs in the units: its first byte, length, id and log weight."""
        known, hashes = self.vocabulary, Prefixes(data)
        place = np.arange(len(data))
        starts_character = ((data & 0xC0) != 0x80) | (place == unit_begin)
        following = np.append(np.flatnonzero(starts_character), len(data))
        width = np.repeat(np.diff(following), np.diff(following))  # of the character that holds each byte
        spelled = np.zeros(len(data), bool)
        found, at, length = [], np.flatnonzero(starts_character), 1
        while len(at):
            begins, entry = known.find(hashes.of(at, at + length))
            at = at[begins]
            whole = known.ids[entry] >= 0
            found.append((at[whole], np.full(whole.sum(), length), known.ids[entry[whole]], known.weights[entry[whole]]))
            spelled[at[whole & (width[at] == length)]] = True
            length += 1
            at = at[at + length <= unit_end[at]]
        # a character without a piece: one byte piece after another
        character = following[:-1][np.cumsum(starts_character) - 1]
        single = np.flatnonzero(~spelled[character])
        found.append((single, np.ones(len(single), int), known.byte_ids[data[single]], np.full(len(single), -12.0)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def sample(lattices: Lattices, texts: list[bytes], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all texts end to end, and where each text's begin."""
    units = [lattices.vocabulary.units(t) for t in texts]
    sizes = np.fromiter(map(len, units), np.int64, len(units))
    lattices.add(set(chain.from_iterable(units)))
    place = np.fromiter(map(lattices.last.__getitem__, chain.from_iterable(units)), np.int64, sizes.sum())
    left = np.fromiter(map(len, chain.from_iterable(units)), np.int64, len(place))
    within = np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    draw = mix(np.repeat(seeds, sizes) ^ mix(within.astype(np.uint64)))
    drawn, active, steps = [], np.arange(len(place)), np.zeros(len(place), np.int32)
    while len(active):
        draw[active] = mix(draw[active] + np.uint64(0x9E3779B97F4A7C15))
        chance = (draw[active] >> np.uint64(11)).astype(float) / 2**53
        choice = lattices.first[place[active]]
        later = np.flatnonzero(lattices.bounds[choice] <= chance)
        while len(later):
            choice[later] += 1
            later = later[lattices.bounds[choice[later]] <= chance[later]]
        drawn.append((active, lattices.pieces[choice]))
        steps[active] += 1
        place[active] -= lattices.lengths[choice]
        left[active] -= lattices.lengths[choice]
        active = active[left[active] > 0]
    after = np.cumsum(steps, dtype=np.int64)
    ids = np.empty(after[-1] if len(after) else 0, np.int32)
    for step, (unit, piece) in enumerate(drawn):  # from each unit's end to its begin
        ids[after[unit] - 1 - step] = piece
    return ids, np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(sizes)])]


def encode(
    docs: DataFrame, model_file: str, keys: list[str], text_column: str = "text", smoothing: float = 1.0, seed: int = 0,
    check: bool = False,
) -> DataFrame:
    """``docs`` with ``pieces``, one sampled segmentation of each whole text as piece ids.

    ``model_file`` must be readable on every worker.  Rows with equal keys and texts get equal
    pieces.  An empty text has no pieces, a null text null.  A higher ``smoothing`` favours frequent
    pieces more.  With ``check``, each text's pieces are decoded again, and ``lossless`` tells whether
    that gives the text back.  Columns named like the new ones are replaced.
    """
    docs = docs.drop("pieces", "lossless").withColumn("_seed", F.xxhash64(F.lit(seed), *keys))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "_seed")
    held: dict[str, Lattices] = {}

    def run(batch: pa.RecordBatch) -> dict:
        if not held:
            held["all"] = Lattices(vocabulary(model_file, smoothing))
        lattices = held["all"]
        if len(lattices.last) > KEPT_UNITS or len(lattices.bounds) > KEPT_CHOICES:
            lattices.clear()
        column = batch.column(text_column)
        texts = column.cast(pa.binary()).fill_null(b"").to_pylist()
        ids, at = sample(lattices, texts, batch.column("_seed").to_numpy().view(np.uint64))
        pieces = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))
        if column.null_count:
            pieces = pa.compute.if_else(column.is_null(), pa.scalar(None, pieces.type), pieces)
        result = {c: batch.column(c) for c in batch.schema.names if c != "_seed"} | {"pieces": pieces}
        if check:
            decoded = spell(ids, at, spellings(model_file))
            result["lossless"] = [a == b for a, b in zip(texts, decoded, strict=True)]
        return result

    return map_batches(
        docs, run, f"{schema}, pieces array<int>" + ", lossless boolean" * check, BYTES_AT_ONCE)


def spell(ids: np.ndarray, at: np.ndarray, spelling: np.ndarray) -> Iterator[bytes]:
    """What the piece ids between each two of the bounds ``at`` spell, without the space put before it."""
    for begin, end in pairwise(at.tolist()):
        yield b"".join(spelling[ids[begin:end]])[1:]


def decode(df: DataFrame, model_file: str, pieces_column: str = "pieces", output: str = "decoded") -> DataFrame:
    """``df`` with the text that the piece ids spell; null for null."""
    df = df.drop(output)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)

    def run(batch: pa.RecordBatch) -> dict:
        spelling = spellings(model_file)
        rows = batch.column(pieces_column)
        at = np.append(0, np.cumsum(rows.value_lengths().fill_null(0).to_numpy()))
        texts = pa.array(spell(rows.flatten().to_numpy(), at, spelling), pa.binary()).cast(pa.string())
        if rows.null_count:
            texts = pa.compute.if_else(rows.is_null(), pa.scalar(None, pa.string()), texts)
        return {c: batch.column(c) for c in batch.schema.names} | {output: texts}

    return map_batches(df, run, f"{schema}, `{output}` string", BYTES_AT_ONCE)
