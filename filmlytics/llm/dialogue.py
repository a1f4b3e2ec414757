"""Repairs conversations so that user and assistant take turns, at the least cost.

A repaired conversation is empty, or user and assistant alternate from the
first user turn to an assistant's, after at most one system turn.  Each turn
is kept (K), given the other speaker (R) or deleted (D), and empty turns can
be inserted (I); the letters of these edits are the conversation's audit.

The search walks through a conversation once and holds the cheapest audit for
each role that may have spoken last.  Audits share their beginnings as linked
nodes that know their ancestors 1, 2, 4, ... steps back and a rolling hash, so
two audits of equal cost are compared by searching where they part, not letter
by letter.  The search needs a few bytes of each turn, so texts are moved only
once, when the edits are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlytics.session import ship_library

SPACES = " \t\n\x0b\f\r"
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
#: What keeping a turn that breaks off costs.
BROKEN_COST = 3
#: The role that spoke last: none yet, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: Who may speak next, by the initial of the role, and who does if a turn is given a speaker or inserted.
ALLOWED = {"s": {NONE: SYSTEM}, "u": {NONE: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
FOLLOWING = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

FINDINGS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id long, position int, role string, text string"


class Audit:
    """The last letter of an audit, linked to the letters before it."""

    __slots__ = ("letter", "size", "hash", "back")
    BASE, PRIME = 911_382_323, (1 << 61) - 1

    def __init__(self, letter: str = "", before: Audit | None = None) -> None:
        self.letter, self.size, self.hash, self.back = letter, 0, 0, []
        if before is not None:
            self.size, self.hash = before.size + 1, (before.hash * self.BASE + ord(letter)) % self.PRIME
            ancestor, step = before, 0
            while True:
                self.back.append(ancestor)
                if step >= len(ancestor.back):
                    break
                ancestor, step = ancestor.back[step], step + 1

    def first(self, size: int) -> Audit:
        """The node that ends the first ``size`` letters."""
        node = self
        while node.size > size:
            node = node.back[(node.size - size).bit_length() - 1]
        return node

    def __lt__(self, other: Audit) -> bool:
        size = min(self.size, other.size)
        a, b = self.first(size), other.first(size)
        if a is b:
            return self.size < other.size
        for same in (lambda x, y: x.hash == y.hash, lambda x, y: x is y):
            x, y = a, b
            for step in reversed(range(len(x.back))):
                if step < len(x.back) and not same(x.back[step], y.back[step]):
                    x, y = x.back[step], y.back[step]
            if x.back[0] is y.back[0]:  # else two different beginnings have one hash
                break
        return x.letter < y.letter

    def __str__(self) -> str:
        letters, node = [], self
        while node.size:
            letters.append(node.letter)
            node = node.back[0]
        return "".join(reversed(letters))


class Search:
    """The cheapest audits of the turns seen so far."""

    def __init__(self) -> None:
        self.heads: list[tuple[int, Audit] | None] = self.with_inserted([(0, Audit()), None, None, None])

    @staticmethod
    def cheapest(options: list[tuple[int, int, str, Audit]]) -> list[tuple[int, Audit] | None]:
        """For each last role the cheapest of ``(role, cost, letter, audit before)``, the first by letters among equals."""
        heads: list[tuple[int, Audit] | None] = [None] * 4
        least = [min((o[1] for o in options if o[0] == role), default=None) for role in range(4)]
        for role, cost, letter, before in options:
            if cost == least[role]:
                audit = Audit(letter, before) if letter else before
                if heads[role] is None or audit < heads[role][1]:
                    heads[role] = cost, audit
        return heads

    def with_inserted(self, heads: list[tuple[int, Audit] | None]) -> list[tuple[int, Audit] | None]:
        """``heads``, also reached by one inserted turn; two in a row never pay."""
        options = [(role, head[0], "", head[1]) for role, head in enumerate(heads) if head]
        return self.cheapest(options + [(FOLLOWING[role], cost + COSTS["I"], "I", audit) for role, cost, _, audit in options])

    def turn(self, initial: str, must_go: bool, broken: bool) -> None:
        options, extra = [], BROKEN_COST if broken else 0
        allowed = ALLOWED.get(initial, {})
        for role, (cost, audit) in ((r, h) for r, h in enumerate(self.heads) if h):
            options.append((role, cost + COSTS["D"], "D", audit))
            if not must_go:
                options.append((FOLLOWING[role], cost + COSTS["R"] + extra, "R", audit))
                if role in allowed:
                    options.append((allowed[role], cost + COSTS["K"] + extra, "K", audit))
        self.heads = self.with_inserted(self.cheapest(options))

    def best(self) -> tuple[int, str]:
        cost, audit = min(h for h in (self.heads[NONE], self.heads[ASSISTANT]) if h)
        return cost, str(audit)


def turns_of(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text``; a missing role or text is a space."""
    cast = [F.col(c).cast("long").alias(c) for c in ("conv_id", "turn")]
    return turns.select(*cast, *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def order(text: Column) -> list[Column]:
    """What turns of a conversation are sorted by; those with one number by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.substring(text, 1, 64), F.md5(text)]


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def packed(found: Iterator[tuple], schema: pa.Schema, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``most`` characters."""
    held, size = [], 0
    for row in found:
        held.append(row)
        size += 100 + sum(len(v) for v in row if type(v) is str)
        if size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(","))])


def examine(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
    """The findings on one conversation; ``turns`` has ``conv_id, turn, role, last character, digest``, in order."""
    search, seen, faults = Search(), set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal, initial_before, numbers, lowest, highest = 0, None, 0, None, None
    for _, number, role, last, digest in turns:
        if number is not None and number != highest:
            lowest, highest, numbers = number if lowest is None else lowest, number, numbers + 1
        fault = "blank" if not last else "duplicate" if (role, digest) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, digest))
        if fault:
            faults[fault] += 1
        initial = role[:1]
        illegal += initial_before is not None and initial_before + initial not in ("su", "ua", "au")
        initial_before = initial
        search.turn(initial, fault in ("blank", "duplicate"), fault == "truncated")
    gaps = highest - lowest + 1 - numbers if numbers else 0
    return conv_id, gaps, *faults.values(), illegal, *search.best()


def find_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (``conv_id, turn, role, text``), and the audit of its repair.

    ``gaps`` counts turn numbers that are skipped.  Turns without a visible
    character are ``blank``, those whose role and text came before
    ``duplicate``, and both must go; those that don't end with ``.``, ``!`` or
    ``?`` are ``truncated`` and cost extra to keep.  A turn has one fault, the
    first of these.  ``illegal`` counts neighbouring turns whose roles can't
    follow each other.  Of the cheapest audits, the first by letters is given.
    Turns without a number come first, rows without ``conv_id`` form one
    conversation, and other columns are ignored.
    """
    ship_library(turns.sparkSession)
    text, schema = F.col("text"), arrow_schema(FINDINGS)
    keys = [k.alias(f"_{i}") for i, k in enumerate((F.substring(text, 1, 64), F.unhex(F.md5(text))))]
    small = turns_of(turns).select("conv_id", "turn", "role", F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1)).alias("last"), *keys)
    dealt = small.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "_0", "_1").drop("_0")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed((examine(key, group) for key, group in groupby(rows(batches), itemgetter(0))), schema)

    return dealt.mapInArrow(run, FINDINGS)


def apply_audit(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[int, str, str]]:
    """``position, role, text`` of a repaired conversation, from its audit and its ``role, text`` before."""
    position, system = 0, (len(audit) - audit.count("D")) % 2
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            if edit != "K":
                role = "assistant" if (position - system) % 2 else "user"
            yield position, role, text
            position += 1


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, position, role, text`` of the conversations in ``turns`` after the edits in ``repairs``, counted from 0.

    ``repairs`` is what :func:`find_repairs` returns for the same turns.  Each
    conversation lies in one partition, in order.  Its audit is moved along
    with its turns and sorted before them, so none is held as a whole.
    """
    ship_library(turns.sparkSession)
    schema, before = arrow_schema(REPAIRED), turns_of(turns).withColumn("audit", F.lit(None).cast("string"))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))]
    both = before.union(repairs.select(F.col("conv_id"), *nothing, "audit"))
    dealt = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order(F.col("text")))

    def repaired(found: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(found, itemgetter(0)):
            audit = next(group)[4]
            yield from ((key, *turn) for turn in apply_audit(audit, (row[2:4] for row in group)))

    return dealt.mapInArrow(lambda batches: packed(repaired(rows(batches)), schema), REPAIRED)


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: a digest of ``role:text`` of all turns, joined by line breaks.

    Takes the result of :func:`repaired_turns` as it comes, with each conversation in one partition and in order.
    """
    ddl = "conv_id long, repaired_sha256 string"

    def summed(found: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(found, itemgetter(0)):
            total = hashlib.sha256()
            for _, position, role, text in group:
                total.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield key, total.hexdigest()

    return repaired.mapInArrow(lambda batches: packed(summed(rows(batches)), arrow_schema(ddl)), ddl)


def repair_report(turns: DataFrame) -> DataFrame:
    """The findings of :func:`find_repairs` with a digest of each repaired conversation, also of those left empty."""
    repairs = find_repairs(turns)
    sums = digests(repaired_turns(turns, repairs)).withColumnRenamed("conv_id", "_conv")
    joined = repairs.join(sums, repairs["conv_id"].eqNullSafe(sums["_conv"]), "left").drop("_conv")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
