"""Repairs against trying every audit, on short conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest

from filmlytics.llm import dialogue

TURNS = "conv_id long, turn long, role string, text string, audit string, position int"
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", None]
TEXTS = ["Yes.", "No!", "It is", "", " \n", None, "Why? ", "é."]


def every_audit(turns, most_inserted=2):
    """``cost, audit, repaired`` of every way to repair ``turns`` (``role, text, fault``)."""

    def go(i, cost, audit, out, inserted):
        if not re.fullmatch("s?(ua)*u?", "".join(r[:1] for r, _ in out)):
            return
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out)):
                yield cost, audit, out
        else:
            role, text, fault = turns[i]
            extra = 3 if fault == "truncated" else 0
            yield from go(i + 1, cost + 4, audit + "D", out, 0)
            if fault not in ("blank", "duplicate"):
                yield from go(i + 1, cost + extra, audit + "K", [*out, (role, text)], 0)
                for other in ("user", "assistant"):
                    yield from go(i + 1, cost + 3 + extra, audit + "R", [*out, (other, text)], 0)
        if inserted < most_inserted:
            for other in ("user", "assistant"):
                yield from go(i, cost + 3, audit + "I", [*out, (other, "")], inserted + 1)

    return go(0, 0, "", [], 0)


def expected(turns):
    turns = sorted((-1 if n is None else n, role or " ", " " if text is None else text, n) for n, role, text in turns)
    marked, seen, counts = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text, _ in turns:
        visible = text.strip(" \t\n\v\f\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        counts[fault] = counts.get(fault, 0) + 1
        marked.append((role, text, fault))
    numbers = {n for *_, n in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, out = min(every_audit(marked), key=lambda x: x[:2])
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, digest


def test_cheapest_repairs_among_all(spark):
    rng = random.Random(3)
    talks = {i: [(rng.choice((None, 0, 1, 2, 3, 7)), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 4))] for i in range(150)}
    talks |= {500 + i: [(n, rng.choice(ROLES), f"{n}{rng.choice('.x')}") for n in range(5)] for i in range(5)}
    talks[None] = [(1, "user", "Hello."), (2, "assistant", "Hi.")]
    rows = [(i, *turn, "x", 7) for i, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    found = {r.conv_id: tuple(r)[1:] for r in dialogue.repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {i: expected(turns) for i, turns in talks.items()}


def test_repaired_turns_are_the_text_behind_the_digest(spark):
    rows = [(1, 0, "user", "A."), (1, 1, "user", "B."), (1, 2, "assistant", "C."), (2, 0, "assistant", " "), (3, 5, "system", "S.")]
    turns = spark.createDataFrame([(*r, None, 0) for r in rows], TURNS)
    repaired = dialogue.repaired_turns(turns, dialogue.find_repairs(turns)).collect()
    assert [tuple(r) for r in repaired] == [(1, 0, "user", "A."), (1, 1, "assistant", ""), (1, 2, "user", "B."), (1, 3, "assistant", "C.")]


def test_no_turns_give_no_rows(spark):
    assert dialogue.repair_report(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.parametrize("prime", [dialogue.Audit.PRIME, 3])
def test_audits_compare_like_their_letters_even_if_hashes_collide(monkeypatch, prime):
    monkeypatch.setattr(dialogue.Audit, "PRIME", prime)
    rng, nodes = random.Random(4), {"": dialogue.Audit()}
    for _ in range(400):
        text = rng.choice([*nodes])
        for letter in rng.choices("DIKR", k=3):
            text += letter
            nodes.setdefault(text, dialogue.Audit(letter, nodes[text[:-1]]))
    assert all(str(node) == text for text, node in nodes.items())
    for a, b in (rng.sample([*nodes], 2) for _ in range(3000)):
        assert (nodes[a] < nodes[b]) == (a < b)


def test_a_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(20_000)]
    (found,) = dialogue.repair_report(spark.createDataFrame([(*r, None, 0) for r in rows], TURNS)).collect()
    kept = [key for key, _ in groupby(found.audit)]
    assert (found.cost, kept) == (6, ["I", "K", "I"])
