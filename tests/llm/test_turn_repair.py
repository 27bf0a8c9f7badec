"""Turn repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from encore.llm.turn_repair import Repair, Turn, repair_report, repair_turns

COST = {"K": 0, "R": 3, "D": 4, "I": 3}
SCHEMA = "conv_id long, turn long, role string, text string, cost string, said int"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        shown = text.strip(" \t\n\x0b\f\r")
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def all_repairs(turns):
    """(cost, audit, repaired turns) of the best of all edits, two inserted turns at most in a place."""
    found = {("", ""): (0, ())}  # initials of the edits and of the roles so far

    def grown(inserted):
        out = dict(found)
        now = found
        for _ in range(inserted):
            now = {(a + "I", r + i): (c + 3, t + ((n, ""),)) for (a, r), (c, t) in now.items() for i, n in (("u", "user"), ("a", "assistant"))
                   if re.fullmatch("s?(ua)*u?", r + i)}
            out |= now
        return out

    for (role, text), fault in zip(turns, faults(turns)):
        after = {}
        for (audit, roles), (cost, done) in grown(2).items():
            options = [("D", "", 4, ())]
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options += [("K", role[:1], extra, ((role, text),))]
                options += [("R", new[0], 3 + extra, ((new, text),)) for new in ("user", "assistant")]
            for kind, initial, price, more in options:
                if re.fullmatch("s?(ua)*u?", roles + initial) or not initial and kind == "D":
                    key = audit + kind, roles + initial
                    after[key] = min(after.get(key, (10**9,)), (cost + price, done + more))
        least = min(c for c, _ in after.values())
        found = {k: v for k, v in after.items() if v[0] <= least + 10}
    ends = [(cost, audit, done) for (audit, roles), (cost, done) in grown(2).items() if re.fullmatch("(s?(ua)+)?", roles)]
    return min(ends)


def random_turns(rng, size):
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", " "]
    return [(rng.choice(roles), rng.choice(["Yes.", "No!", "Why", " ", "", "Well? ", f"Part {rng.randrange(90)}.", f"Half {rng.randrange(90)}"])) for _ in range(size)]


def test_equals_the_best_of_all_edits(spark):
    rng = random.Random(11)
    held = {c: random_turns(rng, rng.randrange(1, 8)) for c in range(150)}
    held[150] = [("system", "Be kind."), *[("user", " ")] * 5]
    held[151] = [("assistant", "Hm.")]
    rows = [(c, 2 * t, role, text, "x", 1) for c, turns in held.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*held, 999]], "conv_id long")
    result = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert len(result) == len(held) + 1
    for c, turns in held.items():
        cost, audit, done = all_repairs(turns)
        r, kinds = result[c], faults(turns)
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in done).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert r.gaps == len(turns) - 1
    empty = result[999]
    assert tuple(empty)[1:] == (0,) * 6 + ("", hashlib.sha256().hexdigest())


def test_nulls_repeats_and_no_rows(spark):
    rows = [(1, None, "user", "Hello.", "x", 1), (1, None, "user", "Hello.", "x", 1), (1, 3, None, None, "x", 1), (1, 7, "assistant", "Hello.", "x", 1),
            (1, 9, "user", "Hello.", "x", 1), (None, 1, "user", "One.", "x", 1), (None, 2, "assistant", "Two.", "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    result = {r.conv_id: r for r in repair_report(table, table).collect()}
    assert (result[1].audit, result[1].gaps, result[1].blank, result[1].duplicate) == ("KDDKD", 4, 1, 2)
    assert (result[None].audit, result[None].cost) == ("KK", 0)
    edits = defaultdict(list)
    for r in sorted(repair_turns(table).collect(), key=lambda r: r.position):
        edits[r.conv_id].append((r.edit, r.role, r.text))
    assert edits[1][0] == ("K", "user", "Hello.") and edits[1][1] == ("D", None, None)
    assert repair_report(table.limit(0), table.limit(0)).count() == repair_turns(table.limit(0)).count() == 0


def test_a_long_conversation_leaves_the_tree():
    repair, most, given = Repair(), 0, 0
    rng = random.Random(2)
    for k in range(20_000):
        role = ("user", "assistant")[k % 2] if rng.random() < 0.9 else rng.choice(["user", "assistant", "system"])
        repair.add(Turn(k, role, f"Turn {k}.", None))
        given += sum(1 for _ in repair.settled())
        most = max(most, max(held[1].depth for held in repair.survivors if held) - repair.root.depth)
    given += sum(1 for _ in repair.finish())
    assert given >= 20_000 and most < 200
