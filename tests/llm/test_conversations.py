"""All turns here are made up; faults are put in on purpose."""

import hashlib
import random
import re
from itertools import product

from tidemark.llm.conversations import Findings, Turn, repair_reports, repaired_turns

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Cheapest edits by trying all of them, with up to two new turns in every place."""
    best = (0, "") if not turns else (10**9, "")
    places = ["", "I", "II"]
    for kinds in product("KRD", repeat=len(turns)):
        if any(must_go and k != "D" for k, (_, must_go, _) in zip(kinds, turns)):
            continue
        for new in product(places, repeat=len(turns) + 1):
            audit = new[0] + "".join(k + n for k, n in zip(kinds, new[1:]))
            if not sound(audit, [t for t in turns]):
                continue
            cost = sum(COSTS[k] for k in audit) + sum(cut for k, (_, _, cut) in zip(kinds, turns) if k != "D")
            best = min(best, (cost, audit))
    return best


def sound(audit, turns):
    """Whether the free roles of new and changed turns can make these edits a sound conversation."""
    pattern, rest = "", iter(turns)
    for kind in audit:
        role = next(rest)[0] if kind != "I" else None
        if kind != "D":
            pattern += role if kind == "K" else "?"
    odd = len(pattern) % 2
    whole = ("s" if odd else "") + "ua" * (len(pattern) // 2)
    return len(pattern) != 1 and all(p == w or (p == "?" and w != "s") for p, w in zip(pattern, whole)) and bool(SOUND.fullmatch(whole))


def audit_of(turns):
    found = Findings()
    for number, (role, must_go, cut) in enumerate(turns):
        text = "" if must_go else f"turn {number}" + ("" if cut else ".")
        found.add(Turn(number, {"s": "system", "u": "user", "a": "assistant", "x": "tool"}[role], text), False)
    found.finish()
    return found.cost, "".join(found.audit)


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    cases = [[(rng.choice("suuaax"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randrange(4 + (n % 9 == 0)))] for n in range(300)]
    for turns in cases:
        turns = [(role, must_go, cut and not must_go) for role, must_go, cut in turns]
        assert audit_of(turns) == cheapest(turns), turns


def test_long_conversations_keep_only_open_turns():
    found, most = Findings(), 0
    for number in range(20_000):
        found.add(Turn(number, "user" if number % 2 == 0 else "assistant", f"turn {number}."), False)
        most = max(most, found.repair.open)
    found.finish()
    assert "".join(found.audit) == "K" * 20_000 and most < 100
    assert audit_of([("u", False, False)] * 3000)[0] == 3000  # thousands of open edits at once


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi there.", "x"), (1, 1, "assistant", "Hello.", "x"), (1, 1, "assistant", "Hello.", "x"), (1, 5, "user", "Why", None),
        (2, None, None, None, "y"), (2, 3, "system", " \n", None), (3, 0, "assistant", "A lone answer.", None), (None, 0, "user", "No id?", None)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, position string")
    found = {r.conv_id: r for r in repair_reports(turns).collect()}
    assert found[1][1:8] == (3, 0, 1, 1, 1, 6, "KKDD")
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hi there.\nassistant:Hello.").hexdigest()
    assert found[2][1:8] == (0, 2, 0, 0, 1, 6, "DD") and found[2].repaired_sha256 == hashlib.sha256().hexdigest()
    assert found[3].audit == "IK" and found[None].audit == "KI"
    lines = repaired_turns(turns).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.position, r.edit, r.role, r.text) for r in lines if r.conv_id in (1, 3)] == [
        (1, 0, "K", "user", "Hi there."), (1, 1, "K", "assistant", "Hello."), (3, 0, "I", "user", ""), (3, 1, "K", "assistant", "A lone answer.")]
    assert repair_reports(turns.limit(0)).count() == 0
