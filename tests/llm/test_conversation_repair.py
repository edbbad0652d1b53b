"""Repair of conversations against a search through all edits."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

from almanac.llm.conversation_repair import audit_conversations, repair_conversations, repair_digests

NEXT = {"": "us", "s": "u", "u": "a", "a": "u"}
ROLE = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Cost, audit and turns of the cheapest repair with the least audit.

    `rows` has role, text, whether the turn must go, and whether it is cut off.
    """
    @cache
    def after(i, last, inserted):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def edit(cost, letter, turn, rest):
            if rest:
                found.append((cost + rest[0], letter + rest[1], (*turn, *rest[2])))

        roles = [r for r in NEXT[last] if r in ROLE]
        for r in roles if inserted < 3 else ():
            edit(3, "I", [(ROLE[r], "")], after(i, r, inserted + 1))
        if i < len(rows):
            role, text, unfit, cut = rows[i]
            edit(4, "D", [], after(i + 1, last, 0))
            if not unfit:
                if role[:1] and role[:1] in NEXT[last]:
                    edit(3 * cut, "K", [(role, text)], after(i + 1, role[:1], 0))
                for r in roles:
                    edit(3 + 3 * cut, "R", [(ROLE[r], text)], after(i + 1, r, 0))
        return min(found, default=None)

    return after(0, "", 0)


def expected(turns):
    """Reports and repaired turns of rows (conversation, turn, role, text)."""
    groups = defaultdict(list)
    for key, turn, role, text in turns:
        groups[key].append((turn, " " if role is None else role, " " if text is None else text))
    reports, repaired = {}, {}
    for key, rows in groups.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))
        numbers, seen, counts, marked = {r[0] for r in rows} - {None}, set(), [0, 0, 0], []
        for _, role, text in rows:
            shown = re.findall(r"[^\x20\x09-\x0D]", text)
            blank, again = not shown, (role, text) in seen
            cut = not blank and not again and shown[-1] not in ".!?"
            seen.add((role, text))
            for k, fault in enumerate((blank, again and not blank, cut)):
                counts[k] += fault
            marked.append((role, text, blank or again, int(cut)))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        cost, audit, repaired[key] = cheapest(tuple(marked))
        reports[key] = (gaps, *counts, illegal, cost, audit)
    return reports, repaired


def made_up(seed, n, longest):
    """Made-up chats with blank, repeated, unfinished and mislabelled turns."""
    rng = random.Random(seed)
    return [(rng.choice([key, key, None]) if key == 3 else key, rng.choice([None, *range(9)]),
             rng.choice(["user", "assistant", "assistant", "system", "tool", "", None]),
             rng.choice(["Yes.", "No!", "And", "", " \n", None, "Why?", "é.", f"Answer {rng.randrange(99)}."]))
            for key in range(n) for _ in range(rng.randint(1, longest))]


def test_audits_and_repaired_turns_match_a_full_search(spark):
    turns = made_up(2, 150, 9) + made_up(3, 1, 90)
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, audit string")
    reports, repaired = expected(turns)
    assert {r[0]: tuple(r[1:]) for r in audit_conversations(df).collect()} == reports
    got = defaultdict(list)
    for r in repair_conversations(df).orderBy("turn").collect():
        assert r.turn == len(got[r.conv_id])
        got[r.conv_id].append((r.role, r.text))
    assert {k: tuple(v) for k, v in got.items()} == {k: v for k, v in repaired.items() if v}
    hashes = {k: hashlib.sha256("\n".join(f"{a}:{b}" for a, b in v).encode()).hexdigest() for k, v in repaired.items()}
    assert {r.conv_id: r.repaired_sha256 for r in repair_digests(df).collect()} == hashes


def test_sound_conversations_stay_as_they_are(spark):
    turns = [("a", 0, "system", "Be kind."), ("a", 1, "user", "Hi!"), ("a", 2, "assistant", "Hello.")]
    df = spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")
    assert [tuple(r)[1:] for r in audit_conversations(df).collect()] == [(0, 0, 0, 0, 0, 0, "KKK")]
    none = df.where("turn > 5")
    assert repair_digests(none).count() == repair_conversations(none).count() == 0
