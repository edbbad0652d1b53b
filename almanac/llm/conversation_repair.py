"""Cheapest repair of damaged conversations.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Turns can be kept, given another role, deleted or
inserted at a cost, so the cheapest repair is a shortest path through states
"what may follow here".  Of all cheapest repairs the one whose audit (the edits'
initials in order) is least is taken: the optimal edits are ranked by the next 1,
2, 4, ... letters of their audits, and each edit's pointer to the one that follows
is doubled along with them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.tables import written
from almanac.session import ship_package

CELLS = 1 << 18  # conversations repaired together, times the turns of the longest
EDITS = "DIKR"  # delete, insert, keep, re-role: in the order of their letters
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
NEVER = 1 << 40

# What came last: nothing, a system, a user or an assistant turn.
AFTER_NEW = np.array([2, 2, 3, 2])  # the state after a turn whose role is free to choose
AFTER_KEPT = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])  # by the role kept: s, u, a, other
CLOSED = [0, 3]  # a conversation may end here

FIRST_FAULT = "blank long, duplicate long, truncated long"
REPORT = f"gaps long, {FIRST_FAULT}, illegal long, cost long, audit string"


def _edit_graph(roles: np.ndarray, unfit: np.ndarray, cut: np.ndarray, sizes: np.ndarray):
    """Costs to the end and the edits on cheapest paths, for conversations on end.

    Each conversation has a row of four states before every turn and one behind
    the last.  Returns the first row of each, the cost from every state, and per
    state and edit whether it is optimal and which state it leads to.
    """
    first = np.append(0, np.cumsum(sizes + 1))
    last, rows = first[1:] - 1, first[-1]
    turn = np.arange(rows) - np.repeat(np.arange(len(sizes)), sizes + 1)  # index of the turn behind each row
    cost = np.full((rows, 4), NEVER)
    options = np.full((rows, 4, 4), NEVER)  # by state and edit
    states, to = np.arange(4), np.zeros((rows, 4, 4), np.int64)
    to[:, :, 0] = 4 * (np.arange(rows) + 1)[:, None] + states
    to[:, :, 1] = 4 * np.arange(rows)[:, None] + AFTER_NEW
    to[:, :, 3] = 4 * (np.arange(rows) + 1)[:, None] + AFTER_NEW
    for back in range(int(sizes.max(initial=0)) + 1):
        at = last[sizes >= back] - back
        if back == 0:
            done = np.full((len(at), 4), NEVER)
            done[:, CLOSED] = 0
        else:
            i, then = turn[at], cost[at + 1]
            kept = AFTER_KEPT[:, roles[i]].T
            more = np.where(unfit[i], NEVER, CUT_OFF * cut[i])[:, None]
            to[at, :, 2] = 4 * (at + 1)[:, None] + kept
            options[at, :, 0] = then + DELETE
            options[at, :, 2] = np.where(kept < 0, NEVER, np.take_along_axis(then, np.maximum(kept, 0), 1)) + more
            options[at, :, 3] = then[:, AFTER_NEW] + more + REROLE
            done = options[at].min(axis=2)
        best = done.copy()  # inserting user and assistant turns in a circle never pays
        best[:, 2], best[:, 3] = np.minimum(done[:, 2], done[:, 3] + INSERT), np.minimum(done[:, 3], done[:, 2] + INSERT)
        best[:, :2] = np.minimum(done[:, :2], best[:, 2:3] + INSERT)
        cost[at] = best
        options[at, :, 1] = best[:, AFTER_NEW] + INSERT
    return first[:-1], cost, options == cost[:, :, None], to


def least_audits(roles: np.ndarray, unfit: np.ndarray, cut: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The cost of the cheapest repair of each conversation, and its least audit.

    `roles` holds 0 for system, 1 for user, 2 for assistant and 3 for any other
    role, for the turns of all conversations on end; `sizes` counts their turns.
    Unfit turns have to go, and a turn cut off costs more if it stays.
    """
    first, cost, optimal, to = _edit_graph(roles, unfit, cut, sizes)
    states = optimal.reshape(-1, 4)
    number = np.where(states, np.cumsum(states).reshape(-1, 4), 0)  # of each optimal edit; 0 is the end
    state, letter = np.nonzero(states)
    rank = np.append(0, letter + 1)

    def least(ranks: np.ndarray) -> np.ndarray:
        """Each state's optimal edit of the lowest rank."""
        choice = np.where(states, ranks[number], len(ranks) + 4).argmin(axis=1)
        return number[np.arange(len(states)), choice]

    # Edits of one state have different letters, so ranks by one letter settle the pointers.
    step = np.append(0, least(rank)[to.reshape(-1, 4)[state, letter]])
    steps = [step]
    while step.any():
        rank = np.unique(rank * (len(rank) + 5) + rank[step], return_inverse=True)[1]
        step = step[step]
        steps.append(step)
    path = least(rank)[4 * first][:, None]
    for step in steps:
        path = np.hstack([path, step[path]])
    letters = np.frombuffer(b"\0" + EDITS.encode(), np.uint8)[np.append(0, letter + 1)][path]
    return cost[first, 0], [row.tobytes().rstrip(b"\0").decode() for row in letters]


class _Conversation:
    """What a repair has to know of a conversation: a few bytes for each turn."""

    def __init__(self, key):
        self.key, self.turns = key, set()
        self.roles, self.cut, self.blank, self.seen = bytearray(), bytearray(), bytearray(), bytearray()

    def report(self) -> dict:
        said = np.frombuffer(self.seen, "V16")
        again = np.ones(len(said), bool)
        again[np.unique(said, return_index=True)[1]] = False
        self.blank = np.frombuffer(self.blank, bool)
        again &= ~self.blank
        self.unfit = self.blank | again
        self.cut = np.frombuffer(self.cut, bool) & ~self.unfit
        self.roles = np.frombuffer(self.roles, np.uint8)
        pairs = self.roles[:-1] * 4 + self.roles[1:]
        gaps = max(self.turns) - min(self.turns) + 1 - len(self.turns) if self.turns else 0
        return {"conversation": self.key, "gaps": gaps, "blank": int(self.blank.sum()), "duplicate": int(again.sum()),
                "truncated": int(self.cut.sum()), "illegal": int((~np.isin(pairs, [1, 6, 9])).sum())}  # not su, ua, au


def _reports(schema: pa.Schema):
    def repaired(group: list[_Conversation]) -> pa.RecordBatch:
        rows = [c.report() for c in group]
        parts = [np.concatenate([getattr(c, name) for c in group]) for name in ("roles", "unfit", "cut")]
        costs, audits = least_audits(*parts, np.array([len(c.roles) for c in group]))
        return pa.RecordBatch.from_pylist([r | {"cost": int(c), "audit": a} for r, c, a in zip(rows, costs, audits)], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, longest = [], 0
        for batch in batches:
            for key, turn, role, cut, blank, said in zip(*(c.to_pylist() for c in batch.columns)):
                if not group or group[-1].key != key:
                    longest = max(longest, len(group[-1].roles) if group else 0)
                    if len(group) * longest >= CELLS:
                        yield repaired(group)
                        group, longest = [], 0
                    group.append(_Conversation(key))
                c = group[-1]
                if turn is not None:
                    c.turns.add(turn)
                c.roles.append(role)
                c.cut.append(cut)
                c.blank.append(blank)
                c.seen += said
        if group:
            yield repaired(group)

    return run


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Follow each conversation's audit along its turns.

    Yields the audit's row as (row, None, None, None), then every turn that
    stays or is new as (None, edit, role, text).
    """
    audit, at, last = "", 0, ""

    def new() -> str:
        return "assistant" if last == "u" else "user"

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is None:
                while audit[at] == "I":
                    yield None, "I", new(), ""
                    at, last = at + 1, new()[0]
                edit, at = audit[at], at + 1
                if edit != "D":
                    role = row["role"] if edit == "K" else new()
                    yield None, edit, role, row["text"]
                    last = role[0]
                continue
            while at < len(audit):  # turns inserted at the end of the conversation before
                yield None, "I", new(), ""
                at, last = at + 1, new()[0]
            audit, at, last = row["audit"], 0, ""
            yield row, None, None, None
    while at < len(audit):
        yield None, "I", new(), ""
        at, last = at + 1, new()[0]


def _turns(conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return conversations.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
                                F.coalesce(role_col, F.lit(" ")).alias("role"),
                                F.coalesce(text_col, F.lit(" ")).alias("text"))


def audit_conversations(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults of each conversation, and its cheapest repair.

    Returns a row per conversation id (null is one like any other):
    * `gaps`: turn numbers missing between the lowest and the highest;
    * `blank`, `duplicate`, `truncated`: turns whose first fault is to have no
      visible character, to repeat role and text of an earlier turn, or to end
      without one of `.!?`;
    * `illegal`: neighbours that may not follow each other;
    * `cost` and `audit` of the repair: a letter for each edit, in order.

    Turns are ordered by number, nulls first, then by role and text.  A null role
    or text counts as one space.  Blank and repeated turns are always deleted.  An
    empty table gives an empty result, and other columns are ignored.  A task holds
    some bytes for each turn of a conversation, never its texts.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    seen = r"[^\x20\x09-\x0D]"
    last = F.right(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    initial = F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1)))
    ordered = (_turns(conversations, id_col, turn_col, role_col, text_col)
               .repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
               .select("conversation", "turn", F.when(initial > 0, initial - 1).otherwise(3).cast("int").alias("role"),
                       (~last.isin(*".!?")).cast("int").alias("cut"), (~F.col("text").rlike(seen)).cast("int").alias("blank"),
                       F.unhex(F.md5(F.concat("role", F.lit("\0"), "text"))).alias("said")))
    kind = ordered.schema["conversation"].dataType.simpleString()
    fields = [(name, pa.string() if name == "audit" else pa.int64()) for name, _ in
              (f.split() for f in REPORT.split(", "))]
    key = spark.createDataFrame([], f"conversation {kind}").toArrow().schema.field(0)
    return (ordered.mapInArrow(_reports(pa.schema([key, *(pa.field(*f) for f in fields)])), f"conversation {kind}, {REPORT}")
            .withColumnRenamed("conversation", id_col))


def _followed(conversations: DataFrame, audits: DataFrame, id_col: str, *cols: str) -> DataFrame:
    """Each conversation's audit and then its turns, in one partition and in order."""
    audits = audits.withColumnRenamed(id_col, "conversation")
    return (_turns(conversations, id_col, *cols).unionByName(audits, allowMissingColumns=True)
            .repartition("conversation").sortWithinPartitions("conversation", F.col("audit").isNull(), "turn", "role", "text"))


def repair_conversations(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations: a row per turn with its new number from 0, `role`,
    `text` and the `edit` it comes from (K kept, R other role, I inserted).

    See `audit_conversations` for what counts as a fault.
    """
    cols = id_col, turn_col, role_col, text_col
    audits = written(audit_conversations(conversations, *cols), "audits").select(id_col, "audit")
    rows = _followed(conversations, audits, *cols)
    kind = dict(rows.dtypes)["conversation"]

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, key, number, held = [], None, 0, 0
        for row, edit, role, text in _edited(batches):
            if row is not None:
                key, number = row["conversation"], 0
                continue
            out.append((key, number, edit, role, text))
            number, held = number + 1, held + len(text)
            if held > 1 << 22 or len(out) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)
                out, held = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    names = ["conversation", "number", "edit", "role", "text"]
    return (rows.mapInArrow(turns, f"conversation {kind}, number long, edit string, role string, text string")
            .withColumnsRenamed({"conversation": id_col, "number": turn_col, "role": role_col, "text": text_col}))


def repair_digests(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """`audit_conversations` with `repaired_sha256`, the hash of the repaired text.

    That text has a line `role:text` for each turn; it is hashed as it is read.
    """
    cols = id_col, turn_col, role_col, text_col
    audits = written(audit_conversations(conversations, *cols), "audits")
    rows = _followed(conversations, audits, *cols)
    kind = dict(rows.dtypes)["conversation"]
    columns = ["conversation", *(f.split()[0] for f in REPORT.split(", ")), "repaired_sha256"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, text, between = [], None, b""
        for row, _, role, said in _edited(batches):
            if row is None:
                text.update(between + f"{role}:{said}".encode())
                between = b"\n"
                continue
            if out:
                out[-1]["repaired_sha256"] = text.hexdigest()
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in out]) for c in columns], columns)
                out = []
            out.append(row)
            text, between = hashlib.sha256(), b""
        if out:
            out[-1]["repaired_sha256"] = text.hexdigest()
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in out]) for c in columns], columns)

    return (rows.mapInArrow(digests, f"conversation {kind}, {REPORT}, repaired_sha256 string")
            .withColumnRenamed("conversation", id_col))
