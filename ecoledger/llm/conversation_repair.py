"""Repair of conversations whose turns no longer alternate.

A sound conversation is one optional system message followed by pairs of a user
and an assistant message, or nothing at all. Damaged ones are parsed with a
generalised LR parser whose actions cost something: a row can be kept, given the
role that the grammar expects next (``R``), deleted (``D``), or preceded by an
inserted message without text (``I``). Parses that share the top of their stack
are merged, the cheapest staying; among equally cheap ones that with the
ASCII-least list of actions.

The grammar needs only the last role on the stack, so the stack graph of a
conversation has four tops at any row. It is built from the last row to the
first: each top then carries its cheapest way to the end, and one pass from the
first row reads off the repair. Neither pass holds more than one row of a
conversation, so its length doesn't matter. Rows are shuffled once.
"""

from __future__ import annotations

import hashlib
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecoledger.llm.expressions import SPACES
from ecoledger.workers import ship_package

INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 3, 3, 4, 3
ROLES = {"u": "user", "a": "assistant"}

# Stack tops: nothing read yet, then the role read last.
START, SYSTEM, USER, ASSISTANT = range(4)
SHIFTS = {
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
# The role that a new message takes on each top, and the messages still missing if the conversation ended there.
EXPECTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
MISSING_AT_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
COSTS_AT_END = tuple(INSERT_COST * MISSING_AT_END[top] for top in range(4))
MOST_INSERTS = 2

REPAIRED = "turn long, given_role string, role string, text string, fault string, action string, cost int"


def shift(top: int, initial: str, action: str) -> int:
    """The stack top after one action."""
    if action == "D":
        return top
    return SHIFTS[top][initial if action == "K" else EXPECTED[top]]


def action_cost(action: str, fault: str | None) -> int:
    if action == "D":
        return DELETE_COST
    if action == "I":
        return INSERT_COST
    return (REROLE_COST if action == "R" else 0) + (TRUNCATED_COST if fault == "truncated" else 0)


@cache
def extend(ahead: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], str]:
    """Put one row in front of a stack graph.

    ``ahead`` holds the cost of the cheapest way from each top to the end, less
    the smallest of them. Returns the same for the tops before the row, and their
    actions, separated by commas. No list of actions for a row begins another
    one, so comparing them decides between equally cheap ways as a whole.
    """
    must_go = fault in ("blank", "duplicate")
    ways = []
    for top in range(4):
        found, stack = [], top
        for inserts in range(MOST_INSERTS + 1):
            options = ["D"] if must_go else ["D", "R", "K"] if initial in SHIFTS[stack] else ["D", "R"]
            for action in options:
                cost = inserts * INSERT_COST + action_cost(action, fault) + ahead[shift(stack, initial, action)]
                found.append((cost, "I" * inserts + action))
            stack = shift(stack, "", "I")
        ways.append(min(found))
    least = min(cost for cost, _ in ways)
    return tuple(cost - least for cost, _ in ways), ",".join(actions for _, actions in ways)


def find_ways(batches):
    """For rows in reverse order, the cheapest actions from each stack top on."""
    current, ahead = (), COSTS_AT_END
    for batch in batches:
        ways = []
        for conversation, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "given_role", "fault"))):
            if (conversation,) != current:
                current, ahead = (conversation,), COSTS_AT_END
            ahead, actions = extend(ahead, (role or "")[:1], fault)
            ways.append(actions)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, pa.string())], [*batch.schema.names, "ways"])


def apply_ways(batches):
    """For rows in order, the repaired conversations, deleted rows included."""
    current, top = (), START
    id_type = None

    def emit(batch, rows):
        taken = pa.array([at for at, *_ in rows], pa.int32())
        column = lambda at, kind: pa.array([row[at] for row in rows], kind)
        texts = (batch.column("text").take(taken) if batch else pa.nulls(len(rows), pa.string())).fill_null("")
        turns = batch.column("turn").take(taken) if batch else pa.nulls(len(rows), pa.int64())
        columns = [column(1, id_type), turns, column(2, pa.string()), column(3, pa.string()), texts,
                   column(4, pa.string()), column(5, pa.string()), column(6, pa.int32())]
        return pa.RecordBatch.from_arrays(
            columns, ["conv_id", "turn", "given_role", "role", "text", "fault", "action", "cost"]
        )

    def insert(conversation):
        nonlocal top
        role = ROLES[EXPECTED[top]]
        top = shift(top, "", "I")
        return (None, conversation, None, role, None, "I", INSERT_COST)

    for batch in batches:
        id_type = batch.schema.field("conv_id").type
        rows = []
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "given_role", "fault", "ways"))
        for at, (conversation, given, fault, ways) in enumerate(zip(*columns)):
            if (conversation,) != current:
                rows += [insert(*current) for _ in range(MISSING_AT_END[top])]
                current, top = (conversation,), START
            *inserts, action = ways.split(",")[top]
            rows += [insert(conversation) for _ in inserts]
            role = ROLES[EXPECTED[top]] if action == "R" else given
            top = shift(top, (given or "")[:1], action)
            rows.append((at, conversation, given, role, fault, action, action_cost(action, fault)))
        yield emit(batch, rows)
    if MISSING_AT_END[top]:
        yield emit(None, [insert(*current) for _ in range(MISSING_AT_END[top])])


def with_faults(rows: DataFrame) -> DataFrame:
    """Each row's first ``fault``: blank, duplicate (of an earlier row's role and text), truncated (not ending a sentence)."""
    order = [F.col("turn").asc_nulls_first()]
    repeated = F.row_number().over(Window.partitionBy("conv_id", "given_role", "text").orderBy(*order)) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(repeated, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?]{SPACES}*\z"), "truncated")
    )
    return rows.withColumn("fault", fault)


def repair_conversations(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The cheapest repair of every conversation, one row per message, deleted and inserted ones included.

    Columns: ``conv_id``, ``turn`` (null for inserted messages), ``given_role``
    and ``role`` (before and after), ``text``, ``fault``, ``action`` (K, R, D or I)
    and its ``cost``. A conversation's messages stand together and in order:
    by turn, nulls first, then role and text.

    Null roles and texts count as empty; a role is known by its first letter, and
    null conversation ids form one conversation. Blank messages and repeated
    ones are always deleted. Texts may have any length; other columns are
    ignored, and an empty table gives no rows.
    """
    ship_package(messages.sparkSession)
    rows = messages.select(
        messages[conversation].alias("conv_id"),
        messages[turn].cast("long").alias("turn"),
        F.coalesce(messages[role], F.lit("")).alias("given_role"),
        F.coalesce(messages[text], F.lit("")).alias("text"),
    )
    id_type = rows.schema["conv_id"].dataType.simpleString()
    # One shuffle; everything below sorts and streams within its partitions.
    together = with_faults(rows.repartition("conv_id"))
    repeated = F.col("fault").eqNullSafe("duplicate")
    backwards = together.sortWithinPartitions(
        F.desc("conv_id"), F.col("turn").desc_nulls_last(), F.desc("given_role"), F.desc("text"), repeated.desc()
    )
    kept = f"conv_id {id_type}, turn long, given_role string, text string, fault string"
    known = backwards.mapInArrow(find_ways, f"{kept}, ways string")
    forwards = known.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "given_role", "text", repeated)
    return forwards.mapInArrow(apply_ways, f"conv_id {id_type}, {REPAIRED}")


class Summary:
    """Running figures of one conversation's repair."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.previous = None
        self.turns = self.illegal = self.cost = 0
        self.actions, self.digest, self.begun = [], hashlib.sha256(), False

    def add(self, turn, given, role, text, fault, action, cost):
        self.cost += cost
        self.actions.append(action)
        if action != "I":
            if fault:
                self.counts[fault] += 1
            if turn is not None:
                self.turns += turn != self.last
                self.first = turn if self.first is None else self.first
                self.last = turn
            initial = given[:1]
            self.illegal += self.previous is not None and self.previous + initial not in ("su", "ua", "au")
            self.previous = initial
        if action != "D":
            self.digest.update(f"{chr(10) if self.begun else ''}{role}:{text}".encode())
            self.begun = True

    def row(self):
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.actions), self.digest.hexdigest())


SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of a result of ``repair_conversations``.

    Turns missing between the first and the last, messages by fault, neighbours
    that may not follow each other (all before the repair), the repair's cost,
    its actions in order, and the SHA-256 of the repaired ``role:text`` lines.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(field.split()[0] for field in SUMMARY.split(", "))]

    def fold(batches):
        summary = None
        for batch in batches:
            id_field, done = batch.schema.field("conv_id").type, []
            for conversation, *message in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or conversation != summary.conversation:
                    done += [summary.row()] if summary else []
                    summary = Summary(conversation)
                summary.add(*message)
            yield table(done, id_field)
        if summary:
            yield table([summary.row()], id_field)

    def table(rows, id_field):
        kinds = [id_field, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return repaired.mapInArrow(fold, f"conv_id {id_type}, {SUMMARY}")
