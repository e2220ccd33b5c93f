import hashlib
import heapq

from hypothesis import given, settings
from hypothesis import strategies as st

from ecoledger.llm.conversation_repair import repair_conversations, summarise_repairs

COLUMNS = "conv_id long, turn long, role string, text string"
AFTER = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest_repair(messages):
    """The ASCII-least cheapest list of actions, by trying all of them in order of cost."""
    seen, faults = set(), []
    for role, text in messages:
        kept = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen else "" if kept[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, actions, at, last, lines = heapq.heappop(heap)
        if at == len(messages) and last in ("", "a"):
            return cost, actions, faults, "\n".join(lines)
        if (at, last) in done:
            continue
        done.add((at, last))
        expected = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, actions + "I", at, expected[0], (*lines, f"{expected}:")))
        if at == len(messages):
            continue
        role, text = messages[at]
        heapq.heappush(heap, (cost + 4, actions + "D", at + 1, last, lines))
        if faults[at] not in ("blank", "duplicate"):
            cost += 3 * (faults[at] == "truncated")
            heapq.heappush(heap, (cost + 3, actions + "R", at + 1, expected[0], (*lines, f"{expected}:{text}")))
            if (last, role[:1]) in AFTER:
                heapq.heappush(heap, (cost, actions + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))


# Made-up chat turns, most of them out of order.
MESSAGES = st.lists(
    st.tuples(st.sampled_from(["system", "user", "assistant", "tool", ""]), st.sampled_from(["Yes.", "No!", "Why", "So? ", " ", "Fine.\n"])),
    max_size=9,
)


@settings(max_examples=5, deadline=None)
@given(st.lists(MESSAGES, min_size=60, max_size=60))
def test_repairs_match_a_search_over_all_actions(spark, conversations):
    rows = [(c, 2 * t, *message) for c, messages in enumerate(conversations) for t, message in enumerate(messages)]
    found = {r.conv_id: r for r in summarise_repairs(repair_conversations(spark.createDataFrame(rows, COLUMNS))).collect()}
    assert set(found) == {c for c, messages in enumerate(conversations) if messages}
    for c, row in found.items():
        cost, actions, faults, text = cheapest_repair(conversations[c])
        assert (row.cost, row.audit) == (cost, actions)
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row.gaps == len(conversations[c]) - 1


def test_inserted_and_reroled_messages_are_listed_in_order(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Anyone?"), (1, 2, "user", "Bye."), (2, None, "assistant", "Hi.")]
    repaired = repair_conversations(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [(r.conv_id, r.turn, r.role, r.text, r.action) for r in repaired if r.conv_id == 1] == [
        (1, 0, "user", "Hello.", "K"), (1, None, "assistant", "", "I"), (1, 1, "user", "Anyone?", "K"), (1, 2, "assistant", "Bye.", "R")
    ]
    assert [(r.role, r.action) for r in repaired if r.conv_id == 2] == [("user", "I"), ("assistant", "K")]


def test_a_conversation_may_span_many_batches(spark):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        rows = [(1, t, ["user", "assistant"][t % 2], f"Turn {t}.") for t in range(1000) if t != 501] + [(2, 0, "user", "Ask.")]
        found = {r.conv_id: r for r in summarise_repairs(repair_conversations(spark.createDataFrame(rows, COLUMNS))).collect()}
    finally:
        spark.conf.set(size, before)
    assert (found[1].gaps, found[1].illegal, found[1].cost) == (1, 1, 3)
    assert found[1].audit == "K" * 501 + "I" + "K" * 498
    assert found[2].audit == "KI"


def test_odd_rows(spark):
    frame = spark.createDataFrame(
        [(None, None, None, None), (3, 1, "user", "é" * 500_000 + "."), (3, 1, "user", "é" * 500_000 + "."), (3, 2, "assistant", "Long.")],
        COLUMNS,
    ).selectExpr("*", "1 as cost", "'x' as action", "'y' as ways")
    found = {r.conv_id: r.audit for r in summarise_repairs(repair_conversations(frame)).collect()}
    assert found == {None: "D", 3: "KDK"}
    assert repair_conversations(frame.limit(0)).count() == 0
