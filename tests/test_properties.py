"""Property checks of the bucketed numbering operators against a plain sort."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ecoledger.operators import ids
from ecoledger.operators.ordered import with_previous

KEYS = st.lists(
    st.tuples(st.integers(min_value=-50, max_value=500), st.integers(min_value=0, max_value=3), st.integers(min_value=0, max_value=9)),
    min_size=0,
    max_size=60,
    unique_by=lambda t: (t[0], t[1]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=KEYS, width=st.sampled_from([1, 3, 16, 1 << 16]), start=st.integers(min_value=0, max_value=1000))
def test_dense_ids_follow_sorted_order(spark, rows, width, start):
    df = spark.createDataFrame(rows, "k bigint, p int, w bigint")
    got = {(r.k, r.p): r.id for r in ids.assign_dense_ids(df, ["k", "p"], start, "id", bucket_width=width).collect()}
    want = {(k, p): start + i + 1 for i, (k, p, _) in enumerate(sorted(rows))}
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=KEYS, width=st.sampled_from([1, 5, 1 << 16]))
def test_running_total_is_exclusive_prefix_sum(spark, rows, width):
    df = spark.createDataFrame(rows, "k bigint, p int, w bigint")
    got = {(r.k, r.p): r.before for r in ids.running_total(df, ["k", "p"], "w", "before", bucket_width=width).collect()}
    want, total = {}, 0
    for k, p, w in sorted(rows):
        want[(k, p)] = total
        total += w
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(0, 9)), unique_by=lambda r: r[:2], min_size=1, max_size=40))
def test_previous_values_match_a_window_over_whole_groups(spark, rows):
    frame = spark.createDataFrame(rows, "k int, seq int, v int")
    found = {(r.k, r.seq): r.before for r in with_previous(frame, "k", "seq", "v", "before", bucket_width=8).collect()}
    expected, last = {}, {}
    for k, seq, v in sorted(rows):
        expected[k, seq] = last.get(k)
        last[k] = v
    assert found == expected
