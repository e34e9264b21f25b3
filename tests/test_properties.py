"""Generic operators against plain Python on generated rows (NULLs and repeats included)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopworks.operators.incremental import merge_upsert
from shopworks.operators.quality import table_diff
from shopworks.operators.ranking import first_per_key, sequence_number
from tests.conftest import rows

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "hot"]))
VALUES = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
ROWS = st.lists(st.tuples(KEYS, VALUES), max_size=25)
SCHEMA = "k string, v int"
FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _order_key(x):
    return (x is None, 0 if x is None else x)


@FAST
@given(actual=ROWS, expected=ROWS)
def test_table_diff_is_multiset_difference(spark, actual, expected):
    got = table_diff(spark.createDataFrame(actual, SCHEMA), spark.createDataFrame(expected, SCHEMA), ["k", "v"])
    a, e = Counter(actual), Counter(expected)
    want = [("missing", *r) for r in (e - a).elements()] + [("unexpected", *r) for r in (a - e).elements()]
    assert rows(got) == rows(want)


@FAST
@given(target=ROWS, batch=ROWS)
def test_merge_upsert_replaces_matching_keys(spark, target, batch):
    got = merge_upsert(spark.createDataFrame(target, SCHEMA), spark.createDataFrame(batch, SCHEMA), "k")
    batch_keys = {k for k, _ in batch if k is not None}
    want = [r for r in target if r[0] is None or r[0] not in batch_keys] + list(batch)
    assert rows(got) == rows(want)
    again = merge_upsert(got, spark.createDataFrame(batch, SCHEMA), "k")
    if all(k is not None for k, _ in batch):
        assert rows(again) == rows(got)


@FAST
@given(data=ROWS)
def test_ranking_operators_match_sorting(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    groups = {}
    for k, v in data:
        groups.setdefault(k, []).append(v)
    numbered = sequence_number(df, ["k"], [("v", "asc_nulls_last")], name="n").collect()
    for k, values in groups.items():
        got = sorted((r.n, r.v) for r in numbered if r.k == k)
        ordered = sorted(values, key=lambda x: (x is None, 0 if x is None else x))
        assert got == list(enumerate(ordered, start=1))
    firsts = {r.k: r.v for r in first_per_key(df, ["k"], [("v", "desc")]).collect()}
    for k, values in groups.items():
        present = [v for v in values if v is not None]
        assert firsts[k] == (max(present) if present else None)
