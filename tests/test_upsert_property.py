"""Keyed upserts behave like a dictionary: the latest batch wins each key,
other keys stay, exact repeats count once, and a repeated load changes
nothing."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.operators.keyed import one_row_per_key, upsert

SCHEMA = "k1 bigint, k2 string, v int, w string"

row = st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", "c "]),
                st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.text(max_size=2)))


def unique_batch(rows):
    """Rows with at most one version per key (exact repeats allowed)."""
    seen, out = {}, []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen[(r[0], r[1])] = r
        out.append(seen[(r[0], r[1])])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(row, max_size=12), min_size=1, max_size=3))
def test_upserts_match_dictionary(spark, batches):
    model = {}
    table = None
    for raw in batches:
        rows = unique_batch(raw)
        df = one_row_per_key(spark.createDataFrame(rows, SCHEMA), ["k1", "k2"])
        table = df if table is None else upsert(table, df, ["k1", "k2"])
        table = spark.createDataFrame(table.collect(), SCHEMA)
        for r in rows:
            model[(r[0], r[1])] = r
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(model.values(), key=repr)
    again = upsert(table, table, ["k1", "k2"])
    assert sorted(again.collect(), key=repr) == sorted(table.collect(), key=repr)
