"""Property: for any input the operator equals a sequential model of the rule."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyspan.operators.dedupe import dedupe
from tests.test_dedupe_rule import _model

records = st.lists(
    st.tuples(st.sampled_from(["a", "b", "", None]), st.integers(0, 60), st.integers(0, 1)),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records, duration=st.integers(1, 25), retention=st.one_of(st.none(), st.integers(13, 40)),
       shuffle_seed=st.integers(0, 10_000), repeat=st.booleans())
def test_operator_equals_sequential_model(spark, rows, duration, retention, shuffle_seed, repeat):
    import random
    order = list(range(len(rows)))
    random.Random(shuffle_seed).shuffle(order)
    data = [(order[i], ident, t, part) for i, (ident, t, part) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, id string, t long, part int").withColumn(
        "ts", F.timestamp_millis("t"))
    if repeat:
        df = df.unionByName(df)
    out = dedupe(df, "id", "ts", ["seq"], duration_ms=duration, scope=["part"], retention_ms=retention,
                 exact_repeats=repeat, chunk_span=4)
    assert sorted(r["seq"] for r in out.collect()) == _model(data, duration, retention)
