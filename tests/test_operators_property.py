from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.operators.approx import distinct_estimate
from tarmac.operators.ordering import number_rows

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(
    counts=st.lists(st.integers(0, 5), min_size=1, max_size=300),
    partitions=st.integers(1, 12),
)
def test_number_rows_gives_each_row_its_rank(spark, counts, partitions):
    rows = [(f"k{i:04d}", c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "config string, cnt int").repartition(partitions)
    got = [(r.pos, r.config, r.cnt) for r in number_rows(df, [F.desc("cnt"), F.asc("config")]).collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, c, n) for i, (c, n) in enumerate(want)]


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.text(max_size=4))), min_size=1, max_size=400))
def test_distinct_estimate_is_exact_for_small_groups(spark, pairs):
    df = spark.createDataFrame(pairs, "g int, v string")
    got = {r.g: r.n for r in df.groupBy("g").agg(distinct_estimate(F.col("v")).alias("n")).collect()}
    want = defaultdict(set)
    for g, v in pairs:
        want[g]
        if v is not None:
            want[g].add(v)
    assert got == {g: len(vs) for g, vs in want.items()}
