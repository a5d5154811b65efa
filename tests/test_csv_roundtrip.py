import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.sources.csv import read_csv_rows, write_csv

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\'éЖ日-09')), max_size=12),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=60))
def test_published_csv_reads_back_trimmed_with_empty_as_null(spark, rows):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "k int, first string, second string")
    write_csv(df.orderBy("k").select("first", "second"), target)
    back = [(r.first, r.second) for r in read_csv_rows(spark, target, "first string, second string").orderBy("pos").collect()]

    def expected(value):
        if value is None:
            return None
        trimmed = value.strip(" ")
        return trimmed if trimmed else None

    assert back == [(expected(a), expected(b)) for a, b in rows]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=60))
def test_export_reader_drops_leading_blanks_of_unquoted_values(spark, rows):
    from tarmac.sources.csv import read_csv

    source = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id bigint, name string, note string")
    df.coalesce(1).write.options(
        header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(source)
    back = {r.id: (r.name, r.note) for r in read_csv(spark, source, "id bigint, name string, note string").collect()}

    def expected(value):
        if value is None:
            return None
        kept = value if "," in value or '"' in value else value.lstrip(" ")
        return kept if kept else None

    assert back == {i: (expected(a), expected(b)) for i, (a, b) in enumerate(rows)}
