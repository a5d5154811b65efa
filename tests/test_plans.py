import contextlib
import io

import pytest

from tarmac.operators.nearest import same_place_and_name
from tarmac.plans import airports as A
from tarmac.plans import devices as D


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


AIRPORT_QUERIES = [
    A.airport_country_join_query,
    A.runway_country_join_query,
    A.country_airport_name_counts_query,
    A.country_airport_extremes_query,
    A.country_airport_extremes_all_query,
    A.country_airport_name_approx_counts_query,
    A.country_runway_surfaces_query,
    A.country_surface_runway_counts_query,
    A.airports_orphan_countries_query,
    A.runways_orphan_airports_query,
    A.runway_ident_approx_top_query,
]

DEVICE_QUERIES = [
    D.device_json_parse_query,
    D.device_configs_query,
    D.device_config_histogram_query,
    D.device_config_device_counts_query,
    D.device_config_histogram_legacy_labels_query,
    D.pin_token_sets_query,
    D.device_latest_configs_query,
    D.device_config_daily_counts_query,
]


@pytest.fixture
def no_size_broadcast(spark):
    """Plan as for large tables: no broadcast chosen from size estimates."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("query", AIRPORT_QUERIES + DEVICE_QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_cartesian_product(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    for marker in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin"):
        assert marker not in text


def test_countries_broadcast_and_big_join_shuffled(spark, sf001, no_size_broadcast):
    simple = plan_text(A.country_runway_surfaces_query(spark, sf001), "simple")
    assert simple.count("BroadcastHashJoin") == 1
    assert "SortMergeJoin" in simple
    text = plan_text(A.country_runway_surfaces_query(spark, sf001))
    assert "ReadSchema: struct<airport_ref:bigint,surface:string>" in text
    assert "ReadSchema: struct<id:bigint,iso_country:string>" in text


def test_distinct_count_spreads_a_hot_country(spark, sf001, no_size_broadcast):
    text = plan_text(A.country_airport_name_counts_query(spark, sf001), "simple")
    assert "hashpartitioning(country_name#" in text
    assert text.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    "query", [A.country_airport_top_k_query, A.top_runway_ident_counts_query, A.top_runway_idents_query]
)
def test_top_k_without_full_sort(spark, sf001, query):
    text = plan_text(query(spark, sf001), "simple")
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text


def test_runway_scan_reads_one_column(spark, sf001):
    text = plan_text(A.top_runway_idents_query(spark, sf001))
    assert "ReadSchema: struct<le_ident:string>" in text


@pytest.mark.parametrize("query", DEVICE_QUERIES, ids=lambda q: q.__name__)
def test_each_line_parsed_once_after_marker_filter(spark, sf001, query):
    text = plan_text(query(spark, sf001), "simple")
    assert text.count(",null,true]") == 1
    assert "StringContains(value,hvac_pins)" in text


def test_extremes_count_once_at_run_time(spark, sf001, no_size_broadcast):
    df = A.country_airport_extremes_query(spark, sf001)
    df.collect()
    final = plan_text(df, "simple").split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final


def test_lines_are_dealt_out_only_on_request_and_before_parsing(spark, sf001):
    from tarmac.operators.device import malformed_lines, spread

    log = spark.read.parquet(f"{sf001}/device_lines.parquet")
    assert "RoundRobinPartitioning" not in plan_text(malformed_lines(log), "simple")
    text = plan_text(malformed_lines(spread(log, 8)), "simple")
    assert ",null,true]" not in text.split("RoundRobinPartitioning")[1]
    assert text.count(",null,true]") == 1


def test_hot_airport_join_is_split_at_run_time(spark):
    # A third of all runway rows point at one airport; adaptive execution splits that partition.
    countries = spark.createDataFrame([(1, "AA", "Alpha"), (2, "BB", "Beta")], "id bigint, code string, name string")
    airports = spark.range(1, 2001).selectExpr("id", "concat('A', id) as name", "if(id % 2 = 0, 'AA', 'BB') as iso_country")
    runways = spark.range(0, 30000).selectExpr(
        "id", "if(id % 3 = 0, 1, id % 2000 + 1) as airport_ref", "if(id % 5 = 0, 'ASP', 'GRS') as surface", "'09' as le_ident"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df = A.runway_country_join(countries, airports, runways)
        assert len(df.collect()) == 30000
        final = plan_text(df, "simple").split("== Initial Plan ==")[0]
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert "skew=true" in final


def test_hot_orphan_key_never_shuffles_the_runways(spark):
    # A third of all runway rows point at one missing airport, and one runway has a NULL reference.
    airports = spark.range(1, 2001).selectExpr("id")
    runways = spark.range(0, 30000).selectExpr(
        "id", "case when id = 7 then null when id % 3 = 0 then 999999 else id % 2000 + 1 end as airport_ref"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = A.runways_orphan_airports(airports, runways)
        got = df.collect()
        text = plan_text(df, "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(got) == 10001 and all(r.rows == 1 for r in got)
    assert sum(r.airport_ref is None for r in got) == 1
    final = text.split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final and "LeftSemi" in final
    assert "SortMergeJoin" not in final


def test_duplicate_search_shuffles_its_keys(spark):
    """Each entry has a dozen rows or more on either side of the join, so a small table may still be too large to broadcast."""
    entries = spark.createDataFrame([("1", "Hill", 0.0, 0.0)], "label string, name string, latitude double, longitude double")
    assert "Broadcast" not in plan_text(same_place_and_name(entries))
