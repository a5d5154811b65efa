import os
from collections import Counter

import duckdb
import pytest

from tarmac.plans import airports as A

COUNTRIES = [(1, "AA", "Alpha"), (2, "A2", "Alpha"), (3, "BB", "Beta"), (4, "NA", "Gamma"), (5, "DD", "Delta"), (6, "EE", "Echo")]
AIRPORTS = [
    (1, "North", "AA"), (2, "North", "AA"), (3, "South", "AA"), (4, "East", "A2"), (5, "Port", "BB"),
    (6, "Hill", "BB"), (7, "Dune", "NA"), (8, None, "EE"), (9, "Lost", "XX"), (10, "Void", None),
]
RUNWAYS = [
    (1, 1, "ASP", "09"), (2, 2, "ASP", "09"), (3, 3, "asp", "09"), (4, 4, "ASP", "18"), (5, 5, None, "H1"),
    (6, 5, "GRS", "H1"), (7, 7, "SAND", None), (7, 7, "SAND", None), (9, 9, "CON", None), (10, 99, "CON", None),
]


@pytest.fixture(scope="module")
def hand(spark):
    countries = spark.createDataFrame(COUNTRIES, "id bigint, code string, name string")
    airports = spark.createDataFrame(AIRPORTS, "id bigint, name string, iso_country string")
    runways = spark.createDataFrame(RUNWAYS, "id bigint, airport_ref bigint, surface string, le_ident string")
    return countries, airports, runways


def rows(df):
    return [tuple(r) for r in df.collect()]


EXTREMES = [("Alpha", 3), ("Beta", 2), ("Gamma", 1), ("Echo", 0)]


def test_extremes_united(hand):
    c, a, _ = hand
    assert rows(A.country_airport_extremes(c, a)) == EXTREMES


def test_extremes_end_to_end_keep_overlap(hand):
    c, a, _ = hand
    assert rows(A.country_airport_extremes_all(c, a)) == EXTREMES + EXTREMES[::-1]


def test_surfaces_keep_case_and_null(hand):
    c, a, r = hand
    assert rows(A.country_runway_surfaces(c, a, r)) == [
        ("Alpha", "ASP"), ("Alpha", "asp"), ("Beta", None), ("Beta", "GRS"), ("Gamma", "SAND"),
    ]


def test_surface_counts_count_runway_ids(hand):
    c, a, r = hand
    got = set(rows(A.country_surface_runway_counts(c, a, r)))
    assert got == {("Alpha", "ASP", 3), ("Alpha", "asp", 1), ("Beta", None, 1), ("Beta", "GRS", 1), ("Gamma", "SAND", 1)}


def test_top_ident_counts_null_counts_zero(hand):
    _, _, r = hand
    assert rows(A.top_runway_ident_counts(r)) == [("09", 3), ("H1", 2), ("18", 1), (None, 0)]


def test_top_idents_null_group_ranks_by_rows(hand):
    _, _, r = hand
    assert rows(A.top_runway_idents(r)) == [(None,), ("09",), ("H1",), ("18",)]


def test_orphans(hand):
    c, a, r = hand
    assert set(rows(A.airports_orphan_countries(c, a))) == {("XX", 1), (None, 1)}
    assert set(rows(A.runways_orphan_airports(a, r))) == {(10, 99, 1)}


def test_joins(hand):
    c, a, r = hand
    assert len(rows(A.airport_country_join(c, a))) == 8
    chained = rows(A.runway_country_join(c, a, r))
    assert len(chained) == 8 and chained.count((7, 7, "Gamma", "SAND", None)) == 2


def test_ties_at_the_cut_take_first_keys(spark):
    countries = spark.createDataFrame([(i, f"C{i:02d}", f"N{i:02d}") for i in range(12)], "id bigint, code string, name string")
    airports = spark.createDataFrame([(i, f"A{i}", f"C{i:02d}") for i in range(12)], "id bigint, name string, iso_country string")
    first_ten = [(f"N{i:02d}", 1) for i in range(10)]
    assert rows(A.country_airport_top_k(countries, airports)) == first_ten
    assert rows(A.country_airport_bottom_k(countries, airports)) == first_ten
    assert rows(A.country_airport_extremes(countries, airports)) == first_ten


def test_k_parameter(hand):
    c, a, _ = hand
    assert rows(A.country_airport_top_k(c, a, k=2)) == EXTREMES[:2]
    assert rows(A.country_airport_bottom_k(c, a, k=2)) == [("Echo", 0), ("Gamma", 1)]


# --- Whole tables against the SQL forms, run by DuckDB ------------------------

ORACLES = [
    ("airport_country_join", A.airport_country_join_query, A.AIRPORT_COUNTRY_JOIN_SQL, False),
    ("runway_country_join", A.runway_country_join_query, A.RUNWAY_COUNTRY_JOIN_SQL, False),
    ("country_airport_name_counts", A.country_airport_name_counts_query, A.COUNTRY_AIRPORT_NAME_COUNTS_SQL, False),
    ("country_airport_top_k", A.country_airport_top_k_query, A.COUNTRY_AIRPORT_TOP_K_SQL, True),
    ("country_airport_bottom_k", A.country_airport_bottom_k_query, A.COUNTRY_AIRPORT_BOTTOM_K_SQL, True),
    ("country_airport_extremes", A.country_airport_extremes_query, A.COUNTRY_AIRPORT_EXTREMES_SQL, True),
    ("country_airport_extremes_all", A.country_airport_extremes_all_query, A.COUNTRY_AIRPORT_EXTREMES_ALL_SQL, True),
    ("country_runway_surfaces", A.country_runway_surfaces_query, A.COUNTRY_RUNWAY_SURFACES_SQL, True),
    ("country_surface_runway_counts", A.country_surface_runway_counts_query, A.COUNTRY_SURFACE_RUNWAY_COUNTS_SQL, False),
    ("runway_ident_counts", A.runway_ident_counts_query, A.RUNWAY_IDENT_COUNTS_SQL, False),
    ("runway_ident_row_counts", A.runway_ident_row_counts_query, A.RUNWAY_IDENT_ROW_COUNTS_SQL, False),
    ("top_runway_ident_counts", A.top_runway_ident_counts_query, A.TOP_RUNWAY_IDENT_COUNTS_SQL, True),
    ("top_runway_idents", A.top_runway_idents_query, A.TOP_RUNWAY_IDENTS_SQL, True),
    ("runway_rows_distinct", A.runway_rows_distinct_query, A.RUNWAY_ROWS_DISTINCT_SQL, False),
    ("runway_surface_spellings", A.runway_surface_spellings_query, A.RUNWAY_SURFACE_SPELLINGS_SQL, False),
    ("country_infrastructure_report", A.country_infrastructure_report_query, A.COUNTRY_INFRASTRUCTURE_REPORT_SQL, False),
    ("airports_orphan_countries", A.airports_orphan_countries_query, A.AIRPORTS_ORPHAN_COUNTRIES_SQL, False),
    ("runways_orphan_airports", A.runways_orphan_airports_query, A.RUNWAYS_ORPHAN_AIRPORTS_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_duck(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for table in ("countries", "airports", "runways", "device_lines"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return folder, con


@pytest.mark.parametrize("name,query,sql,ordered", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, folder_and_duck, name, query, sql, ordered):
    folder, con = folder_and_duck
    got = rows(query(spark, folder))
    want = [tuple(r) for r in con.sql(sql).fetchall()]
    if ordered:
        assert got == want
    else:
        assert Counter(got) == Counter(want)


def test_sql_forms_run_on_spark_too(spark, folder_and_duck):
    folder, con = folder_and_duck
    for table in ("countries", "airports", "runways"):
        spark.read.parquet(f"{folder}/{table}.parquet").createOrReplaceTempView(table)
    for sql, query in [
        (A.COUNTRY_AIRPORT_EXTREMES_SQL, A.country_airport_extremes_query),
        (A.COUNTRY_RUNWAY_SURFACES_SQL, A.country_runway_surfaces_query),
        (A.TOP_RUNWAY_IDENT_COUNTS_SQL, A.top_runway_ident_counts_query),
    ]:
        assert rows(spark.sql(sql)) == rows(query(spark, folder))


def test_name_estimates_within_bounds(spark, folder_and_duck):
    folder, _ = folder_and_duck
    exact = dict(rows(A.country_airport_name_counts_query(spark, folder)))
    est = dict(rows(A.country_airport_name_approx_counts_query(spark, folder)))
    assert set(est) == set(exact)
    for name, n in exact.items():
        assert est[name] == n if n <= 100 else abs(est[name] - n) <= 0.05 * n


def test_frequent_identifiers_within_bounds(spark, folder_and_duck):
    folder, _ = folder_and_duck
    exact = dict(rows(A.runway_ident_row_counts_query(spark, folder)))
    got = rows(A.runway_ident_approx_top_query(spark, folder))
    n = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    assert len(got) == min(10, len(exact))
    assert [e for _, e in got] == sorted((e for _, e in got), reverse=True)
    returned = {k for k, _ in got}
    for key, est in got:
        assert exact[key] >= c10 - 0.001 * n
        assert abs(est - exact[key]) <= 0.001 * n
    for key, count in exact.items():
        if count > c10 + 0.001 * n:
            assert key in returned
