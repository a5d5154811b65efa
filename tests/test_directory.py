"""Directory reports, distance joins and the history table against SQL and brute force."""

import itertools
import math
import os
from collections import Counter

import duckdb
import pytest

from tarmac.operators.history import as_of, merge_export
from tarmac.operators.nearest import nearest, same_place_and_name
from tarmac.plans import directory as G


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [(G.airport_rollup_query, G.AIRPORT_ROLLUP_SQL), (G.runway_length_quantiles_query, G.RUNWAY_LENGTH_QUANTILES_SQL)])
def test_reports_equal_their_sql(spark, data_root, name, query, sql):
    folder, con = os.path.join(data_root, name), duckdb.connect()
    for t in ("countries", "airports", "runways"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    got = Counter(map(tuple, query(spark, folder).collect()))
    assert got == Counter(con.sql(sql).fetchall()) and got


def test_profile(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, None), ("  ", 2, None), ("", None, None), (None, 2, None)], "name string, n int, `x.y` string")
    got = {r.column_name: tuple(r)[2:] for r in G.tables_profile({"t": df}).collect()}
    assert got == {"name": (5, 1, 2, 3, 2), "n": (5, 1, None, 2, 3), "x.y": (5, 5, 0, 0, 0)}


def km(a, b):
    (la, lo), (la2, lo2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((la - la2) / 2) ** 2 + math.cos(la) * math.cos(la2) * math.sin((lo - lo2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


POLES = [(90.0, 0.0), (90.0, 77.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (10.0, 179.99), (10.0, -179.99), (0.0, 0.0), (89.9, -120.0)]


@pytest.mark.parametrize("most", [1, 4, 64])
def test_nearest_equals_a_search_of_all_targets(spark, monkeypatch, most):
    monkeypatch.setattr("tarmac.operators.nearest.CELL_TARGETS", most)
    spread = lambda n, a: [(math.degrees(math.asin(2 * ((i * a) % 1) - 1)), 360 * ((i * a * 7.3) % 1) - 180) for i in range(1, n)]
    crowd = [(52 + i % 9 / 500, 13 + i % 7 / 500) for i in range(120)]
    points, targets = POLES + spread(300, 0.6180339), spread(60, 0.3247179) + POLES[3:6] + crowd + POLES[3:4]
    df = lambda rows: spark.createDataFrame([(i, *p) for i, p in enumerate(rows)], "id long, latitude double, longitude double")
    got = {r.id: (r.nearest_id, r.distance_km) for r in nearest(df(points), df(targets)).collect()}
    assert len(got) == len(points)
    for i, p in enumerate(points):
        far = [km(p, t) for t in targets]
        assert got[i][1] == pytest.approx(min(far), abs=1e-6) and far[got[i][0]] == pytest.approx(min(far), abs=1e-6)
        assert got[i][0] == min(j for j, d in enumerate(far) if targets[j] == targets[got[i][0]])
    assert {tuple(r) for r in nearest(df(points[:3]), df(targets).limit(0)).collect()} == {(i, None, None) for i in range(3)}


def test_nearest_scheduled_airport_leaves_out_closed_ones(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [r for r in spark.read.parquet(f"{folder}/airports.parquet").collect() if r.type != "closed" and abs(r.latitude_deg) <= 90 and abs(r.longitude_deg) <= 180]
    targets = [r for r in rows if r.scheduled_service == "yes"]
    got = {r.id: r for r in G.nearest_scheduled_airport_query(spark, folder).collect()}
    assert set(got) == {r.id for r in rows if r.scheduled_service != "yes"}
    for r in rows[:200]:
        if r.id in got:
            far = min((km((r.latitude_deg, r.longitude_deg), (t.latitude_deg, t.longitude_deg)) for t in targets), default=None)
            assert got[r.id].distance_km == pytest.approx(far, abs=1e-6)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_same_place_and_name_equals_a_comparison_of_all_pairs(spark):
    names = ["Port Field", "port field", "Prt Fild", "ort Field", "rt Field", "t Field", "A", "ab", "abc", "", None, "Éclair Field", "eclair Field", "xPort Fieldx", "Hill", "Hillside"]
    places = [(0.0, 0.0), (0.0, 0.015), (0.01, 180.0), (0.01, -179.995), (90.0, 5.0), (89.99, -100.0), (91.0, 0.0), (50.0, 8.0), (50.017, 8.0), (50.018, 8.0)]
    rows = [(f"{i}-{j}", n, *p) for i, n in enumerate(names) for j, p in enumerate(places)]
    got = [tuple(r) for r in same_place_and_name(spark.createDataFrame(rows, "label string, name string, latitude double, longitude double")).collect()]
    want = {}
    valid = sorted(r for r in rows if r[1] and abs(r[2]) <= 90)
    for i, a in enumerate(valid):
        for b in valid[i + 1 :]:
            if km(a[2:], b[2:]) <= 2 and (n := edits(a[1].lower(), b[1].lower())) <= 2:
                want[a[0], b[0]] = n
    assert {(a, b): n for a, b, n in got} == want and len(got) == len(want)


def test_names_meet_whatever_their_edits(spark):
    names = ["".join(letters) for n in range(1, 7) for letters in itertools.product("ab", repeat=n)]
    got = {(r.entry_a, r.entry_b): r.edits for r in same_place_and_name(spark.createDataFrame([(n, n, 1.0, 1.0) for n in names], "label string, name string, latitude double, longitude double")).collect()}
    assert got == {(a, b): edits(a, b) for a in names for b in names if a < b and edits(a, b) <= 2}


def test_history_rebuilds_every_export(spark):
    exports = {1: [(1, "a", None), (2, "b", 1), (3, "c", 1)], 2: [(1, "a", 0), (3, "c", 1)], 4: [(1, "a", None), (2, "b", 1), (4, None, None)]}
    frames = {n: spark.createDataFrame(rows, "id long, name string, size int") for n, rows in exports.items()}
    history = None
    for n in (1, 1, 2, 2, 4, 4):
        history = merge_export(history, frames[n], n)
    for n, rows in exports.items():
        assert sorted(map(tuple, as_of(history, n).collect())) == rows
    assert sorted((r.id, r.valid_from, r.valid_to) for r in history.collect()) == [(1, 1, 2), (1, 2, 4), (1, 4, None), (2, 1, 2), (2, 4, None), (3, 1, 4), (4, 4, None)]
    with pytest.raises(ValueError, match="older"):
        merge_export(history, frames[2], 2)
