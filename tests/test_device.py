import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import device_model as M
from tarmac.functions import device as FD
from tarmac.operators import device as OD
from tarmac.plans import devices as PD

# Made-up log lines: device ids, e-mail addresses and postal codes are invented for the test.
GOOD = [
    '1,{"objects":[{"value":{"email":"a@example.com"}},{"value":{"hvac_pins":"rc,w1,,RC","postal_code":"01234"}}]}',
    '2,{"objects":[{"value":{"hvac_pins":"w1,rc"}},{"value":{"hvac_pins":"Rc,W1"}}]}',
    '3,{"objects":[{"value":{"hvac_pins":",,"}}]}',
    '4,{"objects":[{"value":{"note":"no hvac_pins here"}}]}',
    "5,not json and no marker",
    '6,{"objects":[{"value":{"hvac_pins":"rc, w1","email":""}},{"value":{"email":"b@example.com"}}]}',
    '7,{"objects":[{"value":{"hvac_pins":"y1,w1,rc,g,c"}},{"value":{"hvac_pins":"c,g,rc,w1,y1"}}]}',
]

# Deliberately malformed lines, each containing the marker.
BAD = [
    "hvac_pins",
    '8,{"objects":[{"value":{"hvac_pins":',
    '9,["hvac_pins"]',
    '10,{"hvac_pins":"rc"}',
    '11,{"objects":[{"hvac_pins":"rc"}]}',
    '12,{"objects":[{"value":{"hvac_pins":7}}]}',
    '13,{"objects":[{"value":{"hvac_pins":null}}]}',
    '14,{"objects":[{"value":{"hvac_pins":"rc","postal_code":1234}}]}',
    '15,{"objects":[{"value":{"hvac_pins":"rc"}}]} trailing',
    '16,{"objects":[{"value":{"hvac_pins":"rc"}}]},null,true]',
    '17,{"objects":[{"value":{"hvac_pins":"rc","hvac_pins":"w1"}}]}',
    '18,{"objects":{"value":{"hvac_pins":"rc"}}}',
    '19,{"objects":[{"value":[{"hvac_pins":"rc"}]}]}',
    '20,{"objects":[{"value":{"hvac_pins":"rc"}}]}{}',
    '21,{"objects":[{"value":{"hvac_pins":"rc"}}]},{}',
    '22,{"objects":[{"value":null,"hvac_pins":"rc"}]}',
    '23,{"objects":[{"value":"hvac_pins"}]}',
    '24,{"objects":[{"value":{"hvac_pins":"rc"}},7]}',
    '25,{"objects":[{"value":{"hvac_pins":["rc"]}}]}',
    '26,{"objects":[{"value":{"hvac_pins":"rc","email":{"a":1}}}]}',
]

# Valid but unusual lines: blanks around the object, a faked sentinel inside a value,
# escapes, extra keys, an empty objects array.
ODD_VALID = [
    '30,  {"objects":[{"value":{"hvac_pins":"rc"}}],"x":[null, true]}  ',
    '31,{"objects":[{"value":{"hvac_pins":"\\u0072c,W1","email":"\\u00e9@example.com"}}],"objects2":1}',
    '32,{"objects":[],"note":"hvac_pins"}',
    '33,{"objects":[{"id":1,"value":{"hvac_pins":"ß,c,g,w1,y1,y1","mode":"heat"}}]}',
]


def lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "value string")


def test_fixture_records_in_order(spark):
    got = OD.wiring_records(lines_df(spark, GOOD)).collect()
    assert [tuple(r) for r in got] == [
        ("1", "RC-W1", "a@example.com", "01234"),
        ("2", "W1-RC", "", ""),
        ("2", "RC-W1", "", ""),
        ("6", "RC- W1", "", ""),
        ("7", "C-G-RC-W1-Y1", "", ""),
        ("7", "C-G-RC-W1-Y1", "", ""),
    ]


def test_fixture_histograms(spark):
    df = lines_df(spark, GOOD)
    compat = [f"{r.config}, {r.cnt}" for r in OD.config_histogram(OD.wiring_records(df)).collect()]
    assert compat == ["C-G-RC-W1-Y1, 2", "RC-W1, 2", "RC- W1, 1", "W1-RC, 1"]
    ordered = [f"{r.config}, {r.cnt}" for r in OD.config_histogram(OD.wiring_records(df, "sorted")).collect()]
    assert ordered == ["RC-W1, 3", "C-G-RC-W1-Y1, 2", " W1-RC, 1"]


def test_validity_of_hand_lines(spark):
    got = {r.value: r.valid for r in OD.classify_lines(lines_df(spark, GOOD + BAD + ODD_VALID)).collect()}
    assert "5,not json and no marker" not in got
    for line in BAD:
        assert got[line] is False, line
    for line in ODD_VALID + [g for g in GOOD if "hvac_pins" in g]:
        assert got[line] is True, line


def test_drop_skips_bad_lines_whole(spark):
    df = lines_df(spark, GOOD + BAD)
    assert sorted(map(tuple, OD.wiring_records(df).collect())) == sorted(
        map(tuple, OD.wiring_records(lines_df(spark, GOOD)).collect())
    )


@pytest.mark.parametrize("line", BAD)
def test_fail_raises_on_each_bad_line(spark, line):
    with pytest.raises(Exception, match="malformed wiring line"):
        OD.wiring_records(lines_df(spark, GOOD + [line]), on_error="fail").collect()


def test_fail_passes_clean_log(spark):
    assert OD.wiring_records(lines_df(spark, GOOD + ODD_VALID), on_error="fail").count() == 9


def test_non_marker_lines_never_raise(spark):
    df = lines_df(spark, ["1,{not json", "no comma at all", "2,[1,2]"])
    assert OD.wiring_records(df, on_error="fail").count() == 0


def test_split_first_comma_only(spark):
    df = lines_df(spark, ["a,b,c hvac_pins", "hvac_pins no comma", " 7 ,x hvac_pins"])
    got = [tuple(r) for r in OD.split_lines(OD.marker_lines(df)).collect()]
    assert got == [("a", "b,c hvac_pins"), ("hvac_pins no comma", None), (" 7 ", "x hvac_pins")]


def test_token_sets_and_contacts(spark):
    df = lines_df(spark, GOOD + ODD_VALID)
    sets = {(r.ind, r.pos): r.tokens for r in OD.token_sets(df).collect()}
    assert sets[("1", 1)] == ["RC", "W1"]
    assert sets[("3", 1)] == []
    assert sets[("6", 1)] == ["RC", " W1"]
    assert sets[("31", 1)] == ["RC", "W1"]
    assert sets[("33", 1)] == ["SS", "C", "G", "W1", "Y1"]
    contacts = {r.ind: (r.email, r.postal_code) for r in OD.contacts(df).collect()}
    assert contacts["6"] == ("", "")
    assert contacts["1"] == ("a@example.com", "01234")
    assert contacts["31"] == ("é@example.com", "")
    assert "32" in contacts and "4" in contacts


def test_array_distinct_keeps_first_seen_order(spark):
    row = spark.range(1).select(FD.token_set(F.lit("w1,rc,W1,c,,RC")).alias("t")).first()
    assert row.t == ["W1", "RC", "C"]


def test_java_string_hash_matches_known_values(spark):
    # String.hashCode values: "hello" -> 99162322, "" -> 0, "Aa" and "BB" collide at 2112.
    df = spark.createDataFrame([("hello",), ("",), ("Aa",), ("BB",), ("ÿ",)], "t string")
    got = [r.h for r in df.select(FD.java_string_hash(F.col("t")).alias("h")).collect()]
    assert got == [99162322, 0, 2112, 2112, 255]


def test_legacy_labels_keep_small_sets_and_permute_large_ones(spark):
    df = lines_df(spark, GOOD)
    got = dict((r.config, r.cnt) for r in OD.legacy_label_histogram(df).collect())
    assert got["RC-W1"] == 2 and got["W1-RC"] == 1 and got["RC- W1"] == 1
    big = [c for c in got if len(c.split("-")) == 5]
    assert len(big) == 1 and sorted(big[0].split("-")) == ["C", "G", "RC", "W1", "Y1"] and got[big[0]] == 2


def test_histogram_lines_are_numbered_in_order(spark):
    df = lines_df(spark, GOOD)
    got = [tuple(r) for r in PD.histogram_lines(OD.config_histogram(OD.wiring_records(df))).collect()]
    assert got == [(1, "C-G-RC-W1-Y1, 2"), (2, "RC-W1, 2"), (3, "RC- W1, 1"), (4, "W1-RC, 1")]


# --- Whole tables against the line-by-line model ------------------------------


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_lines(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    df = spark.read.parquet(f"{folder}/device_lines.parquet")
    return folder, df, [r.value for r in df.collect()]


def test_validation_matches_model(table_lines):
    _, df, lines = table_lines
    got = Counter((r.value, r.valid) for r in OD.classify_lines(df).collect())
    want = Counter((line, M.parse(line) is not None) for line in M.marker_lines(lines))
    assert got == want


def test_documents_match_model(table_lines):
    _, df, lines = table_lines
    got = Counter(
        (r.ind, tuple((o.hvac_pins, o.email, o.postal_code) for o in r.objects))
        for r in OD.valid_documents(df).collect()
    )
    want = Counter(
        (ind, tuple((v["hvac_pins"], v["email"], v["postal_code"]) for v in values))
        for ind, values in M.valid_docs(lines)
    )
    assert got == want


@pytest.mark.parametrize("order", ["compat", "sorted"])
def test_records_match_model(table_lines, order):
    _, df, lines = table_lines
    got = Counter(tuple(r) for r in OD.wiring_records(df, order).collect())
    assert got == Counter(M.records(lines, order))


@pytest.mark.parametrize("order", ["compat", "sorted"])
def test_histogram_matches_model_in_order(table_lines, order):
    _, df, lines = table_lines
    got = [(r.config, r.cnt) for r in OD.config_histogram(OD.wiring_records(df, order)).collect()]
    assert got == M.histogram(lines, order)


def test_histogram_lines_match_model(table_lines):
    _, df, lines = table_lines
    got = [tuple(r) for r in PD.histogram_lines(OD.config_histogram(OD.wiring_records(df))).collect()]
    want = [(i + 1, f"{c}, {n}") for i, (c, n) in enumerate(M.histogram(lines))]
    assert got == want


def test_device_counts_match_model(table_lines):
    _, df, lines = table_lines
    recs = M.records(lines)
    devices, sets = {}, Counter()
    for ind, config, _, _ in recs:
        devices.setdefault(config, set()).add(ind)
        sets[config] += 1
    got = {r.config: (r.devices, r.sets) for r in OD.config_device_counts(OD.wiring_records(df)).collect()}
    assert got == {c: (len(devices[c]), sets[c]) for c in sets}
    est = {r.config: (r.devices_est, r.sets) for r in PD.device_counts_estimate(OD.wiring_records(df)).collect()}
    assert set(est) == set(got)
    for config, (n_est, n_sets) in est.items():
        exact = got[config][0]
        assert n_sets == got[config][1]
        if exact <= 100:
            assert n_est == exact
        else:
            assert abs(n_est - exact) <= 0.05 * exact


def test_legacy_histogram_groups_match_compat(table_lines):
    _, df, lines = table_lines
    legacy = [r.cnt for r in OD.legacy_label_histogram(df).collect()]
    assert sorted(legacy) == sorted(n for _, n in M.histogram(lines))


def test_token_sets_match_model(table_lines):
    _, df, lines = table_lines
    got = Counter((r.ind, r.pos, tuple(r.tokens)) for r in OD.token_sets(df).collect())
    want = Counter()
    for ind, values in M.valid_docs(lines):
        pins = [v["hvac_pins"] for v in values if v["hvac_pins"] is not None]
        for pos, pin in enumerate(pins, 1):
            want[(ind, pos, tuple(M.token_set(pin)))] += 1
    assert got == want


def test_legacy_order_matches_known_hash_set_printing(spark):
    # Printing orders of Scala 2.12 immutable sets: Set(1..10) prints 5, 10, 1, 6, 9, 2, 7, 3, 8, 4
    # and Set("a".."e") prints e, a, b, c, d. chr(i) has String.hashCode i, like the Int i.
    small = [chr(i) for i in range(1, 11)]
    letters = ["a", "b", "c", "d", "e"]
    df = spark.createDataFrame([(small, letters)], "small array<string>, letters array<string>")
    row = df.select(FD.legacy_order(F.col("small")).alias("s"), FD.legacy_order(F.col("letters")).alias("l")).first()
    assert [ord(c) for c in row.s] == [5, 10, 1, 6, 9, 2, 7, 3, 8, 4]
    assert row.l == ["e", "a", "b", "c", "d"]


def test_latest_configs_ignore_late_and_repeated_lines(spark):
    # Made-up reports of two devices: device 1 reports late after a newer report, and repeats a line.
    lines = [
        '1,{"reported_at":"2026-01-02T00:00:00Z","objects":[{"value":{"hvac_pins":"rc,w1"}}]}',
        '1,{"reported_at":"2026-01-01T00:00:00Z","objects":[{"value":{"hvac_pins":"g"}}]}',
        '1,{"reported_at":"2026-01-02T00:00:00Z","objects":[{"value":{"hvac_pins":"rc,w1"}}]}',
        '2,{"objects":[{"value":{"hvac_pins":"y1"}}]}',
        '2,{"reported_at":7,"objects":[{"value":{"hvac_pins":"y1"}}]}',
        '3,{"reported_at":"2026-01-03T10:00:00Z","objects":[{"value":{"hvac_pins":",,"}},{"value":{"hvac_pins":"c"}}]}',
        '4,{"reported_at":"2026-01-05T00:00:00Z","objects":[{"value":{"hvac_pins":7}}]}',
    ]
    got = {
        r.ind: (r.t, r.configs)
        for r in OD.latest_configs(lines_df(spark, lines))
        .select("ind", F.date_format("reported_at", "yyyy-MM-dd HH:mm:ss").alias("t"), "configs")
        .collect()
    }
    assert got == {"1": ("2026-01-02 00:00:00", ["RC-W1"]), "3": ("2026-01-03 10:00:00", ["C"])}


def test_latest_configs_match_model(table_lines):
    _, df, lines = table_lines
    got = {
        r.ind: (r.t, list(r.configs))
        for r in OD.latest_configs(df)
        .select("ind", F.date_format("reported_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t"), "configs")
        .collect()
    }
    want = {ind: (m.strftime("%Y-%m-%d %H:%M:%S.%f"), c) for ind, (m, c) in M.latest_configs(lines).items()}
    assert got == want


def test_quarantine_holds_exactly_the_malformed_lines(spark, scratch):
    target = os.path.join(scratch, "quarantine")
    classified = PD.quarantine_invalid(lines_df(spark, GOOD + BAD + ODD_VALID), target)
    assert sorted(r.value for r in spark.read.text(target).collect()) == sorted(BAD)
    assert Counter(r.valid for r in classified.collect()) == Counter({False: len(BAD), True: 10})


def test_daily_counts_match_model(table_lines):
    _, df, lines = table_lines
    got = Counter({(r.day, r.config): r.sets for r in OD.daily_counts(df).collect()})
    assert got == M.daily_counts(lines)
