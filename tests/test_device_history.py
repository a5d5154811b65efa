import json
import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from tarmac.operators import device as OD
from tarmac.operators.relational import changed_rows
from tarmac.plans import devices as D


def upload(ind, at, *pins, uploaded=2_000_000_000):
    """A made-up uploaded line."""
    return uploaded, f'{ind},{json.dumps({"objects": [{"value": {"hvac_pins": p}} for p in pins], "reported_at": at})}'


def periods(spark, rows):
    df = OD.config_periods(spark.createDataFrame(rows, "uploaded_at bigint, value string"))
    return sorted((r.ind, r.valid_from, r.valid_to, r.configs, r.reports) for r in df.collect())


def test_periods_span_days_and_return_to_earlier_wiring(spark):
    t = "2026-01-{:02d}T{:02d}:00:00Z".format
    rows = [
        upload("1", t(1, 5), "a"), upload("1", t(1, 7), "a"), upload("1", t(4, 1), "a"), upload("1", t(4, 1), "a"),
        upload("1", t(4, 2), "b"), upload("1", t(4, 2), "a"), upload("1", t(9, 2), "a,b"), upload("1", t(9, 3), "a"),
        upload("2", t(1, 1), ",,"), upload("2", "unknown", "a"), upload("2", t(2, 1), "a", uploaded=0), upload("3", t(1, 1), "z"),
    ]
    assert periods(spark, rows) == [
        ("1", t(1, 5), t(4, 2), ["A"], 3), ("1", t(4, 2), t(9, 2), ["A", "B"], 1), ("1", t(9, 2), t(9, 3), ["A-B"], 1),
        ("1", t(9, 3), None, ["A"], 1), ("3", t(1, 1), None, ["Z"], 1),
    ]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_periods_equal_a_walk_through_each_device(spark, data_root, name):
    folder = os.path.join(data_root, name)
    uploads = spark.read.parquet(f"{folder}/device_uploads.parquet")
    labels, configs = defaultdict(set), defaultdict(set)
    # The labels of each line come from the record operator, which has tests of its own; a hash of the line stands for its device.
    marked = uploads.select(F.concat(F.xxhash64("value").cast("string"), F.lit(","), OD.D.payload(F.col("value"))).alias("value"))
    for r in OD.wiring_records(marked).collect():
        configs[int(r.ind)].add(r.config)
    for r in uploads.withColumn("h", F.xxhash64("value")).collect():
        if r.h not in configs:
            continue
        ind, payload = r.value.split(",", 1)
        at = json.loads(payload).get("reported_at")
        try:
            when = datetime.fromisoformat(at).timestamp()
        except (TypeError, ValueError):
            continue
        if when <= r.uploaded_at + 3600:
            labels[ind, at] |= configs[r.h]
    want, last = [], None
    for (ind, at), found in sorted(labels.items()):
        if last and last[0] == ind and last[3] == sorted(found):
            last[4] += 1
            continue
        if last and last[0] == ind:
            last[2] = at
        last = [ind, at, None, sorted(found), 1]
        want.append(last)
    got = sorted([r.ind, r.valid_from, r.valid_to, r.configs, r.reports] for r in D.device_config_periods_query(spark, folder).collect())
    assert got == sorted(want) and got


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_email_groups_equal_a_search_from_each_device(spark, data_root, name):
    folder = os.path.join(data_root, name)
    by_email, by_device = defaultdict(set), defaultdict(set)
    for r in D.device_contacts_query(spark, folder).collect():
        by_device[r.ind] |= {r.email} - {""}
        by_email[r.email].add(r.ind)
    want, seen = {}, set()
    for start in sorted(by_device):
        if start in seen:
            continue
        group, open_ends = {start}, [start]
        while open_ends:
            for email in by_device[open_ends.pop()]:
                open_ends += by_email[email] - group
                group |= by_email[email]
        seen |= group
        want |= {ind: (start, len(group)) for ind in group}
    got = D.device_email_groups_query(spark, folder).collect()
    assert {r.ind: (r.group_id, r.devices) for r in got} == want and len(got) == len(want)


def test_changed_rows_tell_null_from_empty(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", ""), (3, None, "x"), (4, "d", None)], "id bigint, name string, town string")
    new = spark.createDataFrame([(1, "a", ""), (2, "B", None), (3, None, "x"), (5, None, None)], "id bigint, name string, town string")
    got = {r.id: (r.change, r.changed_columns) for r in changed_rows(old, new, "id").collect()}
    assert got == {1: ("changed", ["town"]), 2: ("changed", ["name", "town"]), 4: ("removed", []), 5: ("added", [])}
    with pytest.raises(ValueError, match="town"):
        changed_rows(old.drop("town"), new, "id")


def reports_by_device(spark, folder):
    """Each device's reports in time order, (seconds, time as written, labels), from the periods' own source of labels."""
    by_device = defaultdict(list)
    for r in OD.device_reports(spark.read.parquet(f"{folder}/device_uploads.parquet")).select("ind", F.unix_micros("reported_at").alias("at"), "valid_from", "configs").collect():
        by_device[r.ind].append((r.at / 1e6, r.valid_from, r.configs))
    return {ind: sorted(rows) for ind, rows in by_device.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sessions_and_wiring_at_upload_equal_a_walk_through_each_device(spark, data_root, name):
    folder = os.path.join(data_root, name)
    by_device, want = reports_by_device(spark, folder), []
    for ind, reports in by_device.items():
        last = None
        for at, written, _ in reports:
            if last is None or at - last > 86_400:
                want.append([ind, written, written, 0])
            want[-1][2:] = [written, want[-1][3] + 1]
            last = at
    got = [list(r) for r in D.device_reporting_sessions_query(spark, folder).collect()]
    assert sorted(got) == sorted(want) and got

    rows = {r.line_id: r for r in D.device_wiring_at_upload_query(spark, folder).collect()}
    uploads = [r for r in spark.read.parquet(f"{folder}/device_uploads.parquet").collect() if "," in r.value]
    assert len(rows) == len(uploads)
    for r in uploads:
        ind = r.value.split(",", 1)[0]
        known = [x for x in by_device.get(ind, []) if x[0] <= r.uploaded_at]
        assert tuple(rows[r.line_id]) == (r.line_id, ind, *(known[-1][1:] if known else (None, None)))


def test_a_day_of_silence_is_no_gap_but_a_second_more_is(spark):
    rows = [upload("1", f"2026-01-0{d}T00:00:0{s}Z", "a") for d, s in ((1, 0), (2, 0), (3, 1), (4, 1), (6, 0))]
    got = OD.reporting_sessions(spark.createDataFrame(rows, "uploaded_at bigint, value string"))
    assert sorted((r.started[8:10], r.ended[8:10], r.reports) for r in got.collect()) == [("01", "02", 2), ("03", "04", 2), ("06", "06", 1)]


@pytest.mark.parametrize("percent", [1, 10, 60])
def test_frequent_combinations_equal_counting_all(spark, data_root, percent):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "device_lines.parquet"))
    sets = [frozenset(r.tokens) for r in OD.wiring_sets(lines).collect()]
    found = {tuple(r.pins): r.sets for r in OD.frequent_combinations(lines, percent).collect()}
    tokens = [t for t, n in Counter(t for s in sets for t in s).items() if n * 100 >= percent * len(sets)]
    want, grown = {}, [(t,) for t in sorted(tokens)]
    while grown:
        longer = {(*c, t) for c in grown for t in tokens if t > c[-1]}
        grown = [c for c in longer if 100 * sum(s >= set(c) for s in sets) >= percent * len(sets)]
        want |= {c: sum(s >= set(c) for s in sets) for c in grown}
    assert found == want


def test_a_small_file_of_many_pin_sets_is_shared_out(spark, monkeypatch):
    held, fit = [], FPGrowth.fit
    monkeypatch.setattr(OD, "SETS_A_TASK", 10, raising=False)
    monkeypatch.setattr(FPGrowth, "fit", lambda self, sets: held.extend(sets.rdd.glom().map(len).collect()) or fit(self, sets))
    lines = spark.range(0, 100, numPartitions=1).select(F.lit(upload("1", None, "a,b")[1]).alias("value"))
    assert [tuple(r) for r in OD.frequent_combinations(lines).collect()] == [(["A", "B"], 100)]
    assert sum(held) == 100 and max(held) <= 12
