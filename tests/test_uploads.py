"""Loading uploads into a table, and alerts on them, against a walk through all lines in plain Python."""

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tarmac.operators import device as OD
from tarmac.operators.uploads import load_upload, load_uploads, read_quarantine, read_reports
from tarmac.streaming.alerts import read_alerts, start_alerts_stream
from test_device_history import upload

DAY = 86_400
LINES = "line_id long, uploaded_at long, value string"


def usable(value, uploaded_at):
    """A line's report time in seconds, if it can be read and isn't too far ahead."""
    at = json.loads(value.split(",", 1)[1]).get("reported_at")
    try:
        seconds = int(datetime.fromisoformat(at).timestamp())
    except (TypeError, ValueError):
        return None
    return seconds if seconds <= uploaded_at + 3600 else None


def test_loaded_reports_equal_a_walk_through_all_lines(spark, data_root, scratch):
    uploads = spark.read.parquet(os.path.join(data_root, "odd", "device_uploads.parquet"))
    load_uploads(uploads, scratch)
    kept = {}
    for r in sorted(uploads.collect(), key=lambda r: (r.uploaded_at, r.line_id)):
        kept.setdefault(r.value, r)
    # The validity of lines with wiring comes from the line operators, which have tests of their own.
    valid = {r.value: r.valid for r in OD.classify_lines(uploads.select("value")).collect()}
    got = {r.line_id: r for r in read_reports(spark, scratch).collect()}
    bad = {r.line_id for r in read_quarantine(spark, scratch).collect()}
    assert set(got).isdisjoint(bad) and set(got) | bad == {r.line_id for r in kept.values()} and got and bad
    assert len(got) == read_reports(spark, scratch).count()
    for r in kept.values():
        if r.value in valid:
            assert valid[r.value] == (r.line_id in got)
        if r.line_id in got:
            row, at = got[r.line_id], usable(r.value, r.uploaded_at)
            leaves = [e["value"] for e in json.loads(r.value.split(",", 1)[1])["objects"]]
            first = lambda leaf: next((v[leaf] for v in leaves if leaf in v), "")
            assert (row.ind, row.reported_at, row.email, row.postal_code) == (r.value.split(",", 1)[0], at, first("email"), first("postal_code"))
            assert row.day == (None if at is None else datetime.fromtimestamp(at, timezone.utc).date())
            assert bool(row.configs) == any(set(v.get("hvac_pins", "")) - {","} for v in leaves)


def test_loading_again_changes_nothing_and_repeats_are_left_out(spark, scratch):
    """All lines are made up. The clock of device 2 is two hours ahead at first, so only the repeat has a usable time."""
    early, ahead = "2026-01-01T00:00:00Z", int(datetime(2026, 1, 3, tzinfo=timezone.utc).timestamp())
    line = lambda *args: upload(*args)[1]
    a, b, bad = line("1", early, "a", "b,a", "a"), line("2", "2026-01-03T00:00:00Z", "c"), "no line"
    first = [(5, ahead - 7200, a), (4, ahead - 7200, a), (6, ahead - 7200, b), (7, ahead - 7200, bad)]
    second = [(1, ahead, a), (2, ahead, b), (3, ahead, bad), (8, ahead, line("1", early, "z"))]
    frames = [spark.createDataFrame(rows, LINES) for rows in (first, second)]
    for frame in (frames[0].limit(0), frames[0], frames[0], frames[1], frames[1], frames[0]):
        load_upload(frame, scratch)
    got = {r.line_id: (r.ind, r.day and r.day.day, r.configs) for r in read_reports(spark, scratch).collect()}
    assert got == {4: ("1", 1, ["A", "B-A", "A"]), 6: ("2", None, ["C"]), 8: ("1", 1, ["Z"])}
    assert read_reports(spark, scratch).count() == 3
    assert [tuple(r) for r in read_quarantine(spark, scratch).collect()] == [(7, ahead - 7200, bad)]
    with pytest.raises(ValueError, match="several uploads"):
        load_upload(frames[0].union(frames[1]), scratch)


def expected_alerts(reports, uploads, silent_days=20):
    """Alerts from (ind, uploaded_at, reported_at, configs) rows, upload by upload."""
    known, wiring, heard, told, out = defaultdict(lambda: defaultdict(set)), {}, {}, set(), []
    for at in sorted(uploads):
        rows = [r for r in reports if r[1] == at]
        for ind, _, when, configs in rows:
            known[ind][when] |= set(configs)
        for ind in {r[0] for r in rows}:
            now = sorted(known[ind][max(known[ind])])
            if ind in wiring and wiring[ind] != now:
                out.append((ind, at, "changed", now))
            wiring[ind], heard[ind] = now, at
            told.discard(ind)
        for ind, last in heard.items():
            if ind not in told and at - last >= silent_days * DAY:
                told.add(ind)
                out.append((ind, at, "silent", wiring[ind]))
    return sorted(out)


def counting(df):
    """The rows of an uploads table that tell a device's wiring, with their upload."""
    out = []
    for (at,) in df.select("uploaded_at").distinct().collect():
        out += [(r.ind, at, r.reported_at, r.configs) for r in OD.timely_configs(df.where(df.uploaded_at == at)).collect()]
    return out


def watched(spark, scratch, df, stops):
    """The alerts of a stream that is stopped after each of `stops`, and started once more at the end."""
    source, checkpoint, output = (os.path.join(scratch, d) for d in ("in", "ckpt", "out"))
    for low, high in zip([None, *stops], [*stops, None]):
        part = df.where(f"uploaded_at >= {low or 0}" + (f" and uploaded_at < {high}" if high else ""))
        part.write.mode("append").parquet(source)
        for _ in range(1 if high else 2):
            start_alerts_stream(spark, source, checkpoint, output, available_now=True).awaitTermination()
    return sorted((r.ind, r.uploaded_at, r.alert, r.configs) for r in read_alerts(spark, output).collect())


def test_alerts_on_made_up_uploads(spark, scratch):
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    at = lambda day: int((start + timedelta(days=day)).timestamp())
    said = lambda day: (start + timedelta(days=day)).isoformat()
    rows = [
        upload("1", said(0), "a", uploaded=at(0)), upload("1", said(3), "b", uploaded=at(5)), upload("1", said(1), "c", uploaded=at(10)),
        upload("1", said(3), "a", uploaded=at(15)), upload("2", said(0), "a", uploaded=at(0)), upload("2", said(29), "a", uploaded=at(30)),
        upload("3", said(20), "a", uploaded=at(20)), upload("4", said(9), "a", uploaded=at(5)), upload("3", said(60), ",", uploaded=at(60)),
    ]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], LINES)
    assert watched(spark, scratch, df, [at(10), at(30)]) == [
        ("1", at(5), "changed", ["B"]), ("1", at(15), "changed", ["A", "B"]), ("1", at(60), "silent", ["A", "B"]),
        ("2", at(20), "silent", ["A"]), ("2", at(60), "silent", ["A"]), ("3", at(60), "silent", ["A"]),
    ]


def test_alerts_equal_a_walk_through_all_uploads(spark, data_root, scratch):
    df = spark.read.parquet(os.path.join(data_root, "odd", "device_uploads.parquet"))
    times = sorted(r.uploaded_at for r in df.select("uploaded_at").distinct().collect())
    want = expected_alerts(counting(df), times)
    assert watched(spark, scratch, df, [times[1], times[len(times) // 2]]) == want and want
