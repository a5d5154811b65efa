import json
import os
from collections import Counter

from tarmac.operators import device as OD
from tarmac.streaming import devices as S
from test_device import BAD, GOOD, ODD_VALID


def drop_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, f".{name}.tmp")
    with open(tmp, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    os.replace(tmp, os.path.join(folder, name))


def run_once(start, spark, source, checkpoint, output):
    query = start(spark, source, checkpoint, output, files_per_batch=1, available_now=True)
    query.awaitTermination()
    query.stop()


ARRIVALS = [GOOD[:3], BAD[:4] + GOOD[3:], ODD_VALID + GOOD[:2], GOOD]


def test_histogram_stream_survives_restarts(spark, scratch):
    source, checkpoint, output = (os.path.join(scratch, d) for d in ("in", "ckpt", "out"))
    for i, lines in enumerate(ARRIVALS):
        drop_file(source, f"part-{i}.txt", lines)
        run_once(S.start_histogram_stream, spark, source, checkpoint, output)
    run_once(S.start_histogram_stream, spark, source, checkpoint, output)
    all_lines = [line for lines in ARRIVALS for line in lines]
    batch = OD.config_histogram(OD.wiring_records(spark.createDataFrame([(x,) for x in all_lines], "value string")))
    got = {r.config: r.cnt for r in S.read_histogram(spark, output).collect()}
    assert got == {r.config: r.cnt for r in batch.collect()}


def test_records_stream_appends_exactly_once(spark, scratch):
    source, checkpoint, output = (os.path.join(scratch, d) for d in ("in", "ckpt", "out"))
    for i, lines in enumerate(ARRIVALS):
        drop_file(source, f"part-{i}.txt", lines)
        run_once(S.start_records_stream, spark, source, checkpoint, output)
    run_once(S.start_records_stream, spark, source, checkpoint, output)
    all_lines = [line for lines in ARRIVALS for line in lines]
    batch = OD.wiring_records(spark.createDataFrame([(x,) for x in all_lines], "value string"))
    got = Counter(tuple(r) for r in S.read_records(spark, output).select("ind", "config", "email", "postal_code").collect())
    assert got == Counter(tuple(r) for r in batch.collect())


def dated(ind, when, pins):
    # Made-up report lines with an explicit report time.
    return f"{ind}," + json.dumps({"reported_at": when, "objects": [{"value": {"hvac_pins": p}} for p in pins]})


def test_daily_stream_appends_closed_days_and_skips_late_lines(spark, scratch):
    source, checkpoint, output = (os.path.join(scratch, d) for d in ("in", "ckpt", "out"))
    arrivals = [
        [dated(1, "2026-01-01T10:00:00Z", ["rc,w1", "g"]), dated(2, "2026-01-02T05:00:00Z", ["rc,w1"]), "3,no json hvac_pins"],
        [dated(1, "2026-01-06T00:00:00Z", ["y1"])],
        [dated(3, "2026-01-01T12:00:00Z", ["rc,w1"]), dated(2, "2026-01-07T00:00:00Z", ["c"])],
    ]
    for i, lines in enumerate(arrivals):
        drop_file(source, f"part-{i}.txt", lines)
        run_once(S.start_daily_stream, spark, source, checkpoint, output)
    got = sorted((str(r.day), r.config, r.sets) for r in S.read_daily(spark, output).collect())
    assert got == [("2026-01-01", "G", 1), ("2026-01-01", "RC-W1", 1), ("2026-01-02", "RC-W1", 1)]
