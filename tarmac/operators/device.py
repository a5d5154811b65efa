"""Operators over thermostat log lines: marker filter, validation, parsing, wiring records.

All steps are column expressions over a ``value`` column, so a log of any size
is processed as narrow, per-partition work until the final aggregation.

Rows are selected with outer generators followed by a filter on the generated
column, never with a filter on a parsed column: Catalyst pushes such a filter
(and the one it infers for a plain ``explode``) below the projection, where it
would parse every line a second time and could evaluate the parse ahead of the
marker test. A filter on a generator's output cannot move below the generator.
Each projection is kept separate for the same reason; the optimizer does not
merge one that reuses an expensive expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import device as D
from tarmac.operators.graph import components
from tarmac.sources.scratch import written

ON_ERROR = ("drop", "fail")

#: Pin sets that a task of the search for frequent combinations holds, some 100 MB.
SETS_A_TASK = 200_000


def marker_lines(lines: DataFrame, marker: str = D.MARKER) -> DataFrame:
    """Lines that mention the wiring field anywhere, before any parsing; ``value`` unchanged."""
    return lines.where(D.has_marker(F.col("value"), marker))


def spread(lines: DataFrame, partitions: int) -> DataFrame:
    """The wiring lines of a log dealt evenly over ``partitions`` tasks.

    Parsing is CPU-bound, so a log that comes as a few large splits (one compressed file, one row
    group) parses faster when its lines are dealt out first. Whether that is worth a shuffle is the
    caller's choice; a log of many splits needs none.
    """
    return marker_lines(lines).repartition(partitions)


def split_lines(lines: DataFrame) -> DataFrame:
    """``(ind, payload)`` per line: split at the first comma only, nothing trimmed or unquoted."""
    return lines.select(D.device_id(F.col("value")).alias("ind"), D.payload(F.col("value")).alias("payload"))


def _checked(lines: DataFrame) -> DataFrame:
    """``(value, ind, _reported_at, _reported_text, _elements, _valid)`` and the other columns of
    ``lines`` for every line, parsing each payload once."""
    kept = lines.columns
    split = lines.select(*kept, D.device_id(F.col("value")).alias("ind"), D.payload(F.col("value")).alias("_payload"))
    wrapped = split.select(*kept, "ind", "_payload", D.wrapped_parse(F.col("_payload")).alias("_wrapped"))
    document = wrapped.select(*kept, "ind", D.single_value(F.col("_payload"), F.col("_wrapped")).alias("_doc"))
    elements = document.select(
        *kept,
        "ind",
        D.reported_at(F.col("_doc")).alias("_reported_at"),
        F.try_variant_get(F.col("_doc"), "$.reported_at", "string").alias("_reported_text"),
        D.objects_array(F.col("_doc")).alias("_elements"),
    )
    return elements.select("*", D.elements_are_valid(F.col("_elements")).alias("_valid"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """``(value, valid)`` for every marker line: whether it is a well-formed wiring document."""
    return _checked(marker_lines(lines)).select("value", F.col("_valid").alias("valid"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """``value`` of every marker line that is not a well-formed wiring document.

    The lines are picked with a generator over the classification, so the
    check runs once per line; a filter on ``valid`` would be pushed below the
    parse and run it again.
    """
    classified = classify_lines(lines)
    picked = classified.select(F.explode_outer(F.when(~F.col("valid"), F.array("value"))).alias("value"))
    return picked.where(F.col("value").isNotNull())


def parse_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``(value, ind, objects, reported_at)`` for every marker line, ``objects`` typed as
    ``array<struct<hvac_pins, email, postal_code>>`` and ``reported_at`` the document's
    report time (NULL when absent, unreadable or the line is invalid).

    ``on_error="drop"`` gives invalid lines a NULL ``objects``, so later steps
    skip them whole. ``on_error="fail"`` raises an error for the first invalid
    marker line a task meets, failing the job like the original report did.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    checked = _checked(marker_lines(lines))
    typed = D.typed_values(F.col("_elements"))
    if on_error == "fail":
        # The message names the device and the line length, not the line, which can hold personal data.
        bad = F.raise_error(
            F.format_string(
                "malformed wiring line of device %s (%d characters)",
                F.substring(F.col("ind"), 1, 64),
                F.length(F.col("value")),
            )
        )
        objects = F.when(F.col("_valid"), typed).otherwise(bad)
    else:
        objects = F.when(F.col("_valid"), typed)
    reported = F.when(F.col("_valid"), F.col("_reported_at"))
    return checked.select("value", "ind", objects.alias("objects"), reported.alias("reported_at"))


def valid_documents(lines: DataFrame) -> DataFrame:
    """``(ind, objects)``, one row per valid marker line; invalid lines give no row."""
    parsed = parse_lines(lines, "drop")
    row = F.struct(F.col("ind").alias("ind"), F.col("objects").alias("objects"))
    kept = parsed.select(F.inline_outer(F.when(F.col("objects").isNotNull(), F.array(row))))
    return kept.where(F.col("objects").isNotNull())


def pin_lists(lines: DataFrame) -> DataFrame:
    """``(ind, pins)``: every ``hvac_pins`` string of each valid marker line, in element order."""
    docs = valid_documents(lines)
    return docs.select("ind", D.leaf_values(F.col("objects"), "hvac_pins").alias("pins"))


def contacts(lines: DataFrame) -> DataFrame:
    """``(ind, email, postal_code)``: each valid marker line's first email and postal code, or ``''``."""
    docs = valid_documents(lines)
    return docs.select(
        "ind",
        D.first_leaf(F.col("objects"), "email").alias("email"),
        D.first_leaf(F.col("objects"), "postal_code").alias("postal_code"),
    )


def token_sets(lines: DataFrame) -> DataFrame:
    """``(ind, pos, tokens)``: the token set of every ``hvac_pins`` leaf of a valid line, empty sets included."""
    docs = pin_lists(lines)
    exploded = docs.select("ind", F.posexplode_outer("pins").alias("_pos", "_pins")).where(F.col("_pos").isNotNull())
    return exploded.select("ind", (F.col("_pos") + 1).cast("int").alias("pos"), D.token_set(F.col("_pins")).alias("tokens"))


def wiring_sets(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``(ind, tokens, email, postal_code)``: one row per non-empty pin set, tokens in first-seen order.

    Each ``hvac_pins`` leaf of a valid marker line becomes one set; email and
    postal code are the document's first ones. Repeated lines and repeated
    sets give repeated rows.
    """
    parsed = parse_lines(lines, on_error)
    sets = F.transform(D.leaf_values(F.col("objects"), "hvac_pins"), D.token_set)
    per_line = parsed.select(
        "ind",
        F.filter(sets, lambda tokens: F.size(tokens) > 0).alias("_sets"),
        D.first_leaf(F.col("objects"), "email").alias("email"),
        D.first_leaf(F.col("objects"), "postal_code").alias("postal_code"),
    )
    per_set = per_line.select("ind", F.explode_outer("_sets").alias("tokens"), "email", "postal_code")
    return per_set.where(F.col("tokens").isNotNull())


def wiring_records(lines: DataFrame, order: str = "compat", on_error: str = "drop") -> DataFrame:
    """``(ind, config, email, postal_code)``: one record per non-empty pin set, labelled
    by ``tarmac.functions.device.config_label`` in the given ``order``."""
    sets = wiring_sets(lines, on_error)
    return sets.select("ind", D.config_label(F.col("tokens"), order).alias("config"), "email", "postal_code")


def legacy_label_histogram(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``(config, cnt)`` with labels of sets over four pins in historic hash-set order.

    Such labels depend only on the set, so sets are counted first (keyed by
    their first-seen tokens up to four pins, sorted tokens above) and only the
    distinct sets are relabelled, keeping the costly label expression off the
    per-record path.
    """
    sets = wiring_sets(lines, on_error)
    key = F.when(F.size("tokens") <= D.FIRST_SEEN_LIMIT, F.col("tokens")).otherwise(F.sort_array("tokens"))
    counted = sets.groupBy(key.alias("_set")).agg(F.count(F.lit(1)).alias("cnt"))
    labelled = counted.select(D.config_label(F.col("_set"), "legacy").alias("config"), "cnt")
    return labelled.orderBy(F.desc("cnt"), F.asc("config"))


def latest_configs(lines: DataFrame, order: str = "compat") -> DataFrame:
    """``(ind, reported_at, configs)``: each device's wiring labels as of its latest report.

    Only valid marker lines with a readable ``reported_at`` count. A late line
    (reported before lines that arrived earlier) never replaces a newer report,
    and repeated lines change nothing, since the latest report is a maximum
    over report time. Reports of one device at the same instant are decided
    by their labels, so the result is deterministic. ``configs`` lists the
    document's non-empty pin sets in element order.

    The maximum is combined on each task before the shuffle, so a device
    holding a large share of the log costs one partial row per task.
    """
    parsed = parse_lines(lines, "drop")
    labels = F.transform(
        D.leaf_values(F.col("objects"), "hvac_pins"), lambda pins: D.config_label(D.token_set(pins), order)
    )
    reports = parsed.select(
        "ind", F.struct("reported_at", F.filter(labels, lambda label: label != "").alias("configs")).alias("_report")
    )
    latest = reports.groupBy("ind").agg(F.max("_report").alias("_latest"))
    return latest.select("ind", "_latest.reported_at", "_latest.configs").where(F.col("reported_at").isNotNull())


def timely_configs(uploads: DataFrame, order: str = "compat", ahead_seconds: int = 3600) -> DataFrame:
    """``(ind, reported_at, valid_from, configs)`` of every uploaded line that tells its device's wiring.

    That takes a valid line with at least one non-empty pin set and a readable ``reported_at`` at
    most ``ahead_seconds`` after ``uploaded_at`` (seconds since 1970): a clock that runs further
    ahead is wrong. ``valid_from`` is ``reported_at`` as written.
    """
    labels = F.transform(
        D.leaf_values(D.typed_values(F.col("_elements")), "hvac_pins"), lambda pins: D.config_label(D.token_set(pins), order)
    )
    timely = F.col("_valid") & (F.unix_seconds("_reported_at") <= F.col("uploaded_at") + ahead_seconds)
    per_line = _checked(marker_lines(uploads.select("value", "uploaded_at"))).select(
        "ind",
        F.col("_reported_at").alias("reported_at"),
        F.col("_reported_text").alias("valid_from"),
        F.when(timely, F.array(F.filter(labels, lambda label: label != ""))).alias("_configs"),
    )
    picked = per_line.select("ind", "reported_at", "valid_from", F.explode_outer("_configs").alias("configs"))
    return picked.where(F.size("configs") > 0)


def typed_reports(uploads: DataFrame, order: str = "compat", ahead_seconds: int = 3600) -> DataFrame:
    """Every line of ``uploads`` as a typed row, and whether it is ``valid``; other columns stay.

    New columns are ``ind``, ``reported_at`` (seconds since 1970; NULL if unreadable or more than
    ``ahead_seconds`` after ``uploaded_at``), its UTC ``day``, ``configs`` (labels in element order, with
    repeats), ``email`` and ``postal_code`` (the document's first, or ``''``). They mean nothing in invalid lines.
    """
    at = F.unix_seconds("_reported_at")
    typed = _checked(uploads).select(
        *uploads.columns,
        F.col("_valid").alias("valid"),
        F.when(F.col("_valid"), F.col("ind")).alias("ind"),
        F.when(F.col("_valid") & (at <= F.col("uploaded_at") + ahead_seconds), at).alias("reported_at"),
        F.when(F.col("_valid"), D.typed_values(F.col("_elements"))).alias("_objects"),
    )
    labels = F.transform(D.leaf_values(F.col("_objects"), "hvac_pins"), lambda pins: D.config_label(D.token_set(pins), order))
    return typed.select(
        *uploads.columns,
        "valid",
        "ind",
        "reported_at",
        F.date_from_unix_date(F.floor(F.col("reported_at") / 86_400).cast("int")).alias("day"),
        F.filter(labels, lambda label: label != "").alias("configs"),
        D.first_leaf(F.col("_objects"), "email").alias("email"),
        D.first_leaf(F.col("_objects"), "postal_code").alias("postal_code"),
    )


def device_reports(uploads: DataFrame, order: str = "compat") -> DataFrame:
    """``(ind, reported_at, valid_from, configs)``: lines of a device with the same ``reported_at`` as one
    report of their distinct labels. Arrival order and repeated lines don't matter."""
    labels = F.sort_array(F.array_distinct(F.flatten(F.collect_set("configs"))))
    return timely_configs(uploads, order).groupBy("ind", "reported_at").agg(F.min("valid_from").alias("valid_from"), labels.alias("configs"))


def _stretches(reports: DataFrame, begins: Callable[[Column, Column], Column]) -> DataFrame:
    """``(ind, first, last, next, reports)``: a device's reports in time order, cut where one ``begins`` a stretch.

    ``begins`` compares a report with the one before it; a device's first report always begins one.
    ``next`` is the first report of the following stretch.

    A device may send a large share of the log, so reports are compared within one device and UTC
    day. What passes from day to day is one row per device and day: the last report, the number
    of reports so far and the next day's first beginning.
    """
    reports = reports.select("ind", F.struct("reported_at", "valid_from", "configs").alias("report"), utc_day(F.col("reported_at")).alias("day"))
    in_day, by_day = Window.partitionBy("ind", "day").orderBy("report.reported_at"), Window.partitionBy("ind").orderBy("day")
    days = reports.groupBy("ind", "day").agg(F.max("report").alias("last"), F.count(F.lit(1)).alias("n"))
    days = days.select(
        "ind",
        "day",
        F.lag("last").over(by_day).alias("before"),
        (F.sum("n").over(by_day) - F.col("n")).alias("earlier"),
        F.sum("n").over(Window.partitionBy("ind")).alias("total"),
        F.max("last").over(Window.partitionBy("ind")).alias("newest"),
    )
    placed = reports.join(days, ["ind", "day"]).select(
        "*",
        F.coalesce(F.lag("report").over(in_day), "before").alias("previous"),
        (F.col("earlier") + F.row_number().over(in_day)).alias("place"),
    )
    starts = placed.where(F.col("previous").isNull() | begins(F.col("report"), F.col("previous")))
    starts = starts.withColumn("start", F.struct("place", "report", "previous"))
    firsts = starts.groupBy("ind", "day").agg(F.min("start").alias("first"))
    firsts = firsts.select("ind", "day", F.lead("first").over(by_day).alias("later"))
    following = F.coalesce(F.lead("start").over(in_day), F.col("later"))
    return starts.join(firsts, ["ind", "day"]).withColumn("next", following).select(
        "ind",
        F.col("report").alias("first"),
        F.coalesce("next.previous", "newest").alias("last"),
        F.col("next.report").alias("next"),
        (F.coalesce("next.place", F.col("total") + 1) - F.col("place")).alias("reports"),
    )


def config_periods(uploads: DataFrame, order: str = "compat") -> DataFrame:
    """``(ind, valid_from, valid_to, configs, reports)``: each period of unchanged wiring of a device.

    Neighbouring reports with equal labels form one period. It ends where the next one starts; the
    last has no end.
    """
    periods = _stretches(device_reports(uploads, order), lambda report, previous: report["configs"] != previous["configs"])
    return periods.select("ind", "first.valid_from", F.col("next.valid_from").alias("valid_to"), "first.configs", "reports")


def reporting_sessions(uploads: DataFrame, gap_seconds: int = 86_400) -> DataFrame:
    """``(ind, started, ended, reports)``: stretches of regular contact with each device.

    A report more than ``gap_seconds`` after the device's previous one starts a new session. Times are
    as written. A late line can join two sessions into one.
    """
    silent = lambda report, previous: F.unix_micros(report["reported_at"]) - F.unix_micros(previous["reported_at"]) > gap_seconds * 1_000_000
    sessions = _stretches(device_reports(uploads), silent)
    return sessions.select("ind", F.col("first.valid_from").alias("started"), F.col("last.valid_from").alias("ended"), "reports")


def wiring_at_upload(uploads: DataFrame, order: str = "compat") -> DataFrame:
    """``(line_id, ind, reported_at, configs)``: for every line with a comma, its device's wiring when it was uploaded.

    That is the latest report of the same device at or before ``uploaded_at``, whenever that report
    itself arrived; both are NULL if there is none. Lines need not be valid.

    Uploads hold many lines of one device, so the question is answered once per device and upload,
    within one UTC day first; days without a report before it take the last report of earlier days.
    """
    lines = uploads.where(F.contains("value", F.lit(","))).select("line_id", "uploaded_at", D.device_id(F.col("value")).alias("ind"))
    reports = device_reports(uploads, order).select("ind", F.unix_micros("reported_at").alias("at"), F.struct("reported_at", "valid_from", "configs").alias("report"))
    asked = lines.select("ind", (F.col("uploaded_at") * 1_000_000).alias("at"), F.lit(None).cast(reports.schema["report"].dataType).alias("report"), "uploaded_at").distinct()
    events = reports.withColumn("uploaded_at", F.lit(None).cast("long")).unionByName(asked).withColumn("day", F.floor(F.col("at") / 86_400_000_000))
    # At the same instant the report comes first.
    so_far = Window.partitionBy("ind", "day").orderBy("at", F.col("uploaded_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    days = events.groupBy("ind", "day").agg(F.max("report").alias("last"))
    earlier = Window.partitionBy("ind").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("ind", "day", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    known = events.withColumn("latest", F.last("report", ignorenulls=True).over(so_far)).where("uploaded_at is not null")
    known = known.join(days, ["ind", "day"]).select("ind", "uploaded_at", F.coalesce("latest", "before").alias("report"))
    return lines.join(known, ["ind", "uploaded_at"], "left").select("line_id", "ind", F.col("report.valid_from").alias("reported_at"), "report.configs")


def frequent_combinations(lines: DataFrame, percent: int = 1) -> DataFrame:
    """``(pins, sets)``: every combination of two or more pins that at least ``percent`` of all non-empty pin sets hold.

    ``pins`` is in ascending order and ``sets`` the exact number of pin sets with all of them. Repeated
    sets and lines count each time. Combinations grow from frequent pins by prefix trees that are
    dealt over the tasks, so rare ones are never counted.
    """
    sets = written(wiring_sets(lines).select("tokens"), "pin-sets")
    total = sets.count()
    if not total:
        return sets.select(F.col("tokens").alias("pins"), F.lit(0).cast("long").alias("sets"))
    # Files of pin sets are tiny for the rows they hold, so splits by size would give a task far too many.
    dealt = sets.repartition(-(-total // SETS_A_TASK))
    # A little less than the share, as it is a fraction; the exact bound follows.
    found = FPGrowth(itemsCol="tokens", minSupport=percent / 100 * (1 - 1e-9)).fit(dealt).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") * 100 >= total * percent)).select(F.sort_array("items").alias("pins"), F.col("freq").alias("sets"))


def email_groups(contact_rows: DataFrame) -> DataFrame:
    """``(ind, group_id, devices)``: devices that reported the same email, directly or through others.

    ``contact_rows`` holds ``ind`` and ``email``; empty and NULL emails link nothing. ``group_id`` is
    the smallest ``ind`` of the group and ``devices`` its size. Each device is linked to the smallest
    device with the same email, so an email that very many share costs one link for each of them.
    """
    pairs = written(contact_rows.select("ind", "email").distinct(), "device-emails")
    shared = pairs.where("email <> ''")
    hubs = shared.groupBy("email").agg(F.min("ind").alias("hub"))
    roots = components(shared.join(hubs, "email").select(F.col("ind").alias("a"), F.col("hub").alias("b")))
    devices = pairs.select("ind").distinct().join(roots.withColumnRenamed("node", "ind"), "ind", "left")
    grouped = written(devices.select("ind", F.coalesce("root", "ind").alias("group_id")), "device-groups")
    return grouped.join(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("devices")), "group_id").select("ind", "group_id", "devices")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def dated_records(lines: DataFrame, order: str = "compat") -> DataFrame:
    """``(reported_at, config)``: one row per non-empty pin set of a valid marker line that
    has a readable report time; lines without one give no rows."""
    parsed = parse_lines(lines, "drop")
    labels = F.transform(
        D.leaf_values(F.col("objects"), "hvac_pins"), lambda pins: D.config_label(D.token_set(pins), order)
    )
    timed = F.when(F.col("reported_at").isNotNull(), F.filter(labels, lambda label: label != ""))
    per_line = parsed.select("reported_at", timed.alias("_configs"))
    per_set = per_line.select("reported_at", F.explode_outer("_configs").alias("config"))
    return per_set.where(F.col("config").isNotNull())


def daily_counts(lines: DataFrame, order: str = "compat") -> DataFrame:
    """``(day, config, sets)``: pin sets per UTC day of ``reported_at`` and label.

    Sets of documents without a readable ``reported_at`` have no day and are
    not counted. Repeated lines count again, as in the histogram.
    """
    dated = dated_records(lines, order)
    return dated.groupBy(utc_day(F.col("reported_at")).alias("day"), "config").agg(F.count(F.lit(1)).alias("sets"))


def config_histogram(records: DataFrame) -> DataFrame:
    """``(config, cnt)``: number of records per label, most common first, then label order.

    The count is combined on the map side before the shuffle, so a device or
    label holding a large share of the log costs one partial row per task.
    """
    return records.groupBy("config").agg(F.count(F.lit(1)).alias("cnt")).orderBy(F.desc("cnt"), F.asc("config"))


def config_device_counts(records: DataFrame) -> DataFrame:
    """``(config, devices, sets)``: distinct devices and number of records per label.

    The exact distinct count first deduplicates ``(config, ind)`` pairs with a
    partial aggregate on each task, so a very active device is collapsed
    before it is shuffled.
    """
    return records.groupBy("config").agg(
        F.count_distinct("ind").alias("devices"), F.count(F.lit(1)).alias("sets")
    )
