"""Find personal data in texts without labelled examples.

Emails, IP addresses, card and phone numbers of exact form are always reported. Long strings and
numbers that only may be personal (keys and tokens, account numbers, phone numbers written the
national way) are candidates. Labelers vote on every candidate: is its form right, does a word
from a small gazetteer announce it, does its surroundings speak for it, is it varied enough?
Expectation-maximisation over the counts of vote patterns estimates how reliable each labeler is
and how likely each pattern is personal; with these soft labels a naive Bayes classifier is
trained on the spans' features, and it decides on the candidates.

Everything that touches rows runs in Spark's own functions. Only counts per pattern of votes and
features reach the driver, a number of rows that the patterns bound and the corpus doesn't.
"""

from __future__ import annotations

from collections import defaultdict
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.expressions import let
from tarmac.llm.tables import quoted, read, saved

EMAIL, IP, CARD, PHONE = "email", "ip", "card", "phone"
KINDS = [EMAIL, IP, CARD, PHONE, "account", "local_phone", "secret"]

# Each starts where a run of its characters does, or where the last match ended, and never gives
# back what a group has taken: a long run is read once and needs no deep stack.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_LOCAL_PHONE = r"(?<![0-9).+-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])"
_SECRET = r"(?<![\w@.%+/-])(?=[\w/+-]{20})(?=[\w/+-]*[0-9])(?=[\w/+-]*[A-Za-z])[\w/+-]++(?![@.][A-Za-z0-9])"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Words that announce personal data.
GAZETTEER = ["account", "api", "call", "card", "contact", "credential", "e-mail", "email", "iban", "key", "mail", "mobile", "passport", "password", "phone", "secret", "ssn", "tel", "token", "user", "visa"]

_SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _matches(text: Column, pattern: str, gate: str) -> Column:
    """All matches with their places and surroundings, looked for only where `gate` occurs."""

    def placed(values: Column) -> Column:
        def spans(gaps: Column) -> Column:
            sizes = F.transform(values, lambda v, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), F.length(v).alias("size")))
            step = lambda s, x: F.struct((s.at + x.gap + x.size).alias("at"), F.array_append(s.starts, s.at + x.gap).alias("starts"))
            starts = F.aggregate(sizes, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")), step, lambda s: s.starts)
            span = lambda s: lambda v, i: F.struct(
                F.get(s, i).alias("start"),
                (F.get(s, i) + F.length(v)).alias("end"),
                v.alias("value"),
                F.right(F.get(gaps, i), F.lit(24)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(12)).alias("after"),
            )
            return let(starts, lambda s: F.transform(values, span(s)))

        return F.when(F.size(values) > 0, let(F.split(text, pattern, -1), spans))

    found = F.when(F.rlike(text, F.lit(gate)), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed))
    return F.coalesce(found, F.array()).cast(_SPAN)


def _candidates(text: Column) -> Column:
    """Spans of every kind: (start, end, kind, sure, votes, features)."""
    digits = lambda s: F.regexp_replace(s.value, "[^0-9]", "")
    between = lambda n, low, high: (n >= low) & (n <= high)
    card = lambda s: between(F.length(digits(s)), 14, 19)

    def of_kind(kind: str, sure: bool):
        def described(s: Column) -> Column:
            yes_no = lambda yes, no: F.when(yes, "+").when(no, "-").otherwise("0")
            form = {"account": F.lit("-"), "secret": yes_no(F.rlike(s.value, F.lit("^[0-9a-fA-F]+$|[0-9].*[0-9].*[0-9]")), F.lit(False))}.get(kind, F.lit("+"))
            announced = yes_no(F.rlike(s.before, F.lit(r"(?i)\b(" + "|".join(GAZETTEER) + r")\b")), F.lit(False))
            around = yes_no(F.rlike(s.before, F.lit(r"[:=]\s*[\"']?$")), F.rlike(s.before, F.lit(r"[#$€£]$")) | F.rlike(s.after, F.lit("^ ?%")))
            various = F.size(F.array_distinct(F.split(s.value, "")))
            varied = yes_no(various >= 6, various <= 3)
            features = F.array(
                F.lit(kind),
                F.concat(F.lit("length "), F.least(F.floor(F.length(s.value) / 8), F.lit(5)).cast("string")),
                F.concat(F.lit("digits "), F.floor(F.length(digits(s)) * 3 / F.length(s.value)).cast("string")),
                F.concat(F.lit("before "), yes_no(F.rlike(s.before, F.lit(r"(^|\s)$")), F.rlike(s.before, F.lit(r"\w$")))),
                F.concat(F.lit("after "), yes_no(F.rlike(s.after, F.lit(r"^(\s|$)")), F.rlike(s.after, F.lit(r"^\w")))),
            )
            return F.struct(s.start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s.end.alias("end"), F.lit(sure).alias("sure"), F.concat(form, announced, around, varied).alias("votes"), features.alias("features"))

        return described

    number = _matches(text, _CARD, "[0-9][ -]?[0-9]")
    kept = lambda spans, test, kind, sure=True: F.transform(F.filter(spans, test), of_kind(kind, sure))
    return F.concat(
        kept(_matches(text, _EMAIL, "@"), lambda s: F.lit(True), EMAIL),
        kept(_matches(text, _IP, r"[0-9]\.[0-9]"), lambda s: F.rlike(s.value, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")), IP),
        let(number, lambda spans: F.concat(kept(spans, lambda s: card(s) & F.call_function("luhn_check", digits(s)), CARD), kept(spans, lambda s: card(s) & ~F.call_function("luhn_check", digits(s)), "account", False))),
        kept(_matches(text, _PHONE, r"\+[0-9]"), lambda s: between(F.length(digits(s)), 10, 15), PHONE),
        kept(_matches(text, _LOCAL_PHONE, "[0-9]{3}[ .-][0-9]{4}"), lambda s: F.lit(True), "local_phone", False),
        kept(_matches(text, _SECRET, "[0-9]"), lambda s: F.lit(True), "secret", False),
    )


def vote_probabilities(counts: dict[str, int], rounds: int = 30) -> dict[str, float]:
    """How likely each pattern of votes ('+', '-' or '0' per labeler) is personal data, by expectation-maximisation.

    Labelers are taken to err independently. Each one's rates of voting on true and on false spans
    start from the majority of the votes and are estimated anew in every round.
    """
    likely = {votes: (votes.count("+") + 0.5) / (votes.count("+") + votes.count("-") + 1) for votes in counts}
    for _ in range(rounds):
        weight = [1.0, 1.0]
        cast: list[dict] = [defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)]
        for votes, n in counts.items():
            for side, share in enumerate((1 - likely[votes], likely[votes])):
                weight[side] += n * share
                for labeler, vote in enumerate(votes):
                    cast[side][labeler, vote] += n * share
        for votes in counts:
            sides = [log(weight[side]) + sum(log(cast[side][k] / (weight[side] + 2)) for k in enumerate(votes)) for side in (0, 1)]
            likely[votes] = 1 / (1 + exp(max(-500.0, min(500.0, sides[0] - sides[1]))))
    return likely


def _classifier(patterns: list) -> tuple[float, dict[str, float]]:
    """Naive Bayes weights of the features, from rows (votes, features, count)."""
    counts: dict[str, int] = defaultdict(int)
    for row in patterns:
        counts[row.votes] += row["count"]
    likely = vote_probabilities(counts)
    total, seen = [1.0, 1.0], defaultdict(lambda: [1.0, 1.0])
    for row in patterns:
        for side, share in enumerate((1 - likely[row.votes], likely[row.votes])):
            total[side] += row["count"] * share
            for feature in row.features:
                seen[feature][side] += row["count"] * share
    return log(total[1] / total[0]), {k: log(yes / (total[1] + 1)) - log(no / (total[0] + 1)) for k, (no, yes) in seen.items()}


def personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id and the personal data found in it.

    Returns id and `spans`, an array of (start, kind, end, sure, score) in order of place, where `kind`
    is the index in `KINDS`, places count characters from 0 and `end` is exclusive. `sure` spans
    have the exact form of an email, IP address, card or phone number; others are there because
    the classifier gives them a score of at least 0.5.

    A null or empty text has an empty array. Repeated rows and repeated or null ids keep their
    rows; an empty table gives an empty table.
    """
    found = saved(docs.select(quoted(id).alias(id), _candidates(F.coalesce(quoted(text), F.lit(""))).alias("spans")), "candidates")
    patterns = found.select(F.explode("spans").alias("span")).groupBy("span.votes", "span.features").count().collect()
    prior, weights = _classifier(patterns)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map().cast("map<string,double>")
    logit = lambda s: F.aggregate(s.features, F.lit(prior), lambda total, f: total + F.coalesce(F.element_at(table, f), F.lit(0.0)))
    scored = lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"), s.sure.alias("sure"), (1 / (1 + F.exp(-logit(s)))).alias("score"))
    spans = F.filter(F.transform("spans", scored), lambda s: s.sure | (s.score >= 0.5))
    return found.select(quoted(id), F.sort_array(spans).alias("spans"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of emails, IP addresses, cards and phones, and where all personal data stands."""
    found = personal_data(read(spark, folder, "documents"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s.kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s.start.cast("string"), s.end.cast("string"))), ",")
    sure = F.sha2(listed(F.filter("spans", lambda s: s.sure)), 256)
    return found.select("doc_id", *map(number, (EMAIL, IP, CARD, PHONE)), sure.alias("base_sha256"), listed(F.col("spans")).alias("spans"))
