"""Allow or block web pages by rules on their addresses.

A rule names a host and the start of a path. It holds for the host and all its subdomains, and for
every path that starts so; of several rules that fit, the longest decides. Looking every rule up for
every page would compare all with all. Instead an address is expanded into the few expressions that
a rule for it could have: each suffix of its host with each folder above its path. These meet the
rules' expressions in an equi-join on the first digits of their hashes; then whole hashes and the
rest of the path are compared.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.expressions import ascii_lower
from tarmac.llm.tables import packed, quoted, read, with_results
from tarmac.operators.relational import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
#: English pages of one site, French and Spanish pages of a network, with exceptions.
SITE_RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}
#: Hex digits of a hash that the join compares.
PREFIX_DIGITS = 8


def rule_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """Rules given as {"host/path": verdict} as a table of (rule, verdict)."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules.items()]
    return spark.range(1).select(F.inline(F.array(*rows))) if rows else spark.range(0).select(F.lit("").alias("rule"), F.lit("").alias("verdict"))


def host(url: Column) -> Column:
    """What stands after the first `://` up to `/`, `?` or `#`, in lower case; empty if there is none."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _slashes(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("/"), F.lit("")))


def _folder(path: Column, slashes: Column) -> Column:
    """A path up to and with one of its slashes, counted from 1; empty for 0."""
    return F.when(slashes > 0, F.concat(F.call_function("substring_index", path, F.lit("/"), slashes), F.lit("/"))).otherwise("")


def _known(rules: DataFrame) -> DataFrame:
    """The rules with their expressions: the host with the last folder named in the path."""
    named = rules.where("rule is not null and verdict is not null").select("rule", "verdict", ascii_lower(F.substring_index("rule", "/", 1)).alias("host"))
    named = named.withColumn("path", F.expr("substr(rule, length(host) + 1)")).withColumn("folders", _slashes(F.col("path")))
    named = named.withColumn("folder", _folder(F.col("path"), F.col("folders")))
    digest = F.sha2(F.concat("host", "folder"), 256)
    labels = F.size(F.split("host", r"\."))
    return named.select("rule", "verdict", F.length("host").alias("host_size"), labels.alias("labels"), "folders", F.col("path").alias("start"), digest.alias("digest"), F.substring(digest, 1, PREFIX_DIGITS).alias("prefix"))


def judged(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """Add each page's `host` and `path`, the `rule` that decides on it and its `verdict`.

    `rules` holds (rule, verdict), a rule being a host and the start of a path, such as
    `example.com/en/`. The longest rule that fits wins, and of equally long ones that with the
    longer host. Where no rule fits, `rule` is null and the verdict is `otherwise`. A rule without
    a slash holds for every path, also an empty one. If a rule is given twice, "block" goes before "allow".

    A null address, or one without `://`, has an empty host and path. Repeated pages get the same
    verdict each. Without pages the result is empty, and without rules all get `otherwise`. Columns
    named like a result are replaced. All columns of `pages` take part in a shuffle: select the
    needed ones first if they hold whole pages.
    """
    known = _known(rules)
    # No address needs more expressions than the longest rule has parts, however long it is.
    labels, folders = known.agg(F.coalesce(F.max("labels"), F.lit(0)), F.coalesce(F.max("folders"), F.lit(0))).first()

    address = [host(quoted(url)).alias("host"), path(quoted(url)).alias("path")]
    rows = pages.select(packed(pages).alias("row"), *address)
    upto = lambda most, parts: F.sequence(F.lit(0), F.least(F.lit(most), parts))
    suffixes = F.transform(F.filter(upto(labels, F.size(F.split("host", r"\."))), lambda n: n > 0), lambda n: F.call_function("substring_index", "host", F.lit("."), -n))
    above = F.transform(upto(folders, _slashes(F.col("path"))), lambda n: _folder(F.col("path"), n))
    one = rows.select("host", "path").distinct().select("host", "path", F.explode(suffixes).alias("suffix"))
    digests = one.select("host", "path", F.explode(F.transform(above, lambda folder: F.sha2(F.concat("suffix", folder), 256))).alias("digest"))
    digests = digests.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)).alias("page")

    met = digests.join(broadcast_if_small(known).alias("known"), "prefix")
    fitting = met.where((F.col("page.digest") == F.col("known.digest")) & F.startswith("path", "start"))
    best = F.max(F.struct(F.length("rule"), "host_size", "verdict", "rule"))
    decided = fitting.groupBy("host", "path").agg(best.alias("best"))

    out = rows.join(decided, ["host", "path"], "left")
    verdict = F.coalesce("best.verdict", F.lit(otherwise))
    return with_results(out, pages.columns, {"host": F.col("host"), "path": F.col("path"), "rule": F.col("best.rule"), "verdict": verdict})


def address_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, with the site rule that allows or blocks it."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return judged(pages, rule_table(spark, SITE_RULES)).select("page_id", "host", "path", "rule", "verdict")
