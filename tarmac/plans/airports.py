"""Airport reports over ``countries``, ``airports`` and ``runways``.

Countries are matched to airports by exact text (``airports.iso_country =
countries.code``) and airports to runways by id (``runways.airport_ref =
airports.id``); unmatched rows drop. Country groups are keyed by country
*name*, so two codes that share a name form one group. Ties in every ranking
are broken by the group key in code-point order, NULL first.

The SQL constants are the same reports as SQL text. The SQL report job runs
the first three over temporary views; all of them are written in portable
SQL so the tests can also run them on other engines as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import relational as R
from tarmac.operators.approx import distinct_estimate, frequent_items
from tarmac.sources.scratch import materialized
from tarmac.sources.tables import read_table

# --- SQL forms ---------------------------------------------------------------

# Ten countries with the most and ten with the fewest distinct airport names, each country once.
COUNTRY_AIRPORT_EXTREMES_SQL = """
WITH name_counts AS (
  SELECT c.name, COUNT(DISTINCT a.name) AS cnt
  FROM airports a INNER JOIN countries c ON c.code = a.iso_country
  GROUP BY c.name
), placed AS (
  SELECT name, cnt,
         ROW_NUMBER() OVER (ORDER BY cnt DESC, name) AS from_top,
         ROW_NUMBER() OVER (ORDER BY cnt, name) AS from_bottom
  FROM name_counts
)
SELECT name, cnt FROM placed
WHERE from_top <= 10 OR from_bottom <= 10
ORDER BY cnt DESC, name
"""

# Every distinct (country name, runway surface) pair, by country name.
COUNTRY_RUNWAY_SURFACES_SQL = """
SELECT DISTINCT c.name, r.surface
FROM runways r
INNER JOIN airports a ON a.id = r.airport_ref
INNER JOIN countries c ON c.code = a.iso_country
ORDER BY c.name, r.surface NULLS FIRST
"""

# Ten most frequent non-NULL low-end runway identifiers.
TOP_RUNWAY_IDENT_COUNTS_SQL = """
SELECT le_ident, COUNT(le_ident) AS cnt
FROM runways
GROUP BY le_ident
ORDER BY cnt DESC, le_ident ASC NULLS FIRST
LIMIT 10
"""

# Both ends of the distinct-name ranking, end to end, overlap kept.
COUNTRY_AIRPORT_EXTREMES_ALL_SQL = """
WITH counts AS (
  SELECT countries.name, COUNT(DISTINCT airports.name) AS cnt
  FROM countries JOIN airports ON airports.iso_country = countries.code
  GROUP BY countries.name
), blocks AS (
  (SELECT name, cnt, 1 AS blk FROM counts ORDER BY cnt DESC, name ASC LIMIT 10)
  UNION ALL
  (SELECT name, cnt, 2 AS blk FROM counts ORDER BY cnt ASC, name ASC LIMIT 10)
)
SELECT name, cnt FROM blocks
ORDER BY blk, CASE WHEN blk = 1 THEN -cnt ELSE cnt END, name
"""

# Airports joined to their country.
AIRPORT_COUNTRY_JOIN_SQL = """
SELECT a.id AS airport_id, a.name AS airport_name, c.code, c.name AS country_name
FROM airports a JOIN countries c ON a.iso_country = c.code
"""

# Runways joined to their airport and the airport's country.
RUNWAY_COUNTRY_JOIN_SQL = """
SELECT r.id AS runway_id, a.id AS airport_id, c.name AS country_name, r.surface, r.le_ident
FROM runways r
JOIN airports a ON r.airport_ref = a.id
JOIN countries c ON a.iso_country = c.code
"""

# Distinct airport names per country name.
COUNTRY_AIRPORT_NAME_COUNTS_SQL = """
SELECT countries.name, COUNT(DISTINCT airports.name) AS cnt
FROM countries JOIN airports ON airports.iso_country = countries.code
GROUP BY countries.name
"""

# The ten countries with the most distinct airport names.
COUNTRY_AIRPORT_TOP_K_SQL = COUNTRY_AIRPORT_NAME_COUNTS_SQL + "ORDER BY cnt DESC, name ASC LIMIT 10\n"

# The ten countries with the fewest distinct airport names.
COUNTRY_AIRPORT_BOTTOM_K_SQL = COUNTRY_AIRPORT_NAME_COUNTS_SQL + "ORDER BY cnt ASC, name ASC LIMIT 10\n"

# Distinct runway ids per country name and raw surface text.
COUNTRY_SURFACE_RUNWAY_COUNTS_SQL = """
SELECT c.name, r.surface, COUNT(DISTINCT r.id) AS runways
FROM runways r
JOIN airports a ON r.airport_ref = a.id
JOIN countries c ON a.iso_country = c.code
GROUP BY c.name, r.surface
"""

# Non-NULL identifier count per low-end identifier, NULL group included.
RUNWAY_IDENT_COUNTS_SQL = """
SELECT le_ident, COUNT(le_ident) AS cnt FROM runways GROUP BY le_ident
"""

# Row count per low-end identifier, NULL group included.
RUNWAY_IDENT_ROW_COUNTS_SQL = """
SELECT le_ident, COUNT(*) AS "rows" FROM runways GROUP BY le_ident
"""

# Ten identifiers with the most rows, counts left out.
TOP_RUNWAY_IDENTS_SQL = """
SELECT le_ident FROM (
  SELECT le_ident, COUNT(*) AS n FROM runways GROUP BY le_ident
  ORDER BY n DESC, le_ident ASC NULLS FIRST LIMIT 10
) ranked
ORDER BY n DESC, le_ident ASC NULLS FIRST
"""

# Runway rows without exact repeats.
RUNWAY_ROWS_DISTINCT_SQL = """
SELECT DISTINCT * FROM runways
"""

# Airports per country code that matches no country.
AIRPORTS_ORPHAN_COUNTRIES_SQL = """
SELECT a.iso_country, COUNT(*) AS airports
FROM airports a
WHERE NOT EXISTS (SELECT 1 FROM countries c WHERE c.code = a.iso_country)
GROUP BY a.iso_country
"""

# Runways whose airport reference matches no airport.
RUNWAYS_ORPHAN_AIRPORTS_SQL = """
SELECT r.id, r.airport_ref, COUNT(*) AS "rows"
FROM runways r
WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.id = r.airport_ref)
GROUP BY r.id, r.airport_ref
"""

# Raw surface spellings grouped by their trimmed upper-case form, with distinct runways.
RUNWAY_SURFACE_SPELLINGS_SQL = """
SELECT upper(trim(surface)) AS surface_key, surface, COUNT(DISTINCT id) AS runways
FROM runways
GROUP BY upper(trim(surface)), surface
"""

# --- Reports over DataFrames -------------------------------------------------

# Open airports and runways per country; copies of a runway count once.
COUNTRY_INFRASTRUCTURE_REPORT_SQL = """
WITH open_airports AS (SELECT * FROM airports WHERE type IS DISTINCT FROM 'closed'),
     open_runways AS (SELECT DISTINCT id, airport_ref, length_ft, lighted FROM runways WHERE closed = 0)
SELECT c.code, c.name,
       COUNT(DISTINCT a.id) AS airports,
       COUNT(DISTINCT a.id) FILTER (WHERE a.scheduled_service = 'yes') AS scheduled,
       COUNT(r.id) AS runways,
       MAX(r.length_ft) AS longest_ft,
       COUNT(r.id) FILTER (WHERE r.lighted = 1) / NULLIF(COUNT(r.id), 0)::DOUBLE AS lighted_share
FROM countries c
LEFT JOIN open_airports a ON a.iso_country = c.code
LEFT JOIN open_runways r ON r.airport_ref = a.id
GROUP BY c.code, c.name
"""


def country_infrastructure_report(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """``(code, name, airports, scheduled, runways, longest_ft, lighted_share)``, one row per country.

    Only open airports and open runways count, and copies of a runway count once. Counts are 0 and
    the other figures NULL where a country has nothing to count. Runways are summed up per airport
    and airports per country before each join, so no country is gathered in one task.
    """
    open_runways = runways.where("closed = 0").select("id", "airport_ref", "length_ft", "lighted").dropDuplicates(["id"])
    per_airport = open_runways.groupBy(F.col("airport_ref").alias("id")).agg(
        F.count(F.lit(1)).alias("runways"), F.max("length_ft").alias("longest_ft"), F.count_if(F.col("lighted") == 1).alias("lit")
    )
    open_airports = airports.where(~F.col("type").eqNullSafe("closed")).select("id", "iso_country", "scheduled_service")
    per_country = open_airports.join(per_airport, "id", "left").groupBy(F.col("iso_country").alias("code")).agg(
        F.count(F.lit(1)).alias("airports"),
        F.count_if(F.col("scheduled_service") == "yes").alias("scheduled"),
        F.sum("runways").alias("runways"),
        F.max("longest_ft").alias("longest_ft"),
        F.sum("lit").alias("lit"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("airports", "scheduled", "runways")]
    return countries.select("code", "name").join(per_country, "code", "left").select(
        "code", "name", *counts, "longest_ft", (F.col("lit") / F.col("runways")).alias("lighted_share")
    )


def airport_country_join(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """Each airport with a matching country: ``(airport_id, airport_name, code, country_name)``."""
    return R.airports_with_country(countries, airports)


def runway_country_join(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Each runway row chained to its airport and country, repeats kept."""
    return R.runways_with_country(countries, airports, runways)


def country_airport_name_counts(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """``(name, cnt)``: distinct non-NULL airport names per country name with a matching airport."""
    joined = R.airports_with_country(countries, airports)
    return R.distinct_counts(joined, ["country_name"], "airport_name", "cnt").withColumnRenamed("country_name", "name")


def country_airport_top_k(countries: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most distinct airport names, most first."""
    return R.top_k(country_airport_name_counts(countries, airports), "cnt", "name", k)


def country_airport_bottom_k(countries: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the fewest distinct airport names, fewest first."""
    return R.bottom_k(country_airport_name_counts(countries, airports), "cnt", "name", k)


def country_airport_extremes(countries: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """Top and bottom ``k`` countries by distinct airport names, united without repeats, count descending."""
    return R.extremes(country_airport_name_counts(countries, airports), "cnt", "name", k, keep_overlap=False)


def country_airport_extremes_all(countries: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` block then bottom ``k`` block; a country in both appears twice."""
    return R.extremes(country_airport_name_counts(countries, airports), "cnt", "name", k, keep_overlap=True)


def country_airport_name_approx_counts(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """``(name, cnt_est)``: estimated distinct airport names per country, from mergeable sketches.

    Exact up to several thousand names per country, within about 1% above that.
    """
    joined = R.airports_with_country(countries, airports)
    return joined.groupBy(F.col("country_name").alias("name")).agg(
        distinct_estimate(F.col("airport_name")).alias("cnt_est")
    )


def country_runway_surfaces(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """``(name, surface)``: every distinct country name and raw surface pair, by name then surface."""
    joined = R.runways_with_country(countries, airports, runways)
    pairs = joined.select(F.col("country_name").alias("name"), "surface").distinct()
    return pairs.orderBy(F.asc("name"), F.asc_nulls_first("surface"))


def country_surface_runway_counts(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """``(name, surface, runways)``: distinct runway ids per country name and raw surface."""
    joined = R.runways_with_country(countries, airports, runways)
    counts = R.distinct_counts(joined, ["country_name", "surface"], "runway_id", "runways")
    return counts.select(F.col("country_name").alias("name"), "surface", "runways")


def runway_ident_counts(runways: DataFrame) -> DataFrame:
    """``(le_ident, cnt)``: non-NULL identifier count per identifier; the NULL group has 0."""
    return R.value_counts(runways, "le_ident", "cnt", non_null_only=True)


def runway_ident_row_counts(runways: DataFrame) -> DataFrame:
    """``(le_ident, rows)``: runway rows per identifier, NULL as its own group."""
    return R.value_counts(runways, "le_ident", "rows")


def top_runway_ident_counts(runways: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` identifiers with the most non-NULL occurrences, with counts."""
    return R.top_k(runway_ident_counts(runways), "cnt", "le_ident", k)


def top_runway_idents(runways: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` identifiers with the most rows (the NULL group included), without counts."""
    return R.top_k(runway_ident_row_counts(runways), "rows", "le_ident", k).select("le_ident")


def runway_ident_approx_top(runways: DataFrame, k: int = 10) -> DataFrame:
    """``(le_ident, rows_est)``: the ``k`` most frequent identifiers from one bounded-memory sketch pass."""
    return frequent_items(runways, "le_ident", k, "rows_est")


def runway_surface_spellings(runways: DataFrame) -> DataFrame:
    """``(surface_key, surface, runways)``: every raw surface text with its trimmed upper-case
    form and its number of distinct runways.

    Surfaces are free text (``ASP``, ``asp``, ``ASP `` with a trailing blank, ``''``),
    and the surface report keeps them apart; this report shows which spellings
    fall together under one key, as input for a cleaning map. NULL stays its own
    group; repeated runway rows count once.
    """
    key = F.upper(F.trim(F.col("surface")))
    return runways.groupBy(key.alias("surface_key"), F.col("surface")).agg(
        F.count_distinct("id").alias("runways")
    )


def runway_rows_distinct(runways: DataFrame) -> DataFrame:
    """Runway rows with exact repeats removed, all columns compared, NULLs equal."""
    return runways.distinct()


def airports_orphan_countries(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """``(iso_country, airports)``: airports per code value that matches no country (NULL included)."""
    orphans = R.unmatched(airports.select("iso_country"), "iso_country", countries, "code", small_reference=True)
    return R.value_counts(orphans, "iso_country", "airports")


def runways_orphan_airports(airports: DataFrame, runways: DataFrame) -> DataFrame:
    """``(id, airport_ref, rows)``: runways whose airport reference matches no airport.

    The runway table is never shuffled whole. Its distinct references are
    collected first (each task collapses its own repeats, so a reference held
    by a third of all rows costs one row per task), compared with the airport
    ids in an anti join, and the few missing references then filter the
    runways on the map side through a size-checked broadcast. When the session
    names a checkpoint folder the missing references are written there once,
    so the size check and the join read them instead of computing them twice.
    Only the orphan runways are counted. A NULL reference matches no airport
    and counts as an orphan.
    """
    refs = runways.select("airport_ref").distinct()
    missing = R.unmatched(refs, "airport_ref", airports, "id", small_reference=False)
    missing = R.broadcast_if_small(materialized(missing.select(F.col("airport_ref").alias("_missing"))))
    rows = runways.select("id", "airport_ref")
    orphans = rows.join(missing, rows["airport_ref"].eqNullSafe(missing["_missing"]), "left_semi")
    return orphans.groupBy("id", "airport_ref").agg(F.count(F.lit(1)).alias("rows"))


# --- Query forms over a folder of Parquet tables ------------------------------


def _load(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def airport_country_join_query(spark: SparkSession, folder: str) -> DataFrame:
    return airport_country_join(*_load(spark, folder, "countries", "airports"))


def runway_country_join_query(spark: SparkSession, folder: str) -> DataFrame:
    return runway_country_join(*_load(spark, folder, "countries", "airports", "runways"))


def country_airport_name_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return country_airport_name_counts(*_load(spark, folder, "countries", "airports"))


def country_airport_top_k_query(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return country_airport_top_k(*_load(spark, folder, "countries", "airports"), k=k)


def country_airport_bottom_k_query(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return country_airport_bottom_k(*_load(spark, folder, "countries", "airports"), k=k)


def country_airport_extremes_query(spark: SparkSession, folder: str) -> DataFrame:
    return country_airport_extremes(*_load(spark, folder, "countries", "airports"))


def country_airport_extremes_all_query(spark: SparkSession, folder: str) -> DataFrame:
    return country_airport_extremes_all(*_load(spark, folder, "countries", "airports"))


def country_airport_name_approx_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return country_airport_name_approx_counts(*_load(spark, folder, "countries", "airports"))


def country_runway_surfaces_query(spark: SparkSession, folder: str) -> DataFrame:
    return country_runway_surfaces(*_load(spark, folder, "countries", "airports", "runways"))


def country_surface_runway_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return country_surface_runway_counts(*_load(spark, folder, "countries", "airports", "runways"))


def runway_ident_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return runway_ident_counts(*_load(spark, folder, "runways"))


def runway_ident_row_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return runway_ident_row_counts(*_load(spark, folder, "runways"))


def top_runway_ident_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_runway_ident_counts(*_load(spark, folder, "runways"))


def top_runway_idents_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_runway_idents(*_load(spark, folder, "runways"))


def runway_ident_approx_top_query(spark: SparkSession, folder: str) -> DataFrame:
    return runway_ident_approx_top(*_load(spark, folder, "runways"))


def runway_surface_spellings_query(spark: SparkSession, folder: str) -> DataFrame:
    return runway_surface_spellings(*_load(spark, folder, "runways"))


def runway_rows_distinct_query(spark: SparkSession, folder: str) -> DataFrame:
    return runway_rows_distinct(*_load(spark, folder, "runways"))


def airports_orphan_countries_query(spark: SparkSession, folder: str) -> DataFrame:
    return airports_orphan_countries(*_load(spark, folder, "countries", "airports"))


def runways_orphan_airports_query(spark: SparkSession, folder: str) -> DataFrame:
    return runways_orphan_airports(*_load(spark, folder, "airports", "runways"))


def country_infrastructure_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return country_infrastructure_report(*(read_table(spark, folder, t) for t in ("countries", "airports", "runways")))
