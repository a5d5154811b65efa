"""Reports on an airport directory export as a whole: totals, quantiles, column profiles, nearest service."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.nearest import nearest, on_globe
from tarmac.operators.relational import airports_with_country
from tarmac.operators.search import best_matches
from tarmac.sources.tables import read_table

# Airport totals on five levels, from all airports down to a region's types.
AIRPORT_ROLLUP_SQL = """
SELECT CAST(4 - bit_count(GROUPING(continent, iso_country, iso_region, type)) AS INT) AS level,
       continent, iso_country, iso_region, type, COUNT(*) AS airports
FROM airports GROUP BY ROLLUP (continent, iso_country, iso_region, type)
"""

# Median and 90th percentile of runway length per country and surface, as lengths that occur.
RUNWAY_LENGTH_QUANTILES_SQL = """
SELECT c.name, r.surface, COUNT(*) AS runways,
       quantile_disc(r.length_ft, 0.5) AS median_ft, quantile_disc(r.length_ft, 0.9) AS p90_ft
FROM (SELECT DISTINCT id, airport_ref, surface, length_ft FROM runways WHERE length_ft IS NOT NULL) r
JOIN airports a ON a.id = r.airport_ref JOIN countries c ON c.code = a.iso_country
GROUP BY c.name, r.surface
"""

LEVELS = ["continent", "iso_country", "iso_region", "type"]


def airport_rollup(airports: DataFrame) -> DataFrame:
    """``(level, continent, iso_country, iso_region, type, airports)``: totals on five levels.

    Level 0 is all airports, level 4 the finest. Columns below a row's level are NULL; ``level``
    tells them from groups whose value is NULL. Airports are counted once, on the finest level, and
    only those counts are added up further.
    """
    finest = airports.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("n"))
    totals = finest.rollup(*LEVELS).agg(F.bit_count(F.grouping_id()).alias("above"), F.sum("n").alias("airports"))
    return totals.select((F.lit(len(LEVELS)) - F.col("above")).cast("int").alias("level"), *LEVELS, "airports")


def runway_length_quantiles(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """``(name, surface, runways, median_ft, p90_ft)`` per country name and raw surface text.

    Both are lengths that occur: the smallest one that 50% or 90% of the runways don't exceed.
    Copies of a runway count once, and unknown lengths not at all. Runways are counted by length
    first, so a country with a third of them costs no more rows than it has different lengths.
    """
    located = airports_with_country(countries, airports).select(F.col("airport_id").alias("airport_ref"), F.col("country_name").alias("name"))
    known = runways.where("length_ft is not null").select("id", "airport_ref", "surface", "length_ft")
    lengths = known.join(located, "airport_ref").groupBy("name", "surface", "length_ft").agg(F.count_distinct("id").alias("n"))
    totals = lengths.groupBy("name", "surface").agg(F.sort_array(F.collect_list(F.struct("length_ft", "n"))).alias("lengths"), F.sum("n").alias("runways"))

    def quantile(percent: int) -> F.Column:
        need = F.col("runways") * percent
        start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("long").alias("found"))
        step = lambda s, x: F.struct((s["seen"] + x["n"]).alias("seen"), F.when(s["seen"] * 100 < need, x["length_ft"]).otherwise(s["found"]).alias("found"))
        return F.aggregate("lengths", start, step, lambda s: s["found"])

    return totals.select("name", "surface", "runways", quantile(50).alias("median_ft"), quantile(90).alias("p90_ft"))


def tables_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, rows, nulls, blanks, distinct_values, top_rows)`` for every column of some tables.

    ``blanks`` counts texts that are empty or hold blanks alone; it is NULL for other types.
    ``top_rows`` is how often the most frequent value occurs. All columns of a table are counted in
    one pass, value by value, so a value with a third of all rows is combined before the shuffle.
    """

    def profile(name: str, df: DataFrame) -> DataFrame:
        text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        cells = [F.struct(F.lit(c).alias("column_name"), F.lit(c in text).alias("is_text"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns]
        counted = df.select(F.inline(F.array(*cells))).groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
        filled = F.col("value").isNotNull()
        return counted.groupBy("column_name", "is_text").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(~filled, F.col("n"))), F.lit(0)).alias("nulls"),
            F.when(F.col("is_text"), F.coalesce(F.sum(F.when(F.trim("value") == "", F.col("n"))), F.lit(0))).alias("blanks"),
            F.count("value").alias("distinct_values"),
            F.coalesce(F.max(F.when(filled, F.col("n"))), F.lit(0)).alias("top_rows"),
        ).select(F.lit(name).alias("table_name"), "column_name", "rows", "nulls", "blanks", "distinct_values", "top_rows")

    return reduce(DataFrame.unionByName, [profile(name, df) for name, df in tables.items()])


def nearest_scheduled_airport(airports: DataFrame) -> DataFrame:
    """``(id, nearest_id, distance_km)``: for each open airport without scheduled service the nearest one with it.

    Closed airports and positions that are not on the globe are left out on both sides.
    """
    places = airports.where((F.col("type") != "closed") & on_globe(F.col("latitude_deg"), F.col("longitude_deg")))
    places = places.select("id", F.col("latitude_deg").alias("latitude"), F.col("longitude_deg").alias("longitude"), "scheduled_service")
    served = F.col("scheduled_service") == "yes"
    return nearest(places.where(~served).drop("scheduled_service"), places.where(served).drop("scheduled_service"))


def airport_text_search(airports: DataFrame, searches: DataFrame) -> DataFrame:
    """``(search, rank, id, score)``: the ten airports whose name, municipality and keywords match each search best."""
    return best_matches(airports.select("id", F.concat_ws(" ", "name", "municipality", "keywords").alias("text")), searches)


def airport_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    return airport_rollup(read_table(spark, folder, "airports"))


def runway_length_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return runway_length_quantiles(*(read_table(spark, folder, t) for t in ("countries", "airports", "runways")))


def airport_tables_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    return tables_profile({t: read_table(spark, folder, t) for t in ("countries", "airports", "runways")})


def nearest_scheduled_airport_query(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_scheduled_airport(read_table(spark, folder, "airports"))


def airport_text_search_query(spark: SparkSession, folder: str) -> DataFrame:
    """Searches for every town with every kind of airport that it has, such as "Springfield small airport"."""
    airports = read_table(spark, folder, "airports")
    searches = airports.where("municipality is not null").select(F.concat("municipality", F.lit(" "), F.replace("type", F.lit("_"), F.lit(" "))).alias("search"))
    return airport_text_search(airports, searches)
