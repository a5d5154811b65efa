"""Find license notices in documents by diagonal voting.

Every word 3-gram that a document shares with a template votes for the diagonal on which the two
line up, the difference of the two places. A phrase is found where all its votes fall on one
diagonal. For longer notices, votes on neighbouring diagonals are merged, so that a few words
added or left out don't matter. Each merged span is then verified: its words are matched to the
template's, each counted once, and must make up enough of both the template and the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.license_texts import TEXTS
from tarmac.llm.matching import shared_grams, template_grams
from tarmac.llm.tables import read

GRAM_WORDS = 3
#: Diagonals this many words apart are still one notice, which must match this share of the template and of its own words.
DRIFT, ENOUGH = 6, 0.6

#: Short grants by which documents are counted.
GRANTS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: The GPL's name, which is reported by itself only where no version follows.
GPL = "gnu general public license"
#: Other names of licenses; like the grants, they must stand word for word.
NAMES = {
    GPL: "gpl",
    f"{GPL} version 3": "gpl-3",
    f"{GPL} version 2": "gpl-2",
    f"{GPL} v3": "gpl-3",
    f"{GPL} v2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
}
#: Openings of full license texts; they may differ by some words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
}


def license_spans(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id, its number of words and the license phrases and notices found in it.

    Returns id, `n_words` and `spans`, an array of (start, end, label, phrase, score) in order, with
    places in words from 0 and `end` exclusive; `phrase` is the matched phrase, or "text of" and the
    license's label for one of `TEXTS`. Words are runs of letters, digits and characters
    beyond ASCII, in lower case. A null, empty or unlicensed text has an empty array. Repeated rows
    and repeated or null ids each keep their row; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    rows = [(phrase, phrase, label, phrases is not NOTICES) for phrases in (GRANTS, NAMES, NOTICES) for phrase, label in phrases.items()]
    rows += [(f"text of {label}", whole, label, False) for label, whole in TEXTS.items()]
    templates = spark.createDataFrame(rows, "phrase string, text string, label string, exact boolean")
    grams = template_grams(templates.select(F.struct("phrase", "label", "exact").alias("template"), "text"), GRAM_WORDS)
    hits = shared_grams(docs, id, text, grams, GRAM_WORDS).select("key", "id", "n_words", F.explode_outer("hits").alias("hit")).select("key", "id", "n_words", "hit.gram", "hit.at")

    # The templates are the constants above: about a thousand n-grams whatever the input.
    votes = hits.join(F.broadcast(grams), "gram", "left").groupBy("key", "id", "n_words", "template", "size", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("start"), (F.max("at") + GRAM_WORDS).alias("end")
    )
    along = Window.partitionBy("key", "template").orderBy("diagonal", "start")
    apart = F.col("template.exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT)
    merged = votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("new").over(along))
    spans = merged.groupBy("key", "id", "n_words", "template", "size", "span").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.min("start").alias("start"), F.max("end").alias("end"))
    matched = F.size(F.array_distinct(F.flatten(F.transform("places", lambda place: F.sequence(place, place + GRAM_WORDS - 1)))))
    spans = spans.withColumn("score", matched / F.greatest("size", F.col("end") - F.col("start")))
    good = F.col("template").isNotNull() & (F.col("score") >= F.when(F.col("template.exact"), 1.0).otherwise(ENOUGH))
    span = F.when(good, F.struct("start", "end", "template.label", "template.phrase", "score"))
    found = spans.groupBy("key", "id", "n_words").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    # In order, the name with its version comes right after the name alone.
    versioned = lambda s, i: (s.phrase == GPL) & F.coalesce(F.get("spans", i + 1).start == s.start, F.lit(False))
    return found.select(F.col("id").alias(id), "n_words", F.filter("spans", lambda s, i: ~versioned(s, i)).alias("spans"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's license grants (`GRANTS`) and all license labels, with the best match's share."""
    found = license_spans(read(spark, folder, "documents"))
    grants = F.filter("spans", lambda s: s.phrase.isin(*GRANTS))
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(grants).cast("long").alias("n_base"),
        F.array_min(F.transform(grants, lambda s: s.start)).cast("long").alias("first_word"),
        F.array_max(F.transform(grants, lambda s: s.start)).cast("long").alias("last_word"),
        joined(grants).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s.score)), F.lit(0.0)).alias("score"),
    )
