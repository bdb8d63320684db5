"""Finding licence phrases and notices in documents by an exact set-similarity join.

Phrases must stand word by word.  Notices are long standard texts that people shorten and reword, so a stretch of text
counts if it holds 0.8 of a notice's words.  All steps are DataFrame functions, see containment.py.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.containment import contained, latin_words, word_total
from subpulse.llm.tables import row_place, table

#: Phrases that always count, and their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Names of further licences.
NAMES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
}

#: Opening words of standard notices.
NOTICES = {
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
}


def license_patterns(spark: SparkSession, base: dict[str, str], names: dict[str, str], notices: dict[str, str], least: float) -> DataFrame:
    """words, need, exact, label and base of each phrase, name and notice."""

    def row(text: str, label: str, is_base: bool, exact: bool):
        count = len(set(text.split()))
        words = F.array(*[F.lit(w) for w in text.split()])
        need = F.lit(count if exact else math.ceil(least * count))
        return F.struct(words.alias("words"), need.alias("need"), F.lit(exact).alias("exact"), F.lit(label).alias("label"), F.lit(is_base).alias("base"))

    found = [row(t, x, True, True) for t, x in base.items()]
    found += [row(t, x, False, True) for t, x in names.items()] + [row(t, x, False, False) for t, x in notices.items()]
    return spark.range(1).select(F.inline(F.array(*found)))


def license_labels(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    base: dict[str, str] = BASE_PHRASES,
    names: dict[str, str] = NAMES,
    notices: dict[str, str] = NOTICES,
    least: float = 0.8,
) -> DataFrame:
    """Licences that each document mentions; phrases are given in lower-case words.

    Returns the id column, n_words, n_base (places of base phrases), first_word and last_word (their smallest and
    largest start, else null), base_labels, labels (sorted arrays of distinct labels) and score (the largest share of
    a pattern's words that a stretch holds, 0 if none holds enough).  Null and empty texts have no words and no labels.
    Repeated rows are reported one by one; extra columns are ignored.  `docs` must be a table that reads the same way
    twice, for its rows are known by their position.
    """
    rows = docs.select(docs[id_column].alias("id"), row_place(docs).alias("place"), docs[text_column].alias("text"))
    patterns = license_patterns(docs.sparkSession, base, names, notices, least)
    hits = contained(rows.select("place", latin_words(F.col("text")).alias("words")), patterns)
    by_document = hits.groupBy("place").agg(
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).alias("last_word"),
        F.sort_array(F.collect_set(F.when(F.col("base"), F.col("label")))).alias("base_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    none = F.array().cast("array<string>")
    sizes = rows.select("id", "place", word_total(F.col("text")).alias("n_words"))
    return sizes.join(by_document, "place", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", none).alias("base_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences mentioned in each document of the `documents` table, with labels joined by commas."""
    found = license_labels(table(spark, folder, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
