"""Licence scans by diagonal voting.

Every run of three words in a text is hashed and joined with the places at which the licence
templates have it. A copy of a template shows as many hits on one diagonal, the difference of
the two places. A diagonal with all of a template's runs is an exact copy. Of the others,
neighbouring diagonals are merged, as an inserted or missing word moves a copy to the next one,
and the span they cover is verified: it must hold enough of the template's words in little more
room than the template takes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RUN = 3
TEXTS_AT_ONCE = 256
MOST_BROADCAST = 200_000
SHIFT = 5
LEAST_VOTES = 3

# Short phrases that name a licence, with the licence's label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening notices of common licences, as projects copy them into files and pages.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "licensed under the GNU General Public License": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This work is licensed under a Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
}


def template_runs(spark: SparkSession, templates: dict[str, str]) -> DataFrame:
    """(template, place, run, label, words, runs): each run of words of each template, which has three words or more.

    The template -1 has one empty run: every document has it too, so that those without a hit stay.
    """
    rows = [(-1, 0, "", None, 0, 0)]
    for number, (text, label) in enumerate(templates.items()):
        words = WORDS.findall(text.lower())
        runs = [" ".join(words[i:i + RUN]) for i in range(len(words) - RUN + 1)]
        if not runs:
            raise ValueError(f"a template needs {RUN} words or more: {text!r}")
        rows += [(number, place, run, label, len(words), len(runs)) for place, run in enumerate(runs)]
    runs = spark.createDataFrame(rows, "template int, place int, run string, label string, words int, runs int")
    return F.broadcast(runs) if len(rows) <= MOST_BROADCAST else runs


def text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of words of every text with its place, then an empty run with the text's number of words and doc_id."""
    for whole in batches:
        for start in range(0, len(whole), TEXTS_AT_ONCE):
            batch = whole.slice(start, TEXTS_AT_ONCE)
            found = [WORDS.findall(text) for text in pc.ascii_lower(pc.fill_null(batch.column("text"), "")).to_pylist()]
            sizes = np.array([len(words) for words in found])
            words = pa.array([w for words in found for w in words] + [""] * (RUN - 1), pa.string())
            n = len(words) - (RUN - 1)
            runs = pc.binary_join_element_wise(*[words.slice(i, n) for i in range(RUN)], " ")
            place = np.arange(n) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            inside = place <= np.repeat(sizes, sizes) - RUN
            rows = batch.column("row")
            owner = np.repeat(np.arange(len(batch)), sizes)[inside]
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([rows.take(pa.array(owner)), rows]),
                pa.concat_arrays([pa.nulls(len(owner), batch.column("doc_id").type), batch.column("doc_id")]),
                pa.array(np.concatenate([place[inside], sizes]), pa.int32()),
                pa.concat_arrays([runs.filter(pa.array(inside)), pa.array([""] * len(batch), pa.string())])], ["row", "doc_id", "at", "run"])


def find_licences(documents: DataFrame, templates: dict[str, str], least_share: float = 0.8) -> DataFrame:
    """(doc_id, n_words, spans) for each row of `documents` (doc_id, text).

    `templates` maps a text to its label. `spans` holds template (its number), label, start, end
    (in words, end exclusive) and share (of the template's words) of every copy, by template.
    Null and empty texts have no words and no spans. Rows that repeat an id or have none are
    scanned each on its own.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    fields = [texts.schema["row"], texts.schema["doc_id"], T.StructField("at", T.IntegerType()), T.StructField("run", T.StringType())]
    runs = texts.mapInArrow(text_runs, T.StructType(fields)).withColumn("hash", F.xxhash64("run"))
    known = template_runs(documents.sparkSession, templates).withColumn("hash", F.xxhash64("run"))
    hits = runs.join(known, ["hash", "run"]).repartition("row")  # all that follows goes by row, without another shuffle

    exact = F.col("votes") >= F.col("runs")
    diagonals = hits.groupBy("row", "template", (F.col("at") - F.col("place")).alias("diagonal"), "label", "words", "runs").agg(
        F.max("doc_id").alias("doc_id"), F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"), F.collect_list("place").alias("places"))
    diagonals = diagonals.withColumn("exact", exact).where(F.col("exact") | (F.col("votes") >= LEAST_VOTES))

    order = Window.partitionBy("row", "template", "exact").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT, F.lit(True))
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(order))
    merged = merged.groupBy("row", "template", "exact", "group", "label", "words").agg(
        F.max("doc_id").alias("doc_id"), F.flatten(F.collect_list("places")).alias("places"), F.min("first").alias("start"), (F.max("last") + RUN).alias("end"))

    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + (RUN - 1)))))
    share = F.try_divide(F.size(covered), F.col("words"))
    verified = (F.col("template") >= 0) & (share >= least_share) & (F.col("end") - F.col("start") <= F.col("words") / least_share)
    span = F.when(verified, F.struct("template", "label", "start", "end", share.alias("share")))
    return merged.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max(F.when(F.col("template") < 0, F.col("start"))).alias("n_words"),
                                     F.sort_array(F.collect_list(span)).alias("spans")).drop("row")
