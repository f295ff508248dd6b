"""License scans by diagonal voting: word k-grams of documents vote for places of license phrases."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainmart.llm.corpus import ALNUM_WORD, same_document, small_table, staged, text_hash

#: Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices that may be reworded, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc",
    "this is free and unencumbered software released into the public domain": "public-domain",
}
GRAM = 3
#: Words that may be added or missing between two parts of a notice, and the share of its k-grams that must be found.
SLACK = 3
LEAST = 0.6


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per k-gram of each template. Templates shorter than k words are one gram."""
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for text, label in templates.items():
            words = re.findall("[a-z0-9]+", text.lower())
            k = min(GRAM, len(words))
            rows += [{"template": text, "label": label, "exact": exact, "n_grams": len(words) - k + 1, "offset": i, "gram": words[i:i + k]}
                     for i in range(len(words) - k + 1)]
    return small_table(spark, rows, pa.schema([("template", pa.string()), ("label", pa.string()), ("exact", pa.bool_()), ("n_grams", pa.int32()),
                                               ("offset", pa.int32()), ("gram", pa.list_(pa.string()))]))


def license_places(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Places of license texts: doc_id, text_hash, template, label, exact, first_word, last_word, score.

    The hashes of all k-grams of a document's words join those of the templates. A gram at word p that is gram i of a
    template votes for the diagonal p - i, where the template would begin. Neighbouring diagonals of one notice merge
    if few words lie between them, and the span counts if enough different grams of the template stand in it; a phrase
    needs all of its grams on one diagonal. Votes are checked word by word, so hashes that collide don't count.
    """
    grams = template_grams(documents.sparkSession, phrases, notices)
    lengths = sorted({min(GRAM, len(x.split())) for x in (*phrases, *notices)})
    hashes = F.broadcast(grams.withColumn("hash", F.xxhash64("gram")))  # a fixed list of a few hundred rows
    words = documents.select("doc_id", text_hash(), F.regexp_extract_all(F.lower("text"), F.lit(f"({ALNUM_WORD})"), F.lit(0)).alias("words"))
    placed = words.select("*", F.posexplode_outer("words").alias("place", "word"))
    rolled = placed.select("doc_id", "text_hash", "words", "place", F.explode(F.array(
        *[F.xxhash64(F.array(*[F.get("words", F.col("place") + i) for i in range(k)])) for k in lengths])).alias("hash"))
    same_words = F.slice("words", F.col("place") + 1, F.size("gram")).eqNullSafe(F.col("gram"))
    votes = rolled.join(hashes, "hash").filter(same_words).select(
        "doc_id", "text_hash", "template", "label", "exact", "n_grams", "offset", "place", F.size("gram").alias("k")).distinct()
    keys = ["doc_id", "text_hash", "template", "label", "exact", "n_grams", "k"]
    diagonals = staged(votes.groupBy(*keys, (F.col("place") - F.col("offset")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.collect_set("offset").alias("offsets"), F.min("place").alias("begin"), F.max("place").alias("end")), "license-votes")
    alone = diagonals.filter("exact and votes = n_grams").select(*keys, "begin", "end", F.lit(1.0).alias("score"))
    along = Window.partitionBy("doc_id", "text_hash", "template").orderBy("begin", "diagonal")
    far = (F.col("begin") - F.lag("end").over(along) > SLACK + GRAM) | (F.abs(F.col("diagonal") - F.lag("diagonal").over(along)) > SLACK)
    merged = (diagonals.filter("not exact").withColumn("new", F.coalesce(far, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("new").over(along)).groupBy(*keys, "span")
              .agg(F.min("begin").alias("begin"), F.max("end").alias("end"), (F.size(F.array_distinct(F.flatten(F.collect_set("offsets")))) / F.first("n_grams")).alias("score"))
              .filter(F.col("score") >= LEAST).drop("span"))
    return alone.unionByName(merged).select("doc_id", "text_hash", "template", "label", "exact", F.col("begin").alias("first_word"),
                                            (F.col("end") + F.col("k") - 1).alias("last_word"), "score")


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """License labels of each document.

    Returns for each input row doc_id, n_words, n_base (places of ``phrases``), first_word and last_word (smallest and
    largest word at which such a place begins, null without any), base_labels, labels (with those of ``notices``; both
    sorted and comma-joined) and score (the best share of a template that was found). Null texts have no words.
    """
    places = license_places(documents, phrases, notices)
    base = F.when(F.col("exact"), F.col("first_word"))
    found = places.groupBy("doc_id", "text_hash").agg(
        F.count(base).alias("n_base"), F.min(base).cast("long").alias("first_word"), F.max(base).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("score").alias("score"))
    counted = documents.select("doc_id", text_hash(), F.coalesce(
        F.regexp_count(F.lower("text"), F.lit(ALNUM_WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(found, same_document(counted, found), "left").select(
        counted["doc_id"], "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
