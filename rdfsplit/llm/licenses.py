"""Find license notices by an exact set-similarity join of text blocks with templates.

A template is found in a block of consecutive words that holds at least a
given share of its distinct words. Template words are ordered by how many
documents of the corpus use them. A block that reaches the threshold must hold
one of a template's rarest words (its prefix), so a text without any of them
is settled by that test alone, and only blocks around the places of these
words are compared. A block is tried at each of a template's words there: any
other block holds no more than the one that starts at its first such word.

The templates are a short constant list, so the join is a column expression:
no text is shuffled and no hot word meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfsplit.sources.tables import table_path

# Single characters in a class, unlike ranges, are looked up in one table by the regex engine.
_MARKS = "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum())
#: A run of digits, letters and characters above ASCII; A-Z are lowered before words are compared.
WORD = f"[^{_MARKS}]++"
_BETWEEN = f"[{_MARKS}]++"
BLOCK_WORDS = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """``words`` name a license; a ``phrase`` must stand word by word, other templates need ``share`` of their words."""

    label: str
    words: str
    phrase: bool = False
    share: float = 0.8


PHRASES = (
    Template("gpl", "gnu general public license", phrase=True, share=1.0),
    Template("apache", "apache license", phrase=True, share=1.0),
    Template("cc-by", "cc by", phrase=True, share=1.0),
    Template("mit", "mit license", phrase=True, share=1.0),
)
#: Opening words of well-known notices.
NOTICES = (
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc", "licensed under cc by nc", share=1.0),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
)


def _normal(text: Column) -> Column:
    """The words of a text with one space before and after each."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), _BETWEEN, " ")), F.lit(" "))


def word_order(docs: DataFrame, templates: Sequence[Template], text_column: str = "text") -> list[str]:
    """All template words, those that the fewest documents use first."""
    words = sorted({w for t in templates for w in t.words.split()})
    lowered = docs.select(F.lower(F.col(text_column).cast("string")).alias("text"))
    uses = lowered.agg(*(F.count_if(F.contains(F.col("text"), F.lit(w))).alias(f"w{i}") for i, w in enumerate(words))).first()
    return [w for _, w in sorted(zip(uses, words, strict=True))]


def prefix(template: Template, order: Sequence[str]) -> list[str]:
    """The rarest words of a template, one of which every block that reaches its threshold holds."""
    words = sorted(set(template.words.split()), key=order.index)
    return words[: len(words) - _needed(template) + 1]


def _needed(template: Template) -> int:
    return -int(-len(set(template.words.split())) * template.share // 1)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _blocks(template: Template, order: Sequence[str], words: Column) -> Column:
    """All blocks that reach a template's threshold: (label, first word, share of the template's words)."""
    distinct = sorted(set(template.words.split()), key=order.index)
    rare = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.element_at(words, i).isin(prefix(template, order)))
    around = F.array_distinct(F.flatten(F.transform(rare, lambda i: F.sequence(F.greatest(F.lit(1), i - BLOCK_WORDS + 1), i))))
    starts = F.filter(around, lambda i: F.element_at(words, i).isin(distinct))
    found = F.transform(starts, lambda i: F.struct(
        F.lit(template.label).alias("label"), (i - 1).cast("bigint").alias("first_word"),
        (F.size(F.array_intersect(F.slice(words, i, BLOCK_WORDS), F.array(*map(F.lit, distinct)))) / len(distinct)).alias("share"),
    ))
    return F.filter(found, lambda x: x["share"] >= _needed(template) / len(distinct))


def _holds(normal: Column, words: Sequence[str]) -> Column:
    return reduce(Column.__or__, (F.contains(normal, F.lit(f" {w} ")) for w in words))


def find_licenses(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Report the license phrases and notices in every whole text.

    Returns one row per input row: the id, ``n_words``, ``n_base`` (places
    where a phrase's words stand one after the other), ``first_word`` and
    ``last_word`` (smallest and largest start of these places, counted from 0;
    null if none), ``base_labels`` and ``labels`` (with those of notices; both
    distinct, sorted and joined by commas), ``score``, the highest share of a
    template's words found in a block, and ``blocks``, all blocks that reach a
    notice's threshold: its ``label``, ``first_word`` and ``share``. A block has
    64 words, or those up to the text's end, and starts at a word of the notice.

    A null text is empty. Null ids and repeated rows are treated like any
    other; other columns are ignored.
    """
    order = word_order(docs, [*phrases, *notices], text_column)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rare = sorted({w for t in (*phrases, *notices) for w in prefix(t, order)})
    lowered = docs.select(F.col(id_column), text.alias("text"), F.lower(text).alias("lowered"))
    possible = reduce(Column.__or__, (F.contains(F.col("lowered"), F.lit(w)) for w in rare))
    rows = lowered.select(
        id_column,
        F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n_words"),
        F.when(possible, _normal(F.col("text"))).alias("normal"),
    )
    normal = F.col("normal")

    places, firsts, lasts, named = [], [], [], []
    for t in phrases:
        inner = f" {t.words} "
        count = F.when(F.contains(normal, F.lit(inner)), F.regexp_count(normal, F.lit(f"(?<= ){t.words}(?= )"))).otherwise(0)
        after = F.substring_index(normal, inner, -1)
        places.append(F.coalesce(count, F.lit(0)))
        firsts.append(F.when(F.contains(normal, F.lit(inner)), _spaces(F.substring_index(normal, inner, 1))))
        lasts.append(F.when(F.contains(normal, F.lit(inner)), F.col("n_words") - _spaces(after) - len(t.words.split())))
        named.append(F.when(F.contains(normal, F.lit(inner)), F.lit(t.label)))
    # Split once: a column of its own is not worked out again for every block.
    near = _holds(normal, sorted({w for t in notices for w in prefix(t, order)}))
    rows = rows.withColumn("words", F.when(near, F.split(F.trim(normal), " ")))
    none = F.array().cast("array<struct<label:string,first_word:bigint,share:double>>")
    blocks = [F.coalesce(F.when(_holds(normal, prefix(t, order)), _blocks(t, order, F.col("words"))), none) for t in notices]
    found = rows.select(
        id_column, "n_words",
        reduce(Column.__add__, places).cast("bigint").alias("n_base"),
        F.least(*firsts).cast("bigint").alias("first_word"),
        F.greatest(*lasts).cast("bigint").alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*named)))).alias("base"),
        F.concat(*blocks).alias("blocks"),
    )
    return found.select(
        id_column, "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.col("blocks.label"))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.share"), F.lit(0.0))).alias("score"),
        "blocks",
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every stored document."""
    return find_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
