"""License scans: phrases that name a license, and passages that hold a license notice.

The second part is a set-similarity join of the notices with all windows of
consecutive words, wherever lines end; a window is a bit longer than the notice,
as names and version numbers may stand in between.  A window matches if it holds
at least a given share of the notice's distinct words.

Nearly all windows are ruled out unseen.  The words of every notice are ordered
by the number of documents that have them.  A window that lacks all of the
rarest ones can't hold enough of the others, so only windows around those are
looked at, and of these only where the words nearby suffice.  Everything runs as
DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that name a license wherever they stand consecutively, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Notice:
    """A notice as its publisher words it, without names, years and version numbers.

    A window must hold the words in `needs`, whatever else it lacks.  Those in
    `rules_out`, by which a stricter variant of the license differs, must not
    stand in it or right after it.
    """

    label: str
    text: str
    needs: tuple[str, ...] = ()
    rules_out: tuple[str, ...] = ()


#: What a Creative Commons license adds to attribution: short and long form, and the words that tell of it.
_CC_TERMS = {
    "nc": ("NonCommercial", ("nc", "noncommercial", "commercial")),
    "sa": ("ShareAlike", ("sa", "sharealike", "alike")),
    "nd": ("NoDerivatives", ("nd", "noderivatives", "noderivs", "derivatives", "derivs")),
}


def creative_commons_notices() -> list[Notice]:
    """Long and short notice of the six attribution licenses."""
    notices = []
    for terms in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        others = tuple(w for t, (_, words) in _CC_TERMS.items() if t not in terms for w in words)
        code, name = "-".join(("by", *terms)), "-".join(("Attribution", *(_CC_TERMS[t][0] for t in terms)))
        notices += [
            Notice(f"cc-{code}", f"This work is licensed under a Creative Commons {name} International License",
                   tuple(_CC_TERMS[t][0].lower() for t in terms), others),
            Notice(f"cc-{code}", f"Licensed under CC {code.upper()}", ("cc", "by", *terms), others),
        ]
    return notices


NOTICES = (
    Notice("apache", "Licensed under the Apache License, Version 2.0"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                  "GNU General Public License as published by the Free Software Foundation"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain"),
    *creative_commons_notices(),
)

#: Words after lower-casing A to Z: digits, letters and all non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words after a window that can still belong to the license's name.
_AFTER = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _phrase_places(words: Column, phrase: str) -> Column:
    """The places, from 0, where the words of `phrase` stand consecutively."""
    parts = phrase.split()
    starts = F.when(F.size(words) >= len(parts), F.sequence(F.lit(0), F.size(words) - len(parts))).otherwise(F.array())
    return F.filter(starts, lambda i: F.slice(words, i + 1, len(parts)) == F.array(*map(F.lit, parts)))


def find_phrases(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id, `n_words`, and `phrase_words` (places by label, in the order of `phrases`)."""
    # only texts that hold a phrase's last word, in any case, are cut into words
    last = "|".join(sorted({p.split()[-1] for p in phrases}))
    words = F.when(F.col(text_col).rlike(f"(?i){last}"),
                   F.regexp_extract_all(F.translate(text_col, _UPPER, _LOWER), F.lit(_WORD), F.lit(0)))
    words = F.coalesce(words, F.array().cast("array<string>"))
    return (docs.select(F.col(id_col).alias("id"), words.alias("words"),
                        F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
            .select("id", "n_words", F.array(*(F.struct(F.lit(label).alias("label"), _phrase_places(F.col("words"), p).alias("at"))
                                               for p, label in phrases.items())).alias("phrases")))


def _bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)` with `value` computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def notice_words(notice: Notice) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in notice.text.lower()).split()


def _text_words(lowered: Column) -> Column:
    """Words in order; a text that starts with another sign has an empty one first."""
    return F.split(lowered, _GAP)


def _words(words: Iterable[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def word_frequencies(text: DataFrame, words: Collection[str]) -> dict[str, int]:
    """In how many rows of the one-column `text` each of some words occurs."""
    held = F.array_intersect(_text_words(F.lower(text.columns[0])), _words(sorted(words)))
    return {r["word"]: r["count"] for r in text.select(F.explode(held).alias("word")).groupBy("word").count().collect()}


def match_notices(text: Column, frequencies: Mapping[str, int], notices: Sequence[Notice] = NOTICES,
                  threshold: float = 0.9, stretch: float = 1.5) -> Column:
    """The notices in a text as an array of (label, containment), the last at least `threshold`.

    `containment` is the greatest share of the notice's distinct words, in lower
    case, that `stretch` times as many consecutive words as the notice has hold.
    Only windows that start with a word of the notice count; others hold no more.
    `frequencies` says how usual words are; it decides what is looked at, not the result.
    """
    templates, rarest = [], set()
    for notice in notices:
        words = notice_words(notice)
        own = sorted(set(words), key=lambda w: (frequencies.get(w, 0), w))
        need = math.ceil(threshold * len(own) - 1e-9)
        prefix = own[:len(own) - need + 1]
        rarest |= set(prefix)
        templates.append(F.struct(
            F.lit(notice.label).alias("label"), _words(own).alias("words"), _words(prefix).alias("prefix"),
            F.lit(need).alias("need"), F.lit(math.ceil(stretch * len(words))).alias("length"),
            _words(notice.needs).alias("needs"), _words(notice.rules_out).alias("rules_out")))

    def best_near(words: Column, n: Column, at: Column) -> Column:
        """The most words of the notice in a window around the place `at`."""
        first = F.greatest(at - n["length"] + 1, F.lit(0))
        near = F.slice(words, first + 1, at - first + n["length"] + _AFTER)

        def held(w: Column, i: Column) -> Column:
            window, further = F.slice(near, i + 1, n["length"]), F.slice(near, i + 1, n["length"] + _AFTER)
            fits = (F.size(F.array_except(n["needs"], window)) == 0) & ~F.arrays_overlap(n["rules_out"], further)
            return F.when((i <= at - first) & F.array_contains(n["words"], w) & fits, F.size(F.array_intersect(n["words"], window)))

        enough = F.size(F.array_intersect(n["words"], near)) >= n["need"]
        return F.when(enough, F.array_max(F.transform(near, held)))

    def most(words: Column, n: Column) -> Column:
        places = F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(n["prefix"], w), i)), lambda i: i.isNotNull())
        held = F.array_max(F.transform(places, lambda at: best_near(words, n, at)))
        return F.struct(n["label"].alias("label"), (held / F.size(n["words"])).alias("containment"), (held >= n["need"]).alias("enough"))

    def search(words: Column) -> Column:
        possible = _bound(F.array_intersect(words, _words(sorted(rarest))), lambda rare: F.filter(
            F.array(*templates), lambda n: (F.size(words) >= n["need"]) & F.arrays_overlap(n["prefix"], rare)))
        return F.filter(F.transform(possible, lambda n: most(words, n)), lambda m: m["enough"])

    # most texts hold none of the rare words, and need not be cut into words
    return _bound(F.lower(F.coalesce(text, F.lit(""))), lambda low: _bound(
        F.when(F.exists(_words(sorted(rarest)), lambda w: F.contains(low, w)), _text_words(low)).otherwise(_words(())), search))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[Notice] = NOTICES,
                  threshold: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses named or quoted in every text.

    Per row of `docs`: id, `n_words`, `n_base` (places of the phrases),
    `first_word` and `last_word` (their smallest and largest place, else null),
    `base_labels` and `labels` (sorted, comma-joined; the latter with those of
    the notices), and `score`: 1 where a phrase stands, else the greatest
    containment of a notice that reached the threshold, else 0.

    Null and empty texts have no words and no labels.
    """
    known = {w for n in notices for w in notice_words(n)}
    frequencies = word_frequencies(docs.select(text_col), known)
    # the notices travel with the id through the search for phrases
    noted = docs.select(F.struct(F.col(id_col).alias("id"), match_notices(F.col(text_col), frequencies, notices, threshold).alias("notes"))
                        .alias("_row"), F.col(text_col).alias("_text"))
    base = find_phrases(noted, phrases, "_row", "_text")
    places = F.flatten(F.transform("phrases", lambda p: p["at"]))
    own = F.transform(F.filter("phrases", lambda p: F.size(p["at"]) > 0), lambda p: p["label"])
    return (base.select("id.id", "n_words", places.alias("places"), own.alias("own"),
                        F.col("id.notes.label").alias("more"), F.array_max("id.notes.containment").alias("most"))
            .select(F.col("id").alias(id_col), "n_words", F.size("places").cast("long").alias("n_base"),
                    F.array_min("places").cast("long").alias("first_word"),
                    F.array_max("places").cast("long").alias("last_word"),
                    F.array_join(F.array_sort(F.array_distinct("own")), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union("own", "more")), ",").alias("labels"),
                    F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("most", F.lit(0.0))).alias("score")))
