"""Substring dedup: remove runs of sentences that an earlier document already has."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import xxhash
from pyspark.sql import DataFrame

from topicflow.llm.repeats import Pieces, cut_later_copies

#: A sentence with the white space after it: up to an end mark followed by white space, or a line end.
_SENTENCE = re.compile(r"[^.!?\n。！？]*(?:[.!?](?!\s)[^.!?\n。！？]*)*(?:[.!?。！？]+\s*|\n\s*|$)")
#: Scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
_UNSPACED = "\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF"
#: A word with the white space after it; in those scripts every character counts as one.
_WORD = re.compile(rf"[{_UNSPACED}][^\w\s]*\s*|[^\s{_UNSPACED}]+\s*")


def count_words(text: str) -> int:
    return len(text.split()) if text.isascii() else len(_WORD.findall(text))


def cut_places(words: list[str], window: int) -> list[int]:
    """Places after which to cut: the last word of least hash in every `window` consecutive words.

    They depend on the words nearby only, so they are the same wherever a
    passage stands, and no two are more than `window` words apart.
    """
    hashes = [xxhash.xxh3_64_intdigest(w.strip()) for w in words]
    places, at = [], -1
    for end in range(window - 1, len(words)):
        before, start = at, end - window + 1
        if at < start:
            own = hashes[start:end + 1]
            at = end - own[::-1].index(min(own))
        elif hashes[end] <= hashes[at]:
            at = end
        if at != before:
            places.append(at + 1)
    return places


def split_sentences(text: str, max_words: int) -> Pieces:
    """Sentences in order; one longer than `max_words` is cut where its words say so, into no longer pieces."""
    pieces: Pieces = []
    for sentence in _SENTENCE.findall(text):
        if count_words(sentence) <= max_words:
            if sentence:
                pieces.append(sentence)
            continue
        words = _WORD.findall(sentence)
        words[0] = sentence[:len(sentence) - sum(map(len, words))] + words[0]
        places = cut_places(words, max_words)
        pieces += [part for i, j in zip([0, *places], [*places, len(words)]) if (part := "".join(words[i:j]))]
    return pieces


def sentence_runs(pieces: Pieces, sentences: int, min_words: int) -> Iterator[tuple[int, int, str]]:
    """From every sentence the shortest run of at least `sentences` sentences and `min_words` words."""
    keys = [" ".join(p.split()) for p in pieces]
    sizes = [count_words(k) for k in keys]
    end = words = 0
    for start in range(len(pieces)):
        while end < len(pieces) and (end - start < sentences or words < min_words):
            words += sizes[end]
            end += 1
        if end - start < sentences or words < min_words:
            return
        yield start, end - start, " ".join(keys[start:end])
        words -= sizes[start]


def remove_repeated_sentences(docs: DataFrame, sentences: int = 3, min_words: int = 12, max_words: int = 12,
                              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of `docs` with repeated sentence runs cut from its text.

    Runs of `sentences` consecutive sentences (and at least `min_words` words)
    slide over every text; white space does not matter, and in scripts without
    spaces every character counts as a word.  All sentences under a
    run that a smaller document id, or an earlier place of the same text, also
    has are removed.  Adds `n_sentences` and `n_removed`.

    A text of fewer sentences or words stays as it is, as do null and empty
    texts and rows with a null id; a text all of which was seen before becomes
    empty.  Rows that share an id are documents of their own unless they are
    equal.  Columns of these two names are replaced; others pass through.
    """
    return cut_later_copies(docs, partial(split_sentences, max_words=max_words),
                            partial(sentence_runs, sentences=sentences, min_words=min_words),
                            id_col, text_col, "n_sentences", "n_removed")
