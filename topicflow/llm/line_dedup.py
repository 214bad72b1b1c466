"""Line dedup: remove blocks of lines that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame

from topicflow.llm.repeats import Pieces, cut_later_copies


def split_lines(text: str) -> Pieces:
    """Lines with their line feeds."""
    lines = text.split("\n")
    return [f"{line}\n" for line in lines[:-1]] + lines[-1:]


def line_windows(pieces: Pieces, lines: int) -> Iterator[tuple[int, int, str]]:
    """Every `lines` consecutive lines that are not blank; blank lines between them belong to the window.

    A text of fewer such lines is one window.
    """
    full = [(k, s) for k, p in enumerate(pieces) if (s := p.strip())]
    for i in range(max(1, len(full) - lines + 1) if full else 0):
        window = full[i:i + lines]
        yield window[0][0], window[-1][0] - window[0][0] + 1, "\n".join(s for _, s in window)


def remove_repeated_lines(docs: DataFrame, lines: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Every row of `docs` with repeated blocks of lines cut from its text.

    Overlapping windows of `lines` lines are compared over all documents;
    white space at the ends of lines and blank lines do not matter.  All lines
    under a window that a smaller document id, or an earlier place of the same
    text, also has are removed.  Adds `n_lines` and `n_removed`.

    A text of fewer lines is compared as a whole with others of as few.  Null,
    empty and blank texts and rows with a null id stay as they are; a text all
    of which was seen before becomes empty.  Rows that share an id are
    documents of their own unless they are equal.  Columns of these two names are
    replaced; others pass through.
    """
    return cut_later_copies(docs, split_lines, partial(line_windows, lines=lines), id_col, text_col,
                            "n_lines", "n_removed")
