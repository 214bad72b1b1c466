"""Quality rules on how a public tokenizer cuts a text.

Text that a general vocabulary knows well has many characters per token, few
bytes spelled out one by one, and tokens spread evenly.  What is usual differs
by language, so the accepted band of each measure is taken from all distinct
texts of the same language.  Plain rules on length and repetition come first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from topicflow.llm.store import stored
from topicflow.llm.words import spaced_words, text_bytes

MEASURES = ("chars_per_token", "byte_share", "evenness")
_SYMBOLS = b"#*$%&|<>"
_CACHED_WORDS = 400_000
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a `window`-word sequence found twice or more in the text."""
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.array([seen.setdefault(w, len(seen)) for w in words])
    key, most = codes[:len(codes) - window + 1], len(seen)
    for i in range(1, window):
        if most > (1 << 62) // len(seen):  # the next product could overflow
            distinct, key = np.unique(key, return_inverse=True)
            most = len(distinct)
        key, most = key * len(seen) + codes[i:len(codes) - window + 1 + i], most * len(seen)
    in_order = np.sort(key)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(key, twice))
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[starts + i] = True
    return int(covered.sum())


def text_counts(text: bytes | None, words: list[bytes]) -> tuple[int, ...]:
    """`n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` of a text."""
    if not text:
        return 0, 0, 0, 0, 0
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(joined.decode("utf-8", "replace")), len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


class WordTokens:
    """Token ids of words, each cut by itself, with a cache of bounded size."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.size = self.model.vocab_size()
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.size)])
        self.cache: dict[bytes, bytes] = {}  # ids as packed 32-bit integers
        one, self.line_end = self.model.encode("a"), self.model.encode("\n")[-1:]
        # no token reaches over a line end, if the vocabulary keeps line ends and has them in no longer piece
        self.has_line_ends = (self.line_end != [self.model.unk_id()]
                              and self.model.encode("a\n a") == [*one, *self.line_end, *one]
                              and not any("\n" in piece != "\n" for piece in map(self.model.id_to_piece, range(self.size))))

    def cut(self, words: list[bytes]) -> list[bytes]:
        """The packed token ids of every word; one call cuts them all where line ends keep them apart."""
        if not self.has_line_ends:
            return [np.array(ids, np.int32).tobytes()
                    for ids in self.model.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)]
        ids = np.array(self.model.encode(b"\n ".join(words).decode("utf-8", "replace")), np.int32)
        ends, packed = np.flatnonzero(ids == self.line_end[0]) * ids.itemsize, ids.tobytes()
        return [packed[i:j] for i, j in zip([0, *(ends + ids.itemsize).tolist()], [*ends.tolist(), len(packed)])]

    def measures(self, words: list[bytes], chars: int) -> tuple[float | None, ...]:
        """Characters per token, share of tokens that are single bytes, entropy over its maximum."""
        if not words:
            return None, None, None
        cache = self.cache
        if len(cache) > _CACHED_WORDS:
            cache.clear()
        new = list(set(words).difference(cache))
        if new:
            cache.update(zip(new, self.cut(new), strict=True))
        ids = np.sort(np.frombuffer(b"".join(map(cache.__getitem__, words)), np.int32))
        counts = np.diff(np.flatnonzero(np.diff(ids, prepend=-1, append=self.size)))
        shares = counts / max(1, len(ids))
        entropy = float(-(shares * np.log2(shares)).sum())
        return (chars / max(1, len(ids)), float(self.is_byte[ids].sum() / max(1, len(ids))),
                entropy / math.log2(len(ids)) if len(ids) > 1 else 0.0)


def measure_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """Per row of `docs`: id, `lang`, `text_hash`, the counts of `text_counts` and the measures of `WordTokens`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(shared.value)
        for batch in batches:
            counts, measures, hashes = [], [], []
            for text in text_bytes(batch.column(2)):
                words = spaced_words(text)
                hashes.append(xxhash.xxh3_128_digest(text or b""))
                counts.append(text_counts(text, words))
                measures.append(tokens.measures(words, counts[-1][1]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(hashes, pa.binary()),
                 *(pa.array([c[i] for c in counts], pa.int64()) for i in range(len(_FIELDS))),
                 *(pa.array([m[i] for m in measures], pa.float64()) for i in range(len(MEASURES)))],
                names=["id", "lang", "text_hash", *_FIELDS, *MEASURES])

    return docs.select(F.col(id_col), F.col(lang_col), F.col(text_col)).mapInArrow(run, T.StructType(
        [T.StructField("id", docs.schema[id_col].dataType), T.StructField("lang", docs.schema[lang_col].dataType),
         T.StructField("text_hash", T.BinaryType()),
         *(T.StructField(c, T.LongType()) for c in _FIELDS), *(T.StructField(c, T.DoubleType()) for c in MEASURES)]))


def apply_quality_rules(docs: DataFrame, model: bytes, min_words: int = 50, max_repeat_percent: int = 50,
                        fence: float = 2.0, id_col: str = "doc_id", text_col: str = "text",
                        lang_col: str = "lang") -> DataFrame:
    """Counts, token measures and a verdict for every text.

    `model` is a public SentencePiece vocabulary's file content.  `base_failed`
    marks texts under `min_words` words or with over `max_repeat_percent`
    percent of them in repeated three-word sequences.  For texts that pass, a
    language's band of each measure reaches `fence` times the distance between
    quartiles beyond them, and further for short texts; copies of a text count
    once in the quartiles.  `kept` is true within all bands.  `rejected_by` names
    the measures outside.

    Null and empty texts have no words and fail; null is a language of its own.
    """
    measured = stored(measure_texts(docs, model, id_col, text_col, lang_col), "measures")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"_{m}") for m in MEASURES]
    quartiles.append(F.percentile_approx("n_words", 0.5, 1000).alias("_usual_words"))
    distinct = (measured.filter("NOT base_failed").select("lang", "text_hash", "n_words", *MEASURES)
                .dropDuplicates())  # equal texts have equal measures
    bands = stored(distinct.groupBy(F.col("lang").alias("_lang")).agg(*quartiles), "bands")
    outside = []
    for m in MEASURES:
        low, high = F.col(f"_{m}")[0], F.col(f"_{m}")[1]
        # texts that are shorter than usual vary more; a band always has some width, as among equal texts
        reach = fence * F.greatest(high - low, F.lit(0.01)) * F.sqrt(F.greatest(F.lit(1.0), F.col("_usual_words") / F.col("n_words")))
        outside.append(F.when(~F.col(m).between(low - reach, high + reach), F.lit(m)))
    return (measured.join(bands, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select(F.col("id").alias(id_col), "lang", *_FIELDS, *MEASURES, "base_failed",
                    F.array_compact(F.array(*outside)).alias("rejected_by"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0)))
