"""Word rules, license scans and chat formatting, against plain Python."""

import math
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topicflow.llm.chat import CONTROLS, PART, escape, format_chats, format_turns, read_turns, text_part, unescape
from topicflow.llm.fertility import WordTokens, apply_quality_rules, repeated_words
from topicflow.llm.licenses import NOTICES, PHRASES, scan_licenses

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def texts(rng, n):
    """Invented texts with repeats, symbols, odd white space and several scripts."""
    pool = ["the", "The", "a", "é", "Öl", "#", "<b>", "x%%%", "日本", " ", "word", "other", "\x1c"]
    return ["".join(rng.choice(pool) + rng.choice([" ", " ", " ", "\n", "\t", "\n\n", "\r\n"])
                    for _ in range(rng.randint(0, 120))) for _ in range(n)]


def test_word_counts_match_their_definitions(spark, vocabulary):
    rng = random.Random(6)
    rows = [(i, t, rng.choice(["en", None])) for i, t in enumerate([*texts(rng, 150), None, "", "a b", "a b c a b c"])]
    got = {r["doc_id"]: r for r in apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary).collect()}
    for i, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_words_cut_together_have_the_tokens_they_have_alone(vocabulary):
    tokens = WordTokens(vocabulary)
    # invented words, some like the vocabulary's own marks
    words = ["house", "▁▁", "▁a", "<0x0A>", "</s>", "日本語", "\x1c", "\x00", "é\u00a0\u2028b", "⠓⠔", "-" * 40, "a"]
    alone = [tokens.model.encode(w) for w in words]
    assert tokens.has_line_ends
    for together in (True, False):
        tokens.has_line_ends = together
        assert [np.frombuffer(ids, np.int32).tolist() for ids in tokens.cut([w.encode() for w in words])] == alone


def test_repeated_words_in_long_windows():
    rng = random.Random(16)
    words = [str(rng.randrange(3000)).encode() for _ in range(6000)]
    words[4000:4020] = words[100:120]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    assert repeated_words(words, 8) == len({k + j for k, w in enumerate(windows) if w in often for j in range(8)}) == 40


def test_bands_reject_texts_unlike_their_language(spark, vocabulary):
    rng = random.Random(7)
    common = "people water house time great small world school never between country under while story".split()
    rows = [(i, " ".join(rng.choices(common, k=200)) + f" {i}", "en") for i in range(200)]
    rows += [(1000, " ".join("".join(rng.choices("⠓⠔⠕⠖⠗⠘⠙", k=5)) for _ in range(200)), "en")]
    got = {r["doc_id"]: r for r in apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary, max_repeat_percent=100).collect()}
    assert "byte_share" in got[1000]["rejected_by"] and not got[1000]["kept"]
    assert sum(r["kept"] for r in got.values()) >= 195


def test_copies_of_a_text_do_not_narrow_the_band(spark, vocabulary):
    rng = random.Random(15)
    common = "people water house time great small world school never between country under while story".split()
    long = "international responsibility communication understanding administration environmental".split()
    rows = [(i, " ".join(rng.choices(common, k=200 - i) + rng.choices(long, k=i)), "en") for i in range(150)]
    copies = [(1000 + i, rows[75][1], "en") for i in range(1000)]
    kept = []
    for docs in (rows, rows + copies):
        got = apply_quality_rules(spark.createDataFrame(docs, "doc_id long, text string, lang string"), vocabulary,
                                  max_repeat_percent=100).filter("doc_id < 1000 AND kept").collect()
        kept.append({r["doc_id"] for r in got})
    assert kept[0] == kept[1] and len(kept[0]) > 140


def containment(text, notice):
    """The greatest share of a notice's words in a run of half as many words again that fits the notice's terms."""
    words, own = re.findall(r"\w+", text.lower()), re.findall(r"\w+", notice.text.lower())
    size, best = math.ceil(1.5 * len(own)), 0.0
    for i in range(len(words)):
        window, after = set(words[i:i + size]), set(words[i:i + size + 3])
        if words[i] in own and window.issuperset(notice.needs) and not after & set(notice.rules_out):
            best = max(best, len(window & set(own)) / len(set(own)))
    return best


def test_notices_are_found_wherever_lines_end(spark):
    notice = next(n.text for n in NOTICES if n.label == "bsd")
    spread = "This article is free to read. And so is software, which was released long ago, " \
             "into what some call the unencumbered realm of public life, a domain of its own"
    filler = "word " * 30
    texts = [textwrap.fill(notice, 16), notice.replace(" ", "\n\n"), f"{filler}{notice[:60]}\n{notice[60:]}",
             filler + notice + filler, spread]
    rows = scan_licenses(spark.createDataFrame([*enumerate(texts), (None, notice)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in rows} == {0: "bsd", 1: "bsd", 2: "bsd", 3: "bsd", 4: "", None: "bsd"}


def test_licenses_match_a_plain_scan(spark):
    rng = random.Random(8)
    notices = [n.text for n in NOTICES]
    rows = [(1, None), (2, ""), (3, "MIT License, mit-license"), (4, "permit license"), (5, "mit\n\nlicense"),
            (6, "GNU General Public License general public")]
    for i in range(10, 150):
        words = rng.choice(notices).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["É", "the", "zzz", ""])
        rng.shuffle(words) if i % 5 == 0 else None
        joined = textwrap.fill(" ".join(words), 60) if i % 3 else " ".join(words)
        rows.append((i, "some line\n" + joined + "\nMIT license " * (i % 3) + "the end"))
    got = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[i]["labels"] != got[i]["base_labels"] for i, _ in rows[6:] if i % 3) > 20  # wrapped notices
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        base = {label for _, label in places}
        shares = {}
        for notice in NOTICES:
            shares[notice.label] = max(shares.get(notice.label, 0), containment(text or "", notice))
        more = {label for label, share in shares.items() if share >= 0.9}
        r = got[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert (r["base_labels"], r["labels"]) == (",".join(sorted(base)), ",".join(sorted(base | more))), text
        assert r["score"] == pytest.approx(1.0 if places else max((shares[m] for m in more), default=0.0))


def test_each_variant_of_a_license_gets_its_own_label_only(spark):
    texts = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd",
        "This work is licensed under the Creative Commons Attribution-NonCommercial 3.0 International License": "cc-by-nc",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa", "Licensed under CC BY-ND": "cc-by-nd", "licensed under cc-by 4.0": "cc-by",
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in scan_licenses(docs).collect()} == dict(enumerate(texts.values()))


# made-up texts out of control strings, their fragments and backslashes
tricky = st.lists(st.sampled_from([*CONTROLS, "<", "\\", "|im_end|>", "/s>", "[", "INST]", "\n", "é", "a"]), max_size=12).map("".join)


@settings(max_examples=300, deadline=None)
@given(tricky)
def test_escaped_text_has_no_control_string_and_reads_back(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROLS)


def test_chats_read_back(spark):
    # made-up conversations
    rng = random.Random(9)
    rows = [(c, t, rng.choice(["user", "assistant", None, "a\nb\\n", "<s>"]), rng.choice([None, "", *CONTROLS, "x\\</s> y\n"]))
            for c in range(20) for t in (0, 1, 1, None, 3)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for r in format_chats(frame.withColumn("parts", text_part(F.col("text")))).collect():
        own = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == r["conv_id"]))
        assert sorted(read_turns(r["text"])) == sorted((role, text) for _, role, text in own)
        learned = "".join(unescape(r["text"][s["start"]:s["end"]]) for s in r["loss_spans"])
        assert learned == "".join(text for role, text in read_turns(r["text"]) if role == "assistant")


# made-up messages whose parts split control strings
@settings(max_examples=300, deadline=None)
@given(tricky, st.lists(st.integers(0, 60), max_size=4), st.booleans())
def test_control_strings_split_over_parts_are_escaped(text, cuts, attached):
    cuts = [0, *sorted(cuts), len(text)]
    parts = [{"kind": "text", "text": text[i:j]} for i, j in zip(cuts, cuts[1:])]
    if attached:
        parts.insert(1, {"kind": "image", "ref": "i", "width": 1, "height": 1})
    formatted, spans, attachments = format_turns([{"role": "user", "parts": parts}, {"role": "assistant", "parts": parts}], "assistant")
    said = text[:cuts[1]] + "<|image|>" * attached + text[cuts[1]:]
    assert read_turns(formatted) == [("user", said), ("assistant", said)]
    assert unescape(formatted[spans[0]["start"]:spans[0]["end"]]) == said and len(attachments) == 2 * attached


def test_attachments_become_placeholders_in_order(spark):
    part = lambda **own: tuple(own.get(f.name) for f in PART.fields)
    parts = [part(kind="text", text="See "), part(kind="image", ref="i.png", width=57, height=28), part(kind="text", text=" and <|image|>"),
             part(kind="audio", ref="a.wav", seconds=1.5), part(kind="document", ref="d.pdf", pages=2), part(kind="video", ref="v")]
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("conv_id", T.LongType()), T.StructField("turn", T.IntegerType()),
                           T.StructField("role", T.StringType()), T.StructField("parts", T.ArrayType(PART))])
    r = format_chats(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], schema)).first()
    assert r["text"] == ("<|im_start|>user\nSee <|image|> and <\\|image|><|audio|><|document|><|attachment|><|im_end|>\n"
                         "<|im_start|>assistant\n<|im_end|>\n")
    assert [(a["kind"], a["ref"], a["tokens"]) for a in r["attachments"]] == [
        ("image", "i.png", 3), ("audio", "a.wav", 38), ("document", "d.pdf", 2048), ("attachment", "v", 0)]
    assert all(r["text"].startswith(f"<|{a['kind']}|>", a["start"]) for a in r["attachments"])
    assert r["attachment_tokens"] == 3 + 38 + 2048
