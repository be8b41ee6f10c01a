"""Fill-in-the-middle texts, byte pairs and collocations against plain versions. All texts are made up for the tests."""

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from arrearskit.llm import byte_pairs, collocations, fill_in_middle, queries

ODD = ["", None, "a", " ", "\n\n \n", "\x00\x1c\x85  ", "é\U0001F600 \U0001F468‍\U0001F469", "aaaa" * 50, "it's  we'LL 12345 !!?",
       "already <P>marked", "<<S>", "<M", "你好, مرحبا नमस्ते", "ab" * 3000]


def texts(count: int) -> list[str | None]:
    rng = random.Random(5)
    pool = "the and of in tion ing ea é ß \U0001F600 你 1 23 ' . , ! \n \t < >".split(" ") + [" ", "  ", "\r\n"]
    return ODD + ["".join(rng.choices(pool, k=rng.randint(1, 300))) for _ in range(count)]


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, "en") for i, t in enumerate(texts(300))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


# ---- fill in the middle ----

def test_documents_are_cut_at_their_drawn_places(spark, documents):
    folder, rows = documents
    found = {r["doc_id"]: r for r in queries.filled_in_middles(spark, folder).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        text, r = text or "", found[doc_id]
        digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digits[k:k + 8], 16) for k in (0, 8, 16, 24))
        n = len(text)
        a, b = min(h1 % (n + 1), h2 % (n + 1)), max(h1 % (n + 1), h2 % (n + 1))
        if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
            expected, form, cut = text, "plain", (None, None)
        elif h4 % 100 < 20:
            expected, form, cut = f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", "spm", (a, b - a)
        else:
            expected, form, cut = f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "psm", (a, b - a)
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"]) == (n, form, *cut)
        assert r["output_sha256"] == sha(expected) and r["restored_sha256"] == sha(text)
    assert {r["form"] for r in found.values()} == {"plain", "psm", "spm"}


def test_units_can_be_words_or_visible_characters(spark):
    docs = spark.createDataFrame([(i, "un deux  trois quatre ") for i in range(40)] + [(99, " starts with a gap")], "doc_id long, text string")
    made = fill_in_middle.rearrange(docs, unit=r"\S+\s*", rate=100).collect()
    assert {r["n"] for r in made if r["doc_id"] < 99} == {4} and made[-1]["n"] is None and made[-1]["form"] == "plain"
    assert {r["prefix_chars"] for r in made[:-1]} <= {0, 3, 9, 15, 22}
    family = spark.createDataFrame([(1, "\U0001F468‍\U0001F469é")], "doc_id long, text string")
    assert fill_in_middle.rearrange(family, unit=r"\X").first()["n"] == 2


# ---- byte pairs ----

def test_token_ids_equal_those_of_tiktoken(spark, documents):
    folder, rows = documents
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = {r["doc_id"]: r for r in queries.token_ids(spark, folder).collect()}
    for doc_id, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        r = found[doc_id]
        assert r["n_tokens"] == len(ids), text
        assert r["ids_sha256"] == sha(np.array(ids, "<u4").tobytes()) and r["decoded_sha256"] == sha(text or "")


def test_random_bytes_merge_as_by_repeated_search():
    rng = random.Random(7)
    ranks = {bytes([b]): b for b in range(256)}
    while len(ranks) < 330:
        ranks.setdefault(rng.choice(list(ranks)[97:100] + list(ranks)[256:]) + rng.choice(list(ranks)[97:100] + list(ranks)[256:]), len(ranks))
    for _ in range(500):
        piece = bytes(rng.choices(b"abc", k=rng.randint(1, 60)))
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        assert byte_pairs.merge_pairs(piece, ranks) == [ranks[p] for p in parts]


def test_a_very_long_piece_takes_time_in_proportion():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"abab": 257}
    start = time.monotonic()
    assert byte_pairs.merge_pairs(b"ab" * 100_000, ranks) == [257] * 50_000
    assert time.monotonic() - start < 30


# ---- collocations ----

def plain_collocations(rows, longest, min_count, top):
    import re
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    known = {key: a for key, a in f.items() if a >= min_count and len(key[1]) > 1}
    result = []
    for lang in n:
        scored = []
        for (own, words), a in known.items():
            if own != lang or any(own == other and len(longer) > len(words) and a2 >= a and
                                  any(longer[i:i + len(words)] == words for i in range(len(longer))) for (other, longer), a2 in known.items()):
                continue
            score, k = min((1000 * a * n[lang] // (f[lang, words[:k]] * f[lang, words[k:]]), k) for k in range(1, len(words)))
            scored.append((-score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]]))
        result += [(lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(3)
    words = "New York city the of a Été été x y z new york".split()
    rows = [(None, "en"), ("", None), ("one", "en"), ("no pause " * 200, "de")]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for _ in range(rng.randint(1, 60)))
        rows.append((text + rng.choice(["", "once upon a time", "once upon a"]), rng.choice(["en", "en", None])))
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "text string, lang string, phrase string").repartition(5)
    for min_count, top in ((8, 2000), (40, 7)):
        found = collocations.find_collocations(docs, min_count=min_count, top=top)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 5, min_count, top)


def test_no_phrases_in_an_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.find_collocations(docs).count() == 0
    assert docs.select(F.lit(1).cast("long").alias("doc_id"), "text").transform(fill_in_middle.rearrange).count() == 0
