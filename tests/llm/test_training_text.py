"""Each operator against a brute-force version or held-out accuracy. All rows are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from arrearskit.llm import (hilbert_shards, language_mixture, lexical_packing, page_text, quality_network, queries,
                            segment_search, simhash, template_leaks, url_filter, word_table)
from arrearskit.llm.components import connected_components, local_components

WORDS = {
    "en": "the of and to in that was with for are from this have which their would been there more people".split(),
    "de": "der die und das nicht auch werden einer zwischen durch noch schon wieder gegen keine unter diese ihren".split(),
}


def prose(rng: random.Random, lang: str, count: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "en", "ly"]) for _ in range(count)) + "."


# ---- page text ----

def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(2000):
        a, b = (rng.choices("abcde"[:rng.randint(1, 5)], k=rng.randint(0, 12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = sorted(page_text.common_lines(a, b))
        rest = iter(b)
        assert len(found) == table[-1][-1]
        assert all(a[i] in rest for i in found)


def test_page_text_drops_furniture_and_what_neighbours_share(spark):
    def page(body):
        return (f"<html><head><title>t</title><script>var a='<p>x</p>'</script></head><body><nav><ul><li>Menu</ul></nav>"
                f"<div class='top'>Our slogan</div>{body}<div class='user-comments'><p>me too</div><footer>&copy; us</footer>")
    rows = [(1, "http://a.com/x/1", page("<p>First&nbsp;&amp;  only<br>line<p>Second")), (2, "http://a.com/x/2", page("<p>Other text")),
            (3, "http://b.com/x", page("<article><h1>Title</h1><p>Our slogan</article>")), (4, "http://c.com/", None), (5, None, ""),
            (6, "http://d.com/1", page("")), (7, "http://d.com/2", page(""))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r["page_id"]: r["text"] for r in page_text.extract_text(pages.coalesce(1)).collect()}
    assert text[1] == "First & only line\nSecond"
    assert text[3] == "Title\nOur slogan"
    assert text[4] == text[5] == ""
    assert text[6] == text[7] == "Our slogan"  # copies of one another
    lines = [page_text.page_lines(html) for _, _, html in rows[:2]]
    assert page_text.own_text(lines[0], [lines[1]]) == "First & only line\nSecond"


def test_neighbours_decide_on_pages_with_articles_too():
    def page(body, teaser, more="Read more stories"):
        return page_text.page_lines(f"<div><p>Our slogan</p><p>{body}</p></div><article><p>{teaser}</p><p>{more}</p></article>")
    first, second = page("The whole first story", "A teaser for the garden show"), page("Another story altogether", "Some words about the weather")
    others = [second, page("A third story", "What the mayor had to say"), page("One more", "All results of the weekend")]
    assert page_text.own_text(first, others) == "The whole first story\nA teaser for the garden show"
    assert page_text.own_text(first, others[:2]) == "The whole first story\nA teaser for the garden show\nRead more stories"
    copied = page("Comes from here", "Some words about the weather")
    assert page_text.own_text(copied, [second]) == "Comes from here\nSome words about the weather\nRead more stories"
    assert "The whole story of a long day" in page_text.own_text(page("The whole story of a long day" * 3, "A teaser"), [])


def test_a_paragraph_that_one_neighbour_quotes_stays(spark):
    quoted = "The same paragraph stands in two articles"
    rows = [(i, f"http://a.com/{i}", f"<article><p>Story {i} tells something of its own<p>{quoted if i in (4, 5) else f'More of {i}'}"
                                     "<p>Rate this story</article>") for i in range(10)]
    rows += [(i, f"http://a.com/{i}", rows[9][2]) for i in range(90, 99)]  # more copies in a row than neighbours are compared
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for partitions in (1, 3):
        text = {r["page_id"]: r["text"] for r in page_text.extract_text(pages.repartition(partitions)).collect()}
        assert text[4] == f"Story 4 tells something of its own\n{quoted}" and text[5] == f"Story 5 tells something of its own\n{quoted}"
        assert {text[i] for i in (9, *range(90, 96))} == {"Story 9 tells something of its own\nMore of 9"}


# ---- benchmark leaks ----

def test_word_hashes_do_not_depend_on_place_or_piece(monkeypatch):
    text = ("Die Straße 3.5 km. Élan “quoted” AB " * 30).encode()
    whole = word_table.find_words(np.frombuffer(text, np.uint8))
    monkeypatch.setattr(word_table, "PIECE", 50)
    pieces = word_table.find_words(np.frombuffer(text, np.uint8))
    for name in ("start", "end", "hash", "number", "capital", "after_end"):
        assert (getattr(whole, name) == getattr(pieces, name)).all(), name
    found = [text[a:b].decode() for a, b in zip(whole.start[:8], whole.end[:8])]
    assert found == ["Die", "Straße", "3.5", "km", "Élan", "quoted", "AB", "Die"]
    assert whole.hash[0] == word_table.hash_word("die")


def test_leaks_with_other_values_are_found_when_slots_agree(spark):
    item = "If Tom has 3 apples and gives 2 apples to Anna, how many apples does Tom keep?"
    docs = [(1, "Well. " + item + " Yes."), (2, item.replace("Tom", "Bob").replace("3", "17").replace("Anna", "Eve")),
            (3, item.replace("Tom has", "Bob has").replace("Anna", "Eve").replace("does Tom", "does Mary")),
            (4, None), (5, ""), (6, "nothing of the kind stands in this text at all"), (None, item)]
    leaks = template_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame([(7, item), (9, item), (8, "too short"), (10, None)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["same_values"]) for r in leaks.collect()} == {(1, 7, True), (2, 7, False)}


def test_items_of_numbers_and_short_items_are_found_literally(spark):
    sums = "What is 12 + 45 * 3 - 7?"
    table = "The table lists 3 4 5 6 7 8 9 10 11 12 13 14 15 and asks for the sum of all odd numbers in it."
    docs = [(1, "Try this. " + sums + " Good."), (2, "Try this. " + sums.replace("45", "46")), (3, "So name the capital, please."),
            (4, "So name a capital, please."), (5, table), (6, table.replace("3 4 5 6 7", "8 1 2 9 0"))]
    items = [(1, sums), (2, "Name the capital"), (3, table)]
    leaks = template_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in leaks} == {(1, 1), (3, 2), (5, 3), (6, 3)}


def test_names_that_start_sentences_can_change(spark):
    item = "Tom has 3 apples. Tom gives 2 apples to Anna. How many apples does Tom keep?"
    plain = "The river runs past the old mill. The miller sleeps all day long and hears nothing."
    docs = [(1, item.replace("Tom", "Bob")), (2, "Well. " + item), (3, item.replace("Tom has", "Bob has").replace("Tom gives", "Eve gives")),
            (4, plain.replace("The river", "A river"))]
    leaks = template_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame([(1, item), (2, plain)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["same_values"]) for r in leaks} == {(1, 1, False), (2, 1, True), (4, 2, True)}


def test_places_that_contradict_each_other_do_not_add_up(spark):
    item = "Early on that day Tom went down to the old river with his dog. Later on the same day Tom came back home without it again."
    first, second = item.split(". ")
    docs = [(1, first.replace("Tom", "Bob") + ". Now for something else. " + second.replace("Tom", "Eve")),
            (2, first.replace("Tom", "Bob") + ". Now for something else. " + second.replace("Tom", "Bob"))]
    leaks = template_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame([(1, item)], "item_id long, text string"), coverage=0.55).collect()
    assert [r["doc_id"] for r in leaks] == [2]


def test_items_of_one_word_are_whole_sentences(spark):
    docs = [(1, "He went to Paris in May. Yes, he did."), (2, "Where is it? Paris. Good."), (3, "Is it so?\nYes"), (4, "yes")]
    leaks = template_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame([(1, "Paris"), (2, "Yes")], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in leaks} == {(2, 1), (3, 2), (4, 2)}


# ---- personal data ----

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_spans(text):
    def fits(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            doubled = "".join(str(int(d) * (1 + i % 2)) if int(d) * (1 + i % 2) < 10 else str(int(d) * 2 - 9)
                              for i, d in enumerate(digits[::-1]))
            return 13 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if fits(k, m[0])]


# ---- packing ----

def test_pieces_hold_every_token_once_without_padding(spark):
    rng = random.Random(5)
    docs = [(i, prose(rng, "en", rng.randint(1, 1500))) for i in range(60)] + [(60, None), (61, ""), (62, "a <|endoftext|> b"), (None, "x")]
    folder = os.environ["TOKENIZER_DIR"]
    pieces = lexical_packing.pack_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), folder).toPandas()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text in docs[:-1]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.length.sum() == len(ids) and set(own.doc_tokens) == {len(ids)}
        at = 0
        for p in own.itertuples():
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]]
        total = int(own.length.sum())
        assert total <= 2048 and total & (total - 1) == 0


def test_documents_that_share_passages_meet_wherever_they_are_stored(spark, monkeypatch):
    monkeypatch.setattr(lexical_packing, "RARE", 20)
    rng = random.Random(8)

    def words(count):
        return [f"{rng.choice(WORDS['en'])}{rng.randint(0, 999)}" for _ in range(count)]
    first = [words(120) for _ in range(300)]
    second = [[*one[:100], *words(20)] for one in first]  # most of the text is the same, its end is another one
    copies = [(i, "one text that is stored very often, word for word") for i in range(600, 900)]
    docs = [(i, " ".join(each)) for i, each in enumerate(first + second)] + copies
    frame = spark.createDataFrame(spark.sparkContext.parallelize(docs, 6), "doc_id long, text string")
    tokenized = lexical_packing._tokenized(frame, os.environ["TOKENIZER_DIR"])
    together = lexical_packing.bring_together(tokenized.cache()).select("doc_id").toPandas().doc_id.tolist()
    assert sorted(together) == list(range(900))
    place = {doc_id: i for i, doc_id in enumerate(together)}
    assert np.mean([abs(place[i] - place[i + 300]) <= 2 for i in range(300)]) >= 0.9
    assert max(place[i] for i in range(600, 900)) - min(place[i] for i in range(600, 900)) == 299
    tokenized.unpersist()


def test_index_ranks_all_neighbours_as_a_full_comparison_does():
    rng = np.random.default_rng(6)
    documents = [rng.integers(40, size=rng.integers(1, 120)).astype(np.uint32) for _ in range(80)]
    documents += [documents[3], np.full(50, 7, np.uint32), np.array([49_999, 49_998, 1], np.uint32), np.array([1], np.uint32)]
    pairs = [Counter(zip(d.tolist(), d[1:].tolist())) for d in documents]
    among, mean = Counter(p for each in pairs for p in each), np.mean([len(d) for d in documents])

    def score(seed, other):
        norm = 1.2 * (0.25 + 0.75 * len(documents[other]) / mean)
        return sum(np.log1p((len(documents) - among[p] + 0.5) / (among[p] + 0.5)) * n * 2.2 / (n + norm)
                   for p, n in pairs[other].items() if p in pairs[seed])

    index = lexical_packing.Bm25Index(documents)
    for seed in range(len(documents)):
        used = (np.arange(len(documents)) % 7 == 3) | (np.arange(len(documents)) == seed)
        found = index.neighbours(seed, used).tolist()
        scores = {i: score(seed, i) for i in np.flatnonzero(~used).tolist()}
        assert set(found) == {i for i, s in scores.items() if s > 0}
        assert all(scores[x] >= scores[y] - 1e-9 for x, y in zip(found, found[1:]))


# ---- vector search ----

def test_search_equals_full_comparison_with_ties_and_unusable_rows(spark, monkeypatch):
    monkeypatch.setattr(segment_search, "BLOCK", 8)  # several blocks of queries
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(400, 24)).astype(np.float32)
    vectors[100:180] = vectors[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1010, [float("nan")] * 24), (1020, [1.0, None]), (1030, [float("inf")] * 24), (None, [1.0] * 24)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = segment_search.search(frame, F.col("vec_id") % 10 == 0).toPandas().sort_values(["query_id", "rank"])
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    for query in range(0, 400, 10):
        score = whole @ whole[query]
        want = [i for i in np.lexsort((np.arange(400), -score)) if i != query][:10]
        own = found[found.query_id == query]
        assert list(own.vec_id) == want and list(own.score) == list(score[want]) and list(own["rank"]) == list(range(1, 11))
    assert found.query_id.nunique() == 40


# ---- URL filter ----

@pytest.mark.parametrize("width", [2, 4, 7, 16])
def test_search_finds_the_best_of_negative_scores_once_each(spark, width):
    rng = np.random.default_rng(width)
    vectors = -rng.random((150, width)) * 1000
    vectors[0] *= -1  # every product with the query is negative
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist())] * 3
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    whole = np.floor(vectors * 1024).astype(np.int64)
    products = whole[1:] @ whole[0]
    expected = sorted(zip(-products, range(1, 150)))[:10]
    found = segment_search.search(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(-r["score"], r["vec_id"]) for r in found] == expected and [r["rank"] for r in found] == list(range(1, 11))


def test_rules_and_language_models_judge_urls(spark):
    rng = random.Random(8)
    topics = ["news", "wiki", "library", "garden", "history", "museum", "letters", "archive"]
    rows = [(i, f"http://{rng.choice(topics)}{rng.choice(topics)}.org/articles/{rng.choice(topics)}/{rng.randint(1, 999)}") for i in range(150)]
    lures = ["xxpills", "casinoxx", "qzbets", "zzloans", "xqwin", "freezz"]
    rows += [(i, f"http://{rng.choice(lures)}{rng.choice(lures)}.biz/buy?{rng.choice(lures)}={rng.randint(1, 999)}") for i in range(150, 300)]
    rows += [(300, "http://wiki7.info/articles/12"), (301, "http://xxpills4.info/buy?zq=77"), (302, "HTTPS://Sub.Good.ORG/Path/x?q#f"),
             (303, "http://notgood.info"), (304, None), (305, ""), (306, "no scheme")]
    rules = {"org/": "allow", "biz/": "block"}
    found = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(found) == len(rows)
    assert [found[i]["verdict"] for i in (0, 150, 300, 301, 302)] == ["allow", "block", "allow", "block", "allow"]
    assert (found[302]["host"], found[302]["path"], found[302]["rule"]) == ("sub.good.org", "/Path/x", "org/")
    assert all((found[i]["host"], found[i]["path"], found[i]["rule"]) == ("", "", None) for i in (304, 305, 306))
    assert found[304]["verdict"] == found[305]["verdict"] == "block"


def test_longer_character_sequences_tell_urls_apart(spark):
    # Both kinds have the same three-character sequences; only longer ones differ.
    good, bad = "abcxabdyebcyabc", "abcyabdyebcxabc"
    rows = [(i, f"x://h.{'org' if i % 2 else 'biz'}/{(good if i % 2 else bad) * 2}{'k' * (i // 2)}") for i in range(60)]
    rows += [(100, f"x://h.info/{good * 2}"), (101, f"x://h.info/{bad * 2}")]
    teaches = F.when(F.col("url") < 100, F.when(F.col("url") % 2 == 1, "allow").otherwise("block"))
    urls = spark.createDataFrame(rows, "url long, seen string").select("url", F.regexp_extract("seen", "[^/]*$", 0).alias("seen"), teaches.alias("teaches"))
    score = {r["url"]: r["score"] for r in url_filter.score_urls(urls).collect()}
    assert score[100] > 0.05 and score[101] < -0.05 and len(score) == 2


def test_url_scores_equal_chances_worked_out_one_by_one(spark):
    rng, order = random.Random(4), url_filter.ORDER
    rows = [(i, "".join(rng.choices("ab/é", k=rng.randint(1, 12))), rng.choice(["allow", "allow", "block", None])) for i in range(150)]
    rows += [(200, "zzz", None), (201, "ab" * 30, None)]
    counts = {"allow": Counter(), "block": Counter()}

    def endings(text, at):
        marked = "^" * (order - 1) + text
        return [marked[at + order - n:at + order] for n in range(1, order + 1)]

    for _, text, kind in rows:
        if kind:
            for at in range(len(text)):
                counts[kind].update([e for e in endings(text, at)] + [("after", e[:-1]) for e in endings(text, at)])

    def chance(kind, text, at):
        p = 1 / url_filter.CHARACTERS
        for e in endings(text, at):
            p = (counts[kind][e] + url_filter.SMOOTHING * p) / (counts[kind]["after", e[:-1]] + url_filter.SMOOTHING)
        return p

    found = {r["url"]: r["score"] for r in url_filter.score_urls(spark.createDataFrame(rows, "url long, seen string, teaches string")).collect()}
    expected = {i: np.mean([np.log(chance("allow", t, at) / chance("block", t, at)) for at in range(len(t))]) for i, t, kind in rows if not kind}
    assert found == pytest.approx(expected)


def test_the_longest_rule_that_fits_decides(spark):
    rules = {"org/": "allow", "bad.org/no/": "block", "www.bad.org/no/": "allow"}
    urls = ["x://bad.org/no/way", "x://a.bad.org/no/", "x://www.bad.org/no/1", "x://bad.org/no", "x://verybad.org/no/", "x://org.com/"]
    host, path = url_filter.split_url(F.col("url"))
    rule, verdict = url_filter.matching_rule(host, path, rules)
    found = spark.createDataFrame([(u,) for u in urls], "url string").select(rule, verdict).collect()
    assert [r[0] for r in found] == ["bad.org/no/", "bad.org/no/", "www.bad.org/no/", "org/", "org/", None]
    assert [r[1] for r in found] == ["block", "block", "allow", "allow", "allow", None]


# ---- languages and quality ----

def test_mixtures_of_languages(spark):
    rng = random.Random(9)
    learn = spark.createDataFrame([(i, prose(rng, lang, 200), lang) for i in range(20) for lang in WORDS], "doc_id long, text string, lang string")
    models = language_mixture.fit_languages(learn)
    texts = [prose(rng, "en", 50), prose(rng, "de", 50), prose(rng, "en", 300) + prose(rng, "de", 100), None, "", "12 34 ...", "—"]
    found = language_mixture.detect_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), models)
    found = [(r["lang_pred"], r["languages"], r["score"]) for r in found.orderBy("doc_id").collect()]
    assert [f[0] for f in found] == ["en", "de", "en", "und", "und", "und", "und"]
    assert [list(f[1]) for f in found[:3]] == [["en"], ["de"], ["en", "de"]]
    assert 0.65 < found[2][2] < 0.85


def test_quality_of_held_out_documents(spark, medium_dir):
    scored = queries.document_quality(spark, medium_dir).join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good, bad = scored[scored.quality == 1].score.to_numpy(), scored[scored.quality == 0].score.to_numpy()
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    assert (good >= queries.REJECT_BELOW).mean() > 0.95


def test_languages_of_held_out_documents(spark, medium_dir):
    found = queries.document_languages(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97


def test_quality_score_does_not_depend_on_neighbouring_rows():
    net = quality_network.train(["good words stand here", "bad%%% bad%%% bad%%%"] * 4, [1, 0] * 4, epochs=2)
    texts = ["one text", "", "another%%% one " * 60, None, "a"]
    together = quality_network.predict(net, *quality_network.text_bytes(pa.array(texts)))
    alone = [quality_network.predict(net, *quality_network.text_bytes(pa.array([t], pa.string())))[0] for t in texts]
    assert np.allclose(together, alone, atol=1e-6)


# ---- near duplicates ----

def test_fingerprint_equals_its_definition():
    for text in ("", "One", "A  b\tc", "The quick brown Fox jumps over the lazy dog É", "x " * 50):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.replace("É", "\0").lower().replace("\0", "É"))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert simhash.fingerprint(text.encode(), 4) == want


@pytest.mark.parametrize("part", [16, 4096])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)  # small parts: sets are spread over tasks
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = np.random.default_rng(10)
    prints = rng.integers(1 << 63, size=150).astype(np.uint64)
    walks = prints[:6].repeat(60)
    for step in range(1, len(walks)):  # long chains, each link within the radius
        if step % 60:
            walks[step] = walks[step - 1] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(64, size=3).astype(np.uint64))
    prints = np.unique(np.concatenate([prints, walks]))
    links = simhash.link_fingerprints(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long"), 4)
    assert links.count() < 15 * len(prints)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    signed = np.sort(prints.view(np.int64))
    a, b = np.nonzero(np.bitwise_count(signed.view(np.uint64)[:, None] ^ signed.view(np.uint64)[None, :]) <= 4)
    want = signed[local_components(len(signed), a, b)]
    assert [roots.get(int(p), int(p)) for p in signed] == want.tolist()


# ---- shards ----

def test_hilbert_curve_visits_neighbours():
    cells = np.array(list(np.ndindex(8, 8, 8)))
    order = cells[np.argsort(hilbert_shards.hilbert_index(cells, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_shards_differ_by_one_row_and_narrow_the_columns(spark, scratch):
    rng = random.Random(11)
    rows = [(i, rng.choice("abcdefgh"), rng.random() if i % 3 else 0.5) for i in range(1001)] + [(2000, None, None)]
    found = hilbert_shards.assign_shards(spark.createDataFrame(rows, "id long, kind string, size double"), ["kind", "size"], ["id"], 8)
    frame = found.toPandas()
    counts = frame.groupby("shard").slot.agg(["count", "min", "max"])
    assert len(frame) == 1002 and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all() and frame.groupby("shard").slot.nunique().sum() == 1002
    assert frame.groupby("shard").kind.nunique().mean() < 6
    hilbert_shards.write_shards(found, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").where("shard = 3").count() == counts["count"][3]
