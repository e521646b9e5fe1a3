"""Operators that read each text on its own, on texts made up for the test."""

from __future__ import annotations

import io
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import decontamination, html_text, language, lm_scoring, packing, quality, token_counts, warc

ODD_TEXTS = ["a  b", " a ", "a   b\n\n c", "x<|endoftext|>y z", "日本語 テスト Ω ß", "\0a b", None, "", "don't we're 1234 5.6",
             "\n\n", "a \n b\t c", "x▁y z", "▁", "🙂 ok 👩‍👩‍👧 zz", "a\u0085b c", "ab" * 4000]


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, rank int")


def test_packing_gives_the_tokenizers_ids_without_gaps(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    with open(f"{tokenizer_dir}/byte_bpe_50k.json") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    texts = ODD_TEXTS * 5
    pieces = packing.pack(frame(spark, texts).repartition(3), definition, capacity=64, with_ids=True).collect()
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(found.setdefault(p.doc_id, [])) and p.ids_crc32 == zlib.crc32(p.ids) and p.length == len(ids)
        assert p.piece == 0 or p.length == 64
        found[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_slots_place_every_piece_once():
    rng = random.Random(3)
    histogram = {length: rng.randint(1, 5000) for length in rng.sample(range(1, 2049), 900)}
    slots = packing.plan_slots(histogram, 2048)
    for length, count in histogram.items():
        ranges = sorted((a, b) for l, a, b, *_ in slots if l == length)
        assert ranges[0][0] == 0 and ranges[-1][1] == count - 1 and all(a[1] + 1 == b[0] for a, b in zip(ranges, ranges[1:]))
    total = sum(length * count for length, count in histogram.items())
    used = max(first + (b - a) // each + 1 for _, a, b, each, first, _ in slots)
    least = max(total / 2048, sum(c for l, c in histogram.items() if l > 1024))  # no packing needs fewer
    assert used <= 1.02 * least


def test_token_counts_equal_the_unigram_tokenizer(spark, tokenizer_dir):
    from tokenizers import Tokenizer, models, pre_tokenizers

    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as file:
        vocabulary = token_counts.probabilities_from_ranks(token_counts.read_vocabulary(file.read()))
    assert sum(math.exp(score) for _, score in vocabulary) == pytest.approx(1)
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    found = dict(token_counts.count_tokens(frame(spark, ODD_TEXTS), vocabulary).collect())
    assert found == {i: len(tokenizer.encode(t or "").ids) for i, t in enumerate(ODD_TEXTS)}


def test_likely_pieces_are_preferred_to_many_small_ones(tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    counter = token_counts.PieceCounter(token_counts.probabilities_from_ranks(token_counts.read_vocabulary(model)))
    text = ("The engine reads every table once and writes the result to a shared folder so that a lost worker "
            "costs no second pass over the data.")
    merged = len(SentencePieceProcessor(model_proto=model).encode(text))
    assert abs(int(counter.counts(text.split(" ")).sum()) - merged) <= 1
    assert counter.counts(["<s>"]).sum() > 1  # as text, not as a control piece


def test_suffix_automaton_holds_exactly_the_substrings():
    text = [1, 2, 1, 2, 2, 3, 1, 2]
    moves = language.suffix_automaton(text)
    parts = {tuple(text[a:b]) for a in range(len(text)) for b in range(a + 1, len(text) + 1)}

    def spelled(state, path):
        for letter, target in moves[state].items():
            yield (*path, letter)
            yield from spelled(target, (*path, letter))

    assert set(spelled(0, ())) == parts


def test_languages_of_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    rows = language.predict_language(docs, model).join(docs.where(held_out).select("doc_id", "lang"), "doc_id").collect()
    assert rows and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    odd = language.predict_language(frame(spark, [None, "", "12 !?", "the"]), model).collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False] and all(0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in language.predict_language(frame(spark, ["a"]), language.fit_languages(docs.limit(0))).collect()} == {"und"}


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a b/\n", "x" * 99), (2, None, "x" * 99), (3, "u", "é" * 60), (5, "u", "é" * 60), (None, "u", "é" * 60),
             (6, "u", None), (7, "u", "\r\n\r\n" * 40)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(table)).collect()
    stored = {r.record_id: bytes(r.payload).decode() for r in records if r.record_type == "response"}
    assert stored == {str(i): html or "" for i, _, html in pages if i not in (5, None)}
    assert {(r.record_id, r.refers_to, r.payload_bytes) for r in records if r.record_type == "revisit"} == {("5", "3", 120), ("", "3", 120)}
    assert warc.archive_round_trip(table.limit(0)).collect() == []


def test_damaged_archives_are_refused():
    fields = {"WARC-Payload-Digest": "sha256:0"}
    whole = warc.record("response", fields, b"HTTP/1.1 200 OK\r\n\r\nbody", 6)
    with pytest.raises(ValueError, match="payload"):
        list(warc.read_records(io.BytesIO(whole)))
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(warc.record("warcinfo", {}, b"", 6) + whole[:-9])))


def test_main_text_leaves_out_page_furniture(spark):
    page = """<html><head><title>T</title><script>var t="</p>"</script></head><body><div id="cookie-banner">We use cookies</div>
        <header><h1>My site</h1></header><nav><a href=x>Home</a></nav>{0}<h2>Title</h2><p>First &amp; long   paragraph with
        many words in it.<p class=ad>Buy now<p>Second with <a href=y>a link</a>.<br>line<form>Sign up</form><p>End.{1}
        <div class="comments"><p>Nice post!</p></div><footer>&copy; me</footer></body></html>"""
    text = "Title\nFirst & long paragraph with many words in it.\nSecond with a link. line\nEnd."
    pages = [page.format("<article>", "</article>"), page.format("<div class=post>", "</div>"), None, "", "5 < 6 &amp; more"]
    table = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert [(r.text, r.n_chars) for r in html_text.extract_main_text(table).orderBy("page_id").collect()] == [
        (text, len(text)), (text, len(text)), ("", 0), ("", 0), ("5 < 6 & more", 12)]


def test_wrappers_named_like_furniture_keep_the_main_text():
    # pages made up for the test
    text, other = "A long story with many words in it. " * 5, "Nice post, thanks to you all! " * 9
    pages = ["<div class='layout has-sidebar'><article>{0}</article><div class=sidebar>Links</div></div><div class=comments>{1}</div>",
             "<body><form id=f><nav>Home</nav><div class=post>{0}</div><div class=comments>Nice</div></form></body>",
             "<form><div class='has-sidebar'><main>{0}</main></div></form>",
             "<article>{0}</article><div class=comments><article class=comment>{1}</article></div>",
             "<div class=post>{0}</div><div class=comments><article class=comment>{1}</article></div>"]
    for page in pages:
        assert html_text.main_text(page.format(text, other), {}) == text.strip()


@pytest.mark.parametrize(("page", "expected"), [  # pages made up for the test
    ('<h2 id="Related_work">Related work</h2><p>a b</p>', "Related work\na b"),
    ('<h2 id="Search_algorithms">Search</h2><section class="social-history"><p>c d</p></section>', "Search\nc d"),
    ("<p>before <a title='Bob's page'>link</a> after</p><p>it's on</p>", "before link after\nit's on"),
    ('<p>if <img alt="1 > 0"> so <math><mi>x</mi><mo>=</mo><mn>2</mn></math></p>', "if so x=2"),
    ('<p>kept</p><div class="ad">buy</div><div class="related-posts">more</div><div id="comments">hm</div>', "kept"),
])
def test_articles_lose_nothing_of_their_own(page, expected):
    assert html_text.main_text(f"<body><nav>menu</nav><article>{page}</article><footer>end</footer></body>", {}) == expected


def test_language_model_prefers_texts_like_the_target(spark):
    texts = ["the cat sat on the mat " * 20] * 3 + ["zyx qqq wvu jkj " * 20] * 3 + [None, ""]
    scores = lm_scoring.cross_entropy_difference(frame(spark, texts), F.col("doc_id") < 2).orderBy("doc_id").collect()
    assert scores[2].score + 1 < scores[5].score and scores[6].score is None and scores[7].n_tokens == 0


def test_quality_keeps_good_texts_and_rejects_bad_ones(spark, small_dir):
    rng = random.Random(5)
    words = [f"word{chr(97 + i)}" for i in range(26)]
    texts = [" ".join(rng.choices(words, k=40)) + (" JUNK!! $$$ junk" if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    docs = frame(spark, texts).withColumn("source", F.lit(None).cast("string"))
    labels = docs.where("doc_id % 2 = 0 and doc_id < 400").select("doc_id", (F.col("doc_id") % 4 != 0).alias("good"))
    rows = quality.score_quality(docs, labels, metadata=("source",)).where("doc_id < 400").collect()
    assert sum(r.kept == (r.doc_id % 4 != 0) for r in rows) >= 0.98 * len(rows)
    assert all(r.kept for r in quality.score_quality(docs, labels.limit(0), metadata=("source",)).collect())


def test_benchmark_passages_are_found_reworded_too(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(3000)] + ["the", "of"] * 400
    draw = lambda n: rng.choices(words, k=n)
    items = [draw(rng.choice([20, 40, 90])) for _ in range(30)]
    texts, expected = [], set()
    for i in range(300):
        body = draw(rng.choice([30, 200, 900]))
        if i % 10 == 0:
            item = list(items[i // 10])
            for _ in range(len(item) // 8):
                item[rng.randrange(len(item))] = "other"
            at = rng.randrange(len(body))
            body[at:at] = item
            expected.add((i, i // 10))
        texts.append(" ".join(body).upper())
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None), (98, "")], "item_id int, text string")
    found = decontamination.contaminated(frame(spark, [*texts, None, ""]), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert decontamination.contaminated(frame(spark, texts), benchmark.limit(0)).collect() == []
    assert decontamination.contaminated(frame(spark, texts).limit(0), benchmark).collect() == []


def test_copies_in_capitals_of_any_script_are_found(spark):
    # sentences made up for the test
    items = ["Éloïse a préféré être née à Évian où l'été était très agréable", "Die Straße führt über Brücken, größere Flüsse und öde Hügel",
             "Ο δρόμος της πόλης είναι στενός και μακρύς", "Жёлтый ёжик шёл через тёмный лес домой вечером"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    other = ["word%d text%d" % (i, i) * 9 for i in range(40)]
    found = decontamination.contaminated(frame(spark, [t.upper() for t in items] + other), benchmark).collect()
    assert {tuple(r) for r in found} == {(i, i, 1.0) for i in range(len(items))}


def test_copies_are_found_however_few_or_frequent_they_are(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(500)]
    draw = lambda n: " ".join(rng.choices(words, k=n))
    items = [draw(20), draw(64), draw(30)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    few = [draw(25) for _ in range(9)] + [items[0]]
    assert [tuple(r) for r in decontamination.contaminated(frame(spark, few), benchmark).collect()] == [(9, 0, 1.0)]
    many = [f"{draw(50)} {items[1]} {draw(70)}" if i % 3 == 0 else draw(150) for i in range(300)]
    found = decontamination.contaminated(frame(spark, many), benchmark).collect()
    assert {tuple(r) for r in found} == {(i, 1, 1.0) for i in range(0, 300, 3)}


def test_short_items_with_signs_that_stand_alone_are_found(spark):
    # questions made up for the test
    benchmark = spark.createDataFrame([(1, "What is 7 + 5 ?"), (2, "Is 3 < 4 ?")], "item_id int, text string")
    texts = ["He asked: what is 7 + 5 ? Nobody knew.", "What is 7 or 5 ?", "- - is 3 < 4 ? -", " - "]
    found = decontamination.contaminated(frame(spark, texts), benchmark).collect()
    assert {tuple(r) for r in found} == {(0, 1, 1.0), (2, 2, 1.0)}


def test_copies_are_found_across_white_space_quotes_and_scripts(spark):
    # sentences made up for the test
    items = ["one two three four five six seven eight nine ten", "今天天气很好我们一起去公园散步吧", "What is 7 + 5 ?"]
    texts = ["before " + items[0].replace(" ", "\u00a0") + " after", " ".join(f"\u201c{w}\u201d" for w in items[0].split()),
             "他说今天天气很好我们一起去公园散步吧然后走了", "one three five seven nine", "今天很好"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = decontamination.contaminated(frame(spark, texts), benchmark).collect()
    assert {tuple(r) for r in found} == {(0, 0, 1.0), (1, 0, 1.0), (2, 1, 1.0)}


def test_numbers_are_found_only_whole():
    text = np.array([0, 1, 7, 256, 3], np.int32)
    assert decontamination._holds(text, np.array([256, 3], np.int32)) and decontamination._holds(text, text)
    assert not decontamination._holds(text, np.array([256 * 256], np.int32))
    assert not decontamination._holds(np.array([0, 1], np.int32), np.array([256], np.int32))
    assert not decontamination._holds(text, np.zeros(0, np.int32))


def test_common_words_equal_the_usual_table():
    rng = np.random.default_rng(2)
    for _ in range(50):
        a, b = rng.integers(1, 6, rng.integers(1, 30)), rng.integers(1, 6, rng.integers(1, 30))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_words(a, b) == table[-1, -1]


def test_passages_in_related_words_are_near_only_in_the_latent_space():
    rng = np.random.default_rng(5)
    pairs = np.arange(1, 41).reshape(20, 2)  # either word of a pair stands beside the other in the corpus
    corpus = np.zeros((400, 41))
    for row in corpus:
        row[pairs[rng.choice(20, 3, replace=False)].ravel()] = 1
    query, reworded, other = np.zeros((3, 41))
    query[pairs[:5, 0]], reworded[pairs[:5, 1]], other[pairs[5:10, 1]] = 1, 1, 1
    space, related = decontamination.latent_space(corpus.T @ (corpus @ rng.standard_normal((41, 32))), query[None] / 5 ** 0.5)
    near = lambda a, b, part: decontamination.cosines((a @ space[:, :part])[None], (b @ space[:, :part])[None]).item()
    assert near(query, reworded, None) < decontamination.NEAR  # they share no word
    assert near(query, reworded, related) > decontamination.RELATED > near(query, other, related)


def test_common_words_far_apart_are_no_copy():
    passage = np.array([1, 2, 50, 1, 3, 2, 51, 1, 2, 3], np.int32)
    spread = np.zeros(100, np.int32)
    spread[::12][:8] = [1, 2, 1, 3, 2, 1, 2, 3]
    assert decontamination.common_words(passage, spread) == 8 and decontamination.share_in_order(passage, spread) < 0.5
    assert decontamination.share_in_order(passage, np.concatenate((spread, passage))) == 1


def test_only_texts_with_enough_words_in_order_are_compared_one_by_one():
    rng = np.random.default_rng(4)
    passages = [rng.integers(1, 40, n) for n in (8, 15, 33, 64)]
    queries, texts = np.repeat(np.arange(4), 100), rng.integers(0, 40, (400, 129))
    for i, query in enumerate(queries):
        copied = np.where(rng.random(len(passages[query])) < 0.7, passages[query], 0)
        at = rng.integers(0, 128 - len(copied))
        texts[i, at:at + len(copied)] = copied if i % 2 else rng.permutation(copied)
    texts[:, 128] = 0
    kept = decontamination.could_match(queries, texts, passages, 40)
    shares = [decontamination.share_in_order(passages[q], text[:128]) for q, text in zip(queries, texts)]
    assert kept.tolist() == [share >= decontamination.REWORDED for share in shares] and 0 < kept.sum() < 400


def test_candidates_hold_every_pair_that_shares_enough_words_in_order(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(1500)]
    weights = [1 / (i + 3) for i in range(1500)]  # some words are very common
    draw = lambda n: rng.choices(words, weights, k=n)
    items = [draw(rng.choice([15, 30, 60])) for _ in range(300)]  # more than the latent space has directions
    texts = []
    for i in range(400):
        item = [w if rng.random() > i % 5 / 10 else "other" for w in items[i % 300]]
        texts.append(draw(rng.randrange(90)) + item + draw(rng.randrange(90)))
    number = {w: i + 1 for i, w in enumerate(words)}
    coded = lambda text: np.array([number.get(w, 0) for w in text], np.int32)
    expected = {(i, j) for i, text in enumerate(map(coded, texts)) for j, item in enumerate(map(coded, items))
                if decontamination.share_in_order(item, text) >= 0.6}
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(frame(spark, map(" ".join, texts)), benchmark).collect()}
    assert len(found & expected) >= 0.9 * len(expected)
