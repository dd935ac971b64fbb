"""Encoding, decontamination, page texts, personal data, quality, shards and fingerprints."""

import hashlib
import re
import time
import zlib

import numpy as np
import tiktoken
from corpus_rows import documents, odd_texts, ordered, prose
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm import bpe, fingerprints, main_text, personal_data, quality, sharding, tagger
from ledgerline.llm.decontaminate import build_index, contamination, find_phrases, phrases

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
with open(bpe.default_rank_file(), "rb") as file:
    VOCABULARY = bpe.Vocabulary(file.read())
ENCODER = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=VOCABULARY.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'sterdvlm 1٣\n\t é漢!.-😀"), max_size=25), min_size=1, max_size=4))
def test_pieces_and_merges_equal_the_pattern_based_encoder(texts):
    ids, bounds = bpe._encode_chunk(texts, VOCABULARY)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [ENCODER.encode_ordinary(t) for t in texts]


def test_encoding_round_trip_on_odd_rows(spark):
    encoded = bpe.encode(documents(spark), keep=("doc_id", "text"))
    for row in bpe.decode(encoded, keep=("text", "token_ids", "token_ends")).collect():
        data = (row.text or "").encode()
        assert bytes(row.decoded) == data and row.token_ids == ENCODER.encode_ordinary(row.text or "")
        assert (row.token_ends[-1] if row.token_ends else 0) == len(data)


def test_round_trip_digests(spark, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_BYTES", 2000)
    for row in bpe.round_trip(documents(spark), keep=("doc_id", "text")).collect():
        data = (row.text or "").encode()
        ids = ENCODER.encode_ordinary(row.text or "")
        assert row.n_tokens == len(ids) and row.decoded_sha256 == hashlib.sha256(data).hexdigest()
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_contamination_counts_words_inside_benchmark_phrases(spark):
    item, short = prose(50, 20), "three little words"
    texts = [(1, f"Intro {item.upper()} outro"), (2, " ".join(item.split()[:12])), (3, f"{short}! {short}?"), (4, None), (4, prose(51, 30)), (5, " ".join(item.split()[3:17]))]
    bench = spark.createDataFrame([(7, item), (8, short), (9, None), (9, ""), (7, item)], "item_id bigint, text string")
    got = {(r.doc_id, r.n_words): (r.n_hit, r.item_ids) for r in contamination(documents(spark, texts), bench).collect()}
    assert got == {(1, 22): (20, ["7"]), (2, 12): (0, []), (3, 6): (6, ["8"]), (4, 0): (0, []), (4, 30): (0, []), (5, 14): (14, ["7"])}


def test_proximity_matches_allow_other_words(spark):
    words = prose(52, 13).split()
    changed = words[:4] + ["other"] + words[5:]
    bench = phrases(spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string"))
    index = build_index(documents(spark, [(1, " ".join(changed))]), bench, missing=1)
    assert find_phrases(index, bench).count() == 0
    assert [(r.start, r.n_matched) for r in find_phrases(index, bench, missing=1).collect()] == [(0, 12)]


def test_main_text():
    page = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav><div class="cookie-notice"><div>No</div>no</div>
    <article><h1>Title &amp; more</h1><p>First <b>bold</b>\n text&nbsp;here<p title="a > b">Second &lt;p&gt;<aside>Aside</aside>
    <form><p>Form</form><!-- <p>no</p> --><p>Be.</p><div id="comments"><p>A reader says</p></div></article>
    <aside>Side</aside><footer>&copy; Foot</footer>"""
    assert main_text.main_text(page) == "Title & more\nFirst bold text here\nSecond <p>\nBe."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>Only a menu</nav>") == ""
    unmarked = "<nav>" + "<li>Menu" * 9 + "</nav><p>" + "A long paragraph. " * 9 + "<p>End.<footer>Foot</footer>"
    assert main_text.main_text(unmarked).endswith("paragraph.\nEnd.")


def test_main_text_goes_on_after_a_long_aside():
    before, after = "The first half of the story. " * 8, "The second half of the story. " * 4
    page = f"<div>Site</div>{'<nav>' + '<p>Menu</p>' * 9 + '</nav>'}<p>{before}</p><div class=related>{'<p>Another story</p>' * 9}</div><p>{after}</p><p>End.</p>"
    assert main_text.main_text(page) == f"{before.strip()}\n{after.strip()}\nEnd."


def test_main_text_keeps_a_short_line_between_two_asides():
    text, aside = "<p>" + "Words of the article go on here. " * 6 + "</p>", "<nav>" + "<p>Menu</p>" * 9 + "</nav>"
    lines = main_text.main_text(f"<div>Site</div>{aside}{text}{aside}<p>So.</p>{aside}{text}{aside}<div>Imprint</div>").split("\n")
    assert [line[:5] for line in lines] == ["Words", "So.", "Words"]


def test_main_text_with_stray_signs_and_quotes():
    assert main_text.main_text("<p>x is 3 < 5 and true. Then more text <a hre") == "x is 3 < 5 and true. Then more text"
    assert main_text.main_text("<article><p class=x'y>It is so. Don't worry</p><p>b</p></article>") == "It is so. Don't worry\nb"
    assert main_text.main_text("""<p title="a > b" id='c>d'>One</p><p title="open>Two</p>""") == "One\nTwo"


def test_main_text_within_an_article_drops_parts_by_whole_names():
    kept = '<div class="post-header"><h1>Head</h1></div><p class="notice">Note</p><div class="related-work">Work</div>'
    gone = '<div class="wide ad">Buy</div><p class="advert">Buy</p><section id="comments"><p>First!</p></section><form>Mail</form>'
    assert main_text.main_text(f"<article>{kept}{gone}<p>End</p></article>") == "Head\nNote\nWork\nEnd"


def test_main_text_takes_linear_time_on_broken_pages():
    begun = time.process_time()
    for piece in ("<a ", "<!", "<a b='", '<p x="', "<svg ", "< ", "</", "<a =", "<!--", "<b>"):
        main_text.main_text("<p>Text</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - begun < 10


def test_main_text_of_pages_with_open_head_and_empty_svg():
    head = "<head><meta charset=utf-8><title>No</title><style>p {}</style>"
    assert main_text.main_text(f"<html>{head}<body><p>Some text") == "Some text"
    assert main_text.main_text(f"{head}</head><p>One <svg class='a>b' /> two<p>Three<svg><path d=''/><text>no</text></svg><p>Four") == "One two\nThree\nFour"


def test_personal_data_patterns():
    text = "Ask a.b@mail.example.com or +1 (414) 555-1791; card 4111 1111 1111 1111, not 4111 1111 1111 1112; 10.0.0.255 not 10.0.0.256"
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (414) 555-1791")
    ]


def test_tagger_gradients_and_held_out_accuracy():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 4, (3, 6))
    tags = (codes == 2).astype(np.int64)
    model = tagger.new_model(4, 2)

    def loss():
        scores = tagger._emissions(model, codes)[0]
        ahead = scores[0]
        for t in range(1, 6):
            ahead = scores[t] + tagger._logsum(ahead[:, :, None] + model["moves"], 1)
        gold = sum(scores[t, np.arange(3), tags[:, t]] for t in range(6)) + sum(model["moves"][tags[:, t], tags[:, t + 1]] for t in range(5))
        return (tagger._logsum(ahead, 1) - gold).mean()

    for name, gradient in tagger._gradients(model, codes, tags).items():
        at = tuple(0 for _ in gradient.shape)
        model[name][at] += 1e-5
        up = loss()
        model[name][at] -= 2e-5
        down = loss()
        model[name][at] += 1e-5
        assert abs((up - down) / 2e-5 - gradient[at]) < 1e-4, name
    codes = rng.integers(0, 4, (400, 12))
    tags = np.zeros_like(codes)
    tags[:, 1:] = codes[:, :-1] == 2  # the tag depends on the character before
    trained = tagger.train(codes[:300], tags[:300], 4, 2, steps=150)
    assert (tagger.decode(trained, codes[300:]) == tags[300:]).mean() > 0.98


def test_personal_data_on_odd_rows(spark):
    found = personal_data.find_personal_data(documents(spark), personal_data.fit(documents(spark)), keep=("doc_id", "words"))
    assert found.count() == len(odd_texts()) and found.columns == ["doc_id", "words", "spans"]


def test_quality_separates_made_up_junk(spark):
    good = [(i, "\n".join(line.capitalize() + "." for line in prose(i, 150).split("\n"))) for i in range(60)]
    junk = [(100 + i, " ".join(f"{w.upper()}!!" for w in prose(i, 80).split())) for i in range(10)]
    abusive = [(200 + i, good[i][1] + " you stupid idiot, worthless clown.") for i in range(10)]
    docs = documents(spark, [*good, *junk, *abusive, (300, None), (301, " ")])
    accepted = {r.doc_id for r in quality.score(docs, quality.fit(docs)).where("accepted").collect()}
    assert accepted == set(range(60))
    assert quality.score(docs.limit(0), quality.fit(docs.limit(0))).count() == 0


def test_quality_learns_insults_of_any_language_from_labels(spark):
    # All texts are made up; "zorgu..." stands for an insult in a language without a word list.
    plain = [(i, "\n".join(line.capitalize() + "." for line in prose(i, 150).split("\n"))) for i in range(300)]
    abusive = [(1000 + i, f"{plain[i][1]} Zorgu{'abcdefgh'[i % 8]} zorgu{'klmnopqr'[i // 8 % 8]}.") for i in range(0, 300, 4)]
    texts = [row for row in plain if row[0] % 4] + abusive
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i >= 1000)) for i, _ in texts if i % 3], "doc_id bigint, toxic int")
    kinds = {r.doc_id: r.kind for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    unlabelled = [i for i in kinds if i % 3 == 0]
    assert sum(kinds[i] == ("abusive" if i >= 1000 else "fit") for i in unlabelled) >= 0.97 * len(unlabelled)
    assert quality.fit(docs, labels.limit(0)).labeller is quality.UNTAUGHT


def test_shards_are_even_and_whole(spark):
    rows = [(i, "copy of one text " * 20) for i in range(300)] + [(1000 + i, prose(i, 30 + i % 50)) for i in range(600)] + odd_texts()[5:10]
    got = sharding.kd_shards(documents(spark, rows), shards=7).collect()
    assert ordered((r.doc_id, r.text_crc32) for r in got) == ordered((i, zlib.crc32((t or "").encode())) for i, t in rows)
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(7)]
    assert max(sizes) < 1.03 * min(sizes)
    for s in range(7):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.kd_shards(documents(spark, odd_texts()[:2]), shards=24).count() == 2
    assert sharding.kd_shards(documents(spark, []).limit(0), shards=3).count() == 0


def test_fingerprints(spark):
    base = prose(60, 400)
    edited = re.sub(r"^\S+", "new", base)
    docs = spark.createDataFrame([(1, base, base), (2, base, edited), (3, base, prose(61, 400)), (4, None, ""), (5, "a b", None), (6, "a b", " a  b")], "n int, a string, b string")
    likeness = fingerprints.likeness(fingerprints.fingerprint(docs.a), fingerprints.fingerprint(docs.b))
    got = {r.n: r.x for r in docs.select("n", likeness.alias("x")).collect()}
    assert got[1] == got[4] == got[6] == 1.0 and got[3] == got[5] == 0.0 and 0.9 < got[2] <= 1.0


def test_likeness_of_long_texts_and_moved_passages(spark):
    shared, a, b = prose(70, 400), prose(71, 9000), prose(72, 9000)
    one, two, three = prose(73, 300), prose(74, 200), prose(75, 100)
    rows = [(1, f"{a} {shared}", f"{shared} {b}"), (2, f"{one} {two} {three}", f"{three} {one} {two}"), (3, f"{one} {two}", f"{one} inserted {two}"), (4, a, b)]
    docs = spark.createDataFrame(rows, "n int, a string, b string")
    got = {r.n: r.x for r in docs.select("n", fingerprints.likeness(fingerprints.fingerprint(docs.a), fingerprints.fingerprint(docs.b)).alias("x")).collect()}
    assert 0.015 < got[1] < 0.03 and 0.75 < got[2] < 0.9 and 0.95 < got[3] < 1.0 and got[4] == 0.0


def test_every_text_with_words_has_an_anchor(spark):
    docs = spark.createDataFrame([(prose(i, 5 + i % 5).replace("\n", " "),) for i in range(200)], "a string")
    assert docs.where(F.size(fingerprints.anchors(docs.a)) == 0).count() == 0


def test_next_document(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SLICE_BYTES", 2000)
    rows = [(i * 7 % 100, prose(i, 20)) for i in range(100)]
    texts = dict(rows)
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(documents(spark, rows)).collect()}
    assert got == {i: texts[i - 1 if i else 99] for i in texts}
    assert fingerprints.with_next(documents(spark)).count() == len(odd_texts())
    assert fingerprints.with_next(documents(spark, []).limit(0)).count() == 0


def test_long_runs_of_characters_take_linear_time():
    text = "a" * 1_000_000 + " x@y.org " + "1" * 1_000_000 + ". " + "0" * 5_000 + "1.2.3.4"
    found = personal_data.pattern_spans(text)
    assert [(kind, text[start:end].lstrip("0")) for kind, start, end in found] == [("email", "x@y.org"), ("ip", "1.2.3.4")]
