"""Corpus operators on small tables built here, odd rows among them, against plain restatements."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import (fingerprints, language_id, language_model, main_text, packing, quality_rules, secret_formats,
                        similar_prints, source_mixing, web_archives)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, source string, quality string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeioubcdlmnrst", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 300)
    rows = [(1, base, "a", None), (2, base, "a", "x"), (3, base + " tail", "b", None), (4, None, None, None), (5, "", "b", None),
            (6, "One two", "b", None), (6, "One two", "b", None), (7, prose(2, 20_000), "c", None), (None, base, "a", None),
            *((i, prose(i, 60), "abc"[i % 3], None) for i in range(10, 60))]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_every_operator_takes_an_empty_table(spark, docs):
    none = docs.limit(0)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for result in (quality_rules.judge(none), similar_prints.near_copies(none), similar_prints.keep_one(none),
                   secret_formats.redact(none), source_mixing.mixed(none), packing.pack_documents(none, vocabulary),
                   fingerprints.add_fingerprint(none), language_model.score_documents(none, F.lit(True)),
                   language_id.add_language(none, language_id.fit_tagger(none, language_column="source")),
                   main_text.extract_main_text(none, html_column="text")):
        assert result.count() == 0


def test_columns_of_the_operators_own_names_survive(docs):
    names = ["before", "share", "stretches", "rows", "slots", "quality verdict", "print", "root", "a.b", "component_id"]
    wide = docs.withColumns({name: F.lit(i) for i, name in enumerate(names)})
    for result in (similar_prints.keep_one(wide), secret_formats.redact(wide), source_mixing.mixed(wide)):
        assert result.dtypes == wide.dtypes
        assert all(row[name] == i for row in result.collect() for i, name in enumerate(names))
    judged = quality_rules.judge(wide, name="verdict")
    assert judged.drop("verdict").dtypes == wide.dtypes


def test_packing_loses_no_token(docs):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode
    rows = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]),
                                  os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    found, windows = defaultdict(list), defaultdict(list)
    for row in rows:
        found[row.doc_id].append((row.start, np.frombuffer(row.tokens, "<u4").tolist()))
        windows[row.sequence_id].append((row.offset, row.length))
    for row in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect():
        ids = encode(row.text or "", add_special_tokens=False).ids + [1]
        assert [i for _, part in sorted(found[row.doc_id]) for i in part] == ids
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048


def simhash(text):
    words = [w.encode().lower() for w in WORDS.findall(text or "")]
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_copies_equal_brute_force(docs):
    rows = [(r.doc_id, simhash(r.text)) for r in docs.collect()]
    root = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            for j, (_, b) in enumerate(rows):
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None)
             for r in set(root)}
    expected = Counter((doc_id, print_, least[root[i]]) for i, (doc_id, print_) in enumerate(rows))
    got = Counter((r.doc_id, r.print % (1 << 64), r.component_id) for r in similar_prints.near_copies(docs).collect())
    assert got == expected
    assert similar_prints.keep_one(docs).count() == len(set(root))


def test_masked_runs_link_like_pairs():
    pick = np.random.default_rng(3)
    values = np.unique(pick.integers(0, 1 << 16, 400, np.uint64)) | np.uint64(0xABC << 40)
    node, low = similar_prints.close_runs(values)
    links = {(int(a), int(b)) for a in values for b in values if (int(a) ^ int(b)).bit_count() <= 2}
    root = {int(v): int(v) for v in values}
    for _ in values:
        changed = False
        for a, b in links:
            if root[a] > root[b]:
                root[a], changed = root[b], True
        if not changed:
            break
    assert dict(zip(node.tolist(), low.tolist())) == root


def test_quality_measures(docs):
    for row in quality_rules.judge(docs, report=quality_rules.MEASURES).collect():
        words = WORDS.findall(row.text or "")
        assert (row.quality.n_words, row.quality.word_chars) == (len(words), sum(map(len, words)))
        assert row.quality.kept == (len(words) >= 50)
    measured = quality_rules.Measured("a b c a b c x\nline\nline\n\n# $")
    assert (measured.n_repeat_words, measured.n_dup_lines, measured.n_symbols) == (6, 1, 2)


def test_abusive_words_are_learned_from_labels(spark):
    # Invented insults: words that begin with "zwor", in texts labelled abusive.
    rows = [(i, prose(i, 80) + (f" Zwor{prose(i, 1)}, zwor{prose(i + 900, 1)}!" if i % 4 == 0 else ""), i % 4 == 0)
            for i in range(200)]
    rows += [(i, None, None) for i in (None, 900)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, bad boolean")
    labels = table.where("doc_id < 100 or doc_id is null").select("doc_id", F.col("bad").cast("int").alias("toxic"))
    abuse = quality_rules.learn_abuse(table, labels)
    assert abuse == {"zwor"}
    judged = quality_rules.judge(table.where("doc_id between 100 and 199"), abuse=abuse).collect()
    assert all(row.quality.kept != row.bad for row in judged)
    assert quality_rules.learn_abuse(table, labels.where("toxic = 0")) == set()


def test_long_clean_texts_may_hold_abusive_words_by_chance(spark):
    # Invented insults: words that begin with "zwor". Clean texts hold one in about 2,000 words.
    def text(i, n, insults):
        return " ".join([prose(i, n), *(f"zwor{prose(i + 10_000 * k, 1)}{k}" for k in range(1, insults + 1))])

    rows = [(i, text(i, 500, i % 4 == 0), 0) for i in range(80)]
    rows += [(100, text(100, 8000, 3), None), (101, text(101, 8000, 40), None), (102, text(102, 100, 3), None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    chance = quality_rules.measure_abuse_chance(table, table, frozenset({"zwor"}))
    assert 1 / 3000 < chance < 1 / 1000
    judged = quality_rules.judge(table, abuse=frozenset({"zwor"}), abuse_chance=chance).where("doc_id >= 100").collect()
    assert {row.doc_id: row.quality.rejected_by for row in judged} == {100: None, 101: "abusive", 102: "abusive"}
    assert quality_rules.measure_abuse_chance(table, table.limit(0), frozenset({"zwor"})) == quality_rules.ABUSE_CHANCE


def test_forms_of_one_abusive_word_count_once():
    # Made-up notices: one word of abuse and its plural, and two words of it.
    abuse = frozenset({"clow", "tras"})
    for words, abusive in (("clown clowns", False), ("trash trashcans", False), ("clown trash", True)):
        assert quality_rules.Measured(f"{prose(1, 200)} {words}", abuse).is_abusive == abusive


def test_cascade_order_depends_on_the_texts_alone(spark):
    texts = [prose(i, 60) for i in range(300)] + ["short"] * 500 + [f"{prose(i, 60)} {'# ' * 30}" for i in range(200)]
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    samples = [quality_rules.draw_sample(table.repartition(n), 200) for n in (1, 7)]
    assert samples[0] == samples[1] and len(set(samples[0])) == 200
    order = [rule.name for rule in quality_rules.cascade_order(samples[0], quality_rules.RULES)]
    assert order[0] == "symbols" and sorted(order) == sorted(rule.name for rule in quality_rules.RULES)


def test_mixture_stays_within_one_block(spark):
    rows = [(i, "a" if i % 10 < 5 else "b" if i % 10 < 8 else None) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string")
    placed = sorted(source_mixing.mix_positions(table, shares={"a": 2, "b": 3}, bucket_rows=100).collect(),
                    key=lambda r: r.mix_position)
    assert [r.mix_position for r in placed] == list(range(600)) and len({r.doc_id for r in placed}) == 600
    total, seen = Counter(r.source for r in placed), Counter()
    share = {r.source: r.mix_share / 6 for r in placed}
    for place, row in enumerate(placed, 1):
        seen[row.source] += 1
        if any(seen[s] == total[s] for s in total):
            break
        assert all(abs(seen[s] - place * share[s]) < 1 for s in total)


def test_windows_follow_the_mixture_over_several_files(spark, tmp_path):
    rows = [(i, prose(i, 400 if i % 10 else 20), "b" if i % 10 else "a") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    source_mixing.mixed(table, files=100).write.parquet(f"{tmp_path}/mixed")
    packed = corpus_pipeline.pack_windows(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").collect()
    place = {row.doc_id: row.mix_position for row in source_mixing.mix_positions(table).collect()}
    stretches = defaultdict(list)
    for row in packed:
        stretches[row.sequence_id >> 40].append(place[row.doc_id])
    in_order = [stretches[k] for k in sorted(stretches)]
    assert {row.doc_id for row in packed} == set(place)
    assert len(in_order) > 1 and all(max(a) < min(b) for a, b in zip(in_order, in_order[1:]))


def test_secrets_by_pattern_and_format():
    digits = random.Random(5)
    # Invented credentials, made up for this test.
    examples = ["".join(digits.choices("0123456789abcdef", k=40)) for _ in range(200)]
    learned = secret_formats.Automaton(examples)
    fresh = [learned.likelihood("".join(digits.choices("0123456789abcdef", k=40))) for _ in range(50)]
    assert sum(score > learned.likelihood("mail2.example.com") for score in fresh) == 50
    text = f'é Token: "{examples[0]}" api_key=abc secret = hunter2! AKIA{"A1" * 8}'
    spans = [(kind, text[start:end]) for kind, start, end in secret_formats.secret_spans(text, [])]
    assert spans == [("assign", f'Token: "{examples[0]}'), ("hex", examples[0]), ("assign", "secret = hunter2"),
                     ("access", "AKIA" + "A1" * 8)]


def test_credentials_beside_names_and_other_credentials(spark):
    # Invented credentials, made up for this test.
    pick = random.Random(6)
    for size in (40, 12):
        made = ["".join(pick.choices("0123456789abcdef", k=size)) for _ in range(305)]
        known = spark.createDataFrame([(f"token={value}",) for value in made[5:]], "text string")
        formats = secret_formats.learn_formats(known)
        a, b, c, d, e = (value[:size // 2] + "7a" + value[size // 2 + 2:] for value in made[:5])
        upper = "AKIA" + "A1" * 8
        texts = [f"AWS_SECRET_ACCESS_KEY={a}", f"client_key={b};", f"{upper}/{c}", f"see {d}.", f"x={e}/mail2.example.com"]
        cleaned = secret_formats.redact(spark.createDataFrame([("\n".join(texts),)], "text string"), formats=formats).first().text
        mark = secret_formats.REDACTED
        assert cleaned.split("\n") == [f"AWS_SECRET_ACCESS_KEY={mark}", f"client_key={mark};", f"{mark}/{mark}", f"see {mark}.",
                                       f"x={mark}/mail2.example.com"]


def test_formats_learn_lengths_and_parts():
    # Invented credentials, made up for this test: groups of hex digits joined by hyphens.
    pick = random.Random(9)
    made = lambda *sizes: "-".join("".join(pick.choices("0123456789abcdef", k=size)) for size in sizes)
    learned = secret_formats.learn_format([made(8, 4, 4, 12) for _ in range(200)])
    likely = lambda text: learned.automaton.likelihood(text) >= learned.least
    assert sum(likely(made(8, 4, 4, 12)) for _ in range(100)) >= 95
    assert not any(likely(made(*sizes)) for sizes in [(31,), (4, 8, 4, 12), (8, 4, 4), (8, 4, 4, 20)] for _ in range(100))
    # This kind matches no fixed pattern, so only its format can find it.
    hidden = made(8, 4, 4, 12)
    text = f"python313 and windows11, see section12 of mail2.example.com: {hidden}."
    assert not secret_formats.secret_spans(text, [])
    assert [text[a:b] for _, a, b in secret_formats.secret_spans(text, [learned])] == [hidden]


def test_words_beside_numbers_are_no_credentials(spark):
    # Invented passwords, made up for this test.
    known = spark.createDataFrame([(f"password={word}{i}",) for word in ("winter", "dragon", "monkey") for i in range(90, 300)],
                                  "text string")
    text = "python313 and windows11, see section12"
    assert secret_formats.redact(spark.createDataFrame([(text,)], "text string"),
                                 formats=secret_formats.learn_formats(known)).first().text == text


def test_fingerprints_estimate_likeness(docs):
    near = fingerprints.near_copies_of(docs.where("doc_id = 1"), docs).collect()
    assert {row.doc_id for row in near} == {2, 3}
    a, b = prose(8, 400), prose(8, 300) + prose(9, 100)
    exact = set(fingerprints.shingles(a).tolist()), set(fingerprints.shingles(b).tolist())
    slots = [np.frombuffer(fingerprints.signature(text), "<u2") for text in (a, b)]
    assert abs((slots[0] == slots[1]).mean() - len(exact[0] & exact[1]) / len(exact[0] | exact[1])) < 0.15


def test_archives_round_trip(spark):
    html = ["<p>é</p>", "", None, "<p>é</p>", "x" * 3_000_000]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id bigint, html string")
    marked = web_archives.mark_revisits(pages)
    assert {r.page_id: r.first_id for r in marked.collect()} == {0: None, 1: None, 2: 1, 3: 0, 4: None}
    chunks = web_archives.read_archives(web_archives.write_archives(marked.select(
        F.concat(F.lit("urn:p:"), "page_id").alias("record_id"), F.lit("http://a b").alias("uri"),
        F.col("html").alias("payload"), F.concat(F.lit("urn:p:"), "first_id").alias("refers_to")))).collect()
    body = defaultdict(bytes)
    for row in sorted(chunks, key=lambda r: r.chunk_no):
        body[row.record_id] += bytes(row.chunk)
        assert row.digest_so_far == web_archives._base32(hashlib.sha1(body[row.record_id]).digest())
    assert body["urn:p:4"] == html[4].encode() and body["urn:p:0"] == html[0].encode() and body["urn:p:3"] == b""
    assert max(row.chunk_no for row in chunks) == 2


def test_main_text_leaves_page_furniture():
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class='content'><h2>A &amp; B</h2>"
            "<div><p>Some long <b>text</b>\n here.<p>Short.</div></div><div id=comments><p>A reader's long comment, set apart."
            "</div><footer>&copy;</footer>")
    assert main_text.main_text(page) == "A & B\nSome long text here.\nShort."
    assert main_text.main_text(None) == main_text.main_text("<script>x</script>") == ""


def test_main_text_in_what_looks_like_furniture():
    nav, text = "<div class=menu><a href=x>Home</a> <a href=y>News</a></div>", [prose(i, 60) for i in range(4)]
    story = "".join(f"<p>{part}</p>" for part in text)
    for page in (f"<html><head><title>T</title><meta charset=utf-8><body>{nav}<div>{story}</div></body></html>",
                 f"<head><title>T</title>{nav}<div>{story}</div>",
                 f"<body><form action=x>{nav}<div>{story}</div><input type=hidden></form></body>",
                 f"<body>{nav}<div class='content no-sidebar'>{story}</div></body>",
                 f"<body>{nav}<div class='page-banner-layout'><div>{story}</div></div></body>",
                 f"<body>{nav}<div class=elementor-widget-container>{story}</div></body>"):
        assert main_text.main_text(page) == "\n".join(text)
    assert main_text.main_text(f"<article><p>{text[0]}</p></article><div class=related>{story}</div>") == text[0]


def test_main_text_takes_in_all_sections():
    parts = [[prose(10 * i + j, 60) for j in range(8)] for i in range(3)]
    sections = "".join(f"<h2>Part {i}</h2><div>{''.join(f'<p>{p}</p>' for p in part)}</div>" for i, part in enumerate(parts))
    links = "<ul>" + "<li><a href=x>Some other page</a></li>" * 9 + "</ul>"
    expected = "\n".join(line for i, part in enumerate(parts) for line in (f"Part {i}", *part))
    assert main_text.main_text(f"<body>{links}<div id=page>{sections}</div>{links}<div>Imprint</div></body>") == expected


def _pages_with_distractions():
    """Pages whose article is told by its density, each with its text."""
    text = [prose(i, 60) for i in range(6)]
    story, expected = "".join(f"<p>{part}</p>" for part in text), "\n".join(text)
    teaser = "<div class=box><h3>More</h3><p>Read our other story today.</p><a href=x>Read on</a></div>"
    return {
        f"<body><main><article>{story}</article>{teaser}</main></body>": expected,
        f"<body><main><h1>T</h1><div class=lead><p>{text[0]}</p></div><div>{story}</div>{teaser}</main></body>": f"T\n{text[0]}\n{expected}",
        f"<body><table><tr><td><p>Home</p><p>News</p></td><td><h1>T</h1>{story}</td></tr></table></body>": f"T\n{expected}",
        f"<body><section>{story}</section><section><h2>Next</h2><p>The vote is on Friday.</p></section><div>Imprint</div></body>":
            f"{expected}\nNext\nThe vote is on Friday.",
    }


def test_density_tells_the_article_from_what_lies_beside_it(monkeypatch):
    pages = _pages_with_distractions()
    assert {page: main_text.main_text(page) for page in pages} == pages
    # With densities that mean nothing, the articles are no longer found.
    measured, chance = main_text._densities, random.Random(1)
    monkeypatch.setattr(main_text, "_densities", lambda page: ([chance.random() for _ in page.tags], *measured(page)[1:]))
    assert sum(main_text.main_text(page) != text for page, text in pages.items()) >= 3


def test_main_text_of_malformed_pages():
    story = f"<article><p>{prose(1, 60)}</p></article>"
    for broken in ("<![foo[x]]>", "<![endif]-->", "<!x>", "<?php echo 1 ?>", "</>", "<![CDATA[x]]>"):
        assert main_text.main_text(f"<body>{broken}{story}") == prose(1, 60)
    for cut in ("<![", "<!", "<!--", "<a href='", "&#x", "</", "<![foo["):
        assert isinstance(main_text.main_text(story + cut), str)
    assert main_text.main_text("<div>" * 20_000 + "deep") == "deep"


def test_words_of_switched_text_get_their_language(spark, small):
    labelled = spark.read.parquet(f"{small}/documents.parquet")
    tagger = language_id.fit_tagger(labelled.where("doc_id % 5 != 0"), texts_each=60)
    held = labelled.where("doc_id % 5 = 0").withColumnRenamed("doc_id", "id")
    found = language_id.add_language(held, tagger).select((F.col("language.label") == F.col("lang")).cast("int").alias("ok"))
    assert found.agg(F.avg("ok")).first()[0] > 0.95
    text = {r.lang: " ".join(r.text.split()[:30]) for r in held.where("length(text) > 900").collect()}
    _, _, chance = language_id.word_languages([text["en"] + " " + text["de"]], tagger)
    best = [tagger.languages[k] for k in chance.argmax(axis=1)]
    assert best[:30].count("en") > 24 and best[30:].count("de") > 24
    odd = language_id.add_language(spark.createDataFrame([(None,), ("12 !",)], "text string"), tagger).collect()
    assert [(r.language.label, r.language.score) for r in odd] == [("und", 0.0)] * 2


def test_likelihoods_match_counts_and_beat_them(spark, small):
    table = spark.read.parquet(f"{small}/documents.parquet").where("doc_id < 300")
    rows = language_model.score_documents(table, F.col("doc_id") % 10 != 0).collect()
    texts = {r.doc_id: language_model.words_of(r.text) for r in table.collect()}
    seen = Counter(w for i, words in texts.items() if i % 10 for w in words)
    total = seen.total()
    for row in rows:
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in texts[row.doc_id])
        assert row.base_score == pytest.approx(base) and row.n_known == sum(seen[w] > 0 for w in texts[row.doc_id])
    held = [row for row in rows if not row.learned]
    assert sum(row.score for row in held) > sum(row.base_score for row in held)


def test_word_probabilities_sum_to_one(spark):
    texts = ["a b c", "a b", "b b zz yz", "zz xz a"] * 3
    docs = spark.createDataFrame([(i, text, True) for i, text in enumerate(texts)], "doc_id bigint, text string, learned boolean")
    counts = language_model.count_words(docs)
    vocabulary = language_model.make_vocabulary(counts, counts.agg(F.sum("n")).first()[0])
    runs = language_model.count_runs(docs, spark.sparkContext.broadcast(vocabulary)).toArrow()
    model = language_model.fit_model(runs["run"].to_numpy(), runs["n"].to_numpy(), vocabulary.unit_class)
    assert np.allclose((10.0 ** model.classes).sum(axis=1), 1, atol=1e-4)
    inside = 10.0 ** model.units.astype(float)
    for members in (np.flatnonzero(vocabulary.unit_class == c) for c in range(language_model.CLASSES)):
        assert not len(members) or np.allclose(inside[:, members].sum(axis=1), 1, atol=1e-4)
    place, classes, units = vocabulary.find([*vocabulary.common, b"unseen"])
    assert len(set(units[:-1])) == len(vocabulary.common) and units[-1] == language_model.OWN_UNIT + classes[-1]


def test_language_model_of_one_very_long_text(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i % 7}" for i in range(160_000))), (2, None)], "doc_id bigint, text string")
    rows = {row.doc_id: row for row in language_model.score_documents(docs, F.col("doc_id") == 1).collect()}
    assert rows[1].n_tokens == 160_001 and rows[2].n_tokens == rows[2].n_known == 1
    assert rows[1].score > rows[1].base_score
    assert language_model.score_documents(docs.limit(0), F.lit(True)).collect() == []


def test_packing_takes_a_million_blanks(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(1, "x" + " " * 1_100_000 + "y")], "doc_id bigint, text string")
    pieces = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    assert sum(piece.length for piece in pieces) == pieces[0].doc_tokens > 1_000_000


def test_tiny_pieces_fill_windows():
    window = packing.fit_windows(np.ones(300_000, np.int64), 2048)
    assert np.bincount(window).max() <= 2048 and window.max() + 1 == -(-300_000 // 2048)
