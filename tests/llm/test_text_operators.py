"""Operators for text corpora against plain versions on small made-up corpora."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from flowlens.llm import (decontamination, fingerprints, licenses, mixing, near_duplicates, personal_data,
                          repeated_passages, token_codes, toxicity, web_archive)

SCHEMA = "doc_id long, text string, lang string, source string, id long, part int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def corpus() -> list[tuple]:
    """Made-up documents with copies, edits, nulls, a wordless and a long text, and columns whose names clash."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(60), text(150).split()
    texts = [text(rng.randint(1, 90)) for _ in range(40)] + [None, "", " \n\t ", "one two", "one two", text(30_000)]
    texts += [f"{text(20)}\n{passage} {text(15)}" for _ in range(12)] + [" ".join(base)] * 5
    for _ in range(25):
        edited = list(base)
        for _ in range(rng.randint(0, 6)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append(" ".join(edited))
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", 7, 1) for i, t in enumerate(texts)]
    return rows + [rows[5], (None, text(40), None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


def with_ids() -> list[tuple[int, str]]:
    return [(i, t or "") for i, t, *_ in corpus() if i is not None]


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, t in with_ids():
        w = t.lower().split()
        sets[i] = {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 4).collect() if r.doc_id is not None}
    assert got == {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_repeated_passages_equal_a_window_table(docs):
    seen, want = {}, {}
    rows = sorted(((-1 if i is None else i), t or "") for i, t, *_ in corpus())
    for i, t in sorted(set(rows)):
        w = t.split()
        gone = [False] * len(w)
        for j in range(len(w) - 19):
            key = tuple(w[j : j + 20])
            if key in seen:
                gone[j : j + 20] = [True] * 20
            seen[key] = True
        want[i, len(w)] = (sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    got = {(-1 if r.doc_id is None else r.doc_id, r.n_words): (r.n_removed, r.text) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert got == want


def test_codes_give_back_every_id():
    ids = np.random.default_rng(1).choice([3, 255, 256, 49_000, 2**24, 2**32 - 1], 3000).astype(np.uint32)
    codes = token_codes.TokenCodes(token_codes.encode(ids))
    assert len(codes) == len(ids) and [codes[i] for i in range(0, 3000, 7)] == ids[::7].tolist()
    assert (codes.range(511, 2050) == ids[511:2050]).all()
    assert len(token_codes.TokenCodes(token_codes.encode(ids[:0]))) == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_token_table_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer, at, want = Tokenizer.from_file(TOKENIZER), 0, []
    for i, t in sorted((-1 if i is None else i, t or "") for i, t, *_ in corpus()):
        ids = [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
        want.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    token_codes.write_tokens(docs, str(tmp_path / "tokens"), TOKENIZER, 1)
    got = token_codes.read_documents(spark, str(tmp_path / "tokens")).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == want


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
@pytest.mark.parametrize("text", ["it's I'M x's.", "ΑΣ. Σ, ß", "áb. é ½x", "__ a'b' ''s", "中文。 x y", "<|endoftext|> 12,3. $5%", "İ. xİ#"])
def test_word_by_word_ids_equal_whole_text_ids(text):
    tokenizer = token_codes.word_tokenizer(TOKENIZER)
    assert np.frombuffer(tokenizer([text.encode()])[0], "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_rare_words_do_not_fill_the_memory_of_a_tokenizer(monkeypatch):
    monkeypatch.setattr(token_codes, "RECENT_BYTES", 100_000, raising=False)
    tokenizer = token_codes.WordTokenizer(TOKENIZER)
    for i in range(0, 20_000, 400):
        text = " ".join(f"The word{n:x}, and Number-{n}." for n in range(i, i + 400))
        assert np.frombuffer(tokenizer([text.encode()])[0], "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(tokenizer.words) + len(tokenizer.words.older) < 6_000
    assert b"and" in tokenizer.words


def test_fingerprints_recover_changed_passages():
    texts = [(t or "").encode() for _, t, *_ in corpus()]
    edited = [t[: len(t) // 2] + b" and more" for t in texts]
    a, b = fingerprints.passages(texts), fingerprints.passages(edited)
    pair, digest, sign = fingerprints.differences(a, b)
    for i in range(len(texts)):
        mine, other = (set(p.digest[p.doc == i].tolist()) for p in (a, b))
        assert {(d, s) for p, d, s in zip(pair.tolist(), digest.tolist(), sign.tolist()) if p == i} == {
            *((d, 1) for d in mine - other), *((d, -1) for d in other - mine)}
    assert (fingerprints.likeness(a, a) == 1).all()


def test_documents_are_compared_with_the_next_one(docs):
    rows = sorted(((-1 if i is None else i, t or "") for i, t, *_ in corpus()), reverse=True)
    want = set()
    for (i, t), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(t) // 2
        want.add((i, len(t), hashlib.sha256((t[: len(t) - half] + following[:half]).encode()).hexdigest()))
    got = fingerprints.with_next(docs).mapInArrow(fingerprints._compare_versions, fingerprints.VERSIONS).collect()
    assert {(-1 if r.id < 0 else r.id, r.n_chars, r.edited_sha256) for r in got} == want


def test_licences_and_personal_data(spark):
    # Addresses and numbers are made up for the test.
    texts = ["Released under the MIT License. Not the GNU General Public License, nor CC-BY cc by", None, "", "mit  LICENSES mit-license",
             "a@b.c.d x_y@z.org, 1.2.3.256 10.0.0.1.7, 4111 1111-1111 1111, 4111111111111112, +1 (555) 010-9999 +12", "é @ ü a@b é@ü.de 1-2 3  4"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.places, r.base_labels) for r in licenses.scan_licenses(docs).collect()}
    assert found[0] == (16, [3, 7, 12, 14], ["cc-by", "gpl", "mit"]) and found[1] == found[2] == (0, [], []) and found[3] == (4, [2], ["mit"])
    spans = {r.doc_id: [(personal_data.KINDS[s.kind], s.value) for s in r.spans if s.rule == 1] for r in personal_data.find_personal_data(docs).collect()}
    assert spans[4] == [("email", "a@b.c.d"), ("email", "x_y@z.org"), ("ip", "10.0.0.1"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert spans[1] == spans[2] == spans[5] == []
    for row in personal_data.find_personal_data(docs).collect():
        assert all((texts[row.doc_id])[s.start : s.end] == s.value for s in row.spans)


def test_questions_with_other_values_are_found(spark):
    question = "Tom has 5 apples and buys 7 more apples today. How many apples does Tom have after 3 days?"
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    texts = {1: f"before {question} after", 2: question.replace("Tom", "Anna").replace("5", "12"), 3: question.replace("Tom", "Anna", 1),
             4: "Nothing of the kind is written here, only 5 apples", 5: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_changed for r in decontamination.find_contamination(docs, items).collect()}
    assert found == {(1, 1): 0, (2, 1): 2}


QUESTION = ("On the first morning Tom packs 14 red boxes for the old market near the river and then Tom walks "
            "slowly along the road until he has sold 14 of them to people")


def found_in(spark, question: str, texts: list[str]) -> set[int]:
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id for r in decontamination.find_contamination(docs, items).collect()}


def test_edited_copies_and_later_occurrences_are_found(spark):
    mixed_up = QUESTION.replace("Tom", "Anna", 1)
    assert found_in(spark, QUESTION, [QUESTION.replace("old market", "old town market"), QUESTION.replace("the old", "old"),
                                      f"{mixed_up}. {QUESTION}", mixed_up]) == {0, 1, 2}


def test_names_and_units_in_any_case_are_found(spark):
    question = "Every single day before lunch the runner called John covers 12 km along the quiet river and then walks home"
    assert found_in(spark, question, [question.replace("John", "john"), question.replace("John", "JOHN").replace("km", "KM"),
                                      question.replace("John", "Oluwaseun"), question.upper(), question.replace("John", "nobody")]) == {0, 1, 2, 3}


def test_short_items_and_documents_without_id_are_searched(spark):
    items = spark.createDataFrame([(1, "What is 7 + 5?"), (2, "12 13 14 15 16 17"), (3, QUESTION)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "So what is 7+5, then"), (2, "what is 7 + 6"), (3, "11 12 13 14 15 16 17 18"), (None, f"Now: {QUESTION}"),
                                  (None, "something else")], "doc_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, items).collect()]
    assert sorted(found, key=str) == [(1, 1), (3, 2), (None, 3)]


def test_toxicity_is_learned_and_folded(spark):
    # Invented abusive words stand in for real ones.
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["good", "day", "tree", "house", "river"], k=30)) + (" you grobnik" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.drop("toxic"), docs.select("doc_id", "toxic"), least_documents=1)
    tests = {"what a GR0BNIK day": True, "grоbnik!": True, "a good day by the river": False, "": False, None: False}
    got = spark.createDataFrame([(t,) for t in tests], "text string").select("text", lexicon.score("text").alias("p")).collect()
    assert {r.text: r.p >= 0.3 for r in got} == tests
    assert not toxicity.learn_lexicon(docs.drop("toxic"), docs.select("doc_id", "toxic").where("toxic = 0")).weights


def test_long_texts_with_a_few_harmless_words_are_not_toxic(spark):
    # Invented abusive words stand in for real ones.
    rng = random.Random(3)
    plain = lambda n: " ".join(rng.choices(["good", "day", "tree", "house", "river"], k=n))
    rows = [(i, plain(rng.randint(20, 200)) + (" you grobnik" * rng.randint(1, 5) if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.drop("toxic"), docs.select("doc_id", "toxic"), least_documents=1)
    book = " grobnik ".join(plain(10_000) for _ in range(9))
    got = spark.createDataFrame([(book,), (plain(40) + " you grobnik" * 3,)], "text string").select(lexicon.score("text").alias("p")).collect()
    assert [r.p >= 0.3 for r in got] == [False, True]


def test_near_duplicate_stage_keeps_different_texts_without_ids(spark):
    texts = [" ".join(f"{w}{i}" for i in range(30)) for w in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[0]), (2, texts[2]), (2, texts[3]), (2, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == texts


def test_scarce_documents_are_repeated_to_their_weight(spark):
    rows = [(i, f"text {i}", (1, 0, 1.0, w)) for i, w in enumerate([1.0] * 500 + [2.5] * 1000)]
    mixed = spark.createDataFrame(rows, "doc_id long, text string, mix struct<n_tokens: long, topic: int, probability: double, weight: double>")
    got = [r.doc_id for r in mixing.repeat_by_weight(mixed).collect()]
    assert sorted(i for i in got if i < 500) == list(range(500)) and len(got) - 500 == pytest.approx(2500, abs=80)


def test_raking_meets_every_margin(spark):
    cells = spark.createDataFrame([(a, b, 10 * (i + 1) * (j + 2)) for i, a in enumerate("xyz") for j, b in enumerate("pq")], "source string, lang string, tokens long")
    raked = mixing.rake(cells, {"source": {"x": 2, "y": 1, "z": 1}, "lang": 0.0}).collect()
    total = lambda c, v: sum(r.share for r in raked if r[c] == v)
    assert total("source", "x") == pytest.approx(0.5) and total("lang", "p") == pytest.approx(0.5)


def test_mixing_keeps_columns_and_odd_rows(docs):
    got = mixing.mix(docs).collect()
    assert got and set(SCHEMA.replace(",", "").split()[::2]) < set(got[0].asDict())
    assert all(0 < r.mix.probability <= 1 and r.mix.n_tokens > 0 for r in got)


def test_archive_records_link_to_their_response(spark):
    page = "<html lang=en><head><title>A &amp; b</title></head><body><script>x='<p>'</script><p>One<b>two</b></p><a href='/n'>next</a></body></html>"
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None)], "page_id long, url string, html string")
    rows = {(r.page_id, r.record_type): r for r in web_archive.derive_records(pages).collect()}
    assert len(rows) == 4 and rows[1, "conversion"].block == "Onetwo\nnext"
    assert rows[1, "metadata"].block == "title: A & b\r\nlanguage: en\r\noutlink: /n\r\n" and rows[2, "conversion"].block == ""
    for r in rows.values():
        assert f"WARC-Refers-To: {r.refers_to}\r\n" in r.header and re.search(rf"Content-Length: {len(r.block.encode())}\r\n", r.header)
        assert r.block_digest == web_archive.digest(r.block.encode())


@pytest.mark.parametrize("start", ["<body>", "", "</head><body>"])
def test_text_after_an_unclosed_head_is_kept(start):
    page = f"<html><head><meta charset=utf-8><title>A</title><script>x='<p>no</p>'</script><!-- <p> -->{start}<p>One</p><a href=/n>next</a>"
    assert web_archive.page_text(page) == "One\nnext" and "outlink: /n" in web_archive.page_metadata(page)


def test_long_texts_full_of_matches(spark):
    # Made-up runs that would overflow a stack, or take quadratic time, in careless patterns.
    texts = ["1." * 100_000, "1," * 100_000 + "a", "a@" + "b." * 50_000, "7" * 100_000, "+1(" * 50_000, "mail a@b.example " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert [len([s for s in found[i] if s.rule == 1]) for i in range(6)] == [25_000, 0, 1, 0, 0, 3000]
    assert [s.start for s in found[5]] == [17 * i + 5 for i in range(3000)]
    assert decontamination.find_contamination(docs, items).count() == 0
    for part in ("<a ", "<title>", "<meta ", "<!--", "<a href=x>", "<head>", "<head ", "<head><title>", "<head><meta "):
        assert web_archive.page_text(part * 50_000) is not None and web_archive.page_metadata(part * 50_000) is not None


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.near_duplicates(none), repeated_passages.remove_repeated_passages(none), licenses.scan_licenses(none),
                   personal_data.find_personal_data(none), decontamination.find_contamination(none, items), mixing.mix(none),
                   fingerprints.with_next(none)):
        assert result.count() == 0
