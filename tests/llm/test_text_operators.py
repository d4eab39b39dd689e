"""Corpus operators on small invented rows, against plain versions of the same rules."""

import os
import random
import re
import textwrap
import time
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from vellum.llm import bestfit, decontaminate, digests, edit_survival, language, language_model, licenses, packing, recurrent, simhash, surrogates, token_files
from vellum.llm.tokens import WordTokenizer

SCHEMA = "doc_id bigint, text string, hits string, row string"
# Made up for the tests, with clashing column names, nulls, repeats and one long text.
PROSE = ["the cat sat on the mat and looked at the moon over the quiet hills", "le chat est sur la table et regarde la lune avec un air très étrange"]
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "word"), (5, "ünï çødé"), (6, PROSE[0]), (7, PROSE[0]), (7, PROSE[0]), (None, PROSE[1]), (8, "long words " * 9000)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "h", None) for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("plain", [False, True])
def test_word_by_word_ids_equal_the_whole_text(tokenizer, plain):
    texts = ["It's 12.5, 'S. x's… İstanbul ΣΑΣ ΟΔΟΣ, Ŀl e\u0301t\u0301é fin!!! 42$$$ a'&& ½. ª ²) d'été... x_y_ __ don't' (mid)word", "<|endoftext|> a\x0bb\x85c ½. x². é .", *(t or "" for _, t in ODD)]
    texts += ["a <|endoftext|> b", "a<|endoftext|>b, <|ENDOFTEXT|> c", "<|startoftext|", " ".join(chr(k) + "a" + chr(k) + "." for k in range(33, 0x2FF))]
    own = Tokenizer.from_file(tokenizer)
    own.encode_special_tokens = plain
    want = [own.encode(t, add_special_tokens=False).ids for t in texts]
    words = WordTokenizer(tokenizer, plain)
    for _ in range(2):  # new words, and known ones
        assert [np.frombuffer(i, "<u4").tolist() for i in words.encode(texts)] == want


def test_benchmark_hits_match_a_plain_search(spark, odd, monkeypatch):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(30)]
    items = [(str(k), " ".join(rng.choices(words, k=n))) for k, n in enumerate([1, 3, 12, 13, 14, 40])] + [("7", None), ("8", "..."), (None, "cat sat"), ("3b", "mat AND looked")]
    docs = [(k, " ".join(rng.choices(words, k=30)) + ". " + items[k % 6][1].upper() + " " + " ".join(rng.choices(words, k=k))) for k in range(40)]
    frame = spark.createDataFrame([(i, t, "h", None) for i, t in docs], SCHEMA).union(odd)
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def expected(text):
        mine, hit, found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), set(), set()
        for item, body in items:
            own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (body or "").lower())
            for a in range(max(1, len(own) - 12)) if own else ():
                window = own[a : a + 13]
                for k in range(len(mine) - len(window) + 1):
                    if mine[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        found |= {item} - {None}
        return len(mine), len(hit), sorted(found)

    want = Counter((i, t, repr(expected(t))) for i, t in docs + ODD)
    for size in (250_000, 20):  # one block, and several
        monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", size)
        rows = decontaminate.mark_hits(frame, benchmark, name="found").withColumn("n_hit", decontaminate.hit_words("found")).collect()
        assert Counter((r.doc_id, r.text, repr((r.found.n_words, r.n_hit, r.found["items"]))) for r in rows) == want
    kept = decontaminate.drop_contaminated(odd, benchmark)
    assert kept.columns == odd.columns and kept.count() == 7
    cut = {r.doc_id: r.text for r in decontaminate.cut_spans(odd, benchmark).collect()}
    assert cut[6] == "the  on the  at the moon over the quiet hills" and cut[1] is None


def test_near_duplicate_components_match_all_pairs(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(30)})
    rows = [(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(rows, "id bigint, fingerprint bigint")).collect()

    def groups(pairs):
        label = list(range(len(prints)))
        for a, b in pairs:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
        return label

    every = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert groups([(r.src, r.dst) for r in links]) == groups(every)
    assert len(links) < 5 * len(prints)


def test_one_near_duplicate_stays(odd):
    kept = simhash.keep_one(odd)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 6, 8]


def test_rows_that_share_an_id_but_not_a_text_both_stay(spark):
    long = [" ".join(random.Random(k).choices(PROSE[0].split() + PROSE[1].split(), k=60)) for k in range(3)]
    rows = [(1, long[0]), (1, long[1]), (2, long[1]), (3, long[2]), (3, long[2]), (None, long[0]), (None, "alone here")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert Counter(map(tuple, simhash.keep_one(frame).collect())) == Counter([(1, long[0]), (1, long[1]), (3, long[2]), (None, "alone here")])
    assert [(r.id, r.component) for r in simhash.near_duplicates(frame.where("doc_id > 1")).orderBy("id").collect()] == [(2, 2), (3, 3), (3, 3)]


def plain_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    runs = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints_equal_a_plain_version(spark):
    rows = [(k, t) for k, (_, t) in enumerate(ODD)]
    found = simhash.fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.id: r.fingerprint % 2**64 for r in found} == {k: plain_fingerprint(t) for k, t in rows}


def test_language_sample_takes_rows_not_ids(spark):
    rows = [(1, f"{PROSE[0]} {k}", "en") for k in range(3000)] + [(2, PROSE[1], "fr")] * 3000
    found = language.sample(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "doc_id", "text", "lang", 200)
    assert Counter(label for label, *_ in found) == {"en": 100, "fr": 1}


def test_empty_tables(spark, tokenizer):
    none = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    items = spark.createDataFrame([("1", "a b")], "item_id string, text string")
    assert language.train(none).languages == []
    empty = [edit_survival.edit_survival(none), simhash.near_duplicates(none), simhash.keep_one(none), decontaminate.mark_hits(none, items), surrogates.replace_personal_data(none, b"key")]
    empty += [licenses.scan(none), packing.packed_rows(none, tokenizer), bestfit.pack(bestfit.pieces_of(none, tokenizer)), language.keep_recognised(none)]
    assert [df.count() for df in empty] == [0] * len(empty)


def test_likeness_does_not_jump_with_length(spark):
    rng = random.Random(12)
    text = "".join(rng.choices("abcdefghij klmnop", k=600))
    ranks = digests.rarity_ranks(spark.createDataFrame([(text,)], "text string"))
    for n in (200, 240, 250, 255, 260, 500, 505, 511, 515):
        one, more, other = digests.fingerprints([text[:n], text[: n + 10], text[::-1][:n]], ranks)
        assert digests.likeness(one, more) > 0.7 and digests.likeness(one, other) < 0.35, n


def test_languages_of_held_out_sentences(spark, odd):
    rng = random.Random(3)
    vocabulary = {"en": PROSE[0].split(), "fr": PROSE[1].split()}
    rows = [(k, " ".join(rng.choices(vocabulary[lang], k=12)), lang) for k in range(200) for lang in ("en", "fr")]
    model = language.train(spark.createDataFrame(rows[:300] + [(999, None, "en"), (998, "x", None)], "doc_id bigint, text string, lang string"))
    found, scores = model.predict([t for _, t, _ in rows[300:]])
    assert found == [lang for *_, lang in rows[300:]] and all(0.5 < s < 1 for s in scores)
    assert model.predict(["", "12 ...", PROSE[1]])[0] == ["und", "und", "fr"]
    assert model.predict([PROSE[1]]) == (model.predict(["x", PROSE[1]])[0][1:], [pytest.approx(model.predict(["x", PROSE[1]])[1][1])])
    assert language.identify(odd, model).count() == len(ODD)
    assert language.train(odd.selectExpr("doc_id", "text", "row as lang")).predict(["a"]) == (["und"], [0.0])


def test_language_filter_needs_labels(odd):
    with pytest.raises(ValueError, match="label"):
        language.keep_recognised(odd.selectExpr("doc_id", "text", "row as lang"))


def test_surrogates_keep_form_and_identity(spark, odd):
    # Invented people, addresses and numbers.
    text = "Frau Anna Meier (anna.meier@mail.example.com, +49 (030) 555-0101) paid with 4111 1111 1111 1111 from 10.0.0.7. Meier left. token = 'ab12cd34ef56'"
    rows = [(20, text, None, None), (21, "Herr Иван Петров met Frau Meier, DE89 3704 0044 0532 0130 00", None, None)]
    frame = spark.createDataFrame(rows, SCHEMA).union(odd)
    got = surrogates.replace_personal_data(frame, b"key", count="n")
    assert got.columns == [*frame.columns, "n"] and got.count() == len(ODD) + 2
    new = {r.doc_id: r.text for r in got.collect()}
    assert [new[i] for i, t in ODD if i] == [t for i, t in ODD if i]
    for real in ("Anna", "Meier", "anna.meier", "555-0101", "4111 1111", "10.0.0.7", "ab12cd34ef56", "Петров", "3704"):
        assert real not in new[20] + new[21]
    name = re.match(r"Frau [A-Z]\w+ia ([A-Z]\w+) \([a-z.]+@[a-z]+\.[a-z]+\.com, \+49 \(\d{3}\) \d{3}-\d{4}\) paid with (4[\d ]{18}) from [\d.]+\. (\w+) left", new[20])
    assert name and name[1] == name[3] and f"Frau {name[1]}," in new[21]
    assert surrogates._luhn([int(c) for c in name[2] if c != " "]) == 0
    assert re.match("Herr [А-Я][а-я]+ор [А-Я][а-я]+ met", new[21]) and surrogates._iban_is_valid(new[21].split(", ")[1])


def test_phone_numbers_in_all_usual_groupings():
    # Made up for the test.
    numbers = ["+14155550123", "4155550123", "01 23 45 67 89", "+33 1 23 45 67 89", "+33 (0)1 23 45 67 89", "01.23.45.67.89", "0123456789", "01\u00a023\u00a045\u00a067\u00a089"]
    numbers += ["+4930123456", "030 12345678", "612 34 56 78", "91 123 45 67", "0033123456789", "+1 (415) 555-0123", "555-010-1234"]
    for number in numbers:
        for text in (f"Call {number}.", f"{number}, 10.0.0.7", f"tel:{number} 10.0.0.7"):
            assert number in [v for k, v in surrogates.entities(text) if k in ("phone", "card")], text
        new = surrogates.surrogate(b"key", "phone", number)
        assert new != number and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", number)
    assert surrogates.surrogate(b"key", "phone", "+14155550123")[:2] == "+1" and surrogates.surrogate(b"key", "phone", "+33123456789")[:3] == "+33"
    for other in ("2021-03-04 12:30", "01-02-2021 12:30", "01.02.2021", "1712345678", "0.4155550123", "10 20 30 40 50", "2147483647", "+10 000 000", "3500000000"):
        assert surrogates.entities(f"On {other} there") == [], other


def test_personal_data_in_digits_of_other_scripts(spark):
    # Made up for the test: phone, card and address in Arabic, Persian and Devanagari digits, and no other ones.
    latin = ["+14155550123", "4111 1111 1111 1111", "10.20.30.40", "01 23 45 67 89", "555-010-1234"]
    rows = [(k, "x " + number.translate({48 + d: zero + d for d in range(10)})) for k, (number, zero) in enumerate((n, z) for n in latin for z in (0x660, 0x6F0, 0x966))]
    got = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), b"key", count="n").collect()
    assert len(got) == len(rows)
    for r in got:
        old = rows[r.doc_id][1]
        assert r.n == 1 and r.text != old and not re.search("[0-9]", r.text)
        assert {ord(c) - int(c) for c in r.text if c.isdecimal()} == {ord(c) - int(c) for c in old if c.isdecimal()}


def test_a_person_has_one_stand_in_whatever_the_title(spark):
    # Invented people and numbers.
    rows = [(1, "Dr Anna Berg"), (2, "Frau Anna Berg"), (3, "Frau Anna Holm, Herr Kim Holm"), (4, "Prof Kim Berg")]
    new = {r.doc_id: r.text.replace(",", "").split() for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), b"key").collect()}
    assert new[1][1] == new[2][1] == new[3][1] and new[1][1].endswith("ia")
    assert new[3][4] == new[4][1] and new[4][1].endswith("os")
    assert new[1][2] == new[2][2] == new[4][2] != new[3][2] == new[3][5]


def test_numbers_that_are_no_personal_data():
    # Made up for the test, but for the numbers' forms.
    for text in ("ISBN 978-3-16-148410-0.", "Order 2023-1234-5678 shipped", "id 9807915762804490", "4111 1111 1111 1112", "x 1234 5678 9012 3456"):
        assert surrogates.entities(text) == [], text
    assert surrogates.entities("SSN 123-45-6789, card 4111 1111 1111 1111") == [("ssn", "123-45-6789"), ("card", "4111 1111 1111 1111")]
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", surrogates.surrogate(b"key", "ssn", "123-45-6789"))


def test_texts_with_very_many_entities(spark):
    # A made-up server log; searching it once for each address would take hours.
    log = "\n".join(f"10.{k // 60_000}.{k // 250 % 240}.{k % 250} user{k}@mail.example.com GET" for k in range(50_000))
    start = time.monotonic()
    done = surrogates.replace_personal_data(spark.createDataFrame([(1, log)], "doc_id bigint, text string"), b"key", count="n").first()
    assert time.monotonic() - start < 120
    old, new = ([line.split(" ") for line in t.split("\n")] for t in (log, done.text))
    assert done.n == 100_000 == len({w for line in new for w in line[:2]})
    assert not {w for line in new for w in line[:2]} & {w for line in old for w in line[:2]}


def test_a_full_format_exchanges_its_values(spark):
    rows = [("code", f"{k:03d}") for k in range(990)]
    done = surrogates.assign(spark.createDataFrame(rows, "kind string, value string"), b"key").collect()
    assert len(done) == len({r.stand_in for r in done}) == 990 and all(r.value != r.stand_in and len(r.stand_in) == 3 for r in done)


def test_surrogates_never_collide(spark):
    rows = [("ip", f"10.0.{a}.{b}") for a in range(12) for b in range(250)] + [("phone", f"555-{k:04d}") for k in range(900)]
    found = spark.createDataFrame(rows, "kind string, value string")
    done = surrogates.assign(found, b"key").collect()
    new = [r.stand_in for r in done]
    assert len(done) == len(rows) == len(set(new)) and not set(new) & {v for _, v in rows}


@pytest.mark.parametrize("capacity", [1, 7, 16, 50])
def test_packing_is_best_fit_decreasing(capacity):
    rng = random.Random(capacity)
    for _ in range(150):
        lengths = [rng.choice([1, rng.randint(1, capacity), max(1, capacity // 2)]) for _ in range(rng.randint(0, 60))]
        gaps, used = [], 0
        for n in sorted(lengths, reverse=True):
            at = bisect_left(gaps, n)
            gap, used = (gaps.pop(at), used) if at < len(gaps) else (capacity, used + 1)
            if gap > n:
                insort(gaps, gap - n)
        rows = packing.best_fit(lengths, capacity)
        assert len(rows) == used and sorted(k for r in rows for k in r) == list(range(len(lengths)))
        assert all(sum(lengths[k] for k in r) <= capacity for r in rows)
        runs, filled = bestfit.match(Counter(lengths), capacity), {}
        for n, count in Counter(lengths).items():
            mine = runs[runs[:, 0] == n]
            mine = mine[np.argsort(mine[:, 1])]
            for rank in range(count):
                run = mine[np.searchsorted(mine[:, 1], rank, "right") - 1]
                filled.setdefault(int(run[2] + rank - run[1]), []).append((int(run[3]), n))
        assert len(filled) == used
        for pieces in filled.values():
            ends = np.cumsum([0, *(n for _, n in sorted(pieces))]).tolist()
            assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity


def test_both_packings_give_back_every_document(odd, tokenizer):
    ids = [i + np.array([1], "<u4").tobytes() for i in WordTokenizer(tokenizer).encode([t or "" for _, t in ODD])]
    want = Counter((key, i) for (key, _), i in zip(ODD, ids))
    whole = Counter()
    parts = {}
    for row in packing.packed_rows(odd, tokenizer).collect():
        input_ids, position_ids = np.frombuffer(row.input_ids, "<u4"), np.frombuffer(row.position_ids, "<u4")
        assert len(input_ids) == len(position_ids) == packing.CAPACITY
        for key, start, a, b in zip(row.ids, row.starts, row.cumulative_lengths, row.cumulative_lengths[1:]):
            assert position_ids[a:b].tolist() == list(range(b - a))
            parts.setdefault(key, []).append((start, input_ids[a:b].tobytes()))
    for key, pieces in parts.items():
        pieces.sort()
        whole.update([(key, p) for _, p in pieces] if len({s for s, _ in pieces}) < len(pieces) else [(key, b"".join(p for _, p in pieces))])
    assert whole == want
    placed = bestfit.pack(bestfit.pieces_of(odd, tokenizer)).collect()
    assert Counter((r.id, r.ids_crc32) for r in placed if r.length < 4096 and not r.start) == Counter((k, zlib.crc32(i)) for k, i in want.elements() if len(i) < 4 * 4096)
    assert sum(r.length for r in placed) == sum(len(i) // 4 for i in ids)


def test_token_counts_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(4)
    want = []
    for name in ("a", "b", "c"):
        ids = rng.choice([5, 6, 7, 9], size=503 if name != "c" else 0, p=[0.4, 0.3, 0.28, 0.02]).astype("<u2")
        ids[40:43] = 9  # empty documents
        ids.tofile(tmp_path / name)
        start = 0
        for number, end in enumerate(np.flatnonzero(ids == 9).tolist()):
            want.append((name, number, start, end - start, True))
            start = end + 1
        if start < len(ids):
            want.append((name, int((ids == 9).sum()), start, len(ids) - start, False))
    for size in (7, 64, 1000):
        assert sorted(map(tuple, token_files.token_counts(spark, str(tmp_path), 9, block_tokens=size).collect())) == want


def test_fingerprints_see_edits_and_neighbours(spark, odd):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefghij klmnop", k=n)) for n in (30, 200, 900, 30_000)]
    ranks = digests.rarity_ranks(spark.createDataFrame([(t,) for t in texts], "text string"))
    own = digests.fingerprints(texts, ranks)
    assert digests.fingerprints(texts[2:3], ranks) == own[2:3]
    for text, mark in zip(texts, own):
        part = digests.fingerprints([text[: len(text) * 3 // 4]], ranks)[0]
        assert digests.likeness(mark, mark) == 1 and digests.likeness(mark, part) > 0.5
    assert max(digests.likeness(a, b) for a in own for b in own if a != b) < 0.35
    data = np.frombuffer(texts[2].encode(), np.uint8)
    for k in (0, 100, 800):
        shares = np.bincount(data[k : k + 64])[np.bincount(data[k : k + 64]) > 0] / 64
        assert abs(digests.entropy_levels(data)[k] / 1000 + (shares * np.log2(shares)).sum() / 6) < 0.002
    followed = [(r.id, r.next_text) for r in edit_survival.with_next(odd, "doc_id", "text").collect()]
    order = sorted(ODD, key=lambda r: (r[0] or -1, r[1] or ""))
    assert Counter(followed) == Counter((a, t or "") for (a, _), (_, t) in zip(order, order[1:] + order[:1]))
    assert edit_survival.edit_survival(odd).count() == len(ODD)


def test_licences_in_lines_and_whole_texts(spark, odd):
    wrapped = licenses.TEMPLATES[14][1].replace(", ", ",\n")
    rows = [(1, "prose here\nReleased under the MIT licence!\nmore", None, None), (2, wrapped, None, None), (3, "licensed UNDER cc by-nc 4.0", None, None)]
    found = licenses.scan(spark.createDataFrame(rows, SCHEMA).union(odd), least=0.7)
    assert found.columns == ["doc_id", "hits", "row", "line", "license", "dice"]
    assert sorted((r.doc_id, r.line, r.license, r.dice) for r in found.collect() if r.dice == 1) == [(2, None, "MIT", 1.0), (3, 0, "CC-BY-NC-4.0", 1.0)]
    assert [(r.line, r.dice) for r in found.collect() if r.doc_id == 1] == [(1, 0.75)]


def test_licence_notices_wrapped_inside_longer_texts(spark):
    code = [f"value_{k} = compute(value_{k - 1}, {k})" for k in range(60)]
    rows, want = [], []
    for k, (name, notice) in enumerate(t for t in licenses.TEMPLATES if 100 < len(t[1]) < 2000):
        comment = [f"# {line}" for line in textwrap.wrap(notice, 76)]
        rows.append((k, "\n".join(["#!/bin/sh", *comment, *code, *comment, *comment])))
        want += [(k, line, name, 1.0) for line in (1, 61 + len(comment), 61 + 2 * len(comment))]
    rows.append((100, "In this long line, the text says that it is released under the MIT license. " + PROSE[0]))
    found = licenses.scan(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == [*want, (100, 0, "MIT", 1.0)]


def test_full_licence_texts(spark):
    full = [t for t in licenses.TEMPLATES if "\n" in t[1]]
    assert {"BSD-2-Clause", "BSD-3-Clause", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "CC0-1.0", "Artistic-1.0-Perl", "GFDL-1.3"} <= {name for name, _ in full}
    rows = [(k, "Copyright 2020 A. Holder\n\n" + text) for k, (_, text) in enumerate(full)] + [(100 + k, f"{PROSE[0]}\n" * 3000 + text) for k, (_, text) in enumerate(full)]
    found = {r.doc_id: (r.line, r.license) for r in licenses.scan(spark.createDataFrame(rows, "doc_id bigint, text string")).collect() if r.dice > 0.95}
    assert found == {k: (None, name) for k, (name, _) in enumerate(full)} | {100 + k: (3000 + text[: re.search(r"\w", text).start()].count("\n"), name) for k, (name, text) in enumerate(full)}


def random_model(seed):
    rng = np.random.default_rng(seed)
    w = recurrent.initial(rng.integers(1, 99, recurrent.HEAD).astype(float), rng.integers(1, 99, recurrent.TAIL_CLASSES).astype(float))
    return rng, {name: x + rng.standard_normal(x.shape).astype(np.float32) * 0.3 for name, x in w.items()}


def plain_score(w, ids):
    """One document, word by word."""
    size, per, head = recurrent.STATE, recurrent.WORDS_PER_CLASS, recurrent.HEAD
    softmax = lambda x: np.exp(x - x.max()) / np.exp(x - x.max()).sum()
    h, total = np.zeros(size), 0.0
    for i in ids:
        group = i // per if i < head else i - head + recurrent.HEAD_CLASSES
        total += np.log(softmax(h @ w["classes"] + w["class_bias"])[group])
        if i < head:
            total += np.log(softmax(h @ w["words"][group] + w["word_bias"][group])[i % per])
        a, b = w["inputs"][i], h @ w["state"]
        gates = 1 / (1 + np.exp(-(a + b)[: 2 * size]))
        new = np.tanh(a[2 * size :] + gates[size:] * b[2 * size :])
        h = new + gates[:size] * (h - new)
    return total


def test_model_scores_equal_a_plain_loop():
    rng, w = random_model(7)
    documents = [rng.integers(0, recurrent.HEAD + recurrent.TAIL_CLASSES, n) for n in (1, 3, 40, 41, 500, 1, 90)]
    assert recurrent.score(w, documents) == pytest.approx([plain_score(w, d) for d in documents], rel=1e-4)


def test_model_slopes_equal_differences():
    rng, w = random_model(8)
    ids, going_on = rng.integers(0, recurrent.HEAD + recurrent.TAIL_CLASSES, (6, 4)), (rng.random((6, 4)) > 0.2).astype(np.float32)
    h = rng.standard_normal((4, recurrent.STATE)).astype(np.float32)
    slopes, _ = recurrent.slopes_of(w, ids, going_on, h)

    def loss():
        states, _ = recurrent.read(w, ids, going_on, h)
        return -recurrent.predict(w, states.reshape(-1, recurrent.STATE), ids.ravel())[0].sum(dtype=float)

    for name, slope in slopes.items():
        for place in np.argsort(-np.abs(slope), axis=None)[:3]:
            at = np.unravel_index(place, slope.shape)
            kept, ends = w[name][at], []
            for step in (0.01, -0.01):
                w[name][at] = kept + step
                ends.append(loss())
            w[name][at] = kept
            assert slope[at] == pytest.approx((ends[0] - ends[1]) / 0.02, rel=0.02, abs=0.01), name


def test_training_reads_every_word():
    _, w = random_model(9)
    memory = {name: np.zeros(shape, np.float32) for name, shape in recurrent.SHAPES.items()}
    ids = np.zeros(5 * 64 * recurrent.BACK_STEPS + 3, np.int64)
    ids[-1] = 777  # alone after the last whole row of streams
    recurrent.learn(w, ids, np.zeros(len(ids), bool), memory)
    assert memory["word_bias"][777 // recurrent.WORDS_PER_CLASS].any()


def test_language_model_beats_word_frequencies(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 12)  # the rest goes by the join
    rng = random.Random(6)
    rows = [(k, " ".join(rng.choices(PROSE[k % 2].split(), k=40))) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    counts = language_model.stored(language_model.word_counts(docs), "counts")
    words = language_model.vocabulary(counts)
    plain = Counter(w for _, t in rows for w in [*t.split(), ""])
    assert {r.word: r.n for r in counts.collect()} == plain and (words.total, words.distinct) == (sum(plain.values()), len(plain))
    weights = language_model.train(docs, words)
    held = [(1000 + k, " ".join(rng.choices(PROSE[k % 2].split(), k=40))) for k in range(50)] + [(1, None), (None, "unseen words"), (2, "cat cat"), (2, "cat cat")]
    scored = language_model.score(spark.createDataFrame(held, "doc_id bigint, text string"), counts, words, weights).collect()
    own = [r for r in scored if r.id and r.id >= 1000]
    assert sum(r.score for r in own) > sum(r.base_score for r in own) * 0.9
    share = np.log10(sum(plain.values()) + len(plain) + 1)
    for r in own:
        assert r.base_score == pytest.approx(sum(np.log10(plain[w] + 1) - share for w in [*held[r.id - 1000][1].split(), ""]))
    assert sorted((r.id or 0, r.n_tokens, r.n_known) for r in scored if r not in own) == [(0, 3, 1), (1, 1, 1), (2, 3, 3), (2, 3, 3)]
