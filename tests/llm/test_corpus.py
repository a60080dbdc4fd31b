"""Corpus operators on small made-up rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mercantil.llm import toxicity
from mercantil.llm.compression_rules import compression_verdicts
from mercantil.llm.line_templates import _runs, without_recurring_lines
from mercantil.llm.near_duplicates import near_duplicates
from mercantil.llm.quality_classifier import quality_scores
from mercantil.llm.sequence_packing import pack_histogram, packed, token_pieces
from mercantil.llm.source_mixing import document_mix, mixed_documents, mixing_plan
from mercantil.llm.surrogates import entities, with_surrogates
from mercantil.llm.vector_duplicates import vector_links
from mercantil.llm.warc import archived_pages, read_archives, write_archives
from mercantil.llm.words import split_words, texts, word_hashes

DOCS = "doc_id long, text string, source string, key string"


def prose(seed: int, n: int) -> list[str]:
    """Made-up words."""
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("aeioulnrst"), 6)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    near = [*base[:100], "other", *base[101:]]
    rows = [(1, " ".join(base), "b", "x"), (2, " ".join(near), "b", None), (3, " ".join(base).upper(), "a", "x"),
            (4, " ".join(prose(2, 300)), None, "x"), (5, None, "a", "x"), (6, "", "a", "x"), (7, "one two", "c", "x"),
            (8, "one two", "c", "x"), (9, " ".join(prose(3, 30_000)), "c", "x")]
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            group = {k: group[a] if v == group[b] else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_mixing_stays_near_targets(docs):
    plan = mixing_plan(docs).collect()
    assert {r.doc_id for r in plan} == set(range(1, 10))
    total = sum(r["size"] for r in plan)
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(total)
    assert all(0 <= r.copies <= 3 and r.target <= 3 * r.source_size for r in plan)
    assert mixed_documents(docs).count() == sum(r.copies for r in plan)
    assert mixed_documents(docs).columns == docs.columns


def test_sources_of_equal_size_per_weight_keep_their_words(spark):
    rows = [(i, "word " * 100, "a" if i < 5 else "b", None) for i in range(7)]
    plan = mixing_plan(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.source, r.target) for r in plan} == {("a", 500), ("b", 200)} and all(r.copies == 1 for r in plan)


def test_repeated_rows_are_mixed_one_by_one(spark, tmp_path):
    rows = [(1, "a b c", "x", None), (1, "a b c", "x", None), (2, "d e", "x", None), (None, None, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    got = [(r.doc_id, r.size, r.source_size, r.taken) for r in document_mix(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == [(1, 3, 8, 3), (1, 3, 8, 3), (2, 2, 8, 2), (None, 0, 0, 0)]


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "<p>é" * 5000), (2, None, "<p>é" * 5000), (3, "http://c d", None), (4, "x", "WARC/1.1\r\n\r\n\r\n")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"), segment_chars=900)
    got = {r.record_id.split(":")[2]: (r.record_type, bytes(r.payload).decode()) for r in read_archives(spark, str(tmp_path / "w")).collect()}
    assert got == {"1": ("response", "<p>é" * 5000), "2": ("revisit", ""),
                   "3": ("response", ""), "4": ("response", "WARC/1.1\r\n\r\n\r\n")}


def test_archived_pages_match_brute_force(spark, tmp_path):
    long = "<p>long</p>" * 120_000
    pages = [(1, None, long), (1, None, long), (2, "u", long), (3, "u", "a"), (3, "u", "b"), (3, "u", "b"), (4, "u", "b"),
             (None, "u", "a"), (None, "u", "only"), (None, "u", "only"), (5, "u", None), (6, "u", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    first = {}
    for page, _, html in sorted(pages, key=lambda p: (p[0] is None, p[0])):
        first.setdefault(html or "", page)
    want = []
    for page, _, html in pages:
        payload, source = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((page, len(payload), digest, *(("response", None) if page == source else ("revisit", source))))
    got = [tuple(r) for r in archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_surrogates_keep_format_and_identity(spark):
    # The persons and numbers are made up for this test.
    text = "Call Mrs Anna Smith at +1 (212) 555-0187 or 10.1.2.3, not a.b@mail.org. password=abcdef12"
    rows = [(1, text), (None, "Again +1 (212) 555-0187"), (3, None), (4, "nothing here")]
    got = {r.doc_id: r for r in with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), b"k").collect()}
    assert not any(x in got[1].text for x in ("Smith", "555-0187", "10.1.2.3", "a.b@mail", "abcdef12"))
    phone = r"\+\d \(\d{3}\) \d{3}-\d{4}"
    assert re.search(phone, got[1].text)[0] == re.search(phone, got[None].text)[0]
    assert got[3].text is None and got[4].text == "nothing here" and got[1].n_surrogates == 5


def test_surrogates_never_run_out(spark):
    # The addresses, names and secrets are made up for this test.
    letters = "abcdefghijklmnopqrstuvwxyz"
    mails = [f"{a}{b}@firm{n}.com" for n in range(2) for a in letters for b in letters]
    names = [f"Mr {a.upper()}{b}{c}son" for a in letters[:10] for b in letters[:10] for c in "ae"]
    texts = ["password: ********", "token=" + "x1" * 4500, *mails, *names]
    rows = with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"k").collect()
    got = {r.text for r in rows}
    assert len(got) == len(texts) and not got & set(texts) and all(r.n_surrogates == 1 for r in rows)


def test_all_mentions_of_a_person_get_one_surrogate(spark):
    # The persons, the numbers and the password are made up for this test.
    text = ('Mrs Anna Smith called. Anna Smith said that Smith and Dr Smith are one. Mr John Smith left; SMITH stayed. '
            'Call +442071234567 or +44 2071234568. {"password": "abcdef12"}')
    got = with_surrogates(spark.createDataFrame([(1, text)], "doc_id long, text string"), b"k").first().text
    assert not re.search("Anna|Smith|SMITH|John|2071234|abcdef12", got)
    family, given = r"(?P<family>[\w-]+)", r"(?P<given>[\w-]+)"
    assert re.match(rf"Mrs {given} {family} called\. (?P=given) (?P=family) said that (?P=family) and Dr (?P=family) are one\. "
                    r"Mr (?!(?P=given))[\w-]+ (?P=family) left; [A-Z-]+ stayed\. Call \+\d{12} or \+\d\d \d{10}\. "
                    r'\{"password": "\w{8}"\}$', got)


def test_long_texts_without_spaces_are_searched_once():
    # Made up for this test, addresses included.
    text = "字" * 300_000 + "anna.b@mail.example.org," + "QUJD" * 200_000 + "=x@y " + "ab@" * 100_000
    start = time.monotonic()
    found = [text[a:b] for a, b, kind, _ in entities(text) if kind == "email"]
    assert len(found) == 1 and found[0].endswith("anna.b@mail.example.org") and len(found[0]) <= 90
    assert time.monotonic() - start < 20


def test_a_person_has_one_surrogate_in_all_texts(spark):
    # The person is made up for this test.
    texts = ["Mrs Maria Lopez called.", "Dr Maria Lopez called.", "Ms Lopez called."]
    rows = with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"k").collect()
    one, two, three = (r.text.split()[1:-1] for r in sorted(rows, key=lambda r: r.doc_id))
    assert one == two and three == one[1:] and not {"Maria", "Lopez"} & {*one}


def test_a_known_full_name_is_found_without_a_title(spark):
    # The persons are made up for this test.
    texts = ["Mrs Maria Lopez called.", "Yesterday Maria Lopez wrote: Lopez is in. MARIA LOPEZ left.", "Maria Stone met Carlos Lopez.",
             "Mr 王小明 明天 called.", "王小明 明天 wrote."]
    rows = with_surrogates(spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string"), b"k").collect()
    got = {r.doc_id: r for r in rows}
    first, last = got[0].text.split()[1:3]
    assert got[1].text == f"Yesterday {first} {last} wrote: {last} is in. {first.upper()} {last.upper()} left." and got[1].n_surrogates == 3
    assert got[2].text == texts[2] and got[2].n_surrogates == 0 and got[None].text is None
    assert got[4].text.split()[:2] == got[3].text.split()[1:3] != texts[4].split()[:2]


def test_addresses_of_both_kinds_and_birth_dates(spark):
    # The addresses and dates are made up for this test.
    texts = ["from fe80::1 and 2001:0DB8:85a3:0000:0000:8a2e:0370:7334.", "She was born on 24.12.1980 and joined on 24.12.2001.",
             "DOB: 1980-12-24", "add::bad at 12:30:45 and std::vector"]
    rows = with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"k").collect()
    one, two, three, four = (r.text for r in sorted(rows, key=lambda r: r.doc_id))
    address = r"2001:db8(?::[0-9a-f]{1,4}){6}"
    assert re.fullmatch(rf"from {address} and {address}\.", one)
    assert re.fullmatch(r"She was born on (?:0[1-9]|1[0-2])\.(?:0[1-9]|1[0-2])\.[12]\d{3} and joined on 24\.12\.2001\.", two) and "24.12.1980" not in two
    assert re.fullmatch(r"DOB: [12]\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-2])", three) and three != texts[2] and four == texts[3]


def test_the_end_of_a_text_is_judged_too(spark):
    # The last 3,900 of 8,000 bytes repeat a made-up phrase.
    text = " ".join(prose(6, 600))[:4100] + "buy this now " * 300
    rows = compression_verdicts(spark.createDataFrame([(1, text), (2, text[:4096])], "doc_id long, text string")).collect()
    assert {r.doc_id: r.odd_chunks for r in rows} == {1: 0.5, 2: 0.0}


def test_compression_rejects_repetition_and_noise(spark):
    noise = np.random.default_rng(0).choice([chr(c) for c in range(0x4E00, 0x9FFF)], 9000)
    rows = [(1, " ".join(prose(5, 500))), (2, "buy this now " * 300), (3, "".join(noise)), (4, None)]
    got = {r.doc_id: r for r in compression_verdicts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert (got[2].n_words, got[2].n_repeat_words, got[4].n_words) == (900, 900, 0)


def test_packing_is_gapless_and_whole(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    rows = packed(token_pieces(docs.union(docs.where("doc_id = 7")), path)).collect()
    assert len([r for r in rows if r.doc_id == 7]) == 2
    ids = np.array([*tokenizer.encode(docs.where("doc_id = 4").first().text, add_special_tokens=False).ids, 1], "<u4")
    assert [r.ids_crc32 for r in rows if r.doc_id == 4] == [zlib.crc32(ids.tobytes())]
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, o, n), (s2, o2, _) in itertools.pairwise(places):
        assert o2 == (o + n if s == s2 else 0) and o + n <= 4096


def test_patterns_serve_lengths_that_occur_once():
    lengths = Counter(np.random.default_rng(1).integers(300, 3000, 400).tolist())
    patterns = pack_histogram(lengths, 4096)
    assert Counter(x for pattern in patterns.elements() for x in pattern) == lengths
    assert sum(patterns.values()) <= 167 and sum(sum(p) == 4096 for p in patterns.elements()) >= 50


def test_vector_links_match_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(20, 16))
    vectors = np.repeat(centres, 5, 0) + random.normal(size=(100, 16)) * 0.05
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100, None), (101, [0.0] * 16), (102, [None] * 16), (103, rows0 := vectors[0].tolist())]
    vectors = np.vstack([vectors, rows0])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = {r.vec_id: r.n_links for r in vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {**{i: int(n) for i, n in enumerate(links[:100])}, 100: 0, 101: 0, 102: 0, 103: int(links[100])}


def test_recurring_lines_stay_once(spark):
    line = "This very line is printed under every page."
    rows = [(i, f"{' '.join(prose(10 + i, 40))}.\n{line}") for i in range(4)] + [(9, None)]
    got = {r.doc_id: r.text for r in without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [line in got[i] for i in range(4)] == [True, False, False, False] and got[9] is None


def cut(spark, *made: str) -> list[str]:
    rows = without_recurring_lines(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]


def test_passage_of_two_documents_stays_once(spark):
    passage = ". ".join(" ".join(prose(50 + i, 10)) for i in range(5)) + "."
    hosts = [" ".join(prose(60 + i, 100)) + "." for i in range(2)]
    assert cut(spark, *(f"{h}\n{passage}" for h in hosts)) == [f"{hosts[0]}\n{passage}", f"{hosts[1]}\n"]


def test_marks_do_not_depend_on_neighbours():
    made = [" ".join(prose(500 + i, 40)) for i in range(3)]
    marks = lambda *texts: [runs[m] for words, hashes in [_hashed(texts)] for runs, found in [_runs(words, hashes)] for m in found]
    assert marks(*made) == [m for text in made for m in marks(text)]


def _hashed(made):
    block = next(texts(pa.array(made)))
    words = split_words(block)
    return words, word_hashes(block.data, words.starts, words.ends)


def test_passage_inside_sentences_is_cut_to_the_word(spark):
    passage = " ".join(prose(70, 50))
    a, b, c, d = (" ".join(prose(71 + i, 40)) for i in range(4))
    assert cut(spark, f"{a} {passage} {b}", f"{c} {passage} {d}") == [f"{a} {passage} {b}", f"{c}  {d}"]


def test_only_copies_of_one_document_stay_whole(spark):
    passages = [" ".join(prose(80 + i, 60)) + "." for i in range(2)]
    own = [" ".join(prose(90 + i, 20)) + "." for i in range(4)]
    texts = [f"{own[0]} {passages[0]}", f"{own[1]} {passages[1]}", f"{own[2]} {passages[0]}", " ".join(passages), f"{own[0]} {passages[0]}"]
    assert [t.strip() for t in cut(spark, *texts)] == [*texts[:2], own[2], "", texts[4]]


def test_short_lines_and_scripts_without_spaces(spark):
    # The Chinese characters are drawn at random for this test.
    random = np.random.default_rng(4)
    chinese = lambda n: "".join(chr(c) for c in random.integers(0x4E00, 0x9FFF, n))
    line, own = chinese(40), [chinese(60) for _ in range(31)]
    got = cut(spark, *(f"{o}\nRead more.\n{' '.join(prose(100 + i, 9))}\n{line}" for i, o in enumerate(own)))
    assert ["Read more." in t for t in got] == [line in t for t in got] == [True] + [False] * 30
    assert all(o in t for o, t in zip(own, got))


def test_ordinary_sentences_and_unique_text_stay(spark):
    stories = [f"{' '.join(prose(200 + i, 12))}. I don't know. {' '.join(prose(250 + i, 12))}." for i in range(40)]
    assert cut(spark, *stories) == stories
    first, last = (" ".join(prose(300 + i, 40)) + "." for i in range(2))
    texts = [f"{' '.join(prose(310 + i, 40))}\n{first}\n{own}\n{last}" for i, own in enumerate(["red car wins", "blue bike lost"])]
    assert cut(spark, *texts) == [texts[0], f"{' '.join(prose(311, 40))}\n\nblue bike lost\n"]


def test_shared_ids_and_clashing_columns(spark):
    passage, own = " ".join(prose(320, 60)), [" ".join(prose(321 + i, 60)) for i in range(4)]
    rows = [(1, own[0], "a", 1), (1, f"{own[1]}\n{passage}", "b", 2), (2, f"{own[2]}\n{passage}", None, None),
            (2, f"{own[2]}\n{passage}", None, None), (2, own[3], "c", 3), (None, passage, "d", 4), (3, "", "e", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, dropped_lines int")
    got = without_recurring_lines(docs)
    assert got.columns == ["doc_id", "text", "spans", "dropped_lines", "dropped_words"]
    want = [(i, t.replace(passage, "") if i == 2 else t, s, int(passage in t and i == 2)) for i, t, s, _ in rows]
    assert sorted((tuple(r)[:4] for r in got.collect()), key=repr) == sorted(want, key=repr)
    assert without_recurring_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("query, label", [(quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, sf001, query, label):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    unseen = query(spark, sf001).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert sum(p == y for p, y in unseen) >= 0.93 * len(unseen)
