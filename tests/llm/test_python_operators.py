"""Similarity join, toxicity, mixing, archives, packing and license scans.

All texts here are made up for the tests.
"""

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from almanac.llm import license_scan, mixing, near_duplicates, packing, toxicity, warc
from almanac.llm.components import connected_components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [(1, None), (2, ""), (3, "Two words"), (3, "Two words"), (None, "no id at all here, really"), (4, "x" * 3000),
       (5, "All RIGHTS reserved. cc-by CC BY é"), (6, "General public general public LICENSE"), (7, "two, words!")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "a" if i == 3 else None, 9, 9) for i, t in ODD],
                                 "doc_id long, text string, source string, id int, row int")


def test_components_of_paths_and_rings(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}


def test_similarity_join_finds_every_link(spark, odd, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)  # the largest group spans several tasks
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for group in (50, 3, 2, 1, 1):
        base = rng.choices(vocabulary, k=120)
        for _ in range(group):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(120)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = list(enumerate(texts + texts[:2], start=10))
    got = near_duplicates.similarity_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(116)} for i, t in rows}
    links = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    assert {r.doc_id: r.n_links for r in got} == {i: len(x) for i, x in links.items()}
    found = {r.doc_id: r.class_id for r in got}
    assert all(found[i] == found[j] for i in links for j in links[i])
    plain = near_duplicates.similarity_join(odd).collect()
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in plain) == Counter(
        {(3, 3, 2): 2, (7, 3, 2): 1, (None, None, 0): 1, **{(i, i, 0): 1 for i in (1, 2, 4, 5, 6)}})


def test_segments_match_a_search_of_all_spans():
    rng = np.random.default_rng(1)
    for _ in range(200):
        scores = rng.integers(-3, 4, rng.integers(1, 14)).astype(float)
        best = max(scores[a:b].sum() for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))
        found = toxicity.top_segments(scores)
        assert max((s for *_, s in found), default=0) == max(best, 0)
        assert all(s == scores[a:b].sum() for a, b, s in found)
        assert all(x[1] <= y[0] for x, y in zip(found, found[1:]))


def test_toxicity_is_learned_from_labels(spark, odd):
    rng = random.Random(2)
    plain, bad = [f"word{i}" for i in range(300)], ["grumble", "snarl", "hiss"]
    rows = []
    for i in range(3000):
        words = rng.choices(plain, k=rng.randrange(5, 80))
        if i % 5 == 0:
            words[2:2] = rng.choices(bad, k=3)
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(2000)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).where("doc_id >= 2000").collect()}
    wrong = sum((r.score >= 0.3) != (i % 5 == 0) for i, r in got.items())
    assert len(got) == 1000 and wrong <= 10
    assert any(p.first <= 2 and p.end >= 5 for p in got[2000].passages)
    strange = toxicity.score_toxicity(odd, model).collect()
    assert len(strange) == len(ODD) and all(0 <= r.score <= 1 for r in strange)


def test_mixing_repeats_small_sources_and_keeps_everything(spark, odd):
    rows = [(i, "abcd" * 9, "big" if i % 10 else "small") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs, max_repeats=3, block_tokens=2000).collect()
    seen = Counter(r.doc_id for r in got)
    assert all(seen[i] == (1 if i % 10 else 3) for i in range(2000))
    share = defaultdict(Counter)
    for r in got:
        share[r.block][r.source] += 1
    assert all(abs(c["small"] / c.total() - 0.25) < 0.05 for b, c in share.items())
    assert {r.doc_id for r in mixing.mix(odd, 2).collect()} == {i for i, _ in ODD}
    assert mixing.mix(odd.limit(0), 2).count() == 0
    shares = spark.createDataFrame([(0.9,), (0.1,)], "share double")
    assert mixing.find_exponent(shares, 3.0) == pytest.approx(0.5, abs=1e-5)


def test_archives_are_read_back_and_salvaged(spark, tmp_dir):
    same = "long page " * 200
    pages = [(1, "http://a/1", same), (2, None, same), (3, "http://a/ 3", None), (4, "http://a/4", "short"), (5, "", "short")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(df, f"{tmp_dir}/w", "2024-05-01T00:00:00Z")
    got = {r.record_id: r for r in warc.read_archive(spark, f"{tmp_dir}/w").collect()}
    assert {k: r.type for k, r in got.items()} == {f"<urn:page:{i}>": "revisit" if i == 1 else "response" for i in range(1, 6)}
    assert got["<urn:page:1>"].refers_to == "<urn:page:2>" and bytes(got["<urn:page:2>"].payload).decode() == same
    records = [warc.page_record({"page_id": i, "url": "u", "html": f"page {i}", "refers_to": None, "date": "d"})
               for i in range(6)]
    broken = bytearray(b"".join(records))
    broken[len(records[0]) + 40] ^= 0xFF  # damage inside the second record
    del broken[-5:]
    found = list(warc.read_records(bytes(broken)))
    assert [r.block[-6:] for r in found if not r.gap] == [f"page {i}".encode() for i in (0, 2, 3, 4, 5)]
    assert sum(r.length for r in found) == len(broken) and sum(bool(r.gap) for r in found) == 2
    plain = b"".join(zlib.decompress(r, 31) for r in records)
    hurt = plain.replace(b"page 3", b"page X")
    assert [r.block[-6:] for r in warc.read_records(b"junk" + hurt) if not r.gap] == [b"page %d" % i for i in (0, 1, 2, 4, 5)]


def test_damaged_members_give_their_sound_records():
    records = [warc.page_record({"page_id": i, "url": "u", "html": f"page {i} {random.Random(i).randbytes(3000).hex()}",
                                 "refers_to": None, "date": "d"}) for i in range(60)]
    plain = b"".join(zlib.decompress(r, 31) for r in records)

    def pages(data):
        return [int(re.search(rb"\r\n\r\npage (\d+)", r.block)[1]) for r in warc.read_records(data) if not r.gap]

    def packed(data):
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        return pack.compress(data) + pack.flush()

    wrong = packed(plain.replace(b"page 3 ", b"page X "))  # made-up damage: one wrong digest
    assert pages(wrong) == [i for i in range(60) if i != 3]
    assert [r.gap for r in warc.read_records(wrong) if r.gap] == ["wrong digest"]
    whole = packed(plain)
    cut = pages(whole[:len(whole) // 2] + records[59])  # made-up damage: the end is missing, another member follows
    assert cut == [*range(len(cut) - 1), 59] and len(cut) >= 29
    assert pages(whole[:len(whole) // 2] + zlib.decompress(records[59], 31)) == cut
    stored = zlib.compressobj(0, zlib.DEFLATED, 31)
    assert pages((stored.compress(plain) + stored.flush())[:-5]) == list(range(60))
    hurt = bytearray(whole)
    hurt[-6] ^= 0xFF  # made-up damage: a wrong checksum at the end
    assert pages(bytes(hurt)) == list(range(60))


def test_salvage_takes_time_in_proportion():
    def seconds(n):
        # Made-up damage: every member breaks off in its middle.
        data = b"".join(warc.page_record({"page_id": i, "url": "u", "html": random.Random(i).randbytes(900).hex(), "refers_to": None,
                                          "date": "d"})[:700] for i in range(n))
        start = time.process_time()
        assert all(r.gap for r in warc.read_records(data))
        return time.process_time() - start

    seconds(300)
    assert seconds(8000) < 12 * seconds(2000)


def test_blocks_without_an_http_head_are_read_whole(spark, tmp_dir):
    blocks = {"conversion": ("text/plain", b"first part\r\n\r\nsecond part"), "warcinfo": ("application/warc-fields", b"software: x\r\n"),
              "response": ("application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\nbody")}
    with open(f"{tmp_dir}/a.warc", "wb") as file:
        for kind, (content, block) in blocks.items():
            file.write(f"WARC/1.1\r\nWARC-Type: {kind}\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
                       + block + b"\r\n\r\n")
    got = {r.type: (bytes(r.payload), r.http_length) for r in warc.read_archive(spark, tmp_dir).collect()}
    assert got == {"conversion": (blocks["conversion"][1], None), "warcinfo": (blocks["warcinfo"][1], None), "response": (b"body", 4)}


def test_part_lookups_equal_whole_text_ids():
    from tokenizers import Tokenizer

    from almanac.llm.packing import Encoder

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(8)
    words = [" word", " \u00e9t\u00e9", " \u4e2d\u6587", " \u02b0x", " \u0915\u093f", " a1", "'s", " 's", "  two", "\n", " \U0001f600", " \u2167",
             "end", " \u0130I", " \ua7f7q", " \U00031350", " \u00aa"]
    texts = ["", " ", *("".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(500))]
    tokenizer, encoder = Tokenizer.from_file(path), Encoder(path)
    want = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == want == encoder.encode(texts)


def test_any_mix_of_characters_has_the_ids_of_the_tokenizer(monkeypatch):
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(9)
    pool = [*" \n\t'sravel1Z!_\x00\x1c\x85\u00a0\u3000\u00e9\u4e2d\u00b2\u0301\u0558\U0001f600\U0001e6c0", "  ", "'s", "'re", "'ll", "'S", "<|endoftext|>"]
    texts = ["", "'", "'r", *("".join(rng.choices(pool, k=rng.randrange(1, 14))) for _ in range(5000))]
    want = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == want
    monkeypatch.setattr(packing, "KNOWN_PARTS", 50)  # known parts are forgotten again and again
    assert [i for k in range(0, len(texts), 100) for i in encoder.encode(texts[k:k + 100])] == want


def test_known_words_cost_little_time():
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(8)
    words = ["".join(rng.choices("etaoins\u00e9", k=rng.randint(2, 9))) for _ in range(20_000)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(1000)]
    encoder.encode(texts)

    def seconds(encode):
        start = time.process_time()
        encode()
        return time.process_time() - start

    plain = min(seconds(lambda: [encoder.tokenizer.encode(t, add_special_tokens=False) for t in texts]) for _ in range(2))
    assert min(seconds(lambda: encoder.encode(texts)) for _ in range(4)) < plain / 8


def test_packing_loses_no_token(spark, odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    rows = [(100 + i, " ".join(rng.choices(["It's", "one", "two  ", "é\n", "<|endoftext|>", "3,14"], k=rng.randrange(90))))
            for i in range(200)]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = packing.pack_documents(docs, capacity=64, with_ids=True).collect()
    want = Counter((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 2) for i, t in ODD + rows if i != 3)
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) // 4 <= 64 and zlib.crc32(r.ids) == r.ids_crc32
        texts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert Counter((i, *sum((ids for _, ids in sorted(p)), [])) for i, p in texts.items() if i != 3) == want
    assert len(texts[3]) == 2  # the repeated row is packed twice
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in got) / 64 + 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_phrases_are_counted_as_by_a_plain_search(spark, sf01, odd):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").union(odd.select("doc_id", "text"))
    rows = docs.collect()
    want = Counter()
    for r in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        at = [(k, label) for phrase, label in license_scan.PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
        want[r.doc_id, len(words), len(at), min(at)[0] if at else None, max(at)[0] if at else None,
             ",".join(sorted({x for _, x in at}))] += 1
    got = license_scan.license_report(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == want
    text = "Foo. Licensed under the very Apache License, Version 2.0 bar"  # a word was added
    assert license_scan.license_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == "apache-2.0"


def test_common_wordings_of_notices_are_told_apart(spark):
    texts = {"Licensed under the MIT License": "mit", "Licensed under the Apache License 2.0": "apache-2.0",
             "Licensed under the GNU General Public License v3": "gpl-3.0", "SPDX-License-Identifier: GPL-3.0-only": "gpl-3.0",
             "Licensed under the GNU General Public License, version 2": "", "Licensed under CC BY-NC-SA 4.0": "",
             "Licensed under the GNU Lesser General Public License, version 3": "",
             "available under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-4.0",
             "It is under the BSD 3-Clause License": "bsd", "released into the public domain": "public-domain"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = license_scan.license_report(docs).collect()
    got = {r.doc_id: ",".join(x for x in r.labels.split(",") if x not in license_scan.PHRASES.values()) for r in rows}
    assert got == dict(enumerate(texts.values()))


def test_whole_licence_texts_can_be_templates(spark):
    words = [f"term{i}" for i in range(300)]
    short, other = words[:150] + words[152:], words[:200]  # two words left out; a third missing
    docs = spark.createDataFrame([(1, " ".join(["intro", *short])), (2, " ".join(other)), (3, " ".join(words))],
                                 "doc_id long, text string")
    text = " ".join(words)
    every, found = license_scan.scan_licenses(docs, phrases={text: "all"}, notices={text: "most"})
    got = every.join(found, "row").select("doc_id", "label", "coverage").collect()
    assert sorted(map(tuple, got)) == [(1, "most", 296 / 299), (3, "all", 1.0), (3, "most", 1.0)]
