"""Operators on texts against plain Python versions, over small rows made up for the
tests: nulls, empty and long texts, repeated rows, and columns with clashing names."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from hourly_archive.llm import quality_classifier, queries
from hourly_archive.llm.byte_pairs import PATTERN, decode, encode, joining_pairs, load_ranks, merged, merged_together
from hourly_archive.llm.checksums import crc32c
from hourly_archive.llm.mixture import mixed, repeated
from hourly_archive.llm.passage_dedup import remove_passages
from hourly_archive.llm.personal_data import find_personal_data, mask_personal_data, personal_data
from hourly_archive.llm.quality_classifier import good_only, learn, scored
from hourly_archive.llm.repetition_rules import repetition
from hourly_archive.llm.simhash_dedup import near_duplicates
from hourly_archive.llm.suffix_dedup import remove_repeats
from hourly_archive.llm.text_pieces import pieces
from hourly_archive.llm.token_records import framed, read_records, unframed, with_starts, write_records

SCHEMA = "doc_id long, text string, source string, size long, score string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def corpus() -> list[tuple]:
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = [prose(25) for _ in range(4)]
    texts = [None, "", " \n\t ", "one", "a" * 300, "a" * 400, prose(6000), "x  y\n\n\nz ", "don't.  Stop!!　now , .. it's"]
    texts += [prose(rng.randint(1, 60)) + rng.choice(["\n", " "]) + rng.choice(shared) + " " + prose(9) for _ in range(50)]
    texts += texts[20:30] + [t + " end" for t in texts[30:35]]
    rng.shuffle(texts)
    return [(i * 3, text, rng.choice(["s1", "s2", None]), 5, "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def covered_later(rows: list[tuple], cut, length: int) -> dict[int, list[bool]]:
    """Marks the units of each text that repeat `length` units of an earlier text."""
    seen, out = {}, {}
    for doc_id, text, *_ in rows:
        units = cut((text or "").encode())
        gone = [False] * len(units)
        for i in range(len(units) - length + 1):
            if seen.setdefault(tuple(units[i : i + length]), doc_id) < doc_id:
                gone[i : i + length] = [True] * length
        out[doc_id] = gone
    return out


def test_remove_repeats(docs, rows, nothing):
    gone = covered_later(rows, bytes, 50)
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert {i: bytes(r.kept) for i, r in found.items()} == {i: bytes(c for c, g in zip(t, gone[i]) if not g) for i, t in texts.items()}
    assert all(sum(s.end - s.start for s in r.removed) == sum(gone[i]) and r.n_bytes == len(texts[i]) for i, r in found.items())
    assert remove_repeats(nothing).count() == 0


def test_many_continuations_of_a_passage_stay(spark):
    # Among so many different texts some pairs agree in half of the bits of any hash.
    docs = spark.range(250_000).selectExpr("id AS doc_id", "concat('a passage that many texts share; n. ', lpad(id, 14, '0')) AS text")
    assert remove_repeats(docs).where("size(removed) > 0").count() == 0


def test_passages_that_go_on_differently(spark):
    # Each text has the passage twice, and some share a few letters after it.
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, ends = letters(60), [letters(rng.randint(5, 40)) for _ in range(40)]
    rows = [(i, "".join(letters(30) + passage + rng.choice(ends) for _ in range(2)) + letters(30)) for i in range(300)]
    gone = covered_later(rows, bytes, 50)
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == {i: "".join(c for c, g in zip(t, gone[i]) if not g) for i, t in rows}


def test_remove_passages(docs, rows, nothing):
    gone = covered_later(rows, bytes.split, 13)
    found = {r.doc_id: r.kept for r in remove_passages(docs).collect()}
    assert found == {i: " ".join(w for w, g in zip(WORDS.findall(t or ""), gone[i]) if not g) for i, t, *_ in rows}
    assert any(any(g) for g in gone.values())
    assert remove_passages(nothing).count() == 0


def test_documents_with_null_or_equal_ids(spark):
    text = "w" * 30 + " " + "v" * 30
    docs = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")
    assert sorted((r.doc_id is None, len(r.kept)) for r in remove_repeats(docs).collect()) == [(False, 61), (False, 61), (True, 0)]
    assert {r.component_id for r in near_duplicates(docs).collect()} == {1}


def test_near_duplicates(docs, rows, nothing):
    prints = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}
    assert near_duplicates(nothing).count() == 0


def test_personal_data(spark, nothing):
    # Made up for the test; the card and account numbers are published examples.
    text = "é me@x.org, 10.0.0.255 10.0.0.256 card 4111 1111 1111 1111 or 4111 1111 1111 1112; +44 (20) 7946-0000, IBAN GB82 WEST 1234 5698 7654 32"
    docs = spark.createDataFrame([("k", 1, text), ("k", 2, None), (None, 3, "")], "spans string, doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found[2] == found[3] == []
    assert found[1] == [("email", "me@x.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946-0000"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked == {1: "é [EMAIL], [IP] 10.0.0.256 card [CARD] or 4111 1111 1111 1112; [PHONE], IBAN [IBAN]", 2: None, 3: ""}
    assert find_personal_data(nothing).count() == 0


def test_personal_data_among_other_words():
    """Long runs of zeros, and account numbers with capitals and numbers around them;
    the account numbers are published examples."""
    found = lambda text: [(s.kind, text[s.start : s.end]) for s in personal_data(text)]
    zeros = "0" * 5000
    assert found(f"{zeros}1.2.3.{zeros} {zeros}256.2.3.4") == [("ip", f"{zeros}1.2.3.{zeros}")]
    first, second = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"
    assert found(f"IBAN {first} BIC 12 X") == [("iban", first)]
    assert found(f"PAY AB12 {first} {second} NOW") == [("iban", first), ("iban", second)]
    assert found("GB82 WEST 1234 5698 7654 33 BIC") == []


def plain_personal_data(text: str) -> dict[str, list[tuple[int, int]]]:
    """The four kinds that stand alone, each by its pattern and its check."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda s: sum(sum(map(int, str(int(c) * (1 + i % 2)))) for i, c in enumerate(reversed(s))) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(pattern, text) if ok(m[0])] for kind, (pattern, ok) in rules.items()}


def test_personal_data_digest(spark, tmp_path):
    """The query's counts and digest over random texts, by plain patterns."""
    rng = random.Random(8)
    parts = ["a@b.c", "@", ".", "+1 ", "4111 1111 1111 1111", "10.0.0.1", "255", "é", " ", "-", "x", "(20) 7946", "0", "7", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)] + [None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.personal_data_spans(spark, str(tmp_path)).collect():
        plain = plain_personal_data(texts[r.doc_id] or "")
        listed = ",".join(f"{kind}:{a}:{b}" for kind, spans in plain.items() for a, b in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, plain.values()))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_license_scan(spark, tmp_path):
    texts = ["Under the MIT License. CC BY-NC; under the mit license", "Licensed under the Apache Licence, Version 2.0", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r[1:] for r in queries.license_scan(spark, str(tmp_path)).collect()}
    assert rows[0] == (11, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit", 1.0) and rows[2] == (0, 0, None, None, "", "", 0.0)
    assert rows[1][:6] == (8, 0, None, None, "", "apache-2") and 0.9 < rows[1][6] < 1


def test_repetition(docs, rows, nothing):
    found = {r.doc_id: r for r in repetition(docs).collect()}
    for doc_id, text, *_ in rows:
        words = WORDS.findall(text or "")
        longest, again = 0, set()
        for i in range(min(len(words), 200)) if len(words) < 200 else ():
            for j in range(i):
                n = 0
                while i + n < len(words) and words[i + n] == words[j + n]:
                    n += 1
                longest = max(longest, n)
                if n >= 5:
                    again |= {*range(i, i + n), *range(j, j + n)}
        if len(words) < 200:
            assert (found[doc_id].n_words, found[doc_id].longest_repeat, found[doc_id].n_repeat_words) == (len(words), longest, len(again))
    assert repetition(nothing).count() == 0


def test_mixture(docs, rows, nothing):
    size, total = {r[0]: len(WORDS.findall(r[1] or "")) for r in rows}, defaultdict(int)
    for r in rows:
        total[r[2]] += size[r[0]]
    taken = defaultdict(int)
    for r in mixed(docs).collect():
        taken[r.source] += r.taken
        assert r.size == size[r.doc_id] and r.source_size == total[r.source] and 0 <= r.taken <= 3 * r.size
    weights = {"s1": 5, "s2": 2, None: 1}  # no source reaches its limit here
    for source, weight in weights.items():
        assert abs(taken[source] - min(3 * total[source], sum(total.values()) * weight / 8)) <= 1
    mix = repeated(docs)
    assert mix.columns == docs.columns
    assert sum(len(WORDS.findall(r.text or "")) for r in mix.collect()) == sum(taken.values())
    assert mixed(nothing).count() == 0


def test_a_shortened_copy_keeps_its_white_space(spark):
    text = "\n" + "one  two\n\tthree\n" * 30
    docs = spark.createDataFrame([(1, text, "a"), (2, text, "b")], "doc_id long, text string, source string")
    copies = [r.text for r in repeated(docs).collect()]
    assert any(c != text for c in copies) and all(text.startswith(c) for c in copies)


def test_small_sources_are_clamped(spark):
    docs = spark.createDataFrame([(1, "w " * 10, "a"), (2, "w " * 90, "b"), (3, "w " * 100, "c")], "doc_id long, text string, source string")
    assert {r.source: r.target for r in mixed(docs).collect()} == {"a": 30.0, "b": pytest.approx(340 / 3), "c": pytest.approx(170 / 3)}


def test_token_records(docs, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start, expected = Tokenizer.from_file(path), 0, {}
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc_id] = (start, ids)
        start += len(ids)
    index = with_starts(write_records(docs, path))
    shuffled = index.orderBy("n_tokens")
    assert {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_records(shuffled).collect()} == expected
    assert read_records(with_starts(write_records(nothing, path))).count() == 0


def test_damaged_records_are_noticed():
    other, record = framed([b"", b"abcd"])
    assert unframed([other, record]) == [b"", b"abcd"]
    for i in range(len(record)):
        with pytest.raises(ValueError):
            unframed([other, record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :]])


def test_checksums():
    # The published check value, and the test vectors of RFC 3720.
    assert crc32c([b"123456789", bytes(32), b"\xff" * 32, bytes(range(32)), b""]).tolist() == [0xE3069283, 0x8A9136AA, 0x62A8AB43, 0x46DD794E, 0]

    def bit_by_bit(data: bytes) -> int:
        state = 0xFFFFFFFF
        for byte in data:
            state ^= byte
            for _ in range(8):
                state = state >> 1 ^ (state & 1) * 0x82F63B78
        return state ^ 0xFFFFFFFF

    records = [random.Random(n).randbytes(n) for n in (*range(130), 5000)]
    assert crc32c(records).tolist() == [bit_by_bit(r) for r in records]
    assert not len(crc32c([]))


def test_byte_pairs(docs, rows, nothing):
    import tiktoken

    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokenizer = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: (r.ids, bytes(r.decoded).decode()) for r in decode(encode(docs, ranks), ranks).collect()}
    assert found == {i: (tokenizer.encode_ordinary(t or ""), t or "") for i, t, *_ in rows}
    assert decode(encode(nothing, ranks), ranks).count() == 0


def test_merges_take_the_lowest_rank_first():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4, b"aa": 5}
    assert merged(b"abc", ranks) == [0, 3]
    assert merged(b"aaab", ranks) == [5, 4]


def test_pieces_are_encoded_alone():
    import tiktoken

    ranks = {bytes([i]): i for i in range(256)}
    words = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})._pat_str
    import regex

    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("ab1.,!'s \n\t\xa0　_\x1cé", k=rng.randint(0, 12)))
        cut = pieces(text)
        assert "".join(cut) == text
        assert [w for p in cut for w in regex.findall(words, p)] == regex.findall(words, text), repr(text)


def test_classifier_on_held_out_texts(spark, nothing):
    rng = random.Random(5)
    good = lambda: " ".join(rng.choices(["river", "stone", "light", "walks", "under", "seven"], k=30)) + "."
    bad = lambda: " ".join(w + "$$$" for w in good().split())
    truth = [rng.random() < 0.7 for _ in range(600)]
    docs = spark.createDataFrame([(i, good() if t else bad()) for i, t in enumerate(truth)] + [(600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(truth[:200])] + [(600, None)], "doc_id long, quality int")
    model = learn(docs.where("doc_id < 400"), labels)
    scores = {r.doc_id: r.score for r in scored(docs, model).collect()}
    assert sum((scores[i] >= 0.7) == truth[i] for i in range(400, 600)) >= 190
    assert 0 <= scores[600] == scores[601] <= 1
    kept = {r.doc_id for r in good_only(docs, model, 0.7).collect()}
    assert kept == {i for i, s in scores.items() if s >= 0.7}
    assert learn(nothing, labels) is None and scored(nothing, None).count() == 0


def test_classifier_needs_trusted_texts_only(spark):
    """Without a single label 0, texts with symbols and texts of random letters are bad."""
    rng = random.Random(6)
    syllables = ["ri", "ver", "sto", "ne", "light", "wal", "king", "un", "der", "sev", "en"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 3)))
    good = lambda: " ".join(word() for _ in range(60)) + "."
    texts = [good() if i % 3 else good().replace(" ", "$$$ ") for i in range(900)]
    texts += [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(60)) + "." for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(300) if i % 3], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in scored(docs, learn(docs.where("doc_id < 600"), labels)).collect()}
    accepted = lambda ids: np.mean([scores[i] >= 0.7 for i in ids])
    assert accepted([i for i in range(600, 900) if i % 3]) > 0.97
    assert accepted(range(600, 900, 3)) == 0 and accepted(range(900, 1000)) < 0.05


def test_classifier_uses_all_of_few_labels(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "SAMPLE_ROWS", 300)
    text = "concat_ws(' ', transform(sequence(1, 20 + id % 9), i -> concat(substr(md5(string(id * i)), 1, 5), if(id % 3 = 0, '$$$', ''))))"
    docs = spark.range(30_000).selectExpr("id AS doc_id", f"{text} AS text")
    labels = spark.range(30).selectExpr("id AS doc_id", "int(id % 3 > 0) AS quality")
    model = learn(docs, labels)
    wrong = scored(docs, model).where("(score >= 0.7) != (doc_id % 3 > 0)").count()
    assert model and wrong < 1500


def test_words_merged_together_are_as_merged_alone():
    ranks = {bytes([b]): b for b in range(256)} | {t: 256 + i for i, t in enumerate([b"aa", b"ab", b"aab", b"aaaa", b"ba", b"bab"])}
    rng = random.Random(3)
    words = [bytes(rng.choices(b"ab\0\xff", (5, 4, 1, 1), k=rng.randint(1, 12))) for _ in range(500)]
    words = [word for word in words if word not in ranks]
    together = merged_together(words, ranks, joining_pairs(ranks))
    assert [np.frombuffer(ids, "<i4").tolist() for ids in together] == [merged(word, ranks) for word in words]
    assert merged_together([], ranks, joining_pairs(ranks)) == []
