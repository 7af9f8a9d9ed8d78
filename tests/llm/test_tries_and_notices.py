"""The conversation trie, licence notices and spelling variants, against plain Python.
Conversations, notices with errors and words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from hourly_archive.llm.conversation_trie import ends_digests, prefix_trie, with_parents
from hourly_archive.llm.license_notices import LETTERS_PER_ERROR, NOTICES, find_notices
from hourly_archive.llm.spelling_variants import spelling_variants

TURNS = "conv_id long, turn long, role string, text string, source string"
DOCS = "doc_id long, text string, n_words long"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * words
    return {
        (len(n), min(ids), min(members[n[:-1]]) if n else None, len(ids), children[n], leaves[n], saved[n], tuple(sorted(ends[n])))
        for n, ids in members.items()
    }


@pytest.mark.parametrize("longest", [0, 1, 7])
def test_trie(spark, longest):
    rng = random.Random(longest)
    conversations = {
        i: [(rng.choice(["user", ""]), rng.choice(["", "a b", "a b", "c"])) for _ in range(rng.randint(0, longest))] for i in range(60)
    }
    for i in range(60, 80):  # copies, and one long conversation that continues another
        conversations[i] = conversations[7]
    conversations[80] = conversations[3] + [("user", f"turn {i}") for i in range(30)]
    rows = [(i, t or None, role or None, text or None, "x") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    everyone = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, TURNS), everyone)
    ended = defaultdict(list)
    for r in trie.ended.collect():
        ended[bytes(r.node)].append(r.conv_id)
    found = [
        (r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, tuple(sorted(ended[bytes(r.node)])))
        for r in with_parents(trie.nodes).collect()
    ]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)


def test_trie_of_nothing(spark):
    trie = prefix_trie(spark.createDataFrame([], TURNS))
    assert with_parents(trie.nodes).count() == 0 and ends_digests(trie.ended).count() == 0


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def damaged(text: str, errors: int, rng: random.Random) -> str:
    """A notice with so many letters lost, added or replaced; digits stay."""
    for _ in range(errors):
        at = rng.choice([i for i, c in enumerate(text) if c.isalpha() and 0 < i < len(text) - 1])
        text = text[:at] + rng.choice(["", "q", text[at] + "q"]) + text[at + 1 :]
    return text


def test_notices_with_errors(spark):
    rng = random.Random(3)
    docs, planted = [], {}
    for notice, label in NOTICES.items():
        for errors in range(len(notice) // LETTERS_PER_ERROR + 1):
            text = damaged(notice, errors, rng)
            planted[len(docs)] = (label, errors, text)
            docs.append((len(docs), f"Sömé words.\n({text.upper().replace(' ', ' - ', 1)}) more words", None))
    for row in find_notices(spark.createDataFrame(docs, DOCS)).collect():
        label, errors, text = planted[row.doc_id]
        hits = [x for x in row.found if not x.phrase]
        assert [x.label for x in hits] == [label], (text, hits)
        assert hits[0].errors <= errors and hits[0].word == 2 and hits[0].score <= 1
        shown = re.sub("[^a-z0-9]+", " ", docs[row.doc_id][1][hits[0].start : hits[0].end].lower())
        assert distance(shown, next(n for n in NOTICES if NOTICES[n] == label and distance(shown, n) <= errors)) == hits[0].errors


def test_phrases_and_texts_without_notices(spark):
    texts = [
        "Under the MIT License, under the\tmit license! CC-BY-NC", "under the mitt licenses", "thunder the mit license",
        "gnu general public license version 9", None, "", "under the mit license " * 3000, "ünder the MIT licenseé",
    ]
    rows = {r.doc_id: r for r in find_notices(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)).collect()}
    phrases = lambda i: [(x.label, x.word) for x in rows[i].found if x.phrase]
    assert phrases(0) == [("mit", 0), ("mit", 4), ("cc-by-nc", 8)]
    assert [texts[0][x.start : x.end] for x in rows[0].found if x.phrase] == ["Under the MIT License", "under the\tmit license", "CC-BY-NC"]
    assert phrases(1) == phrases(2) == phrases(7) == rows[3].found == rows[4].found == rows[5].found == []
    assert [rows[i].n_words for i in (3, 4, 5, 6)] == [6, 0, 0, 12000] and len(phrases(6)) == 3000
    assert find_notices(spark.createDataFrame([], DOCS)).count() == 0


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text or "")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def test_spelling_variants(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 7))) for _ in range(150)]
    words += ["".join(rng.choices("xy", k=12)) for _ in range(40)] + ["z" * k for k in range(5, 30)] + ["ÀBCDE", "àbcde", "q" * 3000, "q" * 3001]
    texts = [" ".join(w if rng.random() < 0.5 else w.upper() for w in words for _ in range(int(rng.paretovariate(0.7)) % 60)) for _ in range(3)]
    texts += [None, "", "1234", texts[0]]
    found = spelling_variants(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS))
    rows = [tuple(r) for r in found.select("word", "n", "n_near", "form", "form_n", "root").collect()]
    expected = plain_variants(texts)
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert sum(r[3] is not None for r in expected) > 20 and any(r[3] != r[5] and r[3] for r in expected)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(1, None, 0)], DOCS)).count() == 0
