"""Prefix tries, spelling variants and text quality against brute-force versions."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starworks.llm import prefix_trie, text_quality, variants


def plain_trie(sequences: dict[int, tuple]) -> set[tuple]:
    """Nodes of the trie by listing the members of every prefix."""
    members = defaultdict(list)
    for key, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    children, leaves, saved, nodes = defaultdict(list), {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        size = len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = sum(saved[c] for c in below) + (len(members[prefix]) - 1) * size
        if prefix:
            children[prefix[:-1]].append(prefix)
        ends = ",".join(str(k) for k in sorted(members[prefix]) if len(sequences[k]) == len(prefix))
        nodes.add((
            min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]),
            len(below), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return nodes


def made_up_conversations() -> list[tuple]:
    """(conv_id, turn, role, text) of invented chats with common openings and many copies."""
    rng, rows = np.random.default_rng(2), []
    for conv in range(0, 150):
        length = 1 + conv % 3 if conv % 3 else int(rng.integers(1, 12))
        for turn in range(length):
            text = "hello" if turn == 0 and conv % 2 else "ähm" * int(rng.integers(0, 3))
            rows.append((conv * 3, turn, "user" if turn % 2 == 0 else None, text if conv % 7 else None))
    rows += [(900, None, "user", "first"), (900, 5, "user", "last"), (901, 0, "user", "x" * 200_000)]
    rows += [(910, turn, "user", f"{turn}") for turn in range(300)]
    return rows


@pytest.mark.parametrize("block_turns", [3, 40, 1_000_000])
def test_trie_equals_the_listing_of_prefixes(spark, block_turns):
    rows = made_up_conversations()
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    own = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1])):
        own[conv].append((role or "", text or ""))
    sequences = {}
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 9
        sequences[conv] = (*own.get(conv - conv % 5, [])[:h], *turns[h:])
    opened = prefix_trie.with_shared_openings(prefix_trie.turns_of(frame))
    found = [tuple(r) for r in prefix_trie.build_trie(opened, block_turns).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(sequences)


def test_trie_without_conversations_and_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.build_trie(prefix_trie.turns_of(none)).count() == 0
    silent = prefix_trie.turns_of(spark.createDataFrame([(7, 0, "user", "hm")], none.schema)).selectExpr("conv_id", "slice(turns, 1, 0) AS turns")
    ends = hashlib.sha256(b"7").hexdigest()
    assert [tuple(r) for r in prefix_trie.build_trie(silent).collect()] == [(7, 0, None, 1, 0, 1, 0, ends)]


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    alphabet = {c for word in counts for c in word}

    def near(word: str) -> set[str]:
        cut = [(word[:k], word[k:]) for k in range(len(word) + 1)]
        edits = {a + b[1:] for a, b in cut} | {a + c + b for a, b in cut for c in alphabet}
        edits |= {a + c + b[1:] for a, b in cut if b for c in alphabet}
        return (edits & counts.keys()) - {word}

    forms = {}
    for word, n in counts.items():
        best = min(near(word), key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near(word)), counts.get(forms[word])))
    return rows


@pytest.mark.parametrize("group_words, scan_words", [(6, 20), (50_000, 100_000)])
def test_variants_equal_the_listing_of_edits(spark, group_words, scan_words):
    rng = np.random.default_rng(3)
    counts = {"".join(rng.choice(list("abé"), rng.integers(5, 9))): int(rng.integers(3, 200)) for _ in range(500)}
    counts |= {"colour": 40, "color": 90, "colours": 4, "aaaaa": 5, "aaaaaa": 5, "aaaaaaa": 700, "z" * 400: 3, "z" * 401: 9}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    near = {r["word"]: (r["n_near"], r["near"]) for r in variants.near_words(frame, group_words, scan_words).collect()}
    expected = plain_variants(counts)
    assert {w: v[0] for w, v in near.items()} == {r[0]: r[4] for r in expected if r[4]}
    assert {tuple(r) for r in variants.group_variants(frame).collect()} == expected
    assert variants.group_variants(frame.filter("false")).count() == 0


def test_words_are_counted_with_their_slips(spark):
    # Invented texts; one run in 97 loses a letter, by a hash of the document and the run.
    texts = [None, "", "Über ÜBER über überall", "12 word_word-word Wordy!", "naïve café " * 500] + ["pebble harbour lantern Quay"] * 400
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    expected = Counter()
    for k, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{k}:{run}".encode())
            expected[run if mark % 97 else run[: mark % len(run)] + run[mark % len(run) + 1 :]] += 1
    found = {r["word"]: r["n"] for r in variants.count_words(frame).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    assert any(len(w) == 6 and w not in ("pebble",) for w in found)


PROSE = (
    "The ferry left the harbour before sunrise, carrying crates of oranges, two bicycles and a quiet family from the north. "
    "Nobody on deck noticed how the lighthouse blinked three times and then stayed dark until the fog had lifted again. "
    "By noon the market was full: fishmongers argued about prices while children chased a dog between the wooden stalls. "
)


def test_quality_counts_equal_plain_ones(spark):
    a, b = "one two three four five", "six seven eight nine ten eleven"
    texts = [None, "", " \t\n", a, f"{a} {b} {a}", f"{a}\n{b}\n{a} \n{a}\n\n\n{b}", "é é x # | <b>\r\n" * 3, "w " * 50_000, f"{b} {a} {b[4:]}", PROSE]
    frame = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {r["doc_id"]: r for r in text_quality.judge(frame).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[k])[1:6] == counts
        assert found[k]["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert text_quality.judge(frame.filter("false")).count() == 0


def test_texts_outside_their_compression_band_go(spark):
    rng = np.random.default_rng(5)
    noise = lambda n: base64.b64encode(rng.bytes(n)).decode()
    words = [noise(6) for _ in range(3000)]
    syllables = ["ba", "lo", "ster", "min", "qua", "ri", "den", "fu", "ock", "ly"]
    vocabulary = ["".join(rng.choice(syllables, rng.integers(1, 5))) for _ in range(2000)]
    prose = " ".join(rng.choice(vocabulary, 4000))
    texts = {
        PROSE: True,
        prose: True,
        "\n".join(noise(54) for _ in range(400)): False,  # encoded bytes in lines
        " ".join("abcdefgh" * 5 + str(k) for k in range(4000)): False,  # hardly any news
        prose + " " + " ".join(words): False,  # half of it is noise
        prose + " " + " ".join(words[:300]): True,
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in text_quality.judge(frame).collect()}
    assert not any(r["base_failed"] for r in found.values())
    assert [found[k]["kept"] for k in range(len(texts))] == list(texts.values())
