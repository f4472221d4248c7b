"""Operators that read texts one by one, on small invented rows."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pytest
import tiktoken

from starworks.llm import bpe, decontaminate, html_text, language, lines, queries, secret_scan, urls

#: Invented languages: each has its own syllables.
SYLLABLES = {"xa": ["ka", "ro", "mi", "tu"], "yb": ["sche", "lin", "och", "ver"], "zc": ["ção", "nho", "ei", "ra"]}


def invented(rng: np.random.Generator, lang: str, n: int, longest: int = 4) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(2, longest + 1))) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rng = np.random.default_rng(1)
    rows = [(k, invented(rng, lang, 30), lang, "other") for k, lang in enumerate(list(SYLLABLES) * 20)]
    odd = [(100, None, "xa", ""), (101, "", "xa", ""), (102, "12 ... 3!", "yb", ""), (103, "ka ro" * 9000, None, "")]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, gram string")
    found = {r["doc_id"]: r for r in language.identify(frame, language.fit(frame.filter("doc_id % 3 = 0 OR doc_id < 30"))).collect()}
    assert all(found[k]["lang_pred"] == lang for k, _, lang, _ in rows)
    assert [found[k]["lang_pred"] for k in (100, 101, 102, 103)] == ["und", "und", "und", "xa"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nobody = language.fit(frame.filter("false"))
    assert {r["lang_pred"] for r in language.identify(frame, nobody).collect()} == {"und"}


# Credentials in these texts are made up for the test.
BASE = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]
SECRETS = [
    None, "", "nothing here", "é token = 'abcdefgh' PASSWORD:short api_key=\"12345678\"", "token= passwd: abcdefghijk",
    "AKIAABCDEFGHIJKL AKIASHORT xAKIA" + "A9" * 20, "ab" * 16 + " " + "ab" * 15 + "a " + "0" * 40 + "g",
    "secret=" + "f" * 32, "token=aaaaaaaa " * 3000,
]


def test_sure_secrets_equal_the_plain_patterns(spark):
    frame = spark.createDataFrame([(k, t, 1) for k, t in enumerate(SECRETS)], "doc_id long, text string, base int")
    found = {r["doc_id"]: r for r in secret_scan.scan(frame).collect()}
    for k, text in enumerate(SECRETS):
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, pattern, group, least) in enumerate(BASE)
            for m in pattern.finditer(text or "")
            if len(m[group]) >= least
        ]
        assert found[k]["spans"] == ",".join(s[2] for s in sorted(spans))
        assert [found[k][f"n_{kind}"] for kind, *_ in BASE] == [sum(s[1] == o for s in spans) for o in range(3)]


def test_weak_parts_need_a_completing_part_within_reach(spark):
    user, value, gap = "user: pelican", "Qw3rTyUiOpAsDfGh7jKl", " " * 300
    texts = [user, value, f"{user} {value}", f"{user}{gap}{value}", f"{value} http://bay.example/x", f"{user} 10.0.0.1"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in secret_scan.scan(frame).collect()}
    assert [found[k].count(":") // 2 for k in range(6)] == [0, 0, 2, 0, 2, 0]
    assert found[2] == "identifier:0:13,material:14:34"
    assert secret_scan.scan(frame.filter("false")).count() == 0


def test_urls_follow_the_longest_rule(spark):
    rules = [("org", "/", "allow"), ("bay.org", "/es/", "block"), ("com", "", "block"), ("a.com", "", "allow"), (None, "/", "block")]
    cases = {
        "http://Bay.ORG/es/1?x": ("bay.org", "/es/1", "bay.org/es/", "block"),
        "https://www.bay.org/es": ("www.bay.org", "/es", "org/", "allow"),
        "https://xbay.org/es/": ("xbay.org", "/es/", "org/", "allow"),
        "ftp://b.a.com#/x": ("b.a.com", "", "a.com", "allow"),
        "http://junk.net/any": ("junk.net", "/any", None, "block"),
        "http://fine.net/any": ("fine.net", "/any", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(list(cases) * 2)], "page_id long, url string, host string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    junk = spark.createDataFrame([("junk.net", "/a")], "host string, path string")
    found = {r[0]: tuple(r)[1:] for r in urls.judge(pages, listed, junk).collect()}
    assert found == dict(enumerate(list(cases.values()) * 2))
    assert {r["verdict"] for r in urls.judge(pages, listed.filter("false"), junk.filter("false")).collect()} == {"allow"}


def test_blocked_addresses_come_from_the_named_file(spark, tmp_path):
    (tmp_path / "list.txt").write_text("# invented sites\n\nshady.test\r\nhttps://Mixed.test/ads\n")
    cases = {"http://www.shady.test/x": "block", "http://mixed.test/ads/1": "block", "http://mixed.test/": "allow"}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    spark.conf.set(queries.BLOCKED_ADDRESSES, str(tmp_path / "list.txt"))
    try:
        found = {r["page_id"]: r["verdict"] for r in queries.page_url_verdicts(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset(queries.BLOCKED_ADDRESSES)
    assert found == dict(enumerate(cases.values()))


def test_tokens_equal_the_reference_encoder_and_decode_exactly(spark):
    texts = [None, "", "Hello  world\n\n", "naïve café — 東京 🙂", "<|endoftext|> it's 12345", " \t x" * 4000, "a" * 5000]
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, bpe.RANK_FILE), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    reference = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    model = bpe.load_model(folder)
    frame = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = bpe.encode(frame, model)
    for row in encoded.collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == reference.encode_ordinary(texts[row["doc_id"]] or "")
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in bpe.decode(encoded, model).collect()} == {
        k: t or "" for k, t in enumerate(texts)
    }


def test_lines_of_many_sites_stay_once(spark):
    rows = [(k, f"own {k}\nAll rights reserved. \n\nshared by {k % 2}", f"site{k % 6}", "x") for k in range(12)]
    rows += [(20, None, "site1", ""), (21, "", None, ""), (22, "All rights reserved.", None, ""), (None, "All rights reserved.", "site2", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, line string")
    found = {r["doc_id"]: r for r in lines.remove_boilerplate(frame, min_sites=5).collect()}
    assert found[0]["text"] == rows[0][1]
    assert found[7]["text"] == "own 7\n\nshared by 1" and found[7]["n_removed"] == 1
    assert (found[20]["text"], found[21]["text"], found[22]["text"]) == (None, "", "")
    assert found[None]["text"] == "All rights reserved." and found[3]["line"] == "x"
    few = lines.remove_boilerplate(frame.filter("doc_id < 4"), min_sites=5)
    assert few.filter("n_removed > 0").count() == 0
    assert lines.remove_boilerplate(frame.filter("false")).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>Off</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><a href=/>Menu</a></nav><div class="cookie-notice">We use cookies</div><article><header><h1>Tides &amp; tales</h1></header>
<p>The harbour was  <b>quiet</b>er than&nbsp;ever that long and windless night.<br>Nobody<p>Short.</p>
<form>Your mail <input name=q></form><ul><li>First point<li>Second</ul></article>
<aside>See also</aside><section id="comments"><p>Great read, thanks a lot for writing all this up!</p></section><footer>&copy; Port</footer>"""


def test_main_text_of_a_page(spark):
    text = "Tides & tales The harbour was quieter than ever that long and windless night. Nobody Short. First point Second"
    plain = "<body><div class=menu>Home</div><div><p>" + "A long paragraph of plain text. " * 5 + "</p><p>End.</p></div></body>"
    pages = {PAGE: text, plain: "A long paragraph of plain text. " * 5 + "End.", None: "", "": "", "<nav>x</nav>": "", "just text": "just text"}
    frame = spark.createDataFrame([(k, None, h, 3) for k, h in enumerate(pages)], "page_id long, url string, html string, text int")
    found = {r["page_id"]: r for r in html_text.extract(frame).collect()}
    assert [found[k]["text"] for k in range(len(pages))] == list(pages.values())
    assert found[0]["n_chars"] == len(text)


@pytest.mark.parametrize("page", [
    '<body><div class="content no-sidebar">{}</div></body>', '<div id="page" class="has-share">{}</div>',
    '<article><div class="comment-free">{}</div></article>', "<nav><a href=/>Home</a><article>{}</article>",
    '<div class="ad-banner">Buy now</div><div>{}</div><div class="comment-list">First!</div>',
])
def test_containers_named_after_what_they_lack_keep_their_text(page):
    text = "A quiet morning by the harbour, long before the first ferry leaves."
    assert html_text.main_text(page.format(f"<p>{text}</p>")) == text


def test_line_ends_do_not_matter(spark):
    rows = [(k, f"own {k}{end}\n{end}\n\tAll rights reserved.{end}\nlast", f"site{k}") for k, end in enumerate(["", "\r"] * 4)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in lines.remove_boilerplate(frame, min_sites=8).collect()}
    assert found[0] == rows[0][1] and found[1] == "own 1\r\n\r"
    assert found[2] == "own 2\n"


def test_leaked_items_are_found_and_clean_texts_are_not(spark):
    rng = np.random.default_rng(8)
    items = [invented(rng, "yb", 30, 8) + ". " + invented(rng, "yb", 6, 8) + "." for _ in range(12)]
    loose = items[1].split(" ")
    for k in range(0, 27, 3):
        loose[k] = "stone"  # a third of the question changed, the answer kept
    planted = {1: items[0], 2: " ".join(loose), 3: items[2].upper(), 4: " ".join(items[3].split(" ")[:15])}
    rows = [(k, f"{invented(rng, 'yb', 100, 8)} {planted.get(k, '')} {invented(rng, 'yb', 90, 8)}", "x") for k in range(60)]
    rows += [(100, None, ""), (101, "", ""), (102, items[5], "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "och lin")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(documents, benchmark).collect()}
    assert found == {(1, 0), (2, 1), (3, 2), (102, 5)}
    assert decontaminate.find_leaks(documents, benchmark.filter("false")).count() == 0
    assert decontaminate.find_leaks(documents.filter("false"), benchmark).count() == 0


def test_short_items_are_found_in_a_list_of_them(spark):
    rng = np.random.default_rng(5)
    items = [invented(rng, "yb", 15 + k % 6, 8) + "." for k in range(40)]
    rows = [(k, invented(rng, "yb", 200, 8)) for k in range(60)] + [(100, "\n".join(items))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(documents, benchmark).collect()}
    assert found == {(100, k) for k in range(40)}


@pytest.mark.parametrize("seed", range(20))
def test_common_subsequence_equals_the_table_method(seed):
    rng = np.random.default_rng(seed)
    a, b = rng.integers(0, 6, rng.integers(0, 90)), rng.integers(0, 6, rng.integers(0, 90))
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
    assert decontaminate.common_subsequence(a, b) == table[-1, -1]


def test_latent_space_has_the_leading_singular_vectors():
    rng = np.random.default_rng(8)
    matrix = rng.standard_normal((90, 40)) * 0.7 ** np.arange(40)
    sketch = rng.standard_normal((40, 20))
    for _ in range(2):
        sketch = np.linalg.qr(sketch)[0]
        product = matrix.T @ (matrix @ sketch)
        vectors, values = decontaminate._singular_vectors(sketch, product)
        sketch = product
    _, exact, right = np.linalg.svd(matrix)
    assert np.allclose(values[:8], exact[:8], rtol=1e-3)
    assert np.allclose(np.abs(np.sum(vectors[:, :8].T * right[:8], axis=1)), 1, atol=1e-3)
