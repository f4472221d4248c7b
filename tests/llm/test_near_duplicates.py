"""Components, embedding and SimHash near-duplicates against brute force."""

from __future__ import annotations

import numpy as np
import xxhash

from starworks.llm import embeddings, simhash
from starworks.llm.components import connected_components


def components(nodes: list, linked) -> dict:
    """Smallest node in reach of each node, by plain search."""
    found = {}
    for start in sorted(nodes):
        queue = [] if start in found else [start]
        while queue:
            node = queue.pop()
            if node not in found:
                found[node] = start
                queue += [other for other in nodes if other not in found and linked(node, other)]
    return found


def test_components_of_a_chain_a_star_and_odd_edges(spark):
    chain = [(k, k + 1) for k in range(1, 40)]
    star = [(100, k) for k in range(101, 160)]
    odd = [(7, 7), (None, 3), (5, None), (2, 1), (159, 90)]
    edges = spark.createDataFrame(chain + star + odd, "src long, dst long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {k: 1 for k in range(2, 41)} | {k: 90 for k in range(100, 160)}
    assert connected_components(edges.filter("false")).count() == 0


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 12))
    near = [centres[k % 30] + rng.standard_normal(12) * rng.choice([0.0, 0.05, 0.2, 0.4]) for k in range(400)]
    vectors = {k: (v * rng.uniform(0.1, 9)).tolist() for k, v in enumerate(near)}
    odd = {900: None, 901: [0.0] * 12, 902: [float("nan")] + [1.0] * 11, 903: [None] + [1.0] * 11, 904: [], 905: [1.0]}
    rows = [(k, v, "x") for k, v in (vectors | odd).items()] + [(0, vectors[0], "again"), (None, vectors[1], "no id")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    # Small blocks, so that cells are split and several blocks meet.
    found = {r["vec_id"]: r for r in embeddings.near_duplicates(frame, 0.9, pivots=20, block_rows=60).collect()}

    units = {k: np.array(v) / np.linalg.norm(v) for k, v in vectors.items()} | {905: np.eye(12)[0]}
    close = lambda a, b: a in units and b in units and units[a] @ units[b] >= 0.9
    expected = components(list(vectors | odd), close)
    assert {k: r["component_id"] for k, r in found.items()} == expected
    assert {k: r["n_links"] for k, r in found.items()} == {a: sum(close(a, b) for b in expected if b != a) for a in expected}
    assert all(r["kept"] == (k == expected[k]) for k, r in found.items())
    assert embeddings.near_duplicates(frame.filter("false")).count() == 0


def plain_fingerprint(text: str | None) -> int:
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    words = np.array(["Ash", "bay", "cliff\t", "dune", "élan", "fen", "GLEN", "heath"])
    base = [list(rng.choice(words, 60)) for _ in range(12)]
    texts = {}
    for k in range(240):
        copy = list(base[k % 12])
        for _ in range(k % 4):
            copy[rng.integers(60)] = "isle"
        texts[k] = " ".join(copy)
    texts |= {500: None, 501: "", 502: " \n\t", 503: "one", 504: "ONE", 505: "one two", 506: "a b c d " * 9000}
    frame = spark.createDataFrame([(k, t, k) for k, t in texts.items()] + [(None, "one", 0)], "doc_id long, text string, rank int")
    monkeypatch.setattr(simhash, "LEAST_ROWS", 16)  # several blocks on few rows
    found = {r["doc_id"]: r for r in simhash.near_duplicates(frame).collect()}

    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    assert {k: int(r["fingerprint"], 16) for k, r in found.items() if k is not None} == prints
    expected = components(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {k: r["component_id"] for k, r in found.items() if k is not None} == expected
    assert found[None]["component_id"] == 503
    assert simhash.near_duplicates(frame.filter("false")).count() == 0
