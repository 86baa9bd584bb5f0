import random
import re

import pytest
import xxhash

from cohortcast.operators.components import connected_components
from cohortcast.llm.repeated_passages import remove_repeated_passages
from cohortcast.llm.simhash import covering_masks, fingerprint, near_duplicates
from tests.llm.rows import documents, with_odd_rows

DRAW = random.Random(3)
VOCABULARY = ["".join(DRAW.choice("abcdefgh") for _ in range(DRAW.randint(1, 5))) for _ in range(300)]


def prose(n: int) -> list[str]:
    return [DRAW.choice(VOCABULARY) for _ in range(n)]


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_matches_its_definition():
    for text in [None, "", " \n", "one", "One two", "ÉA b c D", " ".join(prose(400)), "a a a a a a"]:
        assert fingerprint(None if text is None else text.encode()) == slow_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_masks_cover_every_set_of_bits(distance):
    masks = covering_masks(distance)
    for _ in range(3000):
        differing = sum(1 << b for b in DRAW.sample(range(64), distance))
        assert any(not mask & differing for mask in masks)


def test_near_duplicate_groups_match_all_pairs(spark):
    base = [prose(DRAW.randint(5, 300)) for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for words in base:  # copies with a few words changed, made up for the test
        for changes in (0, 1, 2, 4):
            copy = list(words)
            for _ in range(changes):
                copy[DRAW.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = with_odd_rows(documents(spark, texts))
    rows = docs.select("doc_id", "text").collect()
    prints = [slow_fingerprint(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min((r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None), default=None) for g in group}
    want = sorted((str(r["doc_id"]), f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, group))
    got = sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect())
    assert got == want


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 120)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (11, 10)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 120)}
    assert connected_components(links.limit(0)).count() == 0


def slow_cut(rows: list, size: int) -> list[tuple]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "") for r in rows]
    first: dict[tuple, int] = {}
    for r, w in zip(rows, words):
        for i in range(len(w) - size + 1) if r["doc_id"] is not None else ():
            key = tuple(w[i : i + size])
            first[key] = min(first.get(key, r["doc_id"]), r["doc_id"])
    out = []
    for r, w in zip(rows, words):
        gone = [False] * len(w)
        for i in range(len(w) - size + 1) if r["doc_id"] is not None else ():
            if first[tuple(w[i : i + size])] < r["doc_id"]:
                gone[i : i + size] = [True] * size
        out.append((str(r["doc_id"]), len(w), sum(gone), [x for x, g in zip(w, gone) if not g]))
    return sorted(out)


@pytest.mark.parametrize("size", [3, 20])
def test_repeated_passages_match_all_windows(spark, size):
    shared = [prose(size * n // 4) for n in (2, 4, 5, 9, 20)]
    texts = [" ".join(["same"] * 70), " ".join(["same"] * 50 + ["end"])]
    for _ in range(40):  # passages from a common stock between words of their own, made up for the test
        parts = []
        for _ in range(DRAW.randint(0, 4)):
            passage = DRAW.choice(shared)
            parts += prose(DRAW.randint(0, 15)) + passage[DRAW.randint(0, 3) : len(passage) - DRAW.randint(0, 3)]
        texts.append("\n".join(parts))
    docs = with_odd_rows(documents(spark, texts))
    got = remove_repeated_passages(docs, size=size)
    assert got.columns.count("text") == 1 and "source" in got.columns
    found = sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], (r["text"] or "").split()) for r in got.collect())
    assert found == slow_cut(docs.collect(), size)
    assert sum(f[2] for f in found) > 0


def test_spacing_stays_where_nothing_is_cut(spark):
    texts = ["x " + " ".join("abcdefgh"), "first\n\nline  " + " ".join("abcdefgh") + " last\tone"]
    got = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts), size=5).collect()}
    assert got[0]["text"] == texts[0]
    assert got[1]["text"] == "first\n\nline  last\tone"
    assert [tuple(s) for s in got[1]["removed"]] == [(2, 10)]
