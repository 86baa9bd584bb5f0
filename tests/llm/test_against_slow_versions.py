"""Whole results over tables with nulls and repeated rows, and inference, against slow plain versions."""

import hashlib
import itertools
import math
import os
import random
import zlib

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from cohortcast.llm import language_mix, license_notices, queries, quotations, severity
from cohortcast.llm.rows import WORDS
from tests.llm.rows import documents, with_odd_rows
from tests.llm.test_duplicates import slow_cut, slow_fingerprint
from tests.llm.test_texts import words_of


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read(spark, folder: str, table: str) -> list:
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet")).collect()


def chosen(rows, *columns: str) -> list[tuple]:
    return sorted(tuple(r[c] for c in columns) for r in rows)


@pytest.fixture(scope="module")
def docs(spark, odd):
    return read(spark, odd, "documents")


def test_near_duplicate_groups(spark, odd, docs):
    prints = {r["doc_id"]: slow_fingerprint(r["text"]) for r in docs}
    group = {i: i for i in prints}
    for i, j in itertools.combinations(sorted(prints), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    got = chosen(queries.near_duplicate_groups(spark, odd).collect(), "doc_id", "fingerprint", "component_id")
    assert got == sorted((r["doc_id"], f"{prints[r['doc_id']]:016x}", group[r["doc_id"]]) for r in docs)


def test_repeated_passages(spark, odd, docs):
    want = sorted((int(i), n, gone, sha(" ".join(kept))) for i, n, gone, kept in slow_cut(docs, 50))
    assert chosen(queries.repeated_passage_removal(spark, odd).collect(), "doc_id", "n_words", "n_removed", "kept_sha256") == want


def test_benchmark_overlap(spark, odd, docs):
    windows: dict[tuple, set] = {}
    for item in read(spark, odd, "benchmark"):
        w = words_of(item["text"])
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item["item_id"]))
    want = []
    for r in docs:
        w, hit, items = words_of(r["text"]), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if own := windows.get(tuple(w[i : i + size])):
                    hit |= set(range(i, i + size))
                    items |= own
        want.append((r["doc_id"], len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    got = queries.benchmark_overlap_of_documents(spark, odd).collect()
    assert chosen(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(want)


def test_tokens(spark, odd, docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for r in docs:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        want.append((r["doc_id"], len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert chosen(queries.document_tokens(spark, odd).collect(), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(want)


def test_licenses(spark, odd, docs):
    got = {r["doc_id"]: r for r in queries.document_licenses(spark, odd).collect()}
    assert len(got) == len(docs)
    for r in docs:
        w, places = words_of(r["text"]), []
        for phrase, label in license_notices.PHRASES.items():
            p = phrase.split()
            places += [(i, label) for i in range(len(w)) if w[i] == p[0] and w[i : i + len(p)] == p]
        row, labels = got[r["doc_id"]], {label for _, label in places}
        ends = (min(places)[0], max(places)[0]) if places else (None, None)
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(w), len(places), *ends)
        assert row["base_labels"] == ",".join(sorted(labels)) and labels <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_languages(spark, odd, docs):
    got = {r["doc_id"]: r for r in queries.document_languages(spark, odd).collect()}
    right = []
    for r in docs:
        row = got[r["doc_id"]]
        assert row["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert (row["lang_pred"] == "und") == (not regex.search(r"\p{L}", r["text"] or "")) and 0 <= row["score"] <= 1
        if row["held_out"] and r["lang"] and row["lang_pred"] != "und":
            right.append(row["lang_pred"] == r["lang"])
    assert np.mean(right) > 0.95


def test_nearest_embeddings(spark, odd):
    table = [(r["vec_id"], np.array(r["embedding"], float)) for r in read(spark, odd, "embeddings") if r["embedding"] and None not in r["embedding"]]
    table = [(i, v) for i, v in table if np.isfinite(v).all() and v.any()]
    cosine = lambda a, b: float(a @ b / math.sqrt((a @ a) * (b @ b)))
    got = {(r["query_id"], r["rank"]): r for r in queries.nearest_embeddings(spark, odd).collect()}
    vectors, same = dict(table), 0
    asked = [i for i in vectors if i % 50 == 0]
    assert len(got) == 5 * len(asked) > 0
    for q in asked:
        best = sorted((-cosine(vectors[q], v), i) for i, v in vectors.items() if i != q)[:5]
        rows = [got[q, rank] for rank in range(1, 6)]
        assert [r["score"] for r in rows] == pytest.approx([cosine(vectors[q], vectors[r["vec_id"]]) for r in rows], abs=1e-12)
        same += len({i for _, i in best} & {r["vec_id"] for r in rows})
    assert same >= 0.9 * len(got)


def test_pages(spark, odd):
    pages = {r["page_id"]: r for r in read(spark, odd, "pages")}
    got = queries.page_main_text(spark, odd).collect()
    assert {r["page_id"] for r in got} == set(pages)
    for r in got:
        assert r["n_chars"] == len(r["text"]) and r["url"] == pages[r["page_id"]]["url"]
        assert pages[r["page_id"]]["html"] or r["text"] == ""
        assert all(line == " ".join(line.split()) != "" for line in r["text"].split("\n")) or not r["text"]


def test_mixtures_equal_a_search_over_all_proportions():
    """Expectation-maximisation against every set of languages and every proportion in steps of a fiftieth."""
    draw = random.Random(4)
    letters = {"x": "abcdefgh", "y": "efghijkl", "z": "klmnopqr"}  # three made-up languages that share letters
    text = lambda lang, n: " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(n))
    counts = np.full((3, language_mix.CELLS), 0.5)
    for row, lang in enumerate(letters):
        np.add.at(counts[row], language_mix.trigram_cells(text(lang, 4000).encode()), 1)
    model = language_mix.LanguageModel(tuple(letters), np.log(counts / counts.sum(axis=1, keepdims=True)))
    grid = [(a / 50, b / 50, (50 - a - b) / 50) for a in range(51) for b in range(51 - a)]
    for sizes in [(80, 0, 0), (0, 30, 0), (60, 60, 0), (90, 0, 40), (50, 50, 50), (0, 100, 30)]:
        mixed = " ".join(text(lang, n) for lang, n in zip(letters, sizes) if n).encode()
        cells = language_mix.trigram_cells(mixed)
        chances, n = np.exp(model.log_prob[:, cells]), len(cells) / 3
        fit = lambda s: np.log(np.array(s) @ chances).sum() / 3 - (np.count_nonzero(s) - 1) * (0.5 * math.log(n + 1) + 1)
        best = max(grid, key=fit)
        found = dict(language_mix.infer(mixed, model))
        assert set(found) == {i for i, share in enumerate(best) if share}
        assert all(abs(share - best[i]) < 0.03 for i, share in found.items())


def test_severity_is_the_expected_grade(spark):
    weights = np.zeros(severity.FEATURES, np.float32)
    own = {"mild": 1.0, "rude": 2.5, "vile": 4.0, "kind": -2.0}
    for word, weight in own.items():
        weights[severity.word_features(word.encode())] = weight
    model = severity.SeverityModel(weights, np.array([1.5, 3.25]))
    table = with_odd_rows(documents(spark, [" ".join(c) for n in range(4) for c in itertools.combinations(own, n)] + ["Rude! rude, RUDE", "other"]))
    for r in severity.rate(table, model).collect():
        score = sum(own.get(w, 0) for w in set(words_of(r["text"])))
        above = [1 / (1 + math.exp(t - score)) for t in (1.5, 3.25)]
        chances = [1 - above[0], above[0] - above[1], above[1]]
        assert r["severity"] == pytest.approx(chances[1] + 2 * chances[2]) and r["p_toxic"] == pytest.approx(above[0])
        assert r["grade"] == chances.index(max(chances)) and r["toxic"] == (above[0] >= 0.5)


def test_seeds_lose_no_misspelt_notice():
    """Each notice is found where a bounded-error search of the whole text finds it. The errors are made up for the test."""
    draw = random.Random(9)
    for text, label in license_notices.NOTICES.items():
        scanner = license_notices.Scanner({}, {text: label})
        edits = scanner.notices[0].edits
        slow = regex.compile(f"(?:{regex.escape(text, literal_spaces=True)}){{e<={edits}}}")
        outcomes = set()
        for _ in range(60):
            letters = list(text)
            for _ in range(draw.randint(0, edits + 2)):
                at = draw.randrange(len(letters))
                letters[at : at + 1] = draw.choice([[], [draw.choice("abc ")], [letters[at], draw.choice("xyz")]])
            words = f"{draw.choice(['', 'this is '])}{''.join(letters)}{draw.choice(['', ' and more'])}".encode().translate(WORDS).split()
            found = bool(scanner.scan(words)[1])
            assert found == bool(slow.search(f" {b' '.join(words).decode()} "))
            outcomes.add(found)
        assert True in outcomes


def test_replies_equal_a_search_of_all_earlier_messages(spark):
    # messages made up for the test
    draw = random.Random(6)
    stock = ["Thanks", "See you at noon", "No", "The plan is fine with me", "Please send the file again"]
    own = {i: [draw.choice([*stock, f"Point {i} of many"]) for _ in range(draw.randint(1, 3))] for i in range(150)}
    texts = {}
    for i, parts in own.items():
        quoted = draw.sample(own[draw.randrange(i)], 1) + draw.sample(stock, draw.randint(0, 1)) if i and draw.random() < 0.7 else []
        marks = [draw.choice(["> ", ">> "]) for _ in quoted]
        texts[i] = "\n\n".join([m + q.upper() for m, q in zip(marks, quoted)] + parts)
    parents, group = {}, {i: i for i in texts}
    for i, text in texts.items():
        options = []
        for level, passage in quotations.quote_levels(text):
            writers = [j for j in range(i) if passage.lower() in {p.lower() for p in own[j]}]
            if level and writers:
                options.append((level, len(writers), -len(passage), quotations.passage_hash(passage), writers[-1]))
        parents[i] = min(options)[-1] if options else None
        if options:
            low, high = sorted((group[i], group[parents[i]]))
            group = {k: low if g == high else g for k, g in group.items()}
    rows = spark.createDataFrame([*texts.items()], "message_id long, text string").repartition(5)
    got = {r["message_id"]: (r["parent_id"], r["conversation_id"]) for r in quotations.link_quotations(rows).collect()}
    assert got == {i: (parents[i], group[i]) for i in texts} and len({p for p in parents.values() if p is not None}) > 20
