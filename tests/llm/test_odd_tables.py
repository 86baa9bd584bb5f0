"""Cases that once went wrong, and empty tables, for every operator. All texts are made up for the test."""

import os
import time

import pytest

import corpus_pipeline
from cohortcast.llm import language_mix, license_notices, main_text, queries, whitening
from cohortcast.llm.page_tree import read_page
from cohortcast.llm.quotations import quote_levels
from tests.llm.rows import documents

JOBS = [
    queries.near_duplicate_groups, queries.document_languages, queries.repeated_passage_removal, queries.benchmark_overlap_of_documents,
    queries.document_tokens, queries.document_licenses, queries.nearest_embeddings, queries.document_severity, queries.page_main_text,
    queries.document_quality, queries.whitened_embeddings, corpus_pipeline.pipeline,
]


@pytest.fixture(scope="module")
def empty(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "embeddings", "pages", "benchmark", "labels"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_empty_tables(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_only_letters_make_a_language():
    assert [language_mix.has_letters(t.encode()) for t in ("²½①Ⅷ 12 _", "é", "a", "漢")] == [False, True, True, True]


def test_notice_without_its_first_letters():
    scanner = license_notices.Scanner(license_notices.PHRASES, license_notices.NOTICES)
    cut = b"censed under the apache license version 2 0"
    for before in ([], [b"two", b"words"]):
        phrases, notices = scanner.scan([*before, *cut.split()])
        assert phrases == [("apache", len(before) + 3)]
        assert [(label, last, edits) for label, _, last, edits in notices] == [("apache", len(before) + 8, 2)]


def seconds(work, *args) -> float:
    start = time.process_time()
    work(*args)
    return time.process_time() - start


def test_long_texts_take_time_in_proportion():
    scanner = license_notices.Scanner(license_notices.PHRASES, license_notices.NOTICES)
    notice = b"released under the mit license by them ".split()
    page = lambda n: "<div>" * n + "text" + "</section>" * n + "<li>x</li>" * n
    for work, small, large in ((scanner.scan, notice * 4000, notice * 16_000), (read_page, page(8000), page(32_000))):
        assert seconds(work, large) < 9 * seconds(work, small) + 0.2


def test_pages_without_a_marked_article(spark):
    story = "".join(f"<p>Sentence {i} of a story that goes on for some while, with a second part to it.</p>" for i in range(6))
    page = "<body><ul class='menu'><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul>" + (
        f"<div class='content'>{story}</div><div class='footer'>All rights reserved, the makers</div></body>"
    )
    pages = spark.createDataFrame([(i, "u", page.replace("story", f"story{i}")) for i in range(40)], "page_id long, url string, html string")
    text = main_text.extract_main_text(pages, main_text.train(pages)).first()["text"]
    assert text.count("Sentence") == 6 and "Home" not in text and "rights" not in text


def test_broken_introductions_go_whole():
    for introduction in ("On Mon, 1 Jan 2024 at 5:00, Ann <ann@x.com>\nwrote:", "On Mon, 1 Jan 2024\nAnn wrote:", "Am 1. Januar 2024 schrieb Ann\nMuster:"):
        assert quote_levels(f"My answer.\n\n{introduction}\n> Question?") == [(0, "My answer."), (1, "Question?")]
    assert quote_levels("It is 5 now.\nAnn wrote:\n> Question?")[0] == (0, "It is 5 now.")


def test_corpus_without_languages_or_ids(spark, tmp_path):
    texts = [" ".join(f"word{i}x{j}" for j in range(60)) for i in range(12)] + ["12 34"]
    docs = documents(spark, texts)
    kept = corpus_pipeline.identify_languages(spark, docs, str(tmp_path))
    assert kept.count() == 12 and {r["lang"] for r in kept.collect()} == {None}
    once = corpus_pipeline.drop_near_duplicates(spark, kept.unionAll(kept), str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in once) == list(range(12))
    nameless = kept.selectExpr("CAST(NULL AS long) AS doc_id", *kept.columns[1:])
    assert corpus_pipeline.drop_near_duplicates(spark, nameless.unionAll(nameless), str(tmp_path)).count() == 12


def test_vectors_of_other_lengths_take_no_part(spark):
    rows = [(i, [float(i), 1.0 / (i + 1)]) for i in range(9)] + [(9, [1.0]), (10, None), (11, [1e300, 0.0])]
    gridded = whitening.on_grid(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(r["vec_id"] for r in whitening.whiten(gridded, whitening.fit(gridded)).collect()) == list(range(9))
