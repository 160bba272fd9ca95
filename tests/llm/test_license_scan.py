import random

import pytest

from starmart.llm.license_scan import NOTICES, PHRASES, LicenseScanner, license_matches
from starmart.llm.texts import alphanumeric_words


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def test_phrases_equal_a_plain_search(scanner):
    rng = random.Random(5)
    pool = sorted({w.decode() for t in [*PHRASES.values(), *NOTICES.values()] for w in alphanumeric_words(t)})[:30]
    pool += ["cc", "by", "all", "rights", "reserved", "general", "public", "license", "x", "é"]
    for _ in range(300):
        words = [rng.choice(pool) for _ in range(rng.randrange(60))]
        for phrase in rng.choices([*PHRASES.values(), *NOTICES.values()], k=2):
            at = rng.randrange(len(words) + 1)
            words[at:at] = phrase.split()
        text = rng.choice([" ", "\n", "-"]).join(words)
        found = alphanumeric_words(text)
        places = [
            (i, label)
            for label, phrase in PHRASES.items()
            for i in range(len(found))
            if found[i : i + len(phrase.split())] == phrase.encode().split()
        ]
        n_words, n_phrases, first, last, labels, *_ = scanner.scan(text)
        assert n_words == len(found)
        assert n_phrases == len(places)
        assert (first, last) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert labels == sorted({label for _, label in places})


def test_every_notice_is_found_whole_and_slightly_edited(scanner):
    for label, notice in NOTICES.items():
        assert label in scanner.scan(f"Some words before. {notice.upper()} and after")[5]
    words = NOTICES["mit-notice"].split()
    words[10] = "everybody"
    spans = [s for s in scanner.scan("a b c " + " ".join(words))[7] if s[0] == "mit-notice"]
    assert [(s[1], s[2]) for s in spans] == [(3, 3 + len(words))]
    assert 0.7 <= spans[0][3] < 1


def test_variants_of_a_licence_are_told_apart(scanner):
    work = "This work is licensed under"
    expected = {
        f"{work} the GNU General Public License, version 2": ["gpl-2.0"],
        f"{work} the GNU General Public License (GPL), version 3": ["gpl-3.0"],
        "Licensed under the Apache License, Version 1.1": ["apache-1.1"],
        "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
        f"{work} a Creative Commons Attribution 4.0 International License": ["cc-by-4.0"],
        f"{work} a Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc-4.0-notice"],
        f"{work} a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": ["cc-by-nc-sa-4.0"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0-short"],
        NOTICES["lgpl-notice"]: ["lgpl-notice"],
    }
    assert {text: [s[0] for s in scanner.scan(text)[7]] for text in expected} == expected


def test_many_notices_in_one_text(scanner):
    notice = NOTICES["cc-by-4.0"]
    size = len(notice.split()) + 1
    spans = scanner.scan(f"{notice}. " * 50_000)[7]
    assert [s[1] for s in spans if s[0] == "cc-by-4.0"] == [i * size for i in range(50_000)]


def test_ordinary_text_has_no_licence(scanner):
    assert scanner.scan("the license was released under the terms of all the public")[5] == []


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "CC BY"), (3, "CC BY"), (4, "cc by " * 100_000)]
    out = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", license_matches("text").alias("r"))
    got = sorted((r.doc_id, r.r.n_words, r.r.n_phrases, r.r.first_word, r.r.last_word) for r in out.collect() if r.doc_id > 2)
    assert got == [(3, 2, 1, 0, 0), (3, 2, 1, 0, 0), (4, 200_000, 100_000, 0, 199_998)]
    assert {(r.r.n_words, r.r.first_word, r.r.score) for r in out.where("doc_id < 3").collect()} == {(0, None, 0.0)}
    assert out.where("false").collect() == []
