"""Test license detection against brute-force passage-template matching on synthetic files."""

import random
import re
from itertools import pairwise

import pytest

from sluicebox.llm.license_templates import (
    TERMS_FOLDER,
    TEXT_FOLDER,
    LicenseTemplate,
    load_standard_templates,
)
from sluicebox.llm.licenses import scan_licenses
from tests.llm.corpus import documents, physical_plan, generate_text
from tests.support.compare import assert_rows_equal


def tokenize(text):
    return re.findall(r"[a-z]+|[0-9]+", text.lower().replace("https", "http"))


def bigrams(text):
    return set(pairwise(tokenize(text)))


def read_license_text(name):
    return (TEXT_FOLDER / f"{name}.txt").read_text()


def brute_force(text, min_dice):
    text_bigrams, scores = bigrams(text), []
    for template, template_bigrams in TEMPLATES:
        dice = (
            2
            * len(text_bigrams & template_bigrams)
            / (len(text_bigrams) + len(template_bigrams))
        )
        scores.append((dice, len(template_bigrams), template.license))
    dice, _, name = max(scores)
    return (name, dice) if dice >= min_dice else None


def brute_force_window_matches(text, min_dice):
    words = tokenize(text)
    windows = []
    covered = set()
    for template, template_bigrams in TEMPLATES:
        length = min(len(tokenize(template.text)), len(words))
        for start in range(len(words) - length + 1):
            window_bigrams = set(pairwise(words[start : start + length]))
            dice = (
                2
                * len(window_bigrams & template_bigrams)
                / (len(window_bigrams) + len(template_bigrams))
            )
            windows.append((dice, len(template_bigrams), start, start + length))
    for dice, _, start, end in sorted(windows, reverse=True):
        if (
            dice >= min_dice
            and 2 * len(covered.intersection(range(start, end))) < end - start
        ):
            covered.update(range(start, end))
            yield " ".join(words[start:end])


TEMPLATES = [
    (template, bigrams(template.text)) for template in load_standard_templates()
]
NON_LICENSE_TEXT = "most of the code in the archive is part of the software that we use in any of the labs"


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_pruning_preserves_matches_for_corrupted_templates(spark, min_dice):
    rng, texts = random.Random(5), []
    for template, _ in TEMPLATES * 2:
        words = re.findall(
            r"[a-z]+|[0-9]+", template.text.lower().replace("https", "http")
        )
        corruption_rate = rng.choice([0, 0.05, 0.15, 0.3])
        words = [word if rng.random() > corruption_rate else "zzz" for word in words]
        texts.append(
            " ".join(words[: rng.randint(len(words) * 2 // 3, len(words) + 1)])
        )
    docs = documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)])

    matched_doc_count = 0
    for row in scan_licenses(docs, min_dice=min_dice).collect():
        matches = {match.passage: (match.license, match.dice) for match in row.matches}
        assert matches.get(texts[row.doc_id]) == brute_force(
            texts[row.doc_id], min_dice
        )
        assert all(
            brute_force(passage, min_dice) == best for passage, best in matches.items()
        )
        matched_doc_count += bool(matches)
    assert 0.3 * len(texts) < matched_doc_count < len(texts)


def test_detects_licenses_embedded_in_other_text(spark):
    bsd = (TEXT_FOLDER / "BSD-3-Clause.txt").read_text().replace("\n", "\n * ")
    cases = {
        f"/*\n * Copyright Example Ltd\n * {bsd}/\n{generate_text(1, 3000)}": [
            "BSD-3-Clause"
        ],
        f"{generate_text(2, 500)}\nRELEASED under the MIT licence\n{generate_text(3, 500)}": [
            "MIT"
        ],
        f"{generate_text(4, 50)} licensed under CC BY-NC 4.0 {generate_text(5, 50)}": [
            "CC-BY-NC-4.0"
        ],
        "All rights reserved. Licensed under the Apache License, Version 2.0.": [
            "Apache-2.0",
            "LicenseRef-Proprietary",
        ],
        "# SPDX-License-Identifier: GPL-2.0\n" * 3000: ["GPL-2.0"],
        "The cellar under the house is licensed, and most of the rights are reserved.": [],
    }
    docs = documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(cases)])
    assert_rows_equal(
        scan_licenses(docs).select("doc_id", "licenses"), enumerate(cases.values())
    )


def test_adjacent_licenses_and_prose_cause_no_false_positives_or_negatives(spark):
    # The copyright line and the notices are synthetic.
    copyright_line = "Copyright 2020 Example Ltd\n"
    notice = "this project is licensed under the GNU General Public License, version 2"
    cases = {
        read_license_text("MIT")
        + copyright_line
        + read_license_text("BSD-3-Clause"): ["BSD-3-Clause", "MIT"],
        read_license_text("GPL-3.0")
        + read_license_text("Apache-2.0"): ["Apache-2.0", "GPL-3.0"],
        read_license_text("GPL-2.0")
        + copyright_line
        + read_license_text("LGPL-3.0"): ["GPL-2.0", "LGPL-3.0"],
        (copyright_line + read_license_text("BSD-3-Clause")).replace("\n", " ")
        * 3: ["BSD-3-Clause"],
        f"{NON_LICENSE_TEXT} released under the MIT License {NON_LICENSE_TEXT}": [
            "MIT"
        ],
        f"{NON_LICENSE_TEXT} {notice} {NON_LICENSE_TEXT}": ["GPL-2.0"],
    }
    docs = documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(cases)])
    expected = [
        (doc_id, licenses, 1.0) for doc_id, licenses in enumerate(cases.values())
    ]
    assert_rows_equal(
        scan_licenses(docs).select("doc_id", "licenses", "dice"), expected
    )


@pytest.mark.parametrize("min_dice", [0.6, 0.8, 1.0])
def test_pruning_preserves_window_matches(spark, min_dice):
    # Build synthetic documents by concatenating templates, replacing some spans with noise tokens.
    rng, texts = random.Random(7), []
    long_templates = [entry for entry in TEMPLATES if 20 < len(entry[1]) < 300]
    short_templates = [entry for entry in TEMPLATES if len(entry[1]) <= 20]
    for _ in range(25):
        parts = [NON_LICENSE_TEXT]
        for template, _ in rng.sample(long_templates, 2) + rng.sample(
            short_templates, 2
        ):
            words = tokenize(template.text)
            start = rng.randrange(len(words))
            words[start : start + rng.choice([0, 0, 3])] = ["zzz"] * rng.choice(
                [0, 0, 1, 12]
            )
            parts.append(" ".join(words))
        texts.append(" ".join(rng.sample(parts, len(parts))))
    docs = documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)])

    matched_window_count = 0
    for row in scan_licenses(docs, min_dice=min_dice).collect():
        matches = {match.passage: (match.license, match.dice) for match in row.matches}
        windows = set(brute_force_window_matches(texts[row.doc_id], min_dice))
        assert windows <= matches.keys()
        assert all(
            brute_force(passage, min_dice) == best for passage, best in matches.items()
        )
        matched_window_count += len(windows)
    assert matched_window_count > len(texts)


def test_detects_full_license_terms_without_header(spark):
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "LGPL-3.0", "MPL-2.0", "Unlicense"]
    terms = {name: (TERMS_FOLDER / f"{name}.txt").read_text() for name in names}
    cases = {text: [name] for name, text in terms.items()}
    cases[f"{NON_LICENSE_TEXT} {terms['LGPL-3.0']} {terms['Apache-2.0']}"] = [
        "Apache-2.0",
        "LGPL-3.0",
    ]
    docs = documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(cases)])
    expected = [
        (doc_id, licenses, 1.0) for doc_id, licenses in enumerate(cases.values())
    ]
    assert_rows_equal(
        scan_licenses(docs).select("doc_id", "licenses", "dice"), expected
    )


def test_detects_short_notice_in_prose_overlapping_long_templates(spark):
    docs = documents(
        spark, [(0, "For example, our parser ships under the MIT License", None)]
    )
    assert scan_licenses(docs).first().licenses == ["MIT"]


def test_edge_case_rows_have_no_matches_and_plan_avoids_shuffles_and_udfs(docs, rows):
    result = scan_licenses(docs)
    assert_rows_equal(result, [(row[0], None, None, None, [], []) for row in rows])
    assert not re.search("Exchange|Python|Arrow|Pandas", physical_plan(result))


def test_rejects_template_without_bigrams(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(spark.range(1), [LicenseTemplate("X", "restricted", "secret")])
