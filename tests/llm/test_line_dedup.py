"""Test boilerplate removal against exact distinct-site counts for each line."""

from collections import defaultdict

from sluicebox.llm.line_dedup import remove_boilerplate
from sluicebox.llm.text import SPACES
from tests.llm.corpus import documents
from tests.support.compare import assert_rows_equal


def brute_force(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(SPACES)].add(site)
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites) >= min_sites
    }
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        removed_indices = [
            i for i, line in enumerate(lines) if line.strip(SPACES) in boilerplate
        ]
        retained_lines = (
            line for line in lines if line.strip(SPACES) not in boilerplate
        )
        yield doc_id, "\n".join(retained_lines), len(lines), removed_indices


def test_edge_case_rows_match_brute_force(docs, rows):
    assert_rows_equal(remove_boilerplate(docs, min_sites=3), brute_force(rows, 3))


def test_threshold_counts_distinct_sites_not_occurrences(spark, cluster_like):
    rows = [
        (1, "Cookie notice\r\nbody\n\n  Cookie notice", "a"),
        (2, "Cookie notice\n" * 40_000 + "end", "b"),
        (2, "\nCookie notice", None),
        *(
            (doc_id, "house style\nhouse style", "ab"[doc_id % 2])
            for doc_id in range(3, 50)
        ),
    ]
    expected = list(brute_force(rows, 3))
    assert [row[1] for row in expected[:4]] == [
        "body\n",
        "end",
        "",
        "house style\nhouse style",
    ]
    assert_rows_equal(remove_boilerplate(documents(spark, rows), min_sites=3), expected)


def test_counts_near_threshold_are_exact_with_low_precision_sketch(spark):
    site_counts = [20, *range(290, 311), 900]
    rows = [
        (
            site,
            "\n".join(f"line {n}" for n in site_counts if (site * 7 + n) % 900 < n),
            f"site{site}",
        )
        for site in range(900)
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, rows), min_sites=300, sketch_bits=7
    )
    assert_rows_equal(cleaned_df, brute_force(rows, 300))
