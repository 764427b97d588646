"""Tests for cross-site boilerplate removal against an exact brute-force reference."""

from collections import Counter, defaultdict

from postpulse.llm import queries
from postpulse.llm.boilerplate import drop_emptied_documents, remove_boilerplate
from postpulse.llm.expressions import WHITE_SPACE
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_multiset, records, read_table_rows

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed_lines"]


def remove_boilerplate_brute_force(rows, min_sites):
    sites_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            if line.strip(WHITE_SPACE) and row["source"] is not None:
                sites_by_line[line.strip(WHITE_SPACE)].add(row["source"])

    def clean_text(text):
        if text is None:
            return None, 0, 0
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITE_SPACE)]) < min_sites
        ]
        return "\n".join(retained_lines), len(lines), len(lines) - len(retained_lines)

    return Counter((row["doc_id"], *clean_text(row["text"])) for row in rows)


def assert_matches_brute_force(df, min_sites, **options):
    cleaned_df = remove_boilerplate(df, min_sites, **options)
    assert collect_multiset(
        cleaned_df.select(RESULT_COLUMNS)
    ) == remove_boilerplate_brute_force(records(df), min_sites)
    return cleaned_df


def test_query_matches_brute_force(spark, medium_dir):
    expected = remove_boilerplate_brute_force(
        read_table_rows(medium_dir, "documents"), min_sites=5
    )
    assert (
        collect_multiset(queries.texts_without_boilerplate(spark, medium_dir))
        == expected
    )
    assert any(n_removed for *_, n_removed in expected)


def test_threshold_counts_distinct_sites_not_pages(spark):
    texts = [f"own footer\npage {n}" for n in range(30)] + [
        "menu\nx",
        " menu\r\n\ny",
        "z\nmenu",
    ]
    df = documents(spark, texts, sources=["big"] * 30 + ["a", "b", ""])
    cleaned_df = assert_matches_brute_force(df, min_sites=3)
    changed_df = cleaned_df.filter("n_removed_lines > 0").select("text")
    assert set(collect_multiset(changed_df)) == {("x",), ("\ny",), ("z",)}


def test_result_is_exact_near_threshold_with_low_precision_sketch(spark):
    site_counts = {
        f"line {n}": count
        for n, count in enumerate([*range(590, 611), 5, 100, 1200] * 3)
    }
    texts = [
        "\n".join(line for line, n in site_counts.items() if site < n)
        for site in range(1200)
    ]
    df = documents(spark, texts, sources=[f"site{n}" for n in range(1200)])
    assert_matches_brute_force(df, min_sites=600, sketch_bits=8)


def test_handles_edge_case_texts_null_and_duplicate_ids_and_conflicting_columns(spark):
    long_text = "\n".join(f"menu\nparagraph {n}" for n in range(50_000))
    texts = [
        *EDGE_CASE_TEXTS * 3,
        long_text,
        "menu\na",
        "menu\nb",
        "menu\nb",
        "menu\nc",
        "d\nmenu",
        "d",
    ]
    ids = [*range(len(texts) - 6), 900, 900, 900, None, None, 901]
    sources = [site for site in ("a", "b", None) for _ in EDGE_CASE_TEXTS] + [
        *"abccde",
        None,
    ]
    df = documents(spark, texts, ids, sources)
    df = with_conflicting_columns(
        df, "site", "line", "position", "N_LINES", "n_removed_lines"
    )
    cleaned_df = assert_matches_brute_force(df, min_sites=2)
    assert set(collect_multiset(cleaned_df.select("site", "row_key", "salt"))) == {
        ("junk",) * 3
    }


def test_keep_first_retains_one_copy_of_duplicated_article(spark):
    df = documents(
        spark, ["story\n\nend"] * 3 + [None, ""], [7, 3, 9, 1, 2], list("abcde")
    )
    result_df = drop_emptied_documents(
        remove_boilerplate(df, min_sites=3, keep_first=True)
    )
    assert set(collect_multiset(result_df.select("doc_id", "text"))) == {
        (3, "story\n\nend"),
        (1, None),
        (2, ""),
    }


def test_handles_empty_table(spark):
    assert_matches_brute_force(documents(spark, []), min_sites=5)
