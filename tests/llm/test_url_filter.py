"""Test URL rules against worked examples and learned templates against held-out URLs. All URLs are synthetic."""

from itertools import product
from string import ascii_lowercase

import pytest

from slotdraw.llm import queries
from slotdraw.llm.queries import URL_RULES
from slotdraw.llm.url_filter import TemplateTree, apply_rules
from slotdraw.sources.tables import create_local_df
from tests.llm.corpus import generate_text, with_extra_columns
from tests.support import assert_same_rows

URL_RULE_CASES = [
    (
        "https://WWW.Example.com/en/a?b=/c#d",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/x",
        "awww.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/x", "example.com", "/EN/x", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("x://É.net/es/a\nb://c", "É.net", "/es/a\nb://c", "net/es/", "block"),
    ("://net/fr/", "net", "/fr/", "net/fr/", "block"),
    ("http://example.net/es", "example.net", "/es", None, None),
    ("http://example.com?to=/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("example.com/en/", "", "", None, None),
    (None, "", "", None, None),
]


def run_url_filter(spark, rows, rules=(), **options):
    pages = with_extra_columns(
        create_local_df(spark, rows, "url string, bad boolean"),
        "host",
        "shape",
        "template",
        "verdict",
    )
    return TemplateTree(**options).judge(pages, rules).collect()


def test_applies_longest_matching_rule(spark):
    assert_same_rows(
        apply_rules(
            create_local_df(spark, [row[:1] for row in URL_RULE_CASES], "url string"),
            URL_RULES,
        ),
        URL_RULE_CASES,
    )


def test_templates_generalize_merge_and_classify_unlabeled_urls(spark):
    rows = [("http://tiny.example/a/b/c", True)]
    for i in range(40):
        slug = generate_text(i, 3).replace(" ", "-")
        rows += [
            (f"http://a.example/{section}/{slug}", i % 20 > 0)
            for section in ("tag", "search")
        ]
        rows += [
            (f"http://a.example/news/{i}/{suffix}", suffix == "print")
            for suffix in ("read", "print")
        ]
        rows += [(f"http://b.example/tag/{slug}", i == 0)]
    held_out = {
        "http://a.example/tag/never-seen": ("/{search,tag}/*", "block"),
        "http://a.example/news/90210/read?x": ("/news/*/read", "allow"),
        "http://a.example/news/90210/print": ("/news/*/print", "block"),
        "http://b.example/tag/never-seen": ("/tag/*", "allow"),
        "http://tiny.example/a/b/d": ("/*/*/*", "allow"),
    }
    actual = run_url_filter(spark, rows + [(url, None) for url in held_out])
    assert {
        row.url: (row.template, row.verdict) for row in actual if row.bad is None
    } == held_out
    prior = (sum(is_bad for _, is_bad in rows) + 1) / (len(rows) + 2)
    assert {row.host: row.purity for row in actual}["b.example"] == pytest.approx(
        (1 + 4 * prior) / (40 + 4)
    )


def test_blocks_small_bad_section_among_many_clean_sections(spark):
    sections = dict.fromkeys(
        map("".join, product(ascii_lowercase, repeat=2)), False
    ) | {"spam": True, "new": None}
    rows = [
        (f"http://a.example/{name}/{i}", is_bad)
        for name, is_bad in sections.items()
        for i in range(20)
    ]
    rows.append(("http://a.example/spam/90210", None))
    unmerged_sections = {"spam": ("/spam/*", "block"), "new": ("/new/*", "allow")}
    expected = [
        (url, *unmerged_sections.get(url.split("/")[3], ("/{aa..zz:676}/*", "allow")))
        for url, _ in rows
    ]
    assert_same_rows(
        [(row.url, row.template, row.verdict) for row in run_url_filter(spark, rows)],
        expected,
    )


@pytest.mark.parametrize(
    "start, template",
    [
        ("/en/news/2024/05/17/story", "/en/news/*/*/*/story"),
        ("/x" * 20_000, "/x" * 20_000),
    ],
    ids=["deep", "very deep"],
)
def test_distinguishes_paths_that_differ_only_in_last_segment(spark, start, template):
    rows = [
        (f"http://a.example{start}/{suffix}", suffix == "print")
        for suffix in ("read", "print")
    ] * 20
    actual = {
        (row.bad, row.template, row.verdict) for row in run_url_filter(spark, rows)
    }
    assert actual == {
        (True, f"{template}/print", "block"),
        (False, f"{template}/read", "allow"),
    }


def test_allows_unlabeled_edge_case_rows_unless_blocked_by_rule(spark):
    deep_path = "/x" * 20_000
    cases = [*URL_RULE_CASES, URL_RULE_CASES[0], ("", "", "", None, None)]
    cases.append(
        (f"http://deep.example{deep_path}", "deep.example", deep_path, None, None)
    )
    actual = run_url_filter(spark, [(case[0], None) for case in cases], URL_RULES)
    expected = [(*case[:4], case[4] or "allow", "extra") for case in cases]
    assert_same_rows(
        [
            (row.url, row.host, row.path, row.rule, row.verdict, row["shape"])
            for row in actual
        ],
        expected,
    )
    assert {row.host: row.template for row in actual}["deep.example"] == "/*" * 20_000


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []) == []


def test_every_shared_page_gets_one_verdict(spark, shared):
    actual = queries.url_verdicts(spark, shared.folder).collect()
    assert sorted(row.page_id for row in actual) == sorted(
        page["page_id"] for page in shared.rows("pages")
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.purity >= 0.7 else "allow")
        for row in actual
    )
