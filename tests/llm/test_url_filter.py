import random
import re

import pytest
from pyspark.sql import functions as F

from pedalgrid.llm import url_filter
from tests.llm.prose import run_sql, table
from tests.support import assert_rows_equal, make_df, collect_rows

RULES_SCHEMA = "verdict string, host string, path string"
# All URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://example.org",
    "HTTP://WWW.Example.ORG/es/",
    "http://example.org/ES/",
    "http://badexample.org/es/1",
    "http://a.example.org/en/12?x=/es/",
    "http://example.org?/es/",
    "x://com/de/#a://b/",
    "http://example.org:80/es/",
    "http://É.com/fr/é",
    "http://.com/de/",
    "http://example.com/de",
    "a://b\n.com/de/\nx",
    "http://" + "a." * 30_000 + "com/de/" + "x" * 100_000,
]


def _expected_verdict_row(page: dict, rules: list[tuple]) -> dict:
    url_match = re.search("://([^/?#]*)([^?#]*)", page["url"] or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page | {"host": host, "path": path, "rule": rule, "verdict": verdict}


def _run_url_filter(spark, pages: list[dict], rules: list[tuple], **options):
    rules_df = make_df(
        spark,
        [dict(zip(["verdict", "host", "path"], rule)) for rule in rules],
        RULES_SCHEMA,
    )
    return url_filter.apply_url_rules(table(spark, pages, "pages"), rules_df, **options)


def test_matches_reference_sql_without_joins_shuffles_or_python_udfs(spark, corpus_dir):
    result = url_filter.page_verdicts(spark, corpus_dir)
    assert_rows_equal(
        collect_rows(result), run_sql(corpus_dir, url_filter.PAGE_VERDICTS_SQL)
    )
    assert not re.search(
        "Join|Exchange|Python", result._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("rules_per_cascade", [1_000, 150])
def test_matches_python_reference_on_edge_cases(spark, rules_per_cascade):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdef", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [
        *url_filter.SITE_RULES,
        *(
            (rng.choice(["allow", "block"]), *generate_host_and_path())
            for _ in range(250)
        ),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *("https://" + "".join(generate_host_and_path()) for _ in range(3_000)),
    ]
    pages = [{"page_id": n, "url": url} for n, url in enumerate(urls)]
    pages += [pages[5], pages[5] | {"page_id": None}]
    invalid_rules = [
        (None, "a", "/"),
        ("maybe", "a", "/"),
        ("block", None, "/"),
        ("block", "a", "x"),
    ]
    result = _run_url_filter(
        spark,
        pages,
        [*rules, *invalid_rules, ("block", "F", None)],
        rules_per_cascade=rules_per_cascade,
    )
    assert_rows_equal(
        collect_rows(result),
        [_expected_verdict_row(page, [*rules, ("block", "f", "")]) for page in pages],
    )


def test_filter_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(200_000).selectExpr("id", "string(id % 100000) AS key")
    cascade = url_filter.Cascade.build(
        universe_df.filter("id < 3000").select("key"), universe_df.select("key")
    )
    assert universe_df.filter(
        cascade.contains(F.col("key")) != (F.col("id") % 100_000 < 3_000)
    ).isEmpty()
    assert len(cascade.levels) > 2
    assert 8 * sum(len(level.words) for level in cascade.levels) < 3 * 3_000


def test_empty_pages_or_rules(spark):
    assert collect_rows(_run_url_filter(spark, [], url_filter.SITE_RULES)) == []
    (row,) = collect_rows(
        _run_url_filter(
            spark, [{"page_id": 1, "url": "http://a/b"}], [], unlisted="block"
        )
    )
    assert (row["rule"], row["verdict"]) == (None, "block")
