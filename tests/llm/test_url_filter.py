"""Tests for URL filtering (against brute-force matching) and Bloom cascade exactness. All URLs are synthetic."""

import re
from itertools import product
from random import Random

import pyarrow as pa

from careops.llm.queries import URL_RULES, url_verdicts
from careops.llm.url_filter import (
    build_bloom_cascade,
    filter_urls,
    is_listed,
    create_url_rules,
)
from tests.llm.support import table, with_conflicting_columns, write_table
from tests.support import sort_rows, rows


def verdict(page_id: int | None, url: str | None) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (domain + path_prefix, action)
        for action, domain, path_prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    fallback = (None, "block" if "casino-" in host else "allow")
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=fallback),
    )


def test_report_matches_brute_force(spark, tmp_path):
    hosts = "org Example.ORG a.b.example.org notexample.org example.org:80 É.com .com xcom a.casino-x.net casino-x.com"
    paths = [
        "",
        "/",
        "/es",
        "/es/x?y",
        "/en/1",
        "/en/17#/es/",
        "/en/2",
        "/fr/",
        "/DE/",
        "/de/\n",
        "?a=/de/",
    ]
    urls = [
        f"https://{host}{path}" for host, path in product([*hosts.split(), ""], paths)
    ]
    urls += [
        None,
        "",
        "example.org/es/",
        "x://a.net/?u=http://example.org/es/",
        f"a://{'b.' * 50_000}com/de/",
    ]
    pages = [*enumerate(urls), (None, urls[14]), (14, urls[14])]
    report_df = url_verdicts(spark, write_table(tmp_path, "pages", pages))
    assert rows(report_df) == sort_rows(verdict(*page) for page in pages)
    assert "Join" not in report_df._jdf.queryExecution().executedPlan().toString()
    assert url_verdicts(spark, write_table(tmp_path / "empty", "pages", [])).isEmpty()


def test_bloom_cascade_is_exact_and_compact(spark):
    keys_df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "CAST(id AS STRING) AS key"
    )
    levels = build_bloom_cascade(keys_df.filter("key LIKE '%7'"), keys_df, 30_000)
    listed_mask = is_listed(levels, pa.array(map(str, range(30_000))))
    assert listed_mask.nonzero()[0].tolist() == list(range(7, 30_000, 10))
    assert len(levels) >= 3 and sum(level.words.nbytes for level in levels) < 2 * 3000


def test_large_rule_list_is_split_across_cascades(spark, tmp_path):
    rules = [
        ("allow", "A.net", "/x"),
        ("block", "a.net", "/x"),
        ("block", "b.net", None),
        ("allow", "c.b.net", ""),
    ]
    rules += [rules[0], ("block", None, "/"), ("maybe", "net", "/")]
    urls = ["a://a.net/xy", "a://b.net", "a://d.c.b.net/", "a://e.net/"]
    pages_df = with_conflicting_columns(
        table(spark, tmp_path, "pages", list(enumerate(urls))), "found key host verdict"
    )
    assert rows(
        filter_urls(pages_df, create_url_rules(spark, rules), keys_per_cascade=2),
        "page_id rule verdict key",
    ) == [
        (0, "a.net/x", "block", "mine"),
        (1, "b.net", "block", "mine"),
        (2, "c.b.net", "allow", "mine"),
        (3, None, "allow", "mine"),
    ]


def test_verdicts_match_brute_force_with_100k_rules(spark, tmp_path):
    rng = Random(1)

    def generate_address(label_limit: int, max_path_length: int) -> tuple[str, str]:
        host = ".".join(
            [
                *rng.choices("xyz", k=rng.randrange(label_limit)),
                f"site{rng.randrange(9000)}",
                "net",
            ]
        )
        return host, "/" + "".join(rng.choices("ab/", k=rng.randrange(max_path_length)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_address(4, rng.choice([4, 300])))
        for _ in range(100_000)
    ]
    rules_by_site = {}
    for rule in rules:
        rules_by_site.setdefault(rule[1].split(".")[-2], []).append(rule)
    addresses = [generate_address(6, 12) for _ in range(4000)]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            (len(domain + path_prefix), action, domain + path_prefix)
            for action, domain, path_prefix in rules_by_site.get(
                host.split(".")[-2], []
            )
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        expected.append((page_id, *max(matching_rules, default=(0, "allow", None))[1:]))

    pages_df = table(
        spark,
        tmp_path,
        "pages",
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(addresses)],
    )
    rules_df = spark.createDataFrame(
        pa.table(list(zip(*rules, strict=True)), ["verdict", "host", "path"])
    )
    assert sum(rule is not None for *_, rule in expected) > 1000
    assert rows(filter_urls(pages_df, rules_df), "page_id verdict rule") == expected
