from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from modelyard.llm import digest_array, queries, queries_sql
from modelyard.llm.url_filter import build_rule_index, classify_urls
from modelyard.sources.tables import create_small_df
from tests.llm import corpora
from tests.support import assert_matches_sql, executed_plan, records

RULE_SCHEMA = "host string, path string, verdict string"

# The URLs are synthetic test data.
EXPECTED_VERDICTS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?x=/en/": ("example.com", "", None, "allow"),
    "HTTP://M.Example.COM/en/a#b?c": (
        "m.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "x://a.www.example.com/en/?://z": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "://É.net/fr/é\n": ("É.net", "/fr/é\n", "net/fr/", "block"),
    "file:///es/": ("", "/es/", None, "allow"),
    f"a://{'b.' * 50_000}net/es/": (f"{'b.' * 50_000}net", "/es/", "net/es/", "block"),
}


def collect_verdicts(spark, urls, index, **options) -> list[dict]:
    pages = corpora.with_conflicting_columns(
        create_small_df(spark, [(url,) for url in urls], "url string")
    )
    return records(classify_urls(pages, index, **options))


def test_classifies_edge_case_urls(spark):
    index = build_rule_index(create_small_df(spark, queries.URL_RULES, RULE_SCHEMA))
    rows = collect_verdicts(spark, [*EXPECTED_VERDICTS] * 2, index)
    corpora.assert_columns_preserved(rows, "rule")
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == [
        *EXPECTED_VERDICTS.values()
    ] * 2
    assert collect_verdicts(spark, [], index) == []


def test_multi_file_index_resolves_ties_and_conflicting_rules(spark):
    rules = [(f"site{i}.org", None, "allow") for i in range(0, 3000, 2)]
    rules += [
        ("SITE2.org", "", "block"),
        ("a.tie.org", "/", "allow"),
        ("tie.org", "/xy", "block"),
    ]
    index = build_rule_index(
        create_small_df(spark, rules, RULE_SCHEMA), file_bytes=10_000
    )
    assert len(index.files) > 3
    urls = [*(f"http://www.site{i}.org/p" for i in range(3000)), "http://a.tie.org/xy"]
    allowed = [
        row["verdict"] == "allow"
        for row in collect_verdicts(spark, urls, index, default="block")
    ]
    assert allowed == [*(i % 2 == 0 and i != 2 for i in range(3000)), True]


def test_job_with_rules_table_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é", "B"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/é", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    pages = [random_host_and_path() for _ in range(2000)]
    create_small_df(spark, rules, RULE_SCHEMA).write.parquet(f"{tmp_path}/rules")
    urls = [(i, f"http://{host}{path}?q=/x") for i, (host, path) in enumerate(pages)]
    create_small_df(spark, urls, "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (
                len(f"{domain}{prefix}".encode()),
                len(domain),
                verdict,
                domain.lower() + prefix,
            )
            for domain, prefix, verdict in rules
            if f".{host.lower()}".endswith(f".{domain.lower()}")
            and path.startswith(prefix)
        ]
        return max(matches, default=(0, 0, "allow", None))[2:]

    result = queries.page_verdicts(spark, str(tmp_path), f"{tmp_path}/rules").orderBy(
        "page_id"
    )
    assert [(r["verdict"], r["rule"]) for r in records(result)] == [
        find_longest_match(*p) for p in pages
    ]


def test_accepts_empty_rule_set_and_rejects_invalid_rules(spark):
    index = build_rule_index(create_small_df(spark, [], RULE_SCHEMA))
    assert collect_verdicts(spark, ["http://a.com/"], index)[0]["verdict"] == "allow"
    for rule in [(None, "/", "block"), ("a.com", "x", "block"), ("a.com", "/", None)]:
        with pytest.raises(ValueError, match="a rule needs"):
            build_rule_index(create_small_df(spark, [rule], RULE_SCHEMA))


def test_hash_collisions_are_resolved_by_key(tmp_path):
    keys = pa.array([b"a", b"bb", b"c", b"d"])
    path = tmp_path / "keys"
    path.write_bytes(
        digest_array.pack(np.array([9, 9, 1, 9], np.uint64), keys, np.arange(1, 5))
    )
    lookup_keys = pa.array([b"d", b"a", b"x", b"bb", b"c", b"c"], pa.large_binary())
    values = digest_array.DigestArray(str(path)).lookup(
        np.array([9, 9, 9, 9, 1, 10], "u8"), lookup_keys
    )
    assert values.tolist() == [4, 1, 0, 2, 3, 0]


def test_job_matches_sql_without_reading_html_or_shuffling(spark, sample_dir):
    result = queries.page_verdicts(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries_sql.PAGE_VERDICTS)
    assert not any(keyword in executed_plan(result) for keyword in ("html", "Exchange"))
