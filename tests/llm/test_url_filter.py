from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from platewatch.llm.queries import URL_RULES
from platewatch.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, apply_url_rules
from tests.helpers import get_executed_plan, collect_rows
from tests.llm.corpora import documents

HOSTS = st.text("ab.", max_size=4)
PATHS = st.text("x/", max_size=4)
RULES = st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)


@given(st.lists(RULES, max_size=12), HOSTS, PATHS)
def test_trie_matches_brute_force_search(rules, subdomain, path_suffix):
    trie = RuleTrie(rules)
    for host, path in (
        (subdomain + rule.host, rule.path + path_suffix) for rule in rules
    ):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        expected = max(matching_rules, key=lambda rule: rule.precedence, default=None)
        assert trie.match(host.encode(), path.encode()) == expected


def test_block_rule_takes_precedence_on_tie():
    rules = [Rule(ALLOW, "a.com"), Rule(BLOCK, "A.com"), Rule(ALLOW, "a.com")]
    assert RuleTrie(rules).match(b"a.com", b"").verdict == BLOCK


def test_parses_urls_and_applies_rules(spark):
    long_path = "/es/" + "x/" * 100_000
    cases = [
        (
            "https://a.WWW.Example.com/en/1?q#f",
            "a.www.example.com",
            "/en/1",
            URL_RULES[2],
        ),
        ("https://awww.example.com/en/", "awww.example.com", "/en/", URL_RULES[1]),
        ("https://example.com/en", "example.com", "/en", URL_RULES[0]),
        ("https://example.com/EN/", "example.com", "/EN/", URL_RULES[0]),
        ("https://example.com?/en/", "example.com", "", None),
        ("https://example.com:80/en/", "example.com:80", "/en/", None),
        ("a://É.net/fr/x://b.com/", "É.net", "/fr/x://b.com/", URL_RULES[4]),
        (f"://net{long_path}", "net", long_path, URL_RULES[3]),
        *[(url, "", "", None) for url in ("example.com/en/", "", None, None)],
    ]
    pages = documents(
        spark, [(None, case[0]) for case in cases], "page_id long, url string"
    )
    result = apply_url_rules(pages, URL_RULES, default=BLOCK)
    assert collect_rows(result) == Counter(
        (None, host, path, rule and rule.name, rule.verdict if rule else BLOCK)
        for _, host, path, rule in cases
    )
    assert "Exchange" not in get_executed_plan(result)
    with pytest.raises(ValueError, match="maybe"):
        apply_url_rules(pages, [Rule("maybe", "com")])
