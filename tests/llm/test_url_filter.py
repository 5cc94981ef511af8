import pytest

from barcast.llm.url_filter import RULES_DDL, apply_url_rules
from barcast.sources.scratch import create_local_df
from tests.llm.corpus import to_multiset

PAGES_DDL = "url string, verdict int, row string, address string"

# All hostnames are synthetic.
POLICY = [
    ("test", "/", "allow", 0),
    ("Shop.test", "/en/", "block", None),
    ("Shop.test", "/en/", "block", None),
    ("www.shop.test", "/en/", "allow", 0),
    ("tie.test", None, "allow", 0),
    ("tie.test", None, "block", 0),
    ("*^bets^*", "", "block", 5),
    ("*", "/*.exe^", "block", 9),
    ("*ware*", "", "block", 0),
    ("a+b.invalid", "/do", "block", 0),
    (None, "/", "block", 99),
]

CASES = [
    ("https://shop.test/en/1?x", "shop.test", "/en/1", "shop.test/en/", "block"),
    ("https://shop.test/en/1?x", "shop.test", "/en/1", "shop.test/en/", "block"),
    ("http://M.SHOP.test/en/#top", "m.shop.test", "/en/", "shop.test/en/", "block"),
    (
        "http://www.shop.test/en/2",
        "www.shop.test",
        "/en/2",
        "www.shop.test/en/",
        "allow",
    ),
    ("http://myshop.test/en/2", "myshop.test", "/en/2", "test/", "allow"),
    ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "allow"),
    ("http://shop.test?/en/", "shop.test", "", None, "allow"),
    ("http://shop.test:80/en/", "shop.test:80", "/en/", None, "allow"),
    (
        "http://x.invalid/a.shop.test/en/",
        "x.invalid",
        "/a.shop.test/en/",
        None,
        "allow",
    ),
    ("http://tie.test", "tie.test", "", "tie.test", "block"),
    ("http://free-bets.shop.test/", "free-bets.shop.test", "/", "*^bets^*", "block"),
    ("http://alphabets.test/bets", "alphabets.test", "/bets", "test/", "allow"),
    ("ftp://É.test/a\n/b.exe", "É.test", "/a\n/b.exe", "*/*.exe^", "block"),
    ("http://x.test/b.exec", "x.test", "/b.exec", "test/", "allow"),
    ("http://malwares.invalid/", "malwares.invalid", "/", "*ware*", "block"),
    ("http://a+b.invalid/docs", "a+b.invalid", "/docs", "a+b.invalid/do", "block"),
    ("http://aab.invalid/docs", "aab.invalid", "/docs", None, "allow"),
    ("a://b.test/" + "c/" * 50_000, "b.test", "/" + "c/" * 50_000, "test/", "allow"),
    ("shop.test/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_applies_highest_precedence_matching_rule(spark, broadcast_bytes):
    pages_df = create_local_df(
        spark, [(url, 1, "kept", "kept") for url, *_ in CASES], PAGES_DDL
    )
    verdicts_df = apply_url_rules(
        pages_df,
        create_local_df(spark, POLICY, RULES_DDL),
        broadcast_bytes=broadcast_bytes,
    )
    actual_df = verdicts_df.select(
        "url", "host", "path", "rule", "verdict", "row", "address"
    )
    assert to_multiset(actual_df) == to_multiset(
        (*case, "kept", "kept") for case in CASES
    )


def test_empty_tables(spark):
    pages_df = create_local_df(spark, [("a://b/",)], "url string")
    rules_df = create_local_df(spark, [], RULES_DDL)
    assert [
        row.verdict
        for row in apply_url_rules(pages_df, rules_df, default="block").collect()
    ] == ["block"]
    assert (
        apply_url_rules(
            pages_df.limit(0), create_local_df(spark, POLICY, RULES_DDL)
        ).collect()
        == []
    )
