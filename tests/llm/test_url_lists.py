"""Pattern lists for URLs. All hosts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from pagepulse.llm import url_filter


@pytest.mark.parametrize(
    "line, fits, others",
    [
        ("||ads.test^", ["http://ads.test", "http://x.ADS.test/a", "http://ads.test:80/"], ["http://bads.test/", "http://ads.test.org/", "http://a.test/ads.test"]),
        ("||shop.test/sale*/old^", ["http://shop.test/Sales/7/old", "http://shop.test/sale/old/x"], ["http://shop.test/sale/older", "http://shop.test/old"]),
        ("banner", ["http://a.test/xbanners/1", "http://banner.test"], ["http://a.test/ban/ner"]),
        ("/track/*.gif|", ["http://a.test/track/1.gif"], ["http://a.test/track/1.gifs", "http://a.test/1.gif"]),
        ("|www.", ["http://www.a.test/"], ["http://a.www.test/"]),
    ],
)
def test_signs_of_a_pattern(line, fits, others):
    rules = url_filter.RuleIndex([url_filter.listed_rule(line)])
    verdicts = lambda urls: {rules.judge(*url_filter.split_url(url)) for url in urls}
    assert verdicts(fits) == {(None, "block")} and verdicts(others) == {(None, "allow")}


def test_lines_that_state_no_page_rule():
    assert not any(map(url_filter.listed_rule, ["", "  ", "! note", "a.test##.box", "||a.test^$image"]))


def test_thousands_of_rules_equal_trying_each(spark, tmp_path):
    chance = random.Random(2)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("", "x", "1", "yz")]
    word = lambda: chance.choice(words)
    shapes = ["||{}.{}^", "||{}.{}/{}", "@@||{}.{}/{}^", "/{}/{}/{}^", "||{}*.{}^{}|", "@@/{}{}{}.", "|{}.{}.{}/"]
    lines = [chance.choice(shapes).format(word(), word(), word()) for _ in range(5000)] + ["! note", "*xyzx*"]
    (tmp_path / "rules.txt").write_text("\n".join(lines))
    urls = [f"http://{word()}.{word()}.{word()}/{word()}/{word().upper()}{word()}.{word()}?{word()}" for _ in range(300)]
    urls += [None, "", "://", "no url"]

    every = [rule for rule in map(url_filter.listed_rule, lines) if rule]

    def tried(url):
        address = "".join(url_filter.split_url(url))
        verdicts = {r.verdict for r in every if r.pattern.match(address)}
        return "block" if verdicts == {"block"} else "allow"

    rules = url_filter.read_rules(spark, str(tmp_path / "rules.txt"))
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(urls)], "page_id long, url string")
    judged = pages.select("url", url_filter.judge_urls(spark, rules, F.col("url")).alias("j")).collect()
    verdicts = {r.url: r.j.verdict for r in judged}
    assert verdicts == {url: tried(url) for url in urls}
    assert set(verdicts.values()) == {"allow", "block"}
