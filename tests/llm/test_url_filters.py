"""URL verdicts against trying every rule on every URL."""

import itertools
import random
import re

from wardflow.llm.url_filters import ADDRESS_RULES, NAME_RULES, judge_urls, read_rules, whole_words


def plain(url, rules, names):
    m = re.search("(?s)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")

    def fits(rule):
        text = ".*".join(map(re.escape, rule.split("*")))
        return re.match(rf"(?s)(?:[^/]*\.)?{text}", host + path)

    for group in (rules, names):
        found = [r for r in group if fits(r[0])]
        if found:
            best = max(found, key=lambda r: (len(r[0]), r))
            return host, path, best[0] if group is rules else None, best[1]
    return host, path, None, "allow"


def test_every_rule_on_every_url(spark):
    hosts = ["org", "a.org", "Example.ORG", "x.example.org", "badexample.org", "b.com", "com", "cheap-pills.net", "www.spam-farm.net", "org:80", "É.com", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12/x", "/En/1", "/fr/?a=/de/", "/de/#x", "/de/\n/y", "/adx/z"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "org/", "a://b://c.org/es/", "x" * 100_000 + "://a.org/"] * 2
    docs = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, Host string")
    for rules, names in ((ADDRESS_RULES, NAME_RULES), ([("net/", "block"), ("*ad*/z", "block")], []), ([], [])):
        rows = judge_urls(docs, rules, names).collect()
        assert len(rows) == len(urls)
        for r in rows:
            assert (r.host, r.path, r.rule, r.verdict) == plain(urls[r.page_id], rules, names), urls[r.page_id][:80]
    assert judge_urls(docs.limit(0)).count() == 0


def test_thousands_of_rules_and_any_other_columns(spark, tmp_path):
    rng = random.Random(3)
    names = [f"{a}{b}" for a in ("shop", "news", "bet", "pill", "forum", "cdn") for b in range(40)]

    def address():  # made up for the test
        return f"{rng.choice(names)}.{rng.choice(('com', 'org', 'net'))}"

    rules = list({f"{address()}/{rng.choice(names) if rng.random() < 0.5 else ''}": rng.choice(("allow", "block")) for _ in range(4000)}.items())
    (tmp_path / "rules.txt").write_text("# spam\n" + "".join(f"{verdict} {rule}\n" for rule, verdict in rules))
    assert sorted(read_rules(spark, str(tmp_path / "rules.txt"))) == sorted(rules) and len(rules) > 2500
    urls = [f"https://{rng.choice(('', 'www.', 'x'))}{address()}/{rng.choice(names)}/{i}" for i in range(40)]
    docs = spark.createDataFrame([(u, "mine", i, "r", None) for i, u in enumerate(urls)], "url string, word string, row long, rank string, `a.b` string")
    rows = judge_urls(docs, rules, []).collect()
    assert len(rows) == len(urls) and any(r.rule for r in rows)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == plain(urls[r.row], rules, [])
        assert (r.word, r["rank"], r["a.b"]) == ("mine", "r", None)


def test_whole_words():
    assert whole_words("example.org/en/1") == ["example", "org", "en"]
    assert whole_words("*ad.x*y/") == []
