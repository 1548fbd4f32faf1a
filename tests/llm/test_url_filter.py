"""URL verdicts. Hosts and page texts are made up for the tests."""

import math

from tidemark.llm import url_filter as U


def test_host_path_and_longest_rule(spark):
    cases = {
        "https://User@Sub.Example.org:80/es/a?x=/b#c": ("user@sub.example.org:80", "/es/a", None, "allow"),
        "http://A.EXAMPLE.org/es/A/B": ("a.example.org", "/es/A/B", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "x://a://b.com/de/": ("a:", "//b.com/de/", None, "allow"),
        "http://x.com?/de/": ("x.com", "", None, "allow"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "www.example.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://line\nbreak.com/de/\n1": ("line\nbreak.com", "/de/\n1", "com/de/", "block"),
    }
    urls = list(cases)
    pages = spark.createDataFrame([(k, u, None, "old") for k, u in enumerate(urls)],
                                  "page_id long, url string, html string, verdict string")
    got = {urls[r.page_id]: (r.host, r.path, r.rule) for r in U.judge_urls(pages, U.RULES).collect()}
    assert got == {u: c[:3] for u, c in cases.items()}
    assert U.judge_urls(pages.limit(0), U.RULES).count() == 0
    assert {r.verdict for r in U.judge_urls(pages, []).collect()} == {"allow"}


def test_words_of_concatenated_names():
    counts = {"cheap": 50, "watches": 20, "watch": 30, "the": 900, "rapist": 1, "therapist": 5, "es": 2, "a": 400}
    model = U.WordModel(counts, sum(counts.values()))
    assert model.split("cheapwatches") == ["cheap", "watches"]
    assert model.split("therapist") == ["therapist"]
    assert "".join(model.split("zq" * 40)) == "zq" * 40
    assert model.split("") == [] and U.WordModel({}, 0).split("ab") == ["ab"]

    def likelihood(words):
        return sum(math.log(counts[w] / sum(counts.values())) if w in counts else model.unknown[len(w)] for w in words)

    def all_splits(name):
        return [[name[:k], *rest] for k in range(1, len(name) + 1) for rest in all_splits(name[k:])] if name else [[]]

    for name in ("watchesa", "thecheap", "xthees", "aaes"):
        assert math.isclose(likelihood(model.split(name)), max(map(likelihood, all_splits(name))))


def test_words_decide_where_no_rule_does(spark):
    text = "<script>casinogarden</script><p>casino garden poker roses slots tulips best my</p>" * 3
    bad, good = ["casino", "poker", "slots"], ["garden", "roses", "tulips"]
    hosts = [f"{w}{v}.{end}" for words, end in ((bad, "bad"), (good, "good")) for w in words for v in ("best", "my")]
    new = {"mycasinopoker.net": "block", "bestgardenroses.net": "allow", "pokerslots.net": "block", "tulipsmy.net": "allow"}
    pages = spark.createDataFrame([(k, f"http://{h}/x", text) for k, h in enumerate([*hosts, *new])],
                                  "page_id long, url string, html string")
    rules = [("block", "bad", "/"), ("allow", "good", "/")]
    got = {r.host: r.verdict for r in U.judge_urls(pages, rules).collect()}
    assert {h: got[h] for h in new} == new
