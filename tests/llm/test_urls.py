"""URL rules against a plain comparison with every rule."""

from __future__ import annotations

import random

from qalens.llm import urls


def test_longest_fitting_rule(spark):
    rng = random.Random(8)
    labels, parts = ["a", "b", "com", "www", "x-y"], ["", "/", "/en", "/en/", "/en/a", "/ü/"]
    rules = {(".".join(rng.choices(labels, k=rng.randrange(1, 4))), rng.choice(parts)): rng.choice(["allow", "block"])
             for _ in range(60)}
    hosts = [".".join(rng.choices(labels, k=rng.randrange(1, 5))) for _ in range(300)]
    pages = [(i, f"http://{h.upper()}{rng.choice(parts)}{rng.choice(['', '?q=/', '#/en/', 'z'])}", "v")
             for i, h in enumerate(hosts)]
    pages += [(900, None, "v"), (901, "no scheme.com/", "v"), (902, "", "v"), (902, "", "v"), (903, "://", "v"),
              (904, "http://" + "a." * 300 + "com/" + "p" * 9000, "v")]
    table = spark.createDataFrame([(*k, v) for k, v in rules.items()] + [("a", None, "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id int, url string, verdict string"), table,
                            ["page_id", "verdict"]).collect()
    assert len(found) == len(pages)
    texts = dict(p[:2] for p in pages)
    for r in found:
        _, mark, rest = (texts[r.doc.page_id] or "").partition("://")
        rest = rest.partition("?")[0].partition("#")[0]
        host, slash, path = rest.partition("/")
        assert (r.host, r.path) == (host.lower(), slash + path)
        fitting = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items()
                   if (r.host == h or r.host.endswith(f".{h}")) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fitting)[2:] if fitting else (None, "allow"))
    nothing = urls.judge_urls(spark.createDataFrame(pages[:2], "page_id int, url string, x string"), table.limit(0),
                              ["page_id"])
    assert [r.verdict for r in nothing.collect()] == ["allow", "allow"]


def test_equal_hashes_are_told_apart(spark, monkeypatch):
    rules = spark.createDataFrame([("a", "", "block"), ("b", "", "allow")], "host string, path string, verdict string")
    found = urls.DigestArray(f"{urls.build_index(rules)}/rules")
    found.keys = [k * 0 for k in found.keys]  # as if all texts had the hash 0
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda text, seed: 0)
    assert [r and r["verdict"] for r in found.find(["b", "c", "a"])] == ["allow", None, "block"]
