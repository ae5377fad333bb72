"""Verdicts of the URL filter's tree on pages that no rule decides."""

from __future__ import annotations

from gridlake.llm import urls


def _verdicts(spark, pages: list[str | None]) -> dict[int, str]:
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    return {r.page_id: r.verdict for r in urls.judged_urls(table).collect()}


def test_pages_without_evidence_are_allowed(spark):
    blocked = [f"http://a{n}.net/es/{n}" for n in range(20)]
    found = _verdicts(spark, [*blocked, "http://new.org/about/1", "http://new.org", None, "no address"])
    assert [found[n] for n in range(24)] == ["block"] * 20 + ["allow"] * 4


def test_a_template_blocked_on_many_hosts_is_blocked_on_a_new_one(spark):
    blocked = [f"http://a{n}.net/es/{n}" for n in range(20)]
    assert _verdicts(spark, [*blocked, "http://new.org/es/77"])[20] == "block"
    # A few blocked pages are too little evidence.
    assert _verdicts(spark, [*blocked[:3], "http://new.org/es/77"])[3] == "allow"


def test_branch_shares_equal_plain_counts(spark):
    counts = {("a", "t"): (9, 1), ("b", "t"): (0, 30), ("c", "t"): (0, 0), ("d", "u"): (0, 0)}
    rows = [(h, t, v) for (h, t), (b, a) in counts.items() for v in ["block"] * b + ["allow"] * a + [None]]
    found = urls.branch_verdicts(spark.createDataFrame(rows, "host string, template string, verdict string"))
    got = {(r.host, r.template): r.branch_verdict for r in found.collect()}
    # The template's share is 9 / 45 = 0.2; host a differs from it: (9 + 0.2 * 5) / 15 = 0.67.
    assert got == {("a", "t"): "block", ("b", "t"): "allow", ("c", "t"): "allow", ("d", "u"): "allow"}
