"""Sites to block are found among the pages' own hosts. All addresses are made up for the test."""

from langpulse.llm import url_filter


def test_sites_are_blocked_by_the_words_in_their_names(spark, tmp_path):
    bad = ["http://m.lucky-slots.test/a", "https://grandcasino77.test", "http://WWW.Adult-zone.test/x", "http://ads.paper.test/1"]
    good = ["http://paper.test/ads", "http://roads.test", "http://alphabets.test/", "http://essex.test", "none", None,
            "http://www.govern.ad", "http://other-site.ad/x", "http://ad.nl", "http://adult-education.example.com", "http://town.bet",
            "http://shop.casino"]
    spark.createDataFrame(list(enumerate(bad + good)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = url_filter.page_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block"] * len(bad) + ["allow"] * len(good)
    other = spark.createDataFrame([(1, "http://www.lucky-slots.test")], "page_id long, url string")
    assert url_filter.judge_urls(other, ["lucky-slots.test"]).first().verdict == "block"


def test_no_site_to_block(spark):
    pages = spark.createDataFrame([(1, "http://paper.test/a")], "page_id long, url string")
    assert url_filter.sites_to_block(pages) == []
    assert url_filter.judge_urls(pages, []).first().verdict == "allow"
