"""Names of languages in titles and tags, against a search for every name at every place."""

import json
from collections import Counter
from xml.etree import ElementTree

import brute
from compare import rows_of_df
from langpulse.plans.trend_jobs import language_mentions, title_language_mentions_by_year


def goes_on(text, i):
    return 0 <= i < len(text) and (text[i].isalpha() or text[i].isdecimal() or text[i] in "#+")


def names(title, language):
    at = title.find(language)
    while at >= 0:
        if not goes_on(title, at - 1) and not goes_on(title, at + len(language)):
            return True
        at = title.find(language, at + 1)
    return False


def search(questions, languages):
    title, tags, both = Counter(), Counter(), Counter()
    for _, year, text, tagged in questions:
        for x in languages:
            a, b = names(text or "", x), x in tagged
            title[year, x] += a
            tags[year, x] += b
            both[year, x] += a and b
    return Counter({(*k, title[k], tags[k], both[k]): 1 for k in title if title[k] or tags[k]})


def test_odd_names(spark):
    languages = ["c", "c++", "c#", "go", "objective-c", ".net", "visual basic", "язык", "f*", "*", "q\\e", "1c"]
    titles = ["c++ or go?", "c", "(c)", "objective-c vs c", "asp.net", "use .net", "visual  basic", "my visual basic", "языки", "про язык!",
              "f* is odd", "2 * 3", "q\\e", "1c", "11c", "c1", "go++", "go go go", "éc", "c\ngo", None, ""]
    questions = [(i, "2020" if i % 2 else "2021", t, [["go"], ["c", "rust"], []][i % 3]) for i, t in enumerate(titles)]
    found = language_mentions(spark.createDataFrame(questions, "Id long, year string, title string, tags array<string>"),
                              spark.createDataFrame([(x,) for x in languages], "language string"))
    assert rows_of_df(found) == search(questions, languages)


def test_dump_and_profiles(spark, tables_dir):
    languages = set()
    for row in brute.table(tables_dir, "profile_dump"):
        try:
            repos = json.loads(row["line"] or "").get("repo_list") or []
        except (ValueError, AttributeError):
            continue
        languages |= {r["language"].lower() for r in repos if r.get("language")}
    last = {p["Id"]: p for p in sorted(brute.posts(tables_dir)[0], key=lambda p: p["line_id"]) if p["PostTypeId"] == 1}
    lines = {r["line_id"]: r["line"] for r in brute.table(tables_dir, "post_xml")}
    title = lambda p: ElementTree.fromstring(lines[p["line_id"]].strip()).get("Title", "").lower()
    questions = [(i, p["CreationDate"][:4], title(p), {t.lower() for t in brute.tags_of(p["Tags"])})
                 for i, p in last.items() if p["CreationDate"] is not None]
    assert rows_of_df(title_language_mentions_by_year(spark, tables_dir)) == search(questions, languages)
