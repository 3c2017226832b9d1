"""Menus and lines without a sentence go; headings and lists within prose stay. All texts are made up for the test."""

from langpulse.llm import quality_rules

PROSE = "\n".join(f"The r{i}a river runs{i} past{i} an old{i} mill{i} and on{i} to its{i} sea{i}." for i in range(6))
MENU = "Home\nAbout us\nProducts"
TEASERS = "Seven ways to save money on your next holiday\nWhy the mayor did not come to the opening"
LIST = "For the soup you need these things:\nflour\ntwo eggs\nmilk\nStir them well and wait for an hour."
ITEMS = "- flour\n- two eggs\n- milk\nStir them well and wait for an hour."
WRAPPED = "The old mill on the river was built by a\nfamily of bakers who came from the north and\nstayed."


def test_menus_go_and_headings_and_lists_stay(spark):
    kept = [PROSE, f"The river\n\n{PROSE}", f"How the river came to its name\n\n{PROSE}", f"{PROSE}\n{LIST}",
            f"{PROSE}\n{ITEMS}", f"{PROSE}\n\n{WRAPPED}"]
    cleaned = [f"{MENU}\n{PROSE}", f"{PROSE}\n{MENU}", f"{PROSE}\n\n{TEASERS}"]
    menus = "\n".join(f"Page {i}\nAbout {i}" for i in range(40))
    docs = spark.createDataFrame(list(enumerate([*kept, *cleaned, menus])), "doc_id long, text string")
    found = quality_rules.clean_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in found[:len(kept)]] == kept
    assert [r.text.strip() for r in found[len(kept):-1]] == [PROSE] * len(cleaned)
    assert all(r.kept for r in found[:-1]) and not found[-1].kept and found[-1].n_lost_words == 160
