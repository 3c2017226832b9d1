"""The flow from dump lines to running counts; all dump lines are made up for the test."""

from collections import Counter

import pytest

from compare import rows_of_df
from langpulse.plans import dump_jobs as D
from langpulse.plans.stream_jobs import dump_to_running_counts
from langpulse.streaming import dump_flow
from langpulse.streaming.common import run_to_end

SCHEMA = "line_id long, line string"
POSTS = ["<posts>", '<row Id="1" PostTypeId="1" OwnerUserId="5" Tags="|go|c++|"/>', '<row Id="2" PostTypeId="1" Tags="|go||go|"/>',
         '<row Id="1" PostTypeId="1" OwnerUserId="5" Tags="|go|c++|"/>', '<row Id="3" PostTypeId="2" OwnerUserId="5"/>',
         '<row Id="cut', '<row Id="4" PostTypeId="1" OwnerUserId="6" Tags="|rust|"/>', '<row Id="5" PostTypeId="1" OwnerUserId="9" Tags="|c|"/>']
USERS = ['<row Id="5" Location=" Oslo"/>', '<row Id="0" Location="Nowhere"/>', '<row Id="6" Location=""/>', '<row Id="5" Location=" Oslo"/>',
         '<row Id="6"/>']
TAGS = {(" Oslo", "go"): 4, (" Oslo", "c++"): 4, ("Nowhere", "go"): 2, (None, "rust"): 2}
PLACES = {" Oslo": 4, "Nowhere": 1, None: 0}


def land(spark, folder, lines, first, last):
    rows = list(enumerate(lines))[first:last]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def expected():
    want = Counter({("TagLocation_Counts", place, tag, n): 1 for (place, tag), n in TAGS.items()})
    return want + Counter({("UserLocation_Counts", place, None, n): 1 for place, n in PLACES.items()})


def test_counts_from_published_messages(spark, tmp_path):
    for name, lines in (("post_xml", POSTS), ("user_xml", USERS)):
        land(spark, str(tmp_path / f"{name}.parquet"), lines, 0, None)
    found = D.dump_tag_location_counts(spark, str(tmp_path)).collect()
    assert {(r.USERLOCATION, r.Tag): r.TagCountByLocation for r in found} == TAGS
    assert rows_of_df(dump_to_running_counts(spark, str(tmp_path))) == expected()


def test_stopping_after_any_stage_changes_nothing(spark, tmp_path):
    posts, users, out = (str(tmp_path / x) for x in ("posts", "users", "out"))
    lines = lambda folder: spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    land(spark, posts, POSTS, 0, 3)
    land(spark, users, USERS, 3, None)
    run_to_end(dump_flow.start_publishing(lines(posts), lines(users), f"{out}/log", f"{out}/checkpoints/publish"))
    land(spark, users, USERS, 0, 1)
    dump_flow.run_dump_flow(spark, lines(posts), lines(users), out)
    land(spark, posts, POSTS, 3, None)
    run_to_end(dump_flow.start_publishing(lines(posts), lines(users), f"{out}/log", f"{out}/checkpoints/publish"))
    land(spark, users, USERS, 1, 3)
    for _ in range(2):
        dump_flow.run_dump_flow(spark, lines(posts), lines(users), out)
        assert rows_of_df(dump_flow.current_counts(spark, out)) == expected()
    rejects = dump_flow.read_dump_log(spark, f"{out}/log").filter("output = 'rejects'").collect()
    assert [(r["source"], r["offset"], r["line"]) for r in rejects] == [("posts", 5, POSTS[5])]


@pytest.mark.parametrize("job", [D.dump_to_topics, D.dump_tag_location_counts, dump_to_running_counts])
def test_empty_dumps_give_no_rows(spark, tmp_path, job):
    for name in ("post_xml", "user_xml"):
        spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert job(spark, str(tmp_path)).collect() == []
