"""Generated inputs for the core column expressions, checked against plain Python."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from langpulse.functions.json_fields import field_ci, json_object_map
from langpulse.functions.tags import explode_tags

PIECE = st.text(alphabet=st.sampled_from(list("ab <>|G o#+ é")), max_size=6)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), PIECE), min_size=1, max_size=6))
def test_tag_pieces_equal_python_split(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, tags string")
    got = sorted((r.id, r.Tag) for r in explode_tags(df, "tags").collect())
    want = sorted((i, p) for i, v in enumerate(values) if v is not None for p in v.split("|") if p != "")
    assert got == want


KEYS = st.sampled_from(["Id", "id", "ID", "iD", "Other", "x"])


@SETTINGS
@given(st.lists(st.tuples(KEYS, st.integers(-5, 5)), max_size=5))
def test_field_lookup_prefers_exact_then_first_variant(spark, pairs):
    text = json.dumps(dict(pairs))
    parsed = dict(pairs)
    if "Id" in parsed:
        want = str(parsed["Id"])
    else:
        variants = [k for k in parsed if k.lower() == "id"]
        want = str(parsed[variants[0]]) if variants else None
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(field_ci(json_object_map(F.col("v")), "Id").alias("x")).first().x
    assert got == want
