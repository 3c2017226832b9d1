"""Fixed schemas for every entity the jobs read or write.

Schemas are declared once here and applied on read; nothing is inferred.
Field order matters: it is the order of messages, CSV exports and tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Post attributes of a Q&A dump row, in export order, plus Tags.
POST_FIELDS: list[tuple[str, T.DataType]] = [
    ("Id", T.LongType()),
    ("PostTypeId", T.LongType()),
    ("ParentId", T.LongType()),
    ("AcceptedAnswerId", T.LongType()),
    ("CreationDate", T.StringType()),
    ("Score", T.LongType()),
    ("ViewCount", T.LongType()),
    ("Body", T.StringType()),
    ("OwnerUserId", T.LongType()),
    ("OwnerDisplayName", T.StringType()),
    ("LastEditorUserId", T.LongType()),
    ("LastEditorDisplayName", T.StringType()),
    ("LastEditDate", T.StringType()),
    ("LastActivityDate", T.StringType()),
    ("AnswerCount", T.LongType()),
    ("CommentCount", T.LongType()),
    ("FavoriteCount", T.LongType()),
    ("CommunityOwnedDate", T.StringType()),
    ("ContentLicense", T.StringType()),
    ("Tags", T.StringType()),
]

# User attributes of a Q&A dump row, in export order.
USER_FIELDS: list[tuple[str, T.DataType]] = [
    ("Id", T.LongType()),
    ("Reputation", T.LongType()),
    ("CreationDate", T.StringType()),
    ("DisplayName", T.StringType()),
    ("LastAccessDate", T.StringType()),
    ("AboutMe", T.StringType()),
    ("Views", T.LongType()),
    ("UpVotes", T.LongType()),
    ("DownVotes", T.LongType()),
    ("AccountId", T.LongType()),
    ("WebsiteUrl", T.StringType()),
    ("Location", T.StringType()),
]

# Fields of the questions stream declared over the Question topic.
QUESTION_STREAM_FIELDS: list[tuple[str, T.DataType]] = [
    ("Id", T.LongType()),
    ("PostTypeId", T.IntegerType()),
    ("CreationDate", T.StringType()),
    ("ViewCount", T.IntegerType()),
    ("OwnerUserId", T.LongType()),
    ("Tags", T.StringType()),
]

# Fields of the users stream declared over the Users topic.
USER_STREAM_FIELDS: list[tuple[str, T.DataType]] = [
    ("Id", T.LongType()),
    ("Reputation", T.IntegerType()),
    ("LastAccessDate", T.StringType()),
    ("Location", T.StringType()),
]

# The joined activity record: one user record paired with one question record.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("USERID", T.LongType()),
        T.StructField("QUESTIONID", T.LongType()),
        T.StructField("POSTTYPEID", T.IntegerType()),
        T.StructField("QUESTIONCREATIONDATE", T.StringType()),
        T.StructField("QUESTIONVIEWCOUNT", T.IntegerType()),
        T.StructField("QUESTIONTAGS", T.StringType()),
        T.StructField("USERREPUTATION", T.IntegerType()),
        T.StructField("USERLASTACCESSDATE", T.StringType()),
        T.StructField("USERLOCATION", T.StringType()),
    ]
)
ACTIVITY_COLUMNS = [f.name for f in ACTIVITY_SCHEMA.fields]

# A topic as stored in files: the columns a Kafka source yields.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("repo_id", T.LongType()),
        T.StructField("repo_owner_id", T.LongType()),
        T.StructField("commit_at", T.StringType()),
        T.StructField("committer_id", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("repo_description", T.StringType()),
        T.StructField("generate_at", T.StringType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("repo_name", T.StringType()),
    ]
)

REPO_SCHEMA = T.StructType(
    [
        T.StructField("fork", T.BooleanType()),
        T.StructField("license", T.StringType()),
        T.StructField("has_wiki", T.BooleanType()),
        T.StructField("description", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("default_branch", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("forks_count", T.LongType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("pushed_at", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("open_issues", T.LongType()),
        T.StructField("stargazers_count", T.LongType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("size", T.LongType()),
    ]
)

# A developer profile, one JSON object per line, with embedded lists.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("hirable", T.BooleanType()),
        T.StructField("public_repos", T.LongType()),
        T.StructField("is_suspicious", T.BooleanType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("blog", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("follower_list", T.ArrayType(T.StringType())),
        T.StructField("type", T.StringType()),
        T.StructField("commit_list", T.ArrayType(COMMIT_SCHEMA)),
        T.StructField("bio", T.StringType()),
        T.StructField("commits", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("following_list", T.ArrayType(T.StringType())),
        T.StructField("public_gists", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("following", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("repo_list", T.ArrayType(REPO_SCHEMA)),
    ]
)
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]


def export_name(field: str) -> str:
    """CSV header name of a profile field: CamelCase, 'id' written 'ID'.

    The one exception is 'hirable', exported as 'Hireable'.
    """
    if field == "hirable":
        return "Hireable"
    parts = field.split("_")
    return "".join("ID" if p == "id" else p[:1].upper() + p[1:] for p in parts)
