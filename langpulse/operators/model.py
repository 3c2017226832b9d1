"""Scoring developer profiles for the likelihood of being suspicious.

Features are plain column expressions over a profile and its embedded repos
and commits. The model is a Spark ML logistic regression. Labelled profiles
are scored out of fold (fold = id mod 5, each fold scored by a model that
never saw it); unlabelled ones by a model trained on every labelled profile,
which is also saved.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def _log1p(c: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))


def _share(arr: str, pred) -> Column:
    n = F.coalesce(F.size(F.col(arr)), F.lit(0))
    hits = F.coalesce(F.size(F.filter(F.col(arr), pred)), F.lit(0))
    return F.when(n > 0, hits / n).otherwise(F.lit(0.0))


def profile_features(profiles: DataFrame) -> DataFrame:
    """Numeric features per profile; every column is non-NULL."""
    repos = F.coalesce(F.col("repo_list"), F.array())
    stars = F.aggregate(F.transform(repos, lambda r: F.coalesce(r["stargazers_count"], F.lit(0)).cast("double")),
                        F.lit(0.0), lambda a, b: a + b)
    commit_msg = F.aggregate(
        F.transform(F.coalesce(F.col("commit_list"), F.array()), lambda c: F.coalesce(F.length(c["message"]), F.lit(0)).cast("double")),
        F.lit(0.0), lambda a, b: a + b,
    )
    n_repos = F.coalesce(F.size("repo_list"), F.lit(0))
    n_commits = F.coalesce(F.size("commit_list"), F.lit(0))
    created_year = F.coalesce(F.substring("created_at", 1, 4).try_cast("double"), F.lit(2015.0))
    cols = {
        "f_following": _log1p(F.col("following")),
        "f_followers": _log1p(F.col("followers")),
        "f_public_repos": _log1p(F.col("public_repos")),
        "f_public_gists": _log1p(F.col("public_gists")),
        "f_commits": _log1p(F.col("commits")),
        "f_following_list": _log1p(F.size(F.coalesce(F.col("following_list"), F.array()))),
        "f_follower_list": _log1p(F.size(F.coalesce(F.col("follower_list"), F.array()))),
        "f_repo_count": _log1p(n_repos),
        "f_commit_count": _log1p(n_commits),
        "f_fork_share": _share("repo_list", lambda r: F.coalesce(r["fork"], F.lit(False))),
        "f_no_language_share": _share("repo_list", lambda r: r["language"].isNull()),
        "f_mean_stars": _log1p(F.when(n_repos > 0, stars / n_repos)),
        "f_mean_message": _log1p(F.when(n_commits > 0, commit_msg / n_commits)),
        "f_bio_length": _log1p(F.length("bio")),
        "f_has_bio": F.col("bio").isNotNull().cast("double"),
        "f_has_blog": F.col("blog").isNotNull().cast("double"),
        "f_has_company": F.col("company").isNotNull().cast("double"),
        "f_has_email": F.col("email").isNotNull().cast("double"),
        "f_organization": (F.col("type") == "Organization").cast("double"),
        "f_created_year": created_year - F.lit(2000.0),
        "f_hirable_known": F.col("hirable").isNotNull().cast("double"),
    }
    return profiles.select("id", "is_suspicious", *[F.coalesce(v, F.lit(0.0)).alias(k) for k, v in cols.items()])


def _pipeline(feature_cols: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01,
                           elasticNetParam=0.0, standardization=True),
    ])


def score_profiles(profiles: DataFrame, model_path: str | None = None) -> DataFrame:
    """(id, labelled, score) for every profile with an id."""
    feats = profile_features(profiles.filter(F.col("id").isNotNull()))
    feature_cols = [c for c in feats.columns if c.startswith("f_")]
    feats = feats.withColumn("fold", F.pmod(F.col("id"), F.lit(FOLDS))).withColumn(
        "label", F.col("is_suspicious").cast("double")
    ).cache()
    labelled = feats.filter(F.col("label").isNotNull())
    scored = []
    for f in range(FOLDS):
        model = _pipeline(feature_cols).fit(labelled.filter(F.col("fold") != f))
        scored.append(model.transform(labelled.filter(F.col("fold") == f)))
    full: PipelineModel = _pipeline(feature_cols).fit(labelled)
    if model_path:
        full.write().overwrite().save(model_path)
    scored.append(full.transform(feats.filter(F.col("label").isNull())))
    out = scored[0]
    for s in scored[1:]:
        out = out.unionByName(s)
    return out.select(
        "id", F.col("label").isNotNull().alias("labelled"),
        vector_to_array(F.col("probability"))[1].alias("score"),
    )
