"""Learned models with Spark MLlib: default risk, response propensity, uplift.

Training and scoring run as distributed MLlib pipelines (imputation,
indexing, one-hot encoding, vector assembly, logistic regression).  Hold-out sets are chosen by keyed hashes of the
borrower id, so they are reproducible, independent of the label and
identical under any partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearskit.functions.columns import keyed_uniform, nan_to_null, utc_hour
from arrearskit.operators.experiment import CONTROL, TREATMENT, stratified_split
from arrearskit.operators.hotkeys import hot_key_left_join
from arrearskit.session import reuse

HOLDOUT_SALT = "holdout"
# A fit keeps its rows in memory as vectors, which take far more room than the
# table they were read from, so its tasks are cut by rows and not by file size.
ROWS_PER_FIT_TASK = 250_000
NUMERIC_APPLICATION_FEATURES = ["AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL", "DAYS_BIRTH",
                                "DAYS_EMPLOYED", "AMT_GOODS_PRICE", "CNT_FAM_MEMBERS",
                                "REGION_RATING_CLIENT", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
CATEGORICAL_APPLICATION_FEATURES = ["CODE_GENDER", "NAME_CONTRACT_TYPE"]


def _numeric_block(df: DataFrame, numeric: list[str]) -> tuple[DataFrame, list[str]]:
    """Doubles with NaN as NULL plus a missing indicator per column."""
    cols = {f"f_{c}": nan_to_null(F.col(c).cast("double")) for c in numeric}
    cols.update({f"m_{c}": F.col(c).isNull().cast("double") for c in numeric})
    out = df.withColumns(cols)
    return out, [f"m_{c}" for c in numeric]


def _pipeline(numeric: list[str], categorical: list[str], extra: list[str], label: str,
              model) -> Pipeline:
    imputed = [f"i_{c}" for c in numeric]
    stages = [Imputer(inputCols=[f"f_{c}" for c in numeric], outputCols=imputed, strategy="median")]
    indexed, encoded = [f"ix_{c}" for c in categorical], [f"oh_{c}" for c in categorical]
    if categorical:
        stages.append(StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=imputed + extra + encoded, outputCol="features"))
    model.setLabelCol(label).setFeaturesCol("features")
    stages.append(model)
    return Pipeline(stages=stages)


def _dealt_for_fit(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt to more tasks if they have over ``ROWS_PER_FIT_TASK`` each, otherwise as they are."""
    tasks = -(-rows.count() // ROWS_PER_FIT_TASK)
    if tasks <= rows.rdd.getNumPartitions():
        return rows
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), key)


def _positive_probability() -> F.Column:
    return vector_to_array(F.col("probability")).getItem(1)


def default_risk_model(current: DataFrame, holdout_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Score held-out borrowers' chance of payment difficulties (TARGET = 1).

    Exactly ``floor(n * holdout_share)`` borrowers are held out with the
    exact split on a keyed draw; the model learns from the rest only.
    """
    base = current.where(F.col("TARGET").isNotNull()).withColumns({
        "_all": F.lit(1), "label": F.col("TARGET").cast("double")})
    split = stratified_split(base, "_all", "SK_ID_CURR", holdout_share, seed, arm_col="_part", salt=HOLDOUT_SALT)
    scores = [nan_to_null(F.col(c).cast("double")) for c in ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")]
    present = sum((F.when(x.isNotNull(), 1).otherwise(0) for x in scores), F.lit(0))
    total = sum((F.coalesce(x, F.lit(0.0)) for x in scores), F.lit(0.0))
    income = nan_to_null(F.col("AMT_INCOME_TOTAL").cast("double"))
    derived = split.withColumns({
        "score_mean": F.when(present > 0, total / present),
        "score_min": F.least(*scores),
        "credit_to_income": F.try_divide(F.col("AMT_CREDIT").cast("double"), income),
        "annuity_to_income": F.try_divide(F.col("AMT_ANNUITY").cast("double"), income),
        "unemployed": (F.col("DAYS_EMPLOYED") > 0).cast("double"),
    })
    numeric = NUMERIC_APPLICATION_FEATURES + ["score_mean", "score_min", "credit_to_income",
                                              "annuity_to_income"]
    feats, missing = _numeric_block(derived, numeric)
    train = feats.where(F.col("_part") != TREATMENT)
    test = feats.where(F.col("_part") == TREATMENT)
    model = _pipeline(numeric, CATEGORICAL_APPLICATION_FEATURES, missing + ["unemployed"], "label",
                      LogisticRegression(maxIter=200, regParam=0.001)).fit(train)
    scored = model.transform(test)
    return scored.select("SK_ID_CURR", "TARGET", _positive_probability().alias("score"))


PROFILE_NUMERIC_FEATURES = ["AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL", "age_years",
                            "employment_years", "ext_score_avg", "dti", "CNT_FAM_MEMBERS",
                            "REGION_RATING_CLIENT", "call_affinity_score", "sms_affinity_score",
                            "email_affinity_score"]
PROFILE_CATEGORICAL_FEATURES = ["dpd_bucket", "risk_tier", "preferred_channel", "optimal_contact_window",
                                "CODE_GENDER", "NAME_CONTRACT_TYPE"]


def _finite(c: str) -> F.Column:
    v = F.col(c).cast("double")
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def response_propensity_model(accepted: DataFrame, profiles: DataFrame,
                              holdout_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Score each held-out attempt's chance of a response.

    Features: cleaned channel, UTC hour, offer, agent and the borrower's
    profile.  Borrowers are held out by a keyed draw on their id, so every
    attempt of a borrower falls on the same side and no join is needed to
    split the (skewed) log.  The heaviest borrowers' attempts meet their profile
    without a shuffle, and the features are written once for the passes of
    the fit.
    """
    labelled = reuse(accepted.where(F.col("responded").isNotNull()).select(
        "attempt_id", "SK_ID_CURR", "channel", "offer_type", "responded",
        utc_hour(F.col("attempted_at")).cast("string").alias("hour"),
        F.col("agent_id").cast("string").alias("agent"),
        F.col("responded").cast("double").alias("label")))
    prof = profiles.select("SK_ID_CURR", *[_finite(c).alias(c) for c in PROFILE_NUMERIC_FEATURES],
                           *PROFILE_CATEGORICAL_FEATURES)
    data = hot_key_left_join(labelled, prof, "SK_ID_CURR").withColumn(
        "_held", keyed_uniform(F.col("SK_ID_CURR"), seed, HOLDOUT_SALT) < F.lit(holdout_share))
    feats, missing = _numeric_block(data, PROFILE_NUMERIC_FEATURES)
    categorical = ["channel", "hour", "offer_type", "agent"] + PROFILE_CATEGORICAL_FEATURES
    feats = reuse(feats.fillna("NA", subset=categorical))
    train = _dealt_for_fit(feats.where(~F.col("_held")), "attempt_id")
    test = feats.where(F.col("_held"))
    model = _pipeline(PROFILE_NUMERIC_FEATURES, categorical, missing, "label",
                      LogisticRegression(maxIter=200, regParam=0.001)).fit(train)
    scored = model.transform(test)
    return scored.select("attempt_id", "responded", _positive_probability().alias("score"))


def uplift_model(observed: DataFrame, seed: int = 42) -> DataFrame:
    """Per-borrower uplift of the segmented strategy over the flat one (T-learner).

    Borrowers are dealt into two halves by a keyed draw.  In each half one
    response model per arm learns from the observed experiment and scores the
    other half, so no borrower is scored by a model that knows its response.
    ``uplift`` is the difference of the two chances, and ``target_treatment``
    marks borrowers whose expected response improves under the segmented strategy.
    """
    base = observed.where(F.col("arm").isNotNull()).select(
        "SK_ID_CURR", "arm", "responded", F.col("responded").cast("double").alias("label"),
        (keyed_uniform(F.col("SK_ID_CURR"), seed, HOLDOUT_SALT) < F.lit(0.5)).alias("_half"),
        *[_finite(c).alias(c) for c in PROFILE_NUMERIC_FEATURES], *PROFILE_CATEGORICAL_FEATURES)
    feats, missing = _numeric_block(base, PROFILE_NUMERIC_FEATURES)
    feats = reuse(feats.fillna("NA", subset=PROFILE_CATEGORICAL_FEATURES))

    def scored(half: bool) -> DataFrame:
        known, rows = feats.where(F.col("_half") != half), feats.where(F.col("_half") == half)
        for arm, name in ((TREATMENT, "p_treatment"), (CONTROL, "p_control")):
            model = _pipeline(PROFILE_NUMERIC_FEATURES, PROFILE_CATEGORICAL_FEATURES, missing, "label",
                              LogisticRegression(maxIter=100, regParam=0.01)).fit(known.where(F.col("arm") == arm))
            rows = model.transform(rows).select(*feats.columns, *[c for c in ("p_treatment",) if c in rows.columns],
                                                _positive_probability().alias(name))
        return rows

    return scored(True).unionByName(scored(False)).select(
        "SK_ID_CURR", "arm", "responded", "p_treatment", "p_control",
        (F.col("p_treatment") - F.col("p_control")).alias("uplift"),
        (F.col("p_treatment") > F.col("p_control")).alias("target_treatment"))


# ------------------------------------------------------------------ jobs

def default_risk_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.plans.jobs import load_current
    return default_risk_model(load_current(spark, data_dir))


def response_propensity_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.plans.jobs import load_accepted, load_profiles
    return response_propensity_model(load_accepted(spark, data_dir),
                                     reuse(load_profiles(spark, data_dir)))


def uplift_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from arrearskit.plans.jobs import load_observed_results
    return uplift_model(load_observed_results(spark, data_dir))
