"""Arm split and sampling: exact quotas, reproducibility, independence."""

from pyspark.sql import functions as F

from arrearskit.operators.experiment import probability_sample, stratified_split


def _strata(spark, sizes):
    rows, i = [], 0
    for name, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i, name))
    return spark.createDataFrame(rows, "SK_ID_CURR long, dpd_bucket string")


def test_small_strata_quotas(spark):
    df = _strata(spark, {"one": 1, "two": 2, "five": 5, None: 3})
    counts = {r["dpd_bucket"]: r["n"] for r in stratified_split(df).where(F.col("arm") == "Treatment")
              .groupBy("dpd_bucket").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts.get("one", 0) == 0 and counts["two"] == 1 and counts["five"] == 2 and counts[None] == 1


def test_exact_quota_and_partition_invariance(spark):
    df = _strata(spark, {"a": 50_001, "b": 333, "c": 7})
    one = {r[0]: r[1] for r in stratified_split(df.repartition(1)).select("SK_ID_CURR", "arm").collect()}
    many = {r[0]: r[1] for r in stratified_split(df.repartition(13, "SK_ID_CURR")).select("SK_ID_CURR", "arm").collect()}
    assert one == many
    treated = stratified_split(df).where(F.col("arm") == "Treatment").groupBy("dpd_bucket").count()
    got = {r["dpd_bucket"]: r["count"] for r in treated.collect()}
    assert got == {"a": 25_000, "b": 166, "c": 3}


def test_other_seed_gives_other_valid_choice(spark):
    df = _strata(spark, {"a": 1000})
    a = {r[0] for r in stratified_split(df, seed=42).where(F.col("arm") == "Treatment").select("SK_ID_CURR").collect()}
    b = {r[0] for r in stratified_split(df, seed=7).where(F.col("arm") == "Treatment").select("SK_ID_CURR").collect()}
    assert len(a) == len(b) == 500 and a != b


def test_probability_sample_bounds(spark):
    rows = [(i, p) for i, p in enumerate([0.0, 1.0, -0.5, 1.5, None] + [0.3] * 20_000)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, base_response_rate double")
    out = {r["SK_ID_CURR"]: (r["p"], r["flag"]) for r in probability_sample(df).collect()}
    assert out[0] == (0.0, 0) and out[1] == (1.0, 1) and out[2] == (0.0, 0) and out[3] == (1.0, 1)
    assert out[4] == (0.0, 0)
    flags = sum(f for i, (_, f) in out.items() if i >= 5)
    mean, sd = 20_000 * 0.3, (20_000 * 0.3 * 0.7) ** 0.5
    assert abs(flags - mean) <= 4 * sd
