"""Separating the causes of first-count errors with one regression over all of them."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcount.operators.prepare import annotate_counts

FACTORS = {"worker": "worker_id", "zone": "zone", "level": "level", "category": "category", "hour": "hour"}


def factor_cells(sbc: DataFrame) -> DataFrame:
    """Counts and errors per combination of members; counts that lack one are left out."""
    members = {name: F.col(column).cast("string") for name, column in FACTORS.items()}
    known = annotate_counts(sbc).where(F.col("is_error").isNotNull()).select(
        *[member.alias(name) for name, member in members.items()], "is_error").dropna()
    return known.groupBy(*FACTORS).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_error").alias("errors"))


def fit_effects(cells: DataFrame) -> DataFrame:
    """The effect of each ``member`` of each ``factor`` on the log-odds of an error, the others held equal.

    Constant and effects minimise the log-loss summed over all counts plus half
    the sum of the squared effects, so members with few counts stay near 0.
    Gradients are summed where the cells lie; only the effects, one number per
    member, come together on the driver.
    """
    total = cells.agg(F.sum("n"), F.sum("errors")).first()
    if not total[0]:
        return cells.sparkSession.createDataFrame([], "factor string, member string, effect double")
    outcomes = F.inline(F.array(F.struct(F.lit(1.0).alias("label"), F.col("errors").alias("weight")),
                                F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("errors")).alias("weight"))))
    rows = cells.select(*FACTORS, outcomes).where("weight > 0")
    places, flags = [f"{c}_place" for c in FACTORS], [f"{c}_flags" for c in FACTORS]
    encode = Pipeline(stages=[
        StringIndexer(inputCols=list(FACTORS), outputCols=places),
        OneHotEncoder(inputCols=places, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=flags, outputCol="features")]).fit(rows)
    # The loss is averaged there, so the penalty is divided by the number of counts too.
    regression = LogisticRegression(weightCol="weight", regParam=1 / total[0], standardization=False, tol=1e-12, maxIter=1000)
    effects = regression.fit(encode.transform(rows).select("label", "weight", "features")).coefficients.toArray().tolist()
    members = [(factor, member) for factor, labels in zip(FACTORS, encode.stages[0].labelsArray) for member in labels]
    return cells.sparkSession.createDataFrame(
        [(*member, effect) for member, effect in zip(members, effects)], "factor string, member string, effect double")


def error_cause_effects(cells: DataFrame, effects: DataFrame) -> DataFrame:
    """Per member: counts, errors, their rate, and the odds of an error relative to the factor's average."""
    member = F.inline(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("member")) for c in FACTORS]))
    measured = cells.select(member, "n", "errors").groupBy("factor", "member").agg(
        F.sum("n").alias("n"), F.sum("errors").alias("errors")).join(effects, ["factor", "member"])
    average = measured.groupBy("factor").agg((F.sum(F.col("n") * F.col("effect")) / F.sum("n")).alias("average"))
    return measured.join(F.broadcast(average), "factor").select(  # one row per factor
        "factor", "member", "n", "errors", (F.col("errors") / F.col("n")).alias("error_rate"),
        F.exp(F.col("effect") - F.col("average")).alias("odds_ratio"))
