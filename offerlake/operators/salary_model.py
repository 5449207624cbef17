"""Estimate b2b salary midpoints for offers that publish none.

Training rows are offers with a counted ``b2b`` entry in the target currency
(default PLN); the label is its midpoint.  Features: experience, category,
location, operating mode and the offer's tech-stack names, each hashed to a place
of one vector, so that no list of values is gathered and no rare value is left
out.  The model is Spark ML's linear regression with light elastic-net
regularisation, fitted in a distributed way over the whole training set.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.salary import COUNTED_TYPES, counted, midpoint

CATEGORICAL = ["experience", "category", "location", "operating_mode"]
FEATURES = 1 << 18


def features_frame(offers: DataFrame) -> DataFrame:
    # NULL and '' become one explicit level.
    cols = [F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("(none)")).alias(c) for c in CATEGORICAL]
    skills = F.coalesce(F.map_keys("tech_stack"), F.array().cast("array<string>"))
    named = [F.concat(F.lit(f"{c}="), c) for c in CATEGORICAL]
    return offers.select("id", *cols, skills.alias("skills"), "salary").withColumn(
        "facts", F.concat(F.array(*named), F.transform("skills", lambda s: F.concat(F.lit("skill="), s)))
    )


def training_rows(offers: DataFrame, currency: str = "PLN") -> DataFrame:
    b2b = F.col("salary").getItem("b2b")
    ok = counted(b2b) & (F.upper(b2b["currency"]) == currency)
    return features_frame(offers).where(ok).withColumn(
        "label", midpoint(b2b["from"], b2b["to"]).cast("double")
    )


def unpriced_rows(offers: DataFrame) -> DataFrame:
    """Offers with no counted b2b or permanent entry at all."""
    has_pay = F.exists(
        F.map_entries(F.coalesce(F.col("salary"), F.create_map().cast("map<string,struct<from:decimal(18,2),to:decimal(18,2),currency:string>>"))),
        lambda e: e["key"].isin(list(COUNTED_TYPES)) & counted(e["value"]),
    )
    return features_frame(offers).where(~has_pay)


def held_out_rmse(offers: DataFrame, currency: str = "PLN", seed: int = 7):
    """(model RMSE, mean-predictor RMSE) on a 20% held-out split of the training rows."""
    rows = training_rows(offers, currency)
    train, test = rows.randomSplit([0.8, 0.2], seed=seed)
    model = fit(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test)
    err = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("baseline"),
    ).first()
    return err["model"], err["baseline"]


def pipeline() -> Pipeline:
    hashed = HashingTF(inputCol="facts", outputCol="features", numFeatures=FEATURES, binary=True)
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1,
                             elasticNetParam=0.1, maxIter=50)
    return Pipeline(stages=[hashed, model])


def fit(train: DataFrame) -> PipelineModel:
    return pipeline().fit(train)


def predict_missing_salary(offers: DataFrame, currency: str = "PLN") -> DataFrame:
    """``(id, experience, category, location, operating_mode, currency, predicted_b2b_salary)``."""
    model = fit(training_rows(offers, currency))
    scored = model.transform(unpriced_rows(offers))
    return scored.select(
        "id",
        *CATEGORICAL,
        F.lit(currency).alias("currency"),
        F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 0).cast("double").alias(
            "predicted_b2b_salary"
        ),
    )
