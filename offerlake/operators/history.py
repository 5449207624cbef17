"""The published versions of every offer, with the time in which each was current.

A version of a natural key is one distinct ``date_add``.  Its record is the earliest to arrive
with that date, found by a partial aggregate, so an offer repeated in thousands of daily files
is reduced before the shuffle.  The windows that follow see one row per version only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.salary import COUNTED_TYPES, counted, midpoint
from offerlake.schema import HISTORY_COLUMNS, NATURAL_KEY, PAYLOAD_COLUMNS

_DETAILS = [c for c in PAYLOAD_COLUMNS if c not in [*NATURAL_KEY, "date_add"]]


def offer_history(batch: DataFrame) -> DataFrame:
    """One row per natural key and version, with ``valid_from`` and ``valid_to``.

    ``batch`` has the payload columns and an orderable ``arrival``.  ``valid_to`` is the start of
    the key's next version and NULL for its newest.  Records without a date are left out unless
    their key has no other; its earliest record then gives a row with both bounds NULL.  Keys
    compare NULL equal to NULL.
    """
    versions = batch.groupBy(*NATURAL_KEY, "date_add").agg(
        F.min_by(F.struct(*_DETAILS), F.col("arrival")).alias("details")
    )
    key = Window.partitionBy(*NATURAL_KEY)
    by_date = key.orderBy(F.col("date_add").asc_nulls_first())
    spans = versions.select(
        *NATURAL_KEY,
        F.col("date_add").alias("valid_from"),
        "details.*",
        F.lead("date_add").over(by_date).alias("valid_to"),
        F.count("date_add").over(key).alias("dated"),
    )
    return spans.where(F.col("valid_from").isNotNull() | (F.col("dated") == 0)).select(*HISTORY_COLUMNS)


def current_offers(history: DataFrame) -> DataFrame:
    """The offers of the newest versions, as payload columns."""
    return history.where(F.col("valid_to").isNull()).withColumnRenamed("valid_from", "date_add").select(*PAYLOAD_COLUMNS)


def offers_at(history: DataFrame, moment: Column) -> DataFrame:
    """The offers as they were published at a moment, as payload columns; undated ones are left out."""
    known = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(known).withColumnRenamed("valid_from", "date_add").select(*PAYLOAD_COLUMNS)


def salary_changes(history: DataFrame) -> DataFrame:
    """Pay of each later version beside that of the version just before it, per contract type.

    A contract type has a row when either version shows its pay.  ``pay_ratio`` is NULL when one
    of them does not, when the currencies differ and when the pay before was 0.
    """
    before = F.lag("salary").over(Window.partitionBy(*NATURAL_KEY).orderBy("valid_from"))
    first = F.row_number().over(Window.partitionBy(*NATURAL_KEY).orderBy("valid_from")) == 1
    pairs = history.select(*NATURAL_KEY, F.col("valid_from").alias("published_at"), "salary", before.alias("earlier"), first.alias("first"))

    def pay(salary: str, kind: str) -> Column:
        entry = F.col(salary)[kind]
        middle = midpoint(entry["from"], entry["to"]).cast("double")
        return F.when(counted(entry), F.struct(middle.alias("pay"), F.upper(entry["currency"]).alias("currency")))

    kinds = [F.struct(F.lit(k).alias("contract_type"), pay("earlier", k).alias("before"), pay("salary", k).alias("after")) for k in COUNTED_TYPES]
    changes = pairs.where(~F.col("first")).select(*NATURAL_KEY, "published_at", F.inline(F.array(*kinds)))
    comparable = (F.col("before.currency") == F.col("after.currency")) & (F.col("before.pay") != 0)
    return changes.where(F.col("before").isNotNull() | F.col("after").isNotNull()).select(
        *NATURAL_KEY,
        "published_at",
        "contract_type",
        F.col("before.pay").alias("pay_before"),
        F.col("after.pay").alias("pay_after"),
        F.col("before.currency").alias("currency_before"),
        F.col("after.currency").alias("currency_after"),
        F.when(comparable, F.col("after.pay") / F.col("before.pay")).alias("pay_ratio"),
    )
