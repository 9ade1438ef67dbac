"""Kaplan-Meier survival analysis of establishments by age in whole years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    last_day,
    lit,
    product,
    sequence,
    when,
)

from firmatlas.functions.identifiers import CNPJ_PARTS, division, full_cnpj
from firmatlas.functions.ordering import smallest
from firmatlas.functions.text import full_match, registry_date
from firmatlas.registry.selection import is_active


def compute_survival_curves(establishments: DataFrame) -> DataFrame:
    """Compute ``at_risk``, ``closures`` and ``survival`` per ``division`` and ``age_years`` from one monthly snapshot.

    Active establishments are right-censored on the last day of the month. Each tax ID is one observation.
    Observations with invalid or future dates, or an end date before the start date, are excluded.
    """
    valid_rows = establishments.dropna(subset=CNPJ_PARTS).filter(
        full_match("situacao_cadastral", "[0-9]{2}")
    )
    observation_cols = (
        "is_closed",
        "data_inicio_atividades",
        "data_situacao_cadastral",
        "division",
        "snapshot_month",
    )
    observations = (
        valid_rows.withColumns({"is_closed": ~is_active(), "division": division()})
        .groupBy(full_cnpj())
        .agg(smallest(*observation_cols).alias("life"))
        .select("life.*")
    )
    month_end = last_day(concat("snapshot_month", lit("-01")).try_cast("date"))
    end_date = when(
        col("is_closed"), registry_date("data_situacao_cadastral")
    ).otherwise(month_end)
    duration_days = datediff(end_date, registry_date("data_inicio_atividades"))
    exit_counts = (
        observations.filter((duration_days >= 0) & (end_date <= month_end))
        .groupBy("division", floor(duration_days / 365).cast("int").alias("exit_age"))
        .agg(count("*").alias("lives"), count_if("is_closed").alias("closed"))
    )
    # The data is small from here on: bounded by 100 divisions and the number of years since 1800.
    life_table = (
        exit_counts.withColumn("age_years", explode(sequence(lit(0), "exit_age")))
        .groupBy("division", "age_years")
        .agg(
            F.sum("lives").alias("at_risk"),
            expr("sum(if(age_years = exit_age, closed, 0)) AS closures"),
        )
    )
    survival_probability = product(1 - col("closures") / col("at_risk"))
    return life_table.withColumn(
        "survival",
        survival_probability.over(Window.partitionBy("division").orderBy("age_years")),
    )
