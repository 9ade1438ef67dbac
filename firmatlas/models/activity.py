"""Predict the business activity division from the words of a trade name using naive Bayes.

Word weights are stored in a DataFrame, so neither training nor prediction limits the vocabulary size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    create_map,
    explode,
    isnull,
    lit,
    ln,
    log1p,
    regexp_extract_all,
    struct,
    substring,
    when,
)

from firmatlas.functions.identifiers import CNPJ_PARTS, ROOT_LENGTH, division, full_cnpj
from firmatlas.functions.ordering import smallest
from firmatlas.functions.text import folded, has_text
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize

# Hold out companies by the last digit of the CNPJ root, so a chain's branches cannot leak between train and test.
HELD_OUT_DIGITS = ("0", "5")

# Smoothing pseudocount added to each word, distributed across divisions in proportion to their priors.
PRIOR_PSEUDOCOUNT = 5.0


@dataclass(frozen=True)
class ActivityModel:
    """Naive Bayes classifier that maps trade names to divisions.

    ``evidence`` holds the ``log_lift`` of each observed (``word``, ``division``) pair and the division's log prior,
    ``log_share``.
    """

    evidence: DataFrame
    commonest_division: str | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> "ActivityModel":
        """Fit on distinct (``trade_name``, ``division``) pairs, so a chain's name counts once per division."""
        train_df = materialize(
            train_df.select("trade_name", "division").distinct(), "activity-examples"
        )
        # Safe to collect: division codes have two digits, so there are at most 100.
        division_counts = dict(train_df.groupBy("division").count().collect())
        prior_map = create_map(
            *(
                lit(item)
                for code, count in division_counts.items()
                for item in (code, count / sum(division_counts.values()))
            )
        )
        prior = prior_map.cast("map<string, double>")[col("division")]
        evidence_df = (
            train_df.select(_explode_name_tokens().alias("word"), "division")
            .groupBy("word", "division")
            .count()
            .select(
                "word",
                "division",
                log1p(col("count") / (prior * PRIOR_PSEUDOCOUNT)).alias("log_lift"),
                ln(prior).alias("log_share"),
            )
        )
        return cls(
            materialize(evidence_df, "word-evidence"),
            max(sorted(division_counts), key=division_counts.get, default=None),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_division``. Names with no known words fall back to the most frequent division."""
        # Decimal sums are exact, so near ties resolve the same way regardless of row order.
        score = F.sum(col("log_lift").cast("decimal(8,5)")) + col("log_share")
        predictions_df = (
            skew_safe_join(
                df.select("trade_name")
                .distinct()
                .withColumn("word", _explode_name_tokens()),
                self.evidence,
                ["word"],
                "inner",
            )
            .groupBy("trade_name", "division", "log_share")
            .agg(score.alias("score"))
            .groupBy("trade_name")
            .agg(
                F.max(struct("score", "division"))["division"].alias(
                    "predicted_division"
                )
            )
        )
        prediction = coalesce("predicted_division", lit(self.commonest_division))
        return skew_safe_join(df, predictions_df, ["trade_name"]).select(
            *df.columns, prediction.alias("predicted_division")
        )


def named_establishments(establishments_df: DataFrame) -> DataFrame:
    """Return one row per ``cnpj`` with a trade name: its normalized ``trade_name``, ``division`` and ``data_split``."""
    named_df = establishments_df.dropna(subset=CNPJ_PARTS).filter(
        has_text("nome_fantasia")
    )
    data_split = (
        when(isnull("division"), "unlabelled")
        .when(substring("cnpj", ROOT_LENGTH, 1).isin(*HELD_OUT_DIGITS), "test")
        .otherwise("train")
    )
    return (
        named_df.withColumns(
            {"trade_name": folded("nome_fantasia"), "division": division()}
        )
        .groupBy(full_cnpj().alias("cnpj"))
        .agg(smallest("trade_name", "division").alias("entry"))
        .select("cnpj", "entry.*")
        .withColumn("data_split", data_split)
    )


def predict_divisions(establishments_df: DataFrame) -> DataFrame:
    """Return :func:`named_establishments` with ``predicted_division`` from a model fitted on the train split only."""
    named_df = materialize(
        named_establishments(establishments_df), "named-establishments"
    )
    return ActivityModel.fit(named_df.filter("data_split = 'train'")).predict(named_df)


def _explode_name_tokens() -> Column:
    return explode(array_distinct(regexp_extract_all("trade_name", lit(r"(\p{L}+)"))))
