"""Test fuzzy matching of company names with common prefixes or suffixes. All names and tax IDs are synthetic."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmatlas.analytics.linkage import match_companies_by_name
from firmatlas.operators.typos import match_closest_names
from firmatlas.storage import brief_scratch, new_scratch_path, session_settings
from tests.brute_force import edit_distance
from tests.comparison import assert_same_rows
from tests.tables import cnpj, company, make_df, table


def names(spark, column, values):
    return make_df(spark, f"{column} string", [(value,) for value in values])


def test_names_sharing_only_a_suffix_are_not_materialized_as_candidates(spark):
    reference_df = names(spark, "known", [f"{i:04} COMERCIO LTDA" for i in range(2000)])
    query_df = names(spark, "typed", ["0007 COMERCIO LTDA", "0008X COMERCIO LTDA"])
    with brief_scratch(spark):
        scratch_dir = Path(
            new_scratch_path(spark, "unused").removeprefix("file:")
        ).parent
        actual = (
            match_closest_names(query_df, reference_df)
            .select("known", "edits")
            .collect()
        )
        assert_same_rows(actual, [("0007 COMERCIO LTDA", 0), ("0008 COMERCIO LTDA", 1)])
        assert (
            sum(
                pq.read_metadata(path).num_rows
                for path in scratch_dir.rglob("*.parquet")
            )
            < 20
        )


def test_hot_and_rare_blocking_keys_return_each_match_once(spark):
    words = [
        "".join(letters)
        for length in (3, 4, 5)
        for letters in itertools.product("ABC", repeat=length)
    ]
    similar_names = [
        template.format(word)
        for template in ("{} LTDA ME", "MERCADO {}")
        for word in words
    ]
    queries = [*similar_names[::2], "AAA LTDA MX", "AAA LTDA M", "AAA LTDA MEX"]
    references = similar_names[::5]
    expected = [
        (query, reference, int(query != reference))
        for query, reference in itertools.product(queries, references)
        if edit_distance(query, reference) == (query not in references)
    ]
    result_df = match_closest_names(
        names(spark, "typed", queries * 2), names(spark, "known", references * 2)
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_handles_null_blank_and_duplicate_names_with_and_without_broadcast(
    spark, broadcast_limit
):
    combining_accent = "\u0301"
    query_rows = [
        {"company_name": name}
        for name in (None, "", " ", combining_accent, "Pão", "pao ", "SOL", "NINGUEM")
    ]
    query_rows.append({"raw_value": cnpj(3), "company_name": "SAL"})
    legal_names = [
        (2, "PAO"),
        (1, "PÃO"),
        (1, "PÃO"),
        (3, "SAL"),
        (4, "SOLO"),
        (None, "SOL"),
        (5, None),
        (6, " "),
        (7, "X"),
    ]
    companies_df = table(
        spark,
        "companies",
        [company(root, razao_social=name) for root, name in legal_names],
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert_same_rows(
            match_companies_by_name(
                table(spark, "cnpj_list", query_rows), companies_df
            ).collect(),
            [
                ("", "00000007", 1, 1),
                ("PAO", "00000001", 0, 2),
                ("SOL", "00000003", 1, 2),
                ("NINGUEM", None, None, 0),
            ],
        )


def test_returns_no_matches_when_either_input_is_empty(spark):
    assert (
        match_closest_names(
            names(spark, "typed", []), names(spark, "known", ["SOL"])
        ).collect()
        == []
    )
    assert (
        match_closest_names(
            names(spark, "typed", ["SOL"]), names(spark, "known", [])
        ).collect()
        == []
    )
