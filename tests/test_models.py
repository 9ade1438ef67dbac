"""Test model accuracy on held-out rows and check that they do not leak into training."""

import os

import numpy as np
import pytest

from firmatlas.models.activity import ActivityModel, predict_divisions
from firmatlas.sources.tables import Tables
from tests.tables import cnpj, make_establishment, make_df, table


@pytest.fixture(scope="module")
def large_dir():
    """Return the path to a dataset large enough to measure accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_activity_model_ignores_held_out_labels(spark):
    trade_names = {
        1: "Padaria Sol",
        2: "PADARIA LUA",
        3: "BAR UM",
        4: "BAR DOIS",
        6: "BAR TRÊS",
        7: "PADARIA",
        8: " ",
    }
    cnae_codes = {1: "1091102", 2: "1091102", 3: "5611204", 4: "5611204", 6: "5611204"}
    rows = [
        make_establishment(
            root, nome_fantasia=name, cnae_principal=cnae_codes.get(root)
        )
        for root, name in trade_names.items()
    ]
    rows += [
        make_establishment(
            root, nome_fantasia=f"PADARIA {root}", cnae_principal="9999999"
        )
        for root in (10, 15, 20)
    ]
    rows.append(make_establishment(25, nome_fantasia="***", cnae_principal="9999999"))
    predictions = {
        row.cnpj: row[3:]
        for row in predict_divisions(table(spark, "establishments", rows)).collect()
    }
    assert [predictions.get(cnpj(root)) for root in (1, 7, 8, 10, 25)] == [
        ("train", "10"),
        ("unlabelled", "10"),
        None,
        ("test", "10"),
        ("test", "56"),
    ]


def test_token_seen_once_affects_prediction(spark):
    training_rows = [("BAR A", "56"), ("BAR B", "56"), ("OFICINA", "45")]
    model = ActivityModel.fit(
        make_df(spark, "trade_name string, division string", training_rows)
    )
    assert (
        model.predict(make_df(spark, "trade_name string", [("NOVA OFICINA",)]))
        .first()
        .predicted_division
        == "45"
    )
