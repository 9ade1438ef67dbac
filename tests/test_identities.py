"""Test entity resolution of tax IDs into businesses. All names, phone numbers and email addresses are synthetic."""

from collections import Counter

import pytest

from firmatlas.analytics.identities import business_identities
from firmatlas.plans.matching import resolve_business_identities
from firmatlas.plans.sql import prepend_shared_ctes
from tests.comparison import run_sql
from tests.tables import cnpj, company, make_establishment, table

DECEMBER = {"snapshot_month": "2025-12"}
SHARED_PHONE = {"ddd1": "67", "telefone_1": "30000000"}


@pytest.fixture(scope="module")
def identities(spark):
    rows = [
        # Duplicate registration with a typo; the first tax ID later changes name and address.
        make_establishment(1, nome_fantasia="Padaria Estrela", numero="1", **DECEMBER),
        make_establishment(1, nome_fantasia="CAFÉ NOVO", numero="100"),
        make_establishment(
            2,
            nome_fantasia="PADARIA ESTELA",
            numero="001",
            logradouro="DAS FLOERS",
            **DECEMBER,
        ),
        # Re-registered under a different legal form.
        make_establishment(3, numero="3", **DECEMBER),
        make_establishment(4, numero="3"),
        # Re-registered in a different municipality.
        make_establishment(
            5,
            nome_fantasia="OFICINA DO ZÉ",
            numero="5",
            email="ze@oficina.example",
            **DECEMBER,
        ),
        make_establishment(
            6,
            nome_fantasia="OFICINA DO ZE",
            numero="6",
            email="ZE@oficina.example",
            municipio="0901",
        ),
        # Taken over under a new name.
        make_establishment(
            7,
            nome_fantasia="BAR VELHO",
            numero="7",
            ddd1="67",
            telefone_1="37777777",
            **DECEMBER,
        ),
        make_establishment(
            7, nome_fantasia="BAR VELHO", numero="7", situacao_cadastral="08"
        ),
        make_establishment(
            8, nome_fantasia="BISTRÔ", numero="7", ddd1="67", telefone_1="3777-7777"
        ),
        # Registered twice on the same street, once without a house number.
        make_establishment(
            9, nome_fantasia="LANCHONETE TUCANO", numero="9", **DECEMBER
        ),
        make_establishment(10, nome_fantasia="LANCHONETE TUKANO", numero="S/N"),
        # Unrelated businesses that share an office building and an accountant's phone, or have a common or similar name.
        *(
            make_establishment(
                root, nome_fantasia="****", numero="20", **SHARED_PHONE, **DECEMBER
            )
            for root in (20, 21)
        ),
        make_establishment(22, numero="20", **SHARED_PHONE),
        *(
            make_establishment(
                root, nome_fantasia="BAZAR", numero=str(root), **SHARED_PHONE
            )
            for root in range(40, 44)
        ),
        *(
            make_establishment(root, nome_fantasia=f"QUIOSQUE {root}", numero="25")
            for root in (25, 26)
        ),
        *(
            make_establishment(root, nome_fantasia=name, numero="27")
            for root, name in [(27, "BAR A"), (28, "BAR B")]
        ),
        # Two branches of the same chain.
        make_establishment(30, nome_fantasia="REDE SOL", numero="30", **SHARED_PHONE),
        make_establishment(
            30,
            nome_fantasia="REDE SOL",
            numero="31",
            cnpj_ordem="0002",
            matriz_filial="2",
            **SHARED_PHONE,
        ),
    ]
    companies = [
        company(3, razao_social="Aço Forte ME"),
        company(4, razao_social="ACO FORTE & CIA LTDA"),
        company(30),
    ]
    identities_df = business_identities(
        table(spark, "establishments", rows), table(spark, "companies", companies)
    )
    return {row.cnpj: row for row in identities_df.collect()}


@pytest.mark.parametrize(
    ("first", "second", "current", "rule"),
    [
        (1, 2, 1, "trade_name_at_address"),
        (3, 4, 4, "legal_name_at_address"),
        (5, 6, 6, "name_and_contact"),
        (7, 8, 8, "handover"),
        (9, 10, 10, "trade_name_at_address"),
    ],
)
def test_two_matching_attributes_link_tax_ids(identities, first, second, current, rule):
    for root in (first, second):
        row = identities[cnpj(root)]
        assert (row.business_id, row.current_cnpj, row.tax_ids, row.evidence) == (
            cnpj(first),
            cnpj(current),
            2,
            rule,
        )


def test_single_matching_attribute_does_not_link_tax_ids(identities):
    unrelated_rows = [row for row in identities.values() if row.cnpj >= cnpj(20)]
    assert len(unrelated_rows) == 13
    assert all(
        (row.business_id, row.tax_ids, row.evidence) == (row.cnpj, 1, None)
        for row in unrelated_rows
    )


def test_each_tax_id_gets_one_identity_without_overmerging(spark, sample_dir):
    actual = resolve_business_identities(spark, sample_dir).collect()
    tax_ids = run_sql(
        sample_dir,
        prepend_shared_ctes(
            "SELECT DISTINCT cnpj FROM branches WHERE cnpj IS NOT NULL"
        ),
    )
    cluster_sizes = Counter(row.business_id for row in actual)
    assert sorted((row.cnpj,) for row in actual) == sorted(tax_ids)
    assert all(row.tax_ids == cluster_sizes[row.business_id] for row in actual)
    assert 1 < max(cluster_sizes.values()) <= 10


def test_matching_uses_fax_numbers_inactive_rows_and_historical_names(spark):
    fax_fields = {"ddd_fax": "67", "fax": "31111111", "nome_fantasia": "GRÁFICA FÊNIX"}
    franchise_fields = {"email": "sede@rede.example", "nome_fantasia": "REDE LUA"}
    rows = [make_establishment(1), make_establishment(2)]
    rows += [
        make_establishment(
            root, numero=str(root), situacao_cadastral="08", **fax_fields
        )
        for root in range(11, 16)
    ]
    rows += [
        make_establishment(root, numero=str(root), **franchise_fields)
        for root in range(21, 26)
    ]
    names_by_month = {"2025-11": "PRIMEIRA", "2025-12": "DO MEIO", "2026-01": "ÚLTIMA"}
    companies = [
        company(1, razao_social=name, snapshot_month=month)
        for month, name in names_by_month.items()
    ]
    companies.append(company(2, razao_social="DO MEIO LTDA"))
    actual = business_identities(
        table(spark, "establishments", rows), table(spark, "companies", companies)
    ).collect()
    assert {row.business_id: row.tax_ids for row in actual if row.tax_ids > 1} == {
        cnpj(1): 2,
        cnpj(11): 5,
    }
