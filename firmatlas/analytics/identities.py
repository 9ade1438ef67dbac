"""Entity resolution: assign one ID to each real business across all the tax IDs it has used.

A business is a single shop, office or plant. A tax ID remains the same business through renames and
moves, and all its historical trade names, addresses and contacts are used for matching. Two tax IDs
match only if two independent attributes agree, because one alone is weak evidence: unrelated
businesses often share an accountant's phone, an office building or a generic name like BAZAR.

``trade_name_at_address``
    Same trade name, within one typo, at the same address: a duplicate registration. If the name is
    rare in its municipality, the same street, or the same postcode and number, is sufficient.
``legal_name_at_address``
    Head offices with the same legal name, ignoring legal form, at the same address: a re-registered company.
``name_and_contact``
    Head offices sharing a trade or legal name and a phone, fax or e-mail, both rare enough among unrelated
    companies that a chance match is unlikely: a company re-registered elsewhere, any number of times.
``handover``
    Exactly one tax ID closes as exactly one other opens with the same address and contact: a renamed successor.

Other branches of a company or chain are treated as separate businesses.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    least,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    right,
    sort_array,
    struct,
    when,
    xxhash64,
)

from firmatlas.functions.address import (
    is_town_wide,
    pad_municipality_code,
    plain_house_number,
    postcode,
)
from firmatlas.functions.identifiers import (
    CNPJ_PARTS,
    PHONE_COLUMNS,
    company_root,
    contacts,
    full_cnpj,
)
from firmatlas.functions.text import digits, folded, null_if_empty
from firmatlas.operators.components import (
    build_edges_from_shared_keys,
    with_component_aggregates,
)
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.operators.typos import with_deletion_variants
from firmatlas.registry.history import month_after
from firmatlas.registry.selection import is_active, list_months
from firmatlas.storage import materialize

HEAD_OFFICE = "1"

# Matches the legal form and size class abbreviations at the end of a legal name.
LEGAL_SUFFIX_PATTERN = r"(?: (?:& CIA|LTDA|S/A|S\.A|SA|EIRELI|EPP|MEI|ME|-)\.?){1,5}\z"

_ADDRESS_COLUMNS = ("municipio", "cep", "logradouro", "numero")
_CONTACT_COLUMNS = (*chain(*PHONE_COLUMNS), "email")


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for the matching rules."""

    # Minimum name length for fuzzy matching. In shorter names, one edit usually means a different name.
    letters_per_typo: int = 8
    # A name used by more tax IDs in a municipality is generic or a chain's, and requires a full address match.
    holders_of_rare_name: int = 3
    # Maximum expected number of unrelated companies that share both a name and a contact by chance.
    chance_matches: float = 0.002
    # Maximum concurrently active companies sharing a name and contact. Larger groups are treated as franchises.
    active_at_once: int = 3


def business_identities(
    establishments: DataFrame,
    companies: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Resolve every tax ID in any snapshot to a business, returning one row per tax ID.

    ``business_id`` is the business's earliest-seen tax ID, so it stays stable when a successor
    appears. ``current_cnpj`` is its newest tax ID that is active in the latest month, if any, and
    ``tax_ids`` is its number of tax IDs. ``evidence`` lists the rules that linked this tax ID to another.
    """
    months = list_months(establishments)
    records = establishments.dropna(subset=CNPJ_PARTS).withColumns(
        {"cnpj": full_cnpj(), "root": company_root()}
    )
    lifespans = records.groupBy("cnpj").agg(
        F.min("snapshot_month").alias("first_month"),
        F.max(when(is_active(), col("snapshot_month"))).alias("last_active_month"),
    )
    lifespans = materialize(lifespans, "tax-id-lives")
    attributes = materialize(_extract_match_attributes(records), "identity-facts")
    head_offices = materialize(
        skew_safe_join(
            attributes.filter("is_head_office"),
            _normalized_legal_names(companies),
            ["root"],
        ),
        "head-offices",
    )
    active_ids = lifespans.filter(col("last_active_month").isin(months[-1:]))
    edges_by_rule = {
        "trade_name_at_address": _match_on_trade_name_and_address(
            attributes, thresholds
        ),
        "legal_name_at_address": _match_on_legal_name_and_address(head_offices),
        "name_and_contact": _match_on_name_and_contact(
            head_offices, active_ids, thresholds
        ),
        "handover": _find_successions(attributes, lifespans, months),
    }
    match_edges = (
        edges.select("a", "b", lit(rule).alias("rule"))
        for rule, edges in edges_by_rule.items()
    )
    match_edges = materialize(
        reduce(DataFrame.unionByName, match_edges).filter("a != b").distinct(),
        "identity-links",
    )

    first_seen_key = struct("first_month", "cnpj")
    businesses = with_component_aggregates(
        lifespans,
        "cnpj",
        match_edges,
        F.min(first_seen_key)["cnpj"].alias("business_id"),
        F.max(when(col("last_active_month").isin(months[-1:]), first_seen_key))[
            "cnpj"
        ].alias("current_cnpj"),
        count("*").alias("tax_ids"),
    )
    evidence = (
        match_edges.select(explode(array("a", "b")).alias("cnpj"), "rule")
        .groupBy("cnpj")
        .agg(array_join(sort_array(collect_set("rule")), ",").alias("evidence"))
    )
    return businesses.join(evidence, "cnpj", "left").select(
        "cnpj",
        "business_id",
        "current_cnpj",
        "tax_ids",
        "first_month",
        "last_active_month",
        "evidence",
    )


def _extract_match_attributes(records: DataFrame) -> DataFrame:
    """Return the normalized trade name, ``contacts`` and address keys for each distinct version of a tax ID."""
    # Most rows are unchanged from month to month, so deduplicate before normalizing.
    raw_attributes = records.select(
        "cnpj",
        "root",
        "matriz_filial",
        "nome_fantasia",
        *_ADDRESS_COLUMNS,
        *_CONTACT_COLUMNS,
    )
    normalized = raw_attributes.distinct().select(
        "cnpj",
        "root",
        (col("matriz_filial") == HEAD_OFFICE).alias("is_head_office"),
        _strip_non_alphanumeric(folded("nome_fantasia")).alias("trade_name"),
        pad_municipality_code().alias("municipio"),
        postcode().alias("cep"),
        _strip_non_alphanumeric(folded("logradouro")).alias("street"),
        nullif(plain_house_number(), lit("0")).alias("number"),
        contacts(PHONE_COLUMNS).alias("contacts"),
    )
    # Use two address keys so that a record with a mistyped street or a wrong postcode can still match.
    postcode_key = when(~is_town_wide(), _composite_key("cep", "number"))
    street_key = _composite_key("municipio", "street", coalesce("number", lit("none")))
    return normalized.withColumn("addresses", array(postcode_key, street_key))


def _normalized_legal_names(companies: DataFrame) -> DataFrame:
    """Return every historical ``legal_name`` of each ``root``, with the legal form suffix removed."""
    names = (
        companies.filter("razao_social IS NOT NULL")
        .select(company_root().alias("root"), "razao_social")
        .distinct()
    )
    return names.select(
        "root",
        _strip_non_alphanumeric(
            regexp_replace(folded("razao_social"), LEGAL_SUFFIX_PATTERN, "")
        ).alias("legal_name"),
    )


def _match_on_trade_name_and_address(
    attributes: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    with_trade_name = attributes.filter("trade_name IS NOT NULL")
    name_keys = ["municipio", "trade_name"]
    is_common = count_distinct("cnpj") > least(
        count_distinct("root"), lit(thresholds.holders_of_rare_name)
    )
    common_names = (
        with_trade_name.groupBy(*name_keys)
        .agg(is_common.alias("is_common"))
        .filter("is_common")
    )
    relaxed_address_keys = array_union(
        "addresses",
        array(_composite_key("cep", "number"), _composite_key("municipio", "street")),
    )
    # Block on prefix and suffix, as one typo leaves one intact. Digits must match: LOJA 12 and LOJA 13 are different shops.
    affix_length = lit(thresholds.letters_per_typo // 2)
    with_blocking_keys = _explode_arrays(
        skew_safe_join(
            with_trade_name, materialize(common_names, "common-names"), name_keys
        ).withColumn("numbers", digits("trade_name")),
        address=when(col("is_common"), col("addresses")).otherwise(
            relaxed_address_keys
        ),
        name_end=array(
            left("trade_name", affix_length), right("trade_name", affix_length)
        ),
    )
    candidates = _filter_shared_keys(
        with_blocking_keys, "address", "numbers", "name_end"
    )
    candidates = materialize(
        candidates.select("cnpj", "address", "numbers", "trade_name").distinct(),
        "alike-names",
    )
    allows_typo = length("trade_name") >= thresholds.letters_per_typo
    name_hash = when(allows_typo, col("gapped")).otherwise(xxhash64("trade_name"))
    return _build_edges_by_key(
        with_deletion_variants(candidates, "trade_name"),
        "address",
        "numbers",
        name_hash,
    )


def _match_on_legal_name_and_address(head_offices: DataFrame) -> DataFrame:
    return _build_edges_by_key(
        _explode_arrays(head_offices, name=array("legal_name"), address="addresses"),
        "name",
        "address",
    )


def _match_on_name_and_contact(
    head_offices: DataFrame, active_ids: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Link head offices that share a name and a contact, where the pair is unlikely to match by chance.

    A widely shared contact, such as an accountant's phone, can qualify with a unique name, and a common name
    with a contact that no unrelated company uses.
    """
    with_active_flag = skew_safe_join(
        head_offices, active_ids.select("cnpj", lit(True).alias("is_active")), ["cnpj"]
    )
    name_contacts = _explode_arrays(
        with_active_flag, contact="contacts", name=array("legal_name", "trade_name")
    )
    name_contacts = materialize(
        name_contacts.select("name", "contact", "root", "cnpj", "is_active").distinct(),
        "contact-clues",
    )
    active_roots = count_distinct(when(col("is_active"), col("root"))).alias(
        "active_roots"
    )
    pairs = _filter_shared_keys(name_contacts, "name", "contact").groupBy(
        "name", "contact"
    )
    pairs = pairs.agg(count_distinct("root").alias("roots"), active_roots)
    for key_col in ("name", "contact"):
        pairs = skew_safe_join(
            pairs,
            name_contacts.groupBy(key_col).agg(
                count_distinct("root").alias(f"{key_col}_roots")
            ),
            [key_col],
        )
    company_count = name_contacts.select("root").distinct().count()
    expected_chance_matches = expr(
        "(name_roots - roots + 1D) * (contact_roots - roots)"
    ) / max(company_count, 1)
    distinctive_pairs = pairs.filter(
        (expected_chance_matches <= thresholds.chance_matches)
        & (col("active_roots") <= thresholds.active_at_once)
    )
    matched = materialize(
        skew_safe_join(
            name_contacts, distinctive_pairs, ["name", "contact"], "left_semi"
        ),
        "telling-clues",
    )
    return build_edges_from_shared_keys(
        matched.select(
            struct("name", "contact").alias("key"), col("cnpj").alias("node")
        )
    )


def _find_successions(
    attributes: DataFrame, lifespans: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Link tax IDs where exactly one closes and one opens in the same month with the same address and contact.

    A tax ID closes in the month after its last active month. It opens in its first month, unless that is the
    earliest snapshot.
    """
    closures = lifespans.withColumns(
        {"month": month_after(months, "last_active_month"), "starts": lit(False)}
    )
    openings = lifespans.withColumns({"month": col("first_month"), "starts": lit(True)})
    events = closures.unionByName(openings).filter(col("month").isin(months[1:]))

    def unique_cnpj_or_null(condition: Column) -> Column:
        cnpj = when(condition, col("cnpj"))
        return when(F.min(cnpj) == F.max(cnpj), F.min(cnpj))

    return (
        _explode_arrays(
            skew_safe_join(attributes, events, ["cnpj"], "inner"),
            address="addresses",
            contact="contacts",
        )
        .groupBy("address", "contact", "month")
        .agg(
            unique_cnpj_or_null(~col("starts")).alias("a"),
            unique_cnpj_or_null(col("starts")).alias("b"),
        )
    )


def _build_edges_by_key(df: DataFrame, *key_cols: Column | str) -> DataFrame:
    keyed_nodes = _filter_shared_keys(df, *key_cols).select(
        struct(*key_cols).alias("key"), col("cnpj").alias("node")
    )
    return build_edges_from_shared_keys(keyed_nodes)


def _filter_shared_keys(df: DataFrame, *key_cols: Column | str) -> DataFrame:
    """Keep rows whose key may be shared with another tax ID. Most are not, and comparing hashes rules them out."""
    hashed = df.withColumn("clue", xxhash64(*key_cols))
    cnpj_hash = xxhash64("cnpj")
    shared_keys = (
        hashed.groupBy("clue")
        .agg((F.min(cnpj_hash) != F.max(cnpj_hash)).alias("is_shared"))
        .filter("is_shared")
    )
    return skew_safe_join(
        hashed,
        materialize(shared_keys.select("clue"), "shared-clues"),
        ["clue"],
        "left_semi",
    ).drop("clue")


def _explode_arrays(df: DataFrame, **arrays: Column | str) -> DataFrame:
    """Explode each array into a column named after its keyword, giving one row per combination of non-null elements."""
    for name, values in arrays.items():
        df = df.withColumn(name, explode(values)).filter(isnotnull(name))
    return df


def _composite_key(*parts: Column | str) -> Column:
    """Concatenate the parts into a delimited string key, or null if any part is null."""
    return concat(*(token for part in parts for token in (part, lit("|"))))


def _strip_non_alphanumeric(name: Column) -> Column:
    return null_if_empty(regexp_replace(name, "[^A-Z0-9]+", ""))
