"""Final geocoding stage, which looks up coordinates in the response log of a free-text geocoder.

This module never calls a geocoder. :func:`get_pending_queries` lists the queries to send, an external client
sends them within the rate limit and appends the responses to the log, and the next run uses the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    md5,
    schema_of_variant,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from firmatlas.functions.address import ADDRESS_PARTS, address_text, name_text
from firmatlas.functions.geo import coordinates, position
from firmatlas.functions.text import decimal_value
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize

HTTP_OK = 200

# Columns used to build geocoder queries.
TEXT_COLUMNS = (*ADDRESS_PARTS, "nome_fantasia")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_responses(
    responses: DataFrame, accept_condition: Column | None = None
) -> DataFrame:
    """Add each response's ``outcome`` and, for accepted responses, ``latitude`` and ``longitude``.

    The other outcomes are http_error, empty, malformed and rejected. Only the first hit of a response is used.
    ``accept_condition`` is a predicate on the coordinates. By default both must be negative, which guards
    against hits outside Brazil but also rejects the part of the country north of the equator.
    """
    if accept_condition is None:
        accept_condition = (col("latitude") < 0) & (col("longitude") < 0)
    body = col("response_body")
    # JSON parsers stop after the first value, so append a sentinel to verify that the entire body was parsed.
    # The sentinel is the body's own hash, so the body cannot contain it.
    sentinel = md5(body)
    wrapped_body = concat(lit("["), body, lit(',["'), sentinel, lit('"]]'))
    parsed_body = from_json(wrapped_body, "array<array<string>>", _STRICT_JSON_OPTIONS)
    hits = when(get("marked", 1) == array(sentinel), get("marked", 0))
    first_hit = when(
        body.rlike(r"\A\s*\[\s*\{"), from_json(get(hits, 0), "lat variant, lon variant")
    )
    outcome = (
        when(~col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(array_size(hits) == 0, "empty")
        .when(isnull("latitude") | isnull("longitude"), "malformed")
        .when(accept_condition, "accepted")
        .otherwise("rejected")
    )
    return (
        responses.withColumn("marked", parsed_body)
        .withColumn("hit", first_hit)
        .withColumns(
            {
                "latitude": _parse_json_coordinate("hit.lat"),
                "longitude": _parse_json_coordinate("hit.lon"),
            }
        )
        .withColumn("outcome", outcome)
        .withColumns(coordinates(when(col("outcome") == "accepted", position())))
        .drop("marked", "hit")
    )


def build_response_cache(
    responses: DataFrame, accept_condition: Column | None = None
) -> DataFrame:
    """Return the response count, last fetch time and latest accepted result, if any, for each ``query_text``.

    The aggregations are order-independent, so this also works on a streaming DataFrame.
    """
    latest_first_key = struct(
        -unix_micros("fetched_at"),
        "latitude",
        "longitude",
        col("fetched_at").alias("answered_at"),
    )
    return (
        parse_responses(responses, accept_condition)
        .groupBy("query_text")
        .agg(
            count("*").alias("responses"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.min(when(isnotnull("latitude"), latest_first_key)).alias("best"),
        )
        .select(
            "query_text",
            "responses",
            "last_fetched_at",
            "best.latitude",
            "best.longitude",
            "best.answered_at",
        )
    )


def get_latest_accepted_results(
    responses: DataFrame, accept_condition: Column | None = None
) -> DataFrame:
    """Materialize the latest accepted position, as ``answer``, for each ``query_text`` that has one."""
    accepted_df = build_response_cache(responses, accept_condition).filter(
        "latitude IS NOT NULL"
    )
    return materialize(
        accepted_df.select("query_text", position().alias("answer")), "geocoder-answers"
    )


def apply_geocoder_fallback(
    geocoded_df: DataFrame,
    responses: DataFrame | None,
    accept_condition: Column | None = None,
) -> DataFrame:
    """Geocode unmatched rows (stage none) by address (stage address), falling back to trade name (stage name).

    ``geocoded_df`` must contain ``TEXT_COLUMNS``. ``responses`` is the geocoder response log; ``None`` disables this
    stage. The input is materialized so that only unmatched rows are joined, and only the responses to their
    queries are parsed.
    """
    if responses is None:
        return geocoded_df
    geocoded_df = materialize(geocoded_df, "placed-rows")
    unmatched_df = geocoded_df.filter("stage = 'none'")
    # Join on query hashes: a collision only parses an extra response that is never used. Deduplicate them because
    # all rows without a name share one hash, and Spark cannot split a skewed key on this side of a semi-join.
    hashes = array(xxhash64(address_text()), xxhash64(name_text()))
    query_hashes = unmatched_df.select(explode(hashes).alias("text_hash")).distinct()
    relevant_responses = skew_safe_join(
        responses.withColumn("text_hash", xxhash64("query_text")),
        query_hashes,
        ["text_hash"],
        "left_semi",
    )
    results_df = get_latest_accepted_results(relevant_responses, accept_condition)
    for stage, query_text in (("address", address_text()), ("name", name_text())):
        should_fill = isnull("latitude") & isnotnull("answer")
        unmatched_df = skew_safe_join(
            unmatched_df.withColumn("query_text", query_text),
            results_df,
            ["query_text"],
        )
        unmatched_df = unmatched_df.withColumns(
            {
                "stage": when(should_fill, stage).otherwise(col("stage")),
                **coordinates(when(should_fill, col("answer")).otherwise(position())),
            }
        ).select(*geocoded_df.columns)
    return geocoded_df.filter("stage != 'none'").unionByName(unmatched_df)


def get_pending_queries(unmatched_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the distinct geocoder queries to send next for prepared rows that matched no address point.

    A query is complete once it has a response other than an HTTP error, with or without a hit. A row's
    address is queried first, and its name only after the address query completes without an accepted result.
    """
    history_df = (
        parse_responses(responses)
        .groupBy("query_text", "fetched_at")
        .agg(
            count_if(col("outcome") != "http_error").alias("replies"),
            count("latitude").alias("answers"),
        )
        .groupBy("query_text")
        .agg(
            count("*").alias("attempts"),
            F.sum("replies").alias("replies"),
            F.sum("answers").alias("answers"),
        )
    )
    history_df = materialize(history_df, "geocoder-history")
    pending_df = unmatched_df.groupBy(
        address_text().alias("address"), name_text().alias("name")
    ).count()
    for query_col in ("address", "name"):
        pending_df = skew_safe_join(
            pending_df.withColumnRenamed(query_col, "query_text"),
            history_df,
            ["query_text"],
        ).fillna(0)
        pending_df = (
            pending_df.filter("answers = 0")
            .withColumn(query_col, struct(*history_df.columns))
            .drop(*history_df.columns)
        )
    next_query = coalesce(
        *(
            when(col(query_col)["replies"] == 0, col(query_col))
            for query_col in ("address", "name")
        )
    )
    return (
        pending_df.groupBy(next_query["query_text"].alias("query_text"))
        .agg(
            F.sum("count").alias("waiting_rows"),
            F.max(next_query["attempts"]).alias("failed_attempts"),
        )
        .filter("query_text IS NOT NULL")
    )


def _parse_json_coordinate(col_name: str) -> Column:
    """Parse a JSON number or decimal string as a double. Returns null for any other JSON value."""
    value = col(col_name)
    variant_type = schema_of_variant(col_name)
    parsed_string = decimal_value(value.try_cast("string"))
    return when(variant_type == "STRING", parsed_string).when(
        variant_type != "BOOLEAN", value.try_cast("double")
    )
