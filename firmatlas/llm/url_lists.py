"""Point-in-time URL filtering against blocklists and allowlists, using only DataFrame operations.

Each capture is matched against the entries in effect at its fetch time, so a domain that changed ownership
is not blocked for its history, and filtering the same crawl later gives the same result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    isnotnull,
    lead,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substr,
    timestamp_micros,
    transform,
    try_subtract,
    unix_micros,
    when,
)

from firmatlas.llm.frames import let
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize_with_metrics

# Matches scheme, user info, host, port, path and query. Scheme and slashes are optional because most lists omit them.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)([^#]*)"
_MAX_VALID_TO = 2**63 - 1


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Convert timestamped list entries to [``valid_from``, ``valid_to``) intervals in epoch microseconds.

    An entry has ``list_name``, ``scope``, ``pattern``, ``action``, ``listed_at`` and ``expires_at``. The scope is
    "domain" (a host and its subdomains), "path" (a host's path and its subpaths) or "url" (exact path and query). A
    "block" or "allow" action applies until it expires or is superseded by a later entry for the same list and ``rule``,
    which may be a "remove". Timestamp ties are broken by action (block, allow, remove), then by latest expiry.

    Entries with no date or host, or with an unknown scope or action, are skipped. A null expiry means the entry never
    expires, and a null list name is treated as an empty string.
    """
    host, segments, query = _parse_url(col("pattern"))
    rules_by_scope = {
        "domain": host,
        "path": _path_rule(host, segments),
        "url": _url_rule(host, segments, query),
    }
    normalized_df = entries_df.filter(
        (host != "") & col("action").isin("block", "allow", "remove")
    ).select(
        coalesce("list_name", lit("")).alias("list_name"),
        coalesce(
            *(
                when(col("scope") == scope, rule)
                for scope, rule in rules_by_scope.items()
            )
        ).alias("rule"),
        _to_epoch_micros("listed_at").alias("valid_from"),
        coalesce(_to_epoch_micros("expires_at"), lit(_MAX_VALID_TO)).alias("expiry"),
        "action",
    )
    expiry_aggs = (
        F.max(when(col("action") == action, col("expiry"))).alias(action)
        for action in ("block", "allow")
    )
    changes_df = (
        normalized_df.dropna()
        .groupBy("list_name", "rule", "valid_from")
        .agg(*expiry_aggs)
    )

    # Find the next change within each day, then across days, so no single task has to hold a rule's full history.
    changes_df = changes_df.withColumn("day", expr("valid_from div 86400000000"))
    day_keys = ["list_name", "rule", "day"]
    next_day_change = lead(F.min("valid_from")).over(
        Window.partitionBy("list_name", "rule").orderBy("day")
    )
    days_df = changes_df.groupBy(*day_keys).agg(next_day_change.alias("next_day"))
    next_change = coalesce(
        lead("valid_from").over(Window.partitionBy(*day_keys).orderBy("valid_from")),
        "next_day",
    )
    intervals_df = changes_df.join(days_df, day_keys).select(
        "list_name",
        "rule",
        when(isnotnull("block"), "block")
        .when(isnotnull("allow"), "allow")
        .alias("action"),
        "valid_from",
        least(next_change, coalesce("block", "allow")).alias("valid_to"),
    )
    return intervals_df.filter("action IS NOT NULL AND valid_from < valid_to")


def classify_captures(captures_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Classify each capture (``page_id``, ``url``, ``fetched_at``) using the list entries in effect at its fetch time.

    Adds ``kept`` and the winning entry's ``list_name``, ``rule``, ``action`` and ``listed_at`` (null if none matches).
    The most specific rule wins: exact URL, then longest path, then longest domain. If several lists have that rule,
    block takes precedence over allow, then the first list name in sort order. Matching ignores scheme, user info, port,
    fragment, empty path segments and host case. See :func:`build_validity_intervals` for the entry schema.

    Captures with no host or fetch time match nothing and are kept. If there are no entries, all captures are kept.
    Duplicate rows are preserved, and extra columns are ignored.
    """
    # Bucketed range join: each interval uses time buckets at most 16 times its length and overlaps at most two of them.
    # Intervals for a list's rule are disjoint, so a capture joins only a few however often the rule changed.
    duration = coalesce(try_subtract("valid_to", "valid_from"), lit(_MAX_VALID_TO))
    scale = least(4 * length(F.hex(duration)), lit(63))
    max_depth = F.max(
        when(col("rule").rlike("^[^?]*$"), regexp_count("rule", lit("[/.]")))
    )
    intervals_df, metrics = materialize_with_metrics(
        build_validity_intervals(entries_df).withColumn("scale", scale),
        "list-intervals",
        depth=max_depth,
    )
    buckets = expr(
        "explode(sequence(shiftright(valid_from, scale), shiftright(valid_to - 1, scale)))"
    )
    scales_df = intervals_df.groupBy("rule").agg(collect_set("scale").alias("scales"))

    base_df = captures_df.select("page_id", "url", "fetched_at")
    candidate_rules = posexplode(
        _candidate_rules(col("url"), metrics["depth"] + 1)
    ).alias("generality", "rule")
    matched_df = skew_safe_join(
        base_df.select("url", "fetched_at", candidate_rules),
        scales_df,
        ["rule"],
        "inner",
    )
    probe_df = matched_df.withColumns(
        {"scale": explode("scales"), "time": _to_epoch_micros("fetched_at")}
    ).drop("scales")
    bucket_matches_df = skew_safe_join(
        probe_df.withColumn("bucket", expr("shiftright(time, scale)")),
        intervals_df.withColumn("bucket", buckets),
        ["rule", "scale", "bucket"],
        "inner",
    )
    listed_at = timestamp_micros("valid_from").alias("listed_at")
    precedence = struct(
        "generality", col("action") == "allow", "list_name", "rule", "action", listed_at
    )
    active_df = bucket_matches_df.filter("valid_from <= time AND time < valid_to")
    best_match_df = active_df.groupBy("url", "fetched_at").agg(
        F.min(precedence).alias("entry")
    )
    return skew_safe_join(base_df, best_match_df, ["url", "fetched_at"]).selectExpr(
        *base_df.columns,
        *(f"entry.{name}" for name in ("list_name", "rule", "action", "listed_at")),
        "entry.action IS DISTINCT FROM 'block' AS kept",
    )


def _to_epoch_micros(column_name: str) -> Column:
    return unix_micros(col(column_name).cast("timestamp"))


def _parse_url(url: Column) -> tuple[Column, Column, Column]:
    """Return the lowercased host, the path segments and the query string without its leading question mark."""
    host, path, query = (
        regexp_extract(btrim(url, lit(" \t\r\n")), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    return (
        btrim(lower(host), lit(".")),
        array_remove(split(path, "/"), ""),
        substr(query, lit(2)),
    )


def _path_rule(host: Column, segments: Column) -> Column:
    return concat_ws("/", host, segments, lit(""))


def _url_rule(host: Column, segments: Column, query: Column) -> Column:
    return concat(concat_ws("/", host, segments), lit("?"), query)


def _candidate_rules(url: Column, max_depth: int) -> Column:
    """Return the rules that could match a URL, most specific first.

    Assumes no listed path or domain rule has more than ``max_depth`` components.
    """

    def build_rules(parsed_url: Column) -> Column:
        host = parsed_url["host"]
        segments = parsed_url["segments"]
        labels = parsed_url["labels"]
        path_depths = sequence(least(size(segments), lit(max_depth)), lit(0))
        path_rules = transform(
            path_depths, lambda depth: _path_rule(host, F.slice(segments, 1, depth))
        )
        domain_depths = sequence(least(size(labels), lit(max_depth)), lit(1))
        domain_rules = transform(
            domain_depths, lambda depth: array_join(F.slice(labels, -depth, depth), ".")
        )
        return concat(
            array(_url_rule(host, segments, parsed_url["query"])),
            path_rules,
            domain_rules,
        )

    host, segments, query = _parse_url(url)
    url_parts = {
        "host": host,
        "segments": segments,
        "query": query,
        "labels": split(host, r"\."),
    }
    return when(
        url.isNotNull(),
        let(
            struct(*(part.alias(name) for name, part in url_parts.items())), build_rules
        ),
    )
