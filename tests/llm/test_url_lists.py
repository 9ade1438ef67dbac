"""Test point-in-time URL list matching against hand-computed results and a sequential replay. All hosts are fictitious."""

import random
from datetime import datetime, timedelta

from firmatlas.llm.url_lists import classify_captures
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

ENTRY_SCHEMA = "list_name string, scope string, pattern string, action string, listed_at timestamp, expires_at timestamp"


def day(offset):
    return None if offset is None else datetime(2025, 1, 1) + timedelta(days=offset)


def apply_url_lists(spark, captures, entries):
    rows = [
        (page_id, url, day(fetch_day))
        for page_id, (url, fetch_day, *_) in enumerate(captures)
    ]
    entries_df = spark.createDataFrame(
        [(*entry[:4], day(entry[4]), day(entry[5])) for entry in entries], ENTRY_SCHEMA
    )
    captures_df = spark.createDataFrame(
        rows + rows[:1], "page_id long, url string, fetched_at timestamp"
    )
    results = (
        classify_captures(
            with_conflicting_columns(captures_df), with_conflicting_columns(entries_df)
        )
        .orderBy("page_id")
        .collect()
    )
    assert results[:1] == results[1:2]
    return results[1:]


def test_most_specific_active_entry_takes_precedence(spark):
    entries = [
        ("spam", "domain", "Bad.test", "block", 10, None),
        ("spam", "domain", "Bad.test", "block", 10, None),
        ("spam", "domain", "bad.test", "remove", 20, None),
        ("spam", "domain", "bad.test", "block", 30, 40),
        ("vetted", "path", "www.bad.test/docs/", "allow", 0, None),
        (None, "url", "http://www.bad.test/docs/a?x=1", "block", 0, None),
        ("spam", "domain", "tie.test", "allow", 5, None),
        ("spam", "domain", "tie.test", "block", 5, 8),
        ("spam", "domain", "tie.test", "remove", 5, None),
        ("a-list", "domain", "tie.test", "allow", 6, 7),
        ("spam", "domain", "[::1]", "block", -30_000, None),
        ("spam", "domain", "undated.test", "block", None, None),
        ("spam", "unknown", "undated.test", "block", 0, None),
        ("spam", "domain", "undated.test", None, 0, None),
        ("spam", "domain", None, "block", 0, None),
        ("spam", "domain", "", "block", 0, None),
    ]
    captures = [
        ("https://bad.test/", 10, "spam", False),
        ("https://bad.test/", 9.999, None, True),
        ("https://bad.test/", 20, None, True),
        ("https://bad.test/", 39, "spam", False),
        ("https://bad.test/", 40, None, True),
        (" HTTP://user:secret@A.B.C.D.E.F.G.BAD.test.:8080/x#top ", 15, "spam", False),
        ("https://notbad.test/bad.test?u=me@bad.test", 15, None, True),
        ("https://bad.test@good.test/", 15, None, True),
        ("https://www.bad.test//docs" + "/deep" * 20_000, 15, "vetted", True),
        ("https://www.bad.test/docsx", 15, "spam", False),
        ("https://www.bad.test/docs/a?x=1#top", 15, "", False),
        ("https://www.bad.test/docs/a?x=2", 15, "vetted", True),
        ("tie.test", 6, "spam", False),
        ("tie.test", 9, None, True),
        ("http://[::1]:80/", 15, "spam", False),
        ("http://undated.test/", 15, None, True),
        ("https://bad.test/", None, None, True),
        ("", 15, None, True),
        (None, 15, None, True),
    ]
    assert [
        (row.list_name, row.kept) for row in apply_url_lists(spark, captures, entries)
    ] == [row[2:] for row in captures]


def test_classification_matches_sequential_replay(spark):
    rng = random.Random(0)
    times = sorted(
        {round(rng.choice([0.01, 1, 300]) * rng.random(), 4) for _ in range(400)}
    )
    expiries = [rng.choice([None, time + rng.random()]) for time in times]
    actions = rng.choices(["block", "allow", "remove"], k=len(times))
    entries = [
        ("spam", "domain", "hot.test", *entry)
        for entry in zip(actions, times, expiries)
    ]
    captures = [
        ("https://hot.test/", time + offset)
        for time in times
        for offset in (-0.00005, 0, 0.50003)
    ]
    expected = []
    for _, fetch_day in captures:
        latest = (
            [entry for entry in entries if day(entry[4]) <= day(fetch_day)] or [None]
        )[-1]
        is_active = (
            latest
            and latest[3] != "remove"
            and (latest[5] is None or fetch_day < latest[5])
        )
        expected.append(
            (
                day(fetch_day),
                *((latest[3], day(latest[4])) if is_active else (None, None)),
            )
        )
    results = apply_url_lists(spark, captures, entries)
    assert_same_rows(
        [(row.fetched_at, row.action, row.listed_at) for row in results], expected
    )


def test_empty_tables(spark):
    assert [
        row.kept for row in apply_url_lists(spark, [("https://a.test/", 1)], [])
    ] == [True]
    assert (
        apply_url_lists(spark, [], [("spam", "domain", "a.test", "block", 0, None)])
        == []
    )
