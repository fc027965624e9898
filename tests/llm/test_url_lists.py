"""Tests for point-in-time URL list matching against a replay of the entries. All hosts and lists are synthetic."""

import random

from fieldaudit.llm.url_lists import ACTIONS, classify_captures, validity_intervals
from tests.llm.corpus import table, add_conflicting_columns

ENTRY_SCHEMA = "list_name string, pattern string, action string, dated_at long"
CAPTURE_SCHEMA = "page_id long, url string, fetched_at long"


def run_judge_captures(spark, entries, captures) -> list:
    intervals_df = validity_intervals(
        add_conflicting_columns(table(spark, entries, ENTRY_SCHEMA))
    )
    return classify_captures(
        add_conflicting_columns(table(spark, captures, CAPTURE_SCHEMA)), intervals_df
    ).collect()


def test_entries_are_valid_until_superseded(spark):
    entries = [
        ("l", "*.Bad.test", "block", 1),
        ("l", "http://bad.test/", "remove", 5),
        ("l", "bad.test", "allow", 7),
    ]
    entries += [
        ("l", "bad.test", "BLOCK", 7),
        entries[0],
        (None, "bad.test/a/", "allow", 2),
    ]
    entries += [
        ("l", None, "block", 1),
        ("l", "/", "block", 1),
        ("l", "x", "warn", 1),
        ("l", "x", "block", None),
    ]
    assert sorted(
        validity_intervals(table(spark, entries, ENTRY_SCHEMA)).collect()
    ) == [
        ("", "bad.test/a", "allow", 2, None),
        ("l", "bad.test", "block", 1, 5),
        ("l", "bad.test", "block", 7, None),
    ]


def test_normalizes_urls_and_does_not_block_malformed_ones(spark):
    entries = [
        ("l", "bad.test", "block", 1),
        ("l", "bad.test/ok", "allow", 1),
        ("l", "[::1]", "block", 1),
    ]
    blocked_urls = [
        "HTTPS://u:p@WWW.Bad.Test.:8080?x=/ok",
        "bad.test/okay",
        "//bad.test/ok/../x",
        "http://[::1]:80/",
    ]
    blocked_urls += [
        "http://bad.test\\@good.test",
        "http://" + "a." * 5000 + "bad.test" + "/b" * 50_000,
    ]
    allowed_urls = [
        "http://notbad.test",
        "http://bad.test@good.test/bad.test",
        "bad.test//%6Fk/x",
        "",
        "::",
        "%",
        None,
    ]
    captures = [(None, url, 1) for url in blocked_urls + allowed_urls] * 2 + [
        (1, "bad.test", None),
        (2, "bad.test", 0),
    ]
    rows = run_judge_captures(spark, entries, captures)
    assert len(rows) == len(captures) and sorted(
        row.url for row in rows if row.blocked
    ) == sorted(blocked_urls * 2)


def test_skewed_host_with_long_history_matches_replay(spark, any_size):
    rng = random.Random(4)
    patterns = ["hot.test", "hot.test/en", "www.hot.test", "other.test"]
    entries = [
        (rng.choice("ab"), rng.choice(patterns), rng.choice(ACTIONS), rng.randrange(99))
        for _ in range(500)
    ]
    patterns_by_url = {
        "hot.test/de": patterns[:1],
        "www.hot.test/en/1": patterns[:3],
        "other.test": patterns[3:],
    }
    captures = [
        (i, rng.choice(list(patterns_by_url)), rng.choice([50, rng.randrange(-5, 110)]))
        for i in range(600)
    ]

    def replay_entries(url: str, fetched_at: int) -> tuple[bool, int]:
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        )
        state = {
            (name, p): action
            for name, p, action, dated_at in sorted_entries
            if dated_at <= fetched_at and p in patterns_by_url[url]
        }
        active = [
            (patterns.index(p), action == "block")
            for (_, p), action in state.items()
            if action != "remove"
        ]
        return max(active, default=(0, False))[1], len(active)

    rows = sorted(run_judge_captures(spark, entries, captures))
    assert [(row.blocked, row.n_active) for row in rows] == [
        replay_entries(url, fetched_at) for _, url, fetched_at in captures
    ]


def test_empty_tables(spark):
    assert [
        row.blocked for row in run_judge_captures(spark, [], [(1, "bad.test", 1)])
    ] == [False]
    assert run_judge_captures(spark, [("l", "bad.test", "block", 1)], []) == []
