"""Test article matching and counting against a pure-Python reference, using synthetic text."""

import random
from datetime import datetime, time, timedelta

import pytest
import regex

from region_risk.jobs.merge import merge_signals
from region_risk.jobs.signals import backfill_signal_history, signals_from_articles
from region_risk.operators import articles
from region_risk.schemas import TOPIC_TERMS
from tests.building import saturday
from tests.comparing import assert_rows_equal

ALIASES = [
    ("Yxa", "Republic of Yxa"),
    ("Yxa", "the Strait"),
    ("Zesk", "the Strait"),
    ("Qov", "of"),
]
PHRASES = {
    "Norland": ["Norland"],
    "NORLAND": ["NORLAND"],
    "South Norland": ["South Norland"],
    "Côte d'Or": ["Côte d'Or"],
    "?!": ["?!"],
    "Yxa": ["Republic of Yxa", "the Strait"],
    "Zesk": ["the Strait"],
}
WEEKS = [saturday(0), saturday(1) + timedelta(2), saturday(6)]


def contains(text, phrases):
    def tokenize(value):
        return regex.findall(r"[\p{L}\p{M}\p{Nd}]+", (value or "").lower())

    tokens = tokenize(text)
    return any(
        phrase_tokens and tokens[start : start + len(phrase_tokens)] == phrase_tokens
        for phrase_tokens in map(tokenize, phrases)
        for start in range(len(tokens))
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    vocabulary = (
        "South;norland;Norlander;CÔTE D'OR;Cote d'Or;Republic of;Yxa;the;Strait;Zesk;"
        "armed;group;strike;airstrike;RIOT;patriotic;militia;calm"
    ).split(";")

    def generate_text():
        words = rng.choices(vocabulary, k=rng.randint(0, 14))
        return "".join(
            word + rng.choice([" ", "-", ".\n", "\u00a0", "_", ""]) for word in words
        )

    start = datetime(2025, 7, 25)
    rows = [
        (n, start + timedelta(hours=12 * rng.randint(0, 300)), generate_text())
        for n in range(500)
    ]
    return [*rows, (500, None, "riot in Norland"), (501, start, None)]


@pytest.fixture
def sources(table, corpus):
    country_weeks = [
        (country.replace(" ", "  "), week) for country in PHRASES for week in WEEKS
    ]
    corpus_with_duplicates = corpus + corpus[:40] + corpus[7:8] * 300
    return (
        table("country string, week date", country_weeks),
        table("articles", corpus_with_duplicates),
        table("country_aliases", ALIASES * 2),
    )


def compute_expected_counts(corpus, window_days):
    for country, phrases in PHRASES.items():
        for week in WEEKS:
            end = datetime.combine(week, time())
            texts = [
                text
                for _, timestamp, text in corpus
                if timestamp
                and end - timedelta(window_days) <= timestamp < end
                and contains(text, phrases)
            ]
            counts = (
                sum(contains(t, terms) for t in texts) for terms in TOPIC_TERMS.values()
            )
            yield country, week, window_days, *counts


def test_topics_match_whole_words(sources, corpus):
    terms = TOPIC_TERMS | {"places": ["South-Norland", "Côte d'Or"]}
    expected = [
        (n, t) for n, _, text in corpus for t in terms if contains(text, terms[t])
    ]
    assert_rows_equal(articles.tag_topics(sources[1], terms), expected)


@pytest.mark.parametrize("slots", [2, articles.FIRST_WORD_SLOTS])
def test_countries_match_despite_hash_collisions(
    sources, corpus, monkeypatch, setting, slots
):
    monkeypatch.setattr(articles, "FIRST_WORD_SLOTS", slots)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    panel_df, articles_df, aliases_df = sources
    expected = [
        (n, c) for n, _, text in corpus for c in PHRASES if contains(text, PHRASES[c])
    ]
    assert_rows_equal(
        articles.tag_countries(
            articles_df, articles.country_phrases(panel_df, aliases_df)
        ),
        expected,
    )


def test_backfill_windows_include_start_and_exclude_end(workspace, sources, corpus):
    expected = [
        row for days in (7, 30, 90) for row in compute_expected_counts(corpus, days)
    ]
    assert_rows_equal(backfill_signal_history(workspace, *sources).rows, expected)


def test_article_signals_can_be_merged(workspace, sources, corpus):
    signals_df = signals_from_articles(workspace, *sources).rows
    assert_rows_equal(signals_df, compute_expected_counts(corpus, 30))
    merged_df = merge_signals(
        workspace, sources[0].filter("country = 'Yxa'"), signals_df
    ).rows
    assert_rows_equal(
        merged_df, signals_df.filter("country = 'Yxa'").drop("window_days")
    )
