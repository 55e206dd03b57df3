"""The random headlines in this module are synthetic test data."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tapelake.operators import mentions, sentiment
from tests.builders import day, make_landing_df, table, values


def make_titles_df(*texts):
    return table("seq bigint, news string", enumerate(texts))


def make_securities_df(*symbols):
    return make_landing_df("securities", [(symbol, None, None) for symbol in symbols])


@pytest.mark.parametrize("max_leads", [mentions.MAX_LEADS, 80, 1])
def test_substring_mentions_match_naive_search_for_any_symbol(
    spark, monkeypatch, max_leads
):
    monkeypatch.setattr(mentions, "MAX_LEADS", max_leads)
    rng = random.Random(4)

    def make_random_text(max_length: int) -> str:
        return "".join(rng.choices("aAb.^] \\-é🚀ß", k=rng.randint(1, max_length)))

    symbols, texts = [make_random_text(4) for _ in range(80)], [
        make_random_text(30) for _ in range(200)
    ]
    symbols += [
        text[1 : 1 + length] for text in texts[:9] for length in (8, 9, 14) if text[1:]
    ]
    symbols_df = mentions.get_distinct_symbols(make_securities_df(*symbols, "", None))
    assert values(
        mentions.find_substring_mentions(make_titles_df(*texts), symbols_df),
        "symbol",
        "seq",
    ) == sorted(
        (symbol, seq)
        for symbol in {symbol.upper() for symbol in symbols}
        for seq, text in enumerate(texts)
        if symbol in text.upper()
    )


def test_candidate_substrings_equal_mentions_for_large_symbol_universe(spark):
    rng = random.Random(5)

    def make_random_symbol() -> str:
        return "".join(rng.choices(string.ascii_uppercase, k=rng.randint(1, 5)))

    symbols = {make_random_symbol() for _ in range(20_000)}
    texts = [" ".join(make_random_symbol() for _ in range(15)) for _ in range(100)]
    symbols_df = mentions.get_distinct_symbols(make_securities_df(*symbols))
    candidates_df = make_titles_df(*texts).select(
        "seq", F.explode(F.array_distinct(mentions._candidate_substrings(symbols_df)))
    )
    expected = [
        (seq, symbol)
        for seq, text in enumerate(texts)
        for symbol in symbols
        if symbol in text
    ]
    assert len(symbols) > 10_000 and values(candidates_df) == sorted(expected)


def test_finds_mention_at_end_of_long_text(spark):
    long_text_df = make_titles_df("abc é " * 200_000 + "abcd")
    assert values(
        mentions.find_company_mentions(long_text_df, make_securities_df("ABCD")),
        "symbol",
    ) == ["ABCD"]


def test_default_symbol_matches_every_headline_once(spark):
    news_df = make_titles_df("ZIDX rises", "Rain")
    for securities_df in (make_securities_df(), make_securities_df("zidx")):
        mentions_df = mentions.get_symbol_headlines(news_df, securities_df)
        assert values(mentions_df, "symbol", "seq") == [("ZIDX", 0), ("ZIDX", 1)]


def test_word_mentions_ignore_longer_words(spark):
    news_df = make_titles_df(
        "$abcd abcd", "(ABCD).", "ABCDE", "..ABCD.B..", "éABCD", "ABCD_x"
    )
    mentions_df = mentions.find_word_mentions(
        news_df, mentions.get_distinct_symbols(make_securities_df("ABCD", "abcd.b"))
    )
    assert values(mentions_df, "symbol", "seq") == [
        ("ABCD", 0),
        ("ABCD", 1),
        ("ABCD", 5),
        ("ABCD.B", 3),
    ]


def test_positive_term_takes_precedence_over_negative_term(spark):
    classified_df = sentiment.with_sentiment(
        make_titles_df("Crash, then RALLY", "Sell-off", "Again", "Rain")
    )
    assert [row[-1] for row in values(classified_df)] == [
        "Positif",
        "Négatif",
        "Positif",
        "Neutre",
    ]


def test_sample_has_exact_size_and_is_uniform(spark):
    mentions_df = spark.range(50_000).select(
        F.when(F.col("id") < 10, "RARE").otherwise("HOT").alias("symbol"),
        F.col("id").alias("seq"),
    )
    sample = values(sentiment.sample_mentions(mentions_df, 2000))
    hot_seqs = [seq for symbol, seq in sample if symbol == "HOT"]
    assert len(set(hot_seqs)) == len(hot_seqs) == 2000 and len(sample) == 2010
    assert all(
        320 < sum(seq // 10_000 == bucket for seq in hot_seqs) < 480
        for bucket in range(5)
    )
    assert values(sentiment.sample_mentions(mentions_df.repartition(3), 2000)) == sample


def test_intensity_is_normalized_by_peak_day_even_outside_date_range(spark):
    dates = [day("2024-01-01")] * 4 + [day("2025-01-01")] + [None] * 9
    mentions_df = table("symbol string, date date", [("A", date) for date in dates])
    intensity_df = sentiment.mention_intensity(mentions_df, start=day("2025-01-01"))
    assert values(intensity_df) == [("A", day("2025-01-01"), 1, 0.25)]
