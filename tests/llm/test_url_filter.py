"""All URLs in these tests are synthetic."""

import random

import numpy as np
import pytest
from pytest import approx

from tapelake.errors import ConfigurationError
from tapelake.llm import queries, sql, url_filter
from tapelake.llm.queries import URL_RULES
from tests.builders import table, values
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    with_corpus_tables,
    generate_text,
    with_conflicting_columns,
)


def make_urls_df(*urls):
    return table("page_id bigint, url string", enumerate(urls))


def generate_labelled_urls(seed: int, count: int):
    """Generate URLs, labelled blocked for a random hex host, many parameters or a .invalid TLD."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        domain, *path = generate_text(rng.random(), rng.randint(2, 5)).split()
        block_reason = rng.choice(["host", "parameters", "suffix", None, None, None])
        domain = f"{rng.getrandbits(64):x}" if block_reason == "host" else domain
        suffix = (
            "invalid" if block_reason == "suffix" else rng.choice(["example", "test"])
        )
        param_indices = range(
            rng.randint(4, 7) if block_reason == "parameters" else rng.randint(0, 2)
        )
        query = "&".join(f"k{i}=v" for i in param_indices)
        rows.append(
            (
                f"https://{domain}.{suffix}/{'/'.join(path)}?{query}",
                block_reason is not None,
            )
        )
    return table("url string, blocked boolean", rows)


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit(generate_labelled_urls(1, 3000), max_examples=800)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "x://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://anexample.net/en/": ("anexample.net", "/en/", "net/", "block"),
        "://net/": ("net", "/", "net/", "block"),
        "x://a.net?to=y://b.org/fr/": ("a.net", "", None, None),
        "x://a.net:80/": ("a.net:80", "/", None, None),
        "x://É.planet/a\nb#/": ("É.planet", "/a\nb", None, None),
        "example.net/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    result = url_filter.apply_rules(make_urls_df(*cases), URL_RULES)
    assert {row[1]: row[2:] for row in values(result)} == cases
    with pytest.raises(ConfigurationError):
        url_filter.apply_rules(make_urls_df(), {"net/": "maybe"})


def test_lexical_features_match_expected_values(spark):
    example = ("aab1", "a-1.b", "/x//y", "k=v&&e=")
    url_parts_df = table(
        "url string, host string, path string, query string", [example]
    )
    features = url_filter.lexical_features()
    assert url_parts_df.withColumns(features).select(
        *features
    ).first().asDict() == approx(
        {
            **{"url_length": 4, "host_length": 5, "path_length": 5, "query_length": 7},
            **{"path_depth": 2, "host_depth": 2, "host_hyphens": 1},
            **{"url_digit_ratio": 0.25, "host_digit_ratio": 0.2},
            **{"url_entropy": 1.5, "host_entropy": np.log2(5)},
            **{"parameters": 2, "parameter_values": 1},
        }
    )


def test_model_trained_on_capped_sample_classifies_unseen_urls(model):
    assert model.examples == 800 and model.suffixes.count() <= 3 * 800
    predictions = values(
        url_filter.classify_urls(generate_labelled_urls(2, 1000), {}, model),
        "blocked",
        "verdict",
    )
    assert (
        np.mean([blocked == (verdict == "block") for blocked, verdict in predictions])
        > 0.97
    )


def test_rules_override_model_and_edge_case_urls_are_classified(model):
    suspicious_url = "https://0f3a9c1d77e2b458.example.net/{}/?a=1&b=2&c=3&d=4&e=5"
    edge_cases = [None, None, "", "://", "x://" + "a" * 200_000 + "/" + "b." * 100_000]
    pages = with_conflicting_columns(
        make_urls_df(
            suspicious_url.format("en"), suspicious_url.replace(".net", ""), *edge_cases
        )
    )
    classified_df = url_filter.classify_urls(pages, URL_RULES, model)
    added_columns = ["host", "path", "rule", "verdict", "block_probability"]
    assert classified_df.columns == pages.columns + added_columns
    verdicts = [
        row[1:]
        for row in values(classified_df, "page_id", "verdict", "block_probability")
    ]
    assert [(verdict, p > 0.5) for verdict, p in verdicts[:2]] == [
        ("allow", True),
        ("block", True),
    ]
    assert len(verdicts) == 7 and all(
        verdict in ("allow", "block") for verdict, _ in verdicts
    )
    assert_extra_columns_unchanged(classified_df)
    assert url_filter.classify_urls(make_urls_df(), URL_RULES, model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [
        ([], "allow"),
        ([(None, True), ("x://a", None)], "allow"),
        ([("x://a", True)] * 2, "block"),
    ],
)
def test_model_trained_without_both_classes_predicts_constant_verdict(
    spark, rows, verdict
):
    constant_model = url_filter.fit(table("url string, blocked boolean", rows))
    assert (
        values(
            url_filter.classify_urls(make_urls_df("x://b", None), {}, constant_model),
            "verdict",
        )
        == [verdict] * 2
    )


def test_weak_labels_use_rules_then_fall_back_to_whole_word_host_matches(spark):
    labels = {
        "x://poker.example.net/en/": False,
        "x://plain.example.com/de/": True,
        "x://Best-Poker24.example.com/en/": True,
        "x://spills.example.com/en/poker": False,
        "poker": None,
        None: None,
    }
    pages = with_conflicting_columns(make_urls_df(*labels))
    assert dict(values(url_filter.generate_weak_labels(pages, URL_RULES))) == labels


def test_blocked_path_does_not_block_entire_domain(spark, medium_data):
    pages = queries.read_table(spark, medium_data, "pages")
    labelled_df = url_filter.generate_weak_labels(pages, URL_RULES)
    classifier = url_filter.fit(labelled_df.filter("crc32(url) % 3 != 0"))
    classified_df = url_filter.classify_urls(
        labelled_df.filter("crc32(url) % 3 = 0"), URL_RULES, classifier
    )
    unmatched_rows = values(classified_df.filter("rule IS NULL"), "blocked", "verdict")
    for label, expected in ((False, "allow"), (True, "block")):
        assert (
            np.mean(
                [
                    verdict == expected
                    for blocked, verdict in unmatched_rows
                    if blocked is label
                ]
            )
            > 0.9
        )


def test_query_applies_rules_and_model_mostly_agrees(spark, medium_data):
    classified_df = queries.url_verdicts(spark, medium_data)
    statement = with_corpus_tables(sql.MATCHING_URL_RULES, medium_data)
    assert_matches_sql(
        classified_df.select("page_id", "host", "path", "rule"), statement, medium_data
    )
    matched_rows = classified_df.filter("rule IS NOT NULL").collect()
    assert all(row.verdict == URL_RULES[row.rule] for row in matched_rows)
    agreements = [
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in matched_rows
    ]
    assert np.mean(agreements) > 0.7
