"""URL filtering with allow/block rules, falling back to gradient-boosted trees.

The model uses only the URL string: its lengths, depth, digits, entropy and parameters, and how
often its suffixes were blocked in training. Features are column expressions and the trees come from
MLlib, so classifying a table needs no shuffle and no Python on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.errors import ConfigurationError
from tapelake.llm.documents import ascii_lower, evaluate_once
from tapelake.session import materialize

ALLOW, BLOCK = "allow", "block"
# Words in the hostnames of gambling, adult, pharma spam, payday loan and piracy sites.
SPAM_WORDS = (
    *("betting", "casino", "jackpot", "poker", "slots"),
    *("escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("loans", "payday"),
    *("keygen", "warez"),
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Maps each suffix type to its source column and regex. A section is a domain plus the first
# directory of the path.
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"(?<![^.])[^.]*+\z"),
    "domain": ("host", r"(?<![^.])[^.]*+\.[^.]*+\z"),
    "extension": ("path", r"\.[^./]*+\z"),
    "section": ("location", r"(?<![^.])[^./]*+\.[^./]*+/[^/]*+/"),
}
_PRIOR_WEIGHT = 10
_NUM_FOLDS = 5
_TRAINING_TASKS = 4


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, `seen` and `blocked` counts per hashed `suffix`, and the overall block rate.

    Unless the training data has both labels, `trees` is None and every URL scores `blocked_share`.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    examples: int
    blocked_share: float


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the matching `rule` and its `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A to Z lowercased. The path
    follows, up to `?` or `#`. Both are empty for a null URL or one without `://`. `rules` maps a
    host and path prefix, such as `example.net/en/`, to `allow` or `block`. A rule also matches its
    host's subdomains. The longest rule wins, with ties broken by the longer host. If none matches,
    `rule` and `verdict` are null. Existing columns with these four names are overwritten.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ConfigurationError(f"A rule's verdict must be {ALLOW} or {BLOCK}.")
    matched_rule = verdict = F.lit(None).cast("string")
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0]))
    ):
        host, slash, path = rule.partition("/")
        matches = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        matches &= F.col("path").startswith(slash + path)
        matched_rule = F.when(matches, rule).otherwise(matched_rule)
        verdict = F.when(matches, rules[rule]).otherwise(verdict)
    url_parts = _parse_url(F.col("url"))
    parsed_df = pages.withColumns(
        {"host": url_parts["host"], "path": url_parts["path"]}
    )
    return parsed_df.withColumns({"rule": matched_rule, "verdict": verdict})


def generate_weak_labels(
    pages: DataFrame, rules: Mapping[str, str], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return each `url` with a heuristic `blocked` label, for training without manual labels.

    A matching rule determines the label. Otherwise a URL is blocked if an alphabetic token in its
    host is a spam word. With rules alone, the model would learn to block anything that resembles a
    blocked section. A URL without a host gets a null label.
    """
    spam_word_array = F.lit(list(spam_words)).cast("array<string>")
    is_spam = F.when(
        F.col("host") != "",
        F.arrays_overlap(F.split("host", "[^a-z]+"), spam_word_array),
    )
    verdicts_df = apply_rules(pages.select("url"), rules)
    return verdicts_df.select(
        "url", F.coalesce(F.col("verdict") == BLOCK, is_spam).alias("blocked")
    )


def fit(
    labelled_df: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 12,
    depth: int = 4,
) -> UrlModel:
    """Train on rows with a `url` and a boolean `blocked`, ignoring rows where either is null.

    At most `max_examples` distinct rows are sampled by URL hash. This bounds the broadcast suffix
    table, which has at most four fixed-size rows per example.
    """
    examples = materialize(
        _with_url_parts(_sample_by_hash(labelled_df, max_examples)).coalesce(
            _TRAINING_TASKS
        )
    )
    n_examples, block_rate = examples.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()
    suffix_counts = materialize(
        examples.select(F.explode(F.array(*_SUFFIX_PATTERNS)).alias("suffix"), "label")
        .groupBy("suffix")
        .agg(F.count("*").alias("seen"), F.sum("label").alias("blocked"))
    )
    if not 0 < block_rate < 1:
        return UrlModel(None, suffix_counts, n_examples, block_rate)

    # Use out-of-fold suffix counts so that an example's label does not leak into its features.
    examples = examples.withColumn("fold", F.pmod(F.hash("url"), F.lit(_NUM_FOLDS)))
    fold_counts = (
        examples.select(
            F.explode(F.array(*_SUFFIX_PATTERNS)).alias("suffix"), "fold", "label"
        )
        .groupBy("suffix", "fold")
        .agg(F.count("*").alias("seen"), F.sum("label").alias("blocked"))
    )
    suffix_window = Window.partitionBy("suffix")
    out_of_fold_cols = {
        name: F.sum(name).over(suffix_window) - F.col(name)
        for name in ("seen", "blocked")
    }
    out_of_fold_counts = materialize(fold_counts.withColumns(out_of_fold_cols))
    train_df = _with_features(
        examples, out_of_fold_counts, n_examples, block_rate
    ).select("url", "label", "features")
    train_df = (
        train_df.repartition(_TRAINING_TASKS)
        .sortWithinPartitions("url", "label")
        .drop("url")
    )
    classifier = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=0)
    return UrlModel(
        classifier.fit(materialize(train_df)), suffix_counts, n_examples, block_rate
    )


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run `apply_rules`, add `block_probability`, and use the model's verdict if no rule matches.

    The model blocks URLs scoring above `threshold`, and treats a null URL as empty.
    """
    df = apply_rules(pages, rules).select(F.struct("*").alias("row"), "url")
    probability = F.lit(model.blocked_share)
    if model.trees is not None:
        df = _with_url_parts(df)
        df = _with_features(df, model.suffixes, model.examples, model.blocked_share)
        df = model.trees.transform(df)
        probability = vector_to_array(F.col("probability"))[1]
    prediction = F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    row = F.col("row").withField("verdict", F.coalesce("row.verdict", prediction))
    return df.select(
        row.withField("block_probability", probability).alias("row")
    ).select("row.*")


def lexical_features() -> dict[str, Column]:
    """Return numeric feature expressions over the `url`, `host`, `path` and `query` columns."""

    def count_matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def digit_ratio(column: str) -> Column:
        return count_matches(column, "[0-9]") / F.greatest(F.length(column), F.lit(1))

    return {
        **{
            f"{column}_length": F.length(column)
            for column in ("url", "host", "path", "query")
        },
        "path_depth": count_matches("path", "[^/]+"),
        "host_depth": count_matches("host", "[^.]+"),
        "host_hyphens": count_matches("host", "-"),
        "url_digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "url_entropy": evaluate_once(F.col("url"), _entropy),
        "host_entropy": evaluate_once(F.col("host"), _entropy),
        "parameters": count_matches("query", "[^&]+"),
        "parameter_values": count_matches("query", "=[^&]+"),
    }


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the text, in bits per character."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        frequency = 1 - F.length(F.replace(text, char)) / F.length(text)
        return acc - evaluate_once(frequency, lambda p: p * F.log2(p))

    entropy = F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term
    )
    return F.coalesce(F.when(text != "", entropy), F.lit(0.0))


def _parse_url(url: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return {"url": url, "host": ascii_lower(host), "path": path, "query": query}


def _with_url_parts(df: DataFrame) -> DataFrame:
    suffix_hashes = {
        suffix_type: F.xxhash64(
            F.lit(suffix_type), F.regexp_extract(column, pattern, 0)
        )
        for suffix_type, (column, pattern) in _SUFFIX_PATTERNS.items()
    }
    parsed_df = df.withColumns(_parse_url(F.col("url")))
    return parsed_df.withColumn("location", F.concat("host", "path")).withColumns(
        suffix_hashes
    )


def _with_features(
    df: DataFrame, suffix_counts: DataFrame, n_examples: int, prior: float
) -> DataFrame:
    """Add a `features` vector: lexical features plus each suffix's frequency and smoothed block rate."""
    features = list(lexical_features().values())
    for suffix_type in _SUFFIX_PATTERNS:
        seen = f"{suffix_type}_seen"
        blocked = f"{suffix_type}_blocked"
        lookup_df = suffix_counts.withColumnsRenamed(
            {"suffix": suffix_type, "seen": seen, "blocked": blocked}
        )
        df = df.join(
            F.broadcast(lookup_df), lookup_df.drop(seen, blocked).columns, "left"
        )
        seen = F.coalesce(seen, F.lit(0))
        blocked = F.coalesce(blocked, F.lit(0))
        features += [
            seen / n_examples,
            (blocked + _PRIOR_WEIGHT * prior) / (seen + _PRIOR_WEIGHT),
        ]
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return df.withColumn("features", vector)


def _sample_by_hash(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct rows with the smallest URL hashes, dropping most others before a shuffle."""
    df = labelled_df.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    n_distinct = df.agg(F.approx_count_distinct("url")).first()[0]
    hash_fraction = F.xxhash64("url") / 2.0**64 + 0.5
    candidates_df = df.filter(
        hash_fraction <= 2 * sample_size / max(n_distinct, 1)
    ).distinct()
    return candidates_df.orderBy(hash_fraction, "url", "label").limit(sample_size)
