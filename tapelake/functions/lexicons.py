"""Default word lists. Every operator that uses one also accepts a custom list."""

# Terms that mark a headline as financial news.
FINANCE_TERMS = (
    "bear",
    "bond",
    "bull",
    "djia",
    "dow",
    "earnings",
    "economy",
    "fed",
    "gdp",
    "inflation",
    "interest rate",
    "investor",
    "ipo",
    "market",
    "merger",
    "nasdaq",
    "recession",
    "s&p",
    "shares",
    "stock",
    "trading",
    "wall street",
)

# Terms that indicate positive headline sentiment.
POSITIVE_TERMS = (
    "beat",
    "boost",
    "bull",
    "climb",
    "gain",
    "growth",
    "high",
    "jump",
    "profit",
    "rally",
    "record",
    "rise",
    "soar",
    "surge",
)

# Terms that indicate negative headline sentiment.
NEGATIVE_TERMS = (
    "bear",
    "crash",
    "decline",
    "down",
    "drop",
    "fall",
    "fear",
    "loss",
    "plunge",
    "recession",
    "sell-off",
    "selloff",
    "slump",
    "tumble",
    "warning",
)

# Stop words excluded from model vocabularies.
STOP_WORDS = (
    "after",
    "an",
    "and",
    "any",
    "as",
    "at",
    "before",
    "by",
    "for",
    "from",
    "in",
    "is",
    "it",
    "its",
    "my",
    "not",
    "of",
    "on",
    "or",
    "over",
    "so",
    "the",
    "this",
    "to",
    "what",
    "why",
    "with",
)
